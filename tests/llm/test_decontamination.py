import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import decontamination, queries
from daybook.llm.decontamination import MatchRule, drop_contaminated, find_contamination
from daybook.llm.hamming import HammingIndex
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    get_executed_plan,
    generate_text,
    table,
)

BENCHMARK_SCHEMA = "item_id long, text string"
BOILERPLATE = "which of the following statements about this passage is true"
ITEMS = [
    (item_id, f"{BOILERPLATE} {generate_text(item_id, 8 + 15 * item_id)}")
    for item_id in range(6)
]
SHORT_ITEMS = [
    (8, "too short"),
    (9, "who wrote hamlet first"),
    (10, "法国的首都是哪里？"),
]
EDGE_CASE_ITEMS = [
    (6, None),
    (7, ""),
    *SHORT_ITEMS,
    ITEMS[0],
    (None, generate_text(99, 12)),
]


def find_matches_brute_force(text: str, rule: MatchRule) -> list[tuple]:
    """Compare each benchmark item with every window of its length, without pruning or indexing."""

    def hash_shingles(value):
        return rule.shingles(pa.array([value])).hashes.tolist()

    def simhash(hashes):
        bit_columns = zip(*(f"{h:064b}" for h in hashes))
        return int(
            "0"
            + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
            2,
        )

    def compute_coverage(shingles, present_shingles):
        weights = [
            math.ceil(1000 / (1 + math.log(item_freq[h]))) * (h in present_shingles)
            for h in shingles
        ]
        return sum(
            max(weights[max(pos - 4, 0) : pos + 1]) for pos in range(len(shingles) + 4)
        )

    shingles_by_item = {key: hash_shingles(item_text) for key, item_text in ITEMS}
    doc_shingles = hash_shingles(text)
    matches = []
    item_freq = Counter(
        h for item_shingles in shingles_by_item.values() for h in set(item_shingles)
    )
    for item_id, item_shingles in shingles_by_item.items():
        candidates = []
        for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1):
            window = doc_shingles[start : start + len(item_shingles)]
            if (
                similarity := compute_coverage(item_shingles, set(window))
                / compute_coverage(item_shingles, item_shingles)
            ) >= rule.similarity:
                candidates.append(
                    (
                        -similarity,
                        (simhash(window) ^ simhash(item_shingles)).bit_count(),
                        start,
                    )
                )
        if best := min(
            (candidate for candidate in candidates if candidate[1] <= rule.radius),
            default=None,
        ):
            matches.append((item_id, best[2], best[1], -best[0]))
    return matches


@pytest.mark.parametrize("radius", [0, 3, 14, 20])
def test_index_finds_every_fingerprint_within_the_radius(radius):
    rng = random.Random(radius)
    indexed_hashes = [rng.getrandbits(64) for _ in range(40)]
    query_hashes = [
        h ^ sum(1 << bit for bit in rng.sample(range(64), radius + extra_bits))
        for h in indexed_hashes
        for extra_bits in (0, 0, 1)
    ]
    index = HammingIndex(np.array(indexed_hashes, np.uint64), np.arange(40) % 2, radius)
    actual = index.search(np.array(query_hashes, np.uint64), np.arange(120) % 2)
    pairs = (
        ((a ^ b).bit_count(), i, j)
        for i, a in enumerate(query_hashes)
        for j, b in enumerate(indexed_hashes)
    )
    assert actual == sorted(
        pair for pair in pairs if pair[0] <= radius and pair[1] % 2 == pair[2] % 2
    )
    assert len(actual) >= 40


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(similarity=0.6, part_bytes=20_000)]
)
def test_matches_equal_brute_force(spark, rule):
    rng, texts = random.Random(5), []
    for i in range(48):
        words = ITEMS[i % 6][1].split()[: -1 if i % 5 == 0 else None]
        for _ in range(i // 12):
            words[rng.randrange(len(words))] = "changed"
        texts.append(
            " ".join(
                [generate_text(-i, i % 4 * 30), *words, generate_text(77, i % 2 * 9)]
            )
        )
    docs_df = documents(spark, list(enumerate(texts)))
    benchmark_df = table(spark, ITEMS, BENCHMARK_SCHEMA)
    actual = sorted(find_contamination(docs_df, benchmark_df, rule).collect())
    assert [row.matches for row in actual] == [
        find_matches_brute_force(text, rule) for text in texts
    ]
    assert 12 < sum(row.contaminated for row in actual) < 48


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(part_bytes=20_000)])
def test_drops_only_contaminated_documents(spark, rule):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "short too"),
        (4, f"{BOILERPLATE} {generate_text(50, 30)}"),
        (None, "a"),
    ]
    contaminated_rows = [
        (5, f"{generate_text(60, 300_000)} {ITEMS[2][1]}"),
        (6, ITEMS[1][1].upper().replace(" ", ",\n")),
        (None, EDGE_CASE_ITEMS[-1][1]),
        (7, "far too short"),
        (8, "Who wrote Hamlet first?"),
        (9, "请问法国的首都是哪里呢"),
        (4, " ".join([ITEMS[0][1]] * 500)),
    ]
    benchmark_df = table(spark, ITEMS + EDGE_CASE_ITEMS, BENCHMARK_SCHEMA)
    actual = drop_contaminated(
        documents(spark, clean_rows * 2 + contaminated_rows), benchmark_df, rule
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        clean_rows * 2
    ) and preserves_extra_columns(actual)


def test_detects_copies_with_single_word_edit(spark, medium_tables):
    benchmark_df = queries.read_table(spark, medium_tables, "benchmark")
    rng = random.Random(2)
    edits = {"changed": (["other"], 1), "inserted": (["other"], 0), "deleted": ([], 1)}
    texts = []
    for words in (row.text.split() for row in benchmark_df.collect()):
        for added_words, num_removed in edits.values():
            pos = rng.randrange(len(words))
            edited = [*words[:pos], *added_words, *words[pos + num_removed :]]
            texts.append(
                " ".join([generate_text(pos, 30), *edited, generate_text(-pos, 30)])
            )
    actual = find_contamination(
        documents(spark, list(enumerate(texts))), benchmark_df
    ).collect()
    detections_by_edit = Counter(
        row.doc_id % len(edits) for row in actual if row.contaminated
    )
    assert all(
        detections_by_edit[edit] >= 0.9 * benchmark_df.count()
        for edit in range(len(edits))
    )


def test_partitioned_benchmark_scans_corpus_text_once(spark, medium_tables):
    docs_df = queries.read_table(spark, medium_tables, "documents")
    benchmark_df = queries.read_table(spark, medium_tables, "benchmark")
    result_df = find_contamination(docs_df, benchmark_df, MatchRule(part_bytes=80_000))
    assert sorted(result_df.collect()) == sorted(
        find_contamination(docs_df, benchmark_df).collect()
    )
    candidate_files = [
        path for path in result_df.inputFiles() if path not in docs_df.inputFiles()
    ]
    assert spark.read.parquet(*candidate_files).count() < docs_df.count() / 10
    scans = [
        line
        for line in get_executed_plan(result_df).splitlines()
        if "documents.parquet" in line
    ]
    assert scans and not any("text" in line.split("ReadSchema")[1] for line in scans)


def test_large_benchmark_is_not_collected_and_skewed_partitions_are_split(
    spark, monkeypatch
):
    rows = [
        (doc_id, f"{generate_text(-doc_id, 20)} {ITEMS[0][1]}") for doc_id in range(60)
    ]
    docs_df = documents(spark, rows)
    benchmark_df = table(spark, ITEMS, BENCHMARK_SCHEMA)
    collected_dfs = []
    to_arrow = type(docs_df).toArrow
    monkeypatch.setattr(
        type(docs_df), "toArrow", lambda df: collected_dfs.append(df) or to_arrow(df)
    )
    monkeypatch.setattr(decontamination, "_TILE_BYTES", 2_000)
    rule = MatchRule(part_bytes=20_000)
    actual = find_contamination(docs_df, benchmark_df, rule).collect()
    assert [[match.item_id for match in row.matches] for row in actual] == [[0]] * len(
        rows
    )
    assert [df.columns for df in collected_dfs] == [["cell", "bits"]]
    assert not drop_contaminated(documents(spark, []), benchmark_df, rule).count()


def test_matches_are_grouped_by_doc_id(spark):
    docs_df = documents(
        spark, [(1, ITEMS[0][1]), (1, ITEMS[0][1]), (1, ITEMS[1][1]), (None, None)]
    )
    actual = find_contamination(
        docs_df, table(spark, ITEMS + EDGE_CASE_ITEMS, BENCHMARK_SCHEMA)
    ).collect()
    item_ids_by_doc = {
        row.doc_id: [match.item_id for match in row.matches] for row in actual
    }
    assert item_ids_by_doc == {1: [0, 1], None: []}


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b c d e f")])
    assert find_contamination(
        docs_df, table(spark, [], BENCHMARK_SCHEMA)
    ).collect() == [(1, False, [])]
    assert not find_contamination(
        documents(spark, []), table(spark, ITEMS, BENCHMARK_SCHEMA)
    ).count()


def test_drops_all_exact_copies_without_shuffle(spark, medium_tables):
    docs_df = queries.read_table(spark, medium_tables, "documents")
    benchmark_df = queries.read_table(spark, medium_tables, "benchmark")
    item_texts = [row.text for row in benchmark_df.collect()]
    rows = docs_df.collect()
    clean_ids = {
        row.doc_id
        for row in rows
        if not any(item_text in row.text for item_text in item_texts)
    }
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert {row.doc_id for row in clean_df.collect()} == clean_ids and len(
        clean_ids
    ) < len(rows)
    assert "Exchange" not in get_executed_plan(clean_df)
