import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from daybook.llm.components import connected_components
from daybook.llm.hamming import pigeonhole_masks
from daybook.llm.simhash import (
    SimHash,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    get_executed_plan,
    generate_text,
    table,
)


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * votes.count("1") > len(bits)] for votes in zip(*bits)), 2
    )


def cluster_brute_force(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    groups = {node: {node} for node in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


def flip_bits(value: int, bits: list[int]) -> int:
    return (value + 2**63 ^ sum(1 << bit for bit in bits)) - 2**63


@given(st.sets(st.integers(0, 63), max_size=6), st.integers(1, 3))
def test_similar_fingerprints_match_under_at_least_one_mask(bits, shared_blocks):
    difference = sum(1 << bit for bit in bits)
    assert any(
        not difference & mask for mask in pigeonhole_masks(len(bits), shared_blocks)
    )


def test_groups_match_brute_force(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É a",
        "é A",
        "a b c\x0bd",
        generate_text(0, 90_000),
    ]
    for seed in range(1, 9):
        texts += [
            f"{generate_text(seed, 300)} {generate_text(-extra, extra)}"
            for extra in range(0, 24, 2)
        ]
    rows = list(enumerate(texts + texts[-3:]))
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    group_ids = cluster_brute_force(fingerprints)
    assert 20 < len(set(group_ids.values())) < len(set(fingerprints.values()))
    actual = find_near_duplicate_groups(
        documents(spark, rows + rows[:1] + [(None, "")])
    ).collect()
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_ids[doc_id])
        for doc_id, _ in rows + rows[:1]
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(
        expected + [(None, "0" * 16, 0)], key=str
    )


@pytest.mark.parametrize(
    "simhash", [SimHash(tile_size=7), SimHash(max_distance=2, shared_blocks=1)]
)
def test_skewed_buckets_and_long_chains_preserve_connectivity(spark, simhash):
    rng = random.Random(3)
    values = [
        flip_bits(-5, rng.sample(range(40, 64), rng.randint(0, 6))) for _ in range(400)
    ]
    for _ in range(60):
        values.append(
            flip_bits(values[-1], rng.sample(range(64), simhash.max_distance))
        )
    edges = find_near_duplicate_edges(
        table(spark, [(v,) for v in values], "fingerprint long"), simhash
    )
    group_ids = cluster_brute_force({v: v for v in values}, simhash.max_distance)
    expected = {node: root for node, root in group_ids.items() if node != root}
    assert dict(connected_components(edges).collect()) == expected


def test_deduplication_keeps_one_row_per_group(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text = generate_text(1, 500)
    rows = [(7, text), (3, text), (3, text), (None, text), (9, text + " x")]
    rows += [
        (4, None),
        (5, ""),
        (None, generate_text(2, 50)),
        (8, generate_text(3, 50)),
        (8, generate_text(4, 50)),
    ]
    result = drop_near_duplicates(documents(spark, rows))
    assert get_executed_plan(result).count("Exchange") == 2
    actual = result.collect()
    assert Counter(row[:2] for row in actual) == Counter([rows[1], rows[5], *rows[7:]])
    assert preserves_extra_columns(actual)


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
