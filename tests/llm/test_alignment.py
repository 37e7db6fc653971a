"""Test lockstep token alignment against a reference that maps every byte to its tokens."""

import hashlib
from collections import Counter

import pytest

from daybook.llm import queries, tokens
from daybook.llm.alignment import Aligner
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    generate_text,
    read_stored_rows,
)
from tests.llm.vocabularies import EDGE_CASE_TEXTS, byte_level, piecewise

ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, None, generate_text(1, 30_000), "same"]),
    (11, "same"),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def aligner():
    return Aligner(
        tokens.hugging_face_tokenizer(queries.BYTE_VOCABULARY, specials_as_text=True),
        tokens.sentence_piece_tokenizer(queries.PIECE_VOCABULARY),
    )


def piece_bytes(token_id: int) -> bytes:
    piece = piecewise().id_to_piece(token_id)
    if piecewise().is_byte(token_id):
        return bytes.fromhex(piece[3:5])
    return piece.replace("▁", " ").encode()


def align_by_bytes(text: str | None) -> tuple[list, list, list]:
    """Return both tokenizers' IDs and the links as (A position, B position, end-of-group flag)."""
    b_ids = piecewise().encode(text or "")
    if not text or b"".join(map(piece_bytes, b_ids)) != f" {text}".encode():
        return [], [], []
    a_encoding = byte_level(True).encode(f" {text}")
    a_byte_to_token = [
        pos for pos, token in enumerate(a_encoding.tokens) for _ in token
    ]
    b_byte_to_token = [
        pos for pos, token_id in enumerate(b_ids) for _ in piece_bytes(token_id)
    ]
    pairs = sorted(set(zip(a_byte_to_token, b_byte_to_token, strict=True)))
    next_pairs = [*pairs[1:], (-1, -1)]
    return (
        a_encoding.ids,
        b_ids,
        [
            (i, j, i != next_i and j != next_j)
            for (i, j), (next_i, next_j) in zip(pairs, next_pairs)
        ],
    )


def summarize_alignments(rows: list[tuple]) -> list[tuple]:
    alignments = [(doc_id, *align_by_bytes(text)) for doc_id, text in rows]
    pair_counts = Counter(
        (a_ids[i], b_ids[j])
        for _, a_ids, b_ids, links in alignments
        for i, j, _ in links
    )
    max_counts = Counter()
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    summaries = []
    for doc_id, a_ids, b_ids, links in alignments:
        group_ends = [(i + 1, j + 1) for i, j, is_group_end in links if is_group_end]
        groups = ";".join(
            ",".join(map(str, a_ids[a_start:a_end]))
            + "|"
            + ",".join(map(str, b_ids[b_start:b_end]))
            for (a_start, b_start), (a_end, b_end) in zip(
                [(0, 0), *group_ends], group_ends
            )
        )
        link_counts = [
            (pair_counts[a_ids[i], b_ids[j]], max_counts[b_ids[j]]) for i, j, _ in links
        ]
        totals = sum(count == max_count for count, max_count in link_counts), sum(
            count for count, _ in link_counts
        )
        digest = hashlib.sha256(groups.encode()).hexdigest() if links else ""
        summaries.append(
            (
                doc_id,
                len(a_ids),
                len(b_ids),
                len(group_ends),
                len(links),
                *totals,
                digest,
            )
        )
    return summaries


def test_links_and_group_boundaries_match_reference(spark, aligner):
    aligned_df = aligner.align(aligner.tokenize(documents(spark, ROWS)))
    actual = [(*row[:3], list(map(tuple, row.links))) for row in aligned_df.collect()]
    assert_same_rows(actual, [(doc_id, *align_by_bytes(text)) for doc_id, text in ROWS])
    assert "Exchange" not in get_executed_plan(aligned_df)


@pytest.mark.parametrize("broadcast_pairs", [20, 1_000_000])
def test_summaries_are_independent_of_broadcast_limit(spark, aligner, broadcast_pairs):
    tokenized_df = aligner.tokenize(documents(spark, ROWS).repartition(3))
    summary_df = aligner.summarize(
        tokenized_df, aligner.count_links(tokenized_df), broadcast_pairs
    )
    assert_same_rows(summary_df.collect(), summarize_alignments(ROWS))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "▁")]])
def test_tables_without_tokens(spark, aligner, rows):
    tokenized_df = aligner.tokenize(documents(spark, rows))
    actual = aligner.summarize(
        tokenized_df, aligner.count_links(tokenized_df)
    ).collect()
    assert_same_rows(actual, [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows])


def test_token_alignments_query_matches_reference(spark, small_tables):
    expected = summarize_alignments(
        read_stored_rows(small_tables, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.token_alignments(spark, small_tables).collect(), expected)
