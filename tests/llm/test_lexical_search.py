"""Test treap-based top-k search against brute-force scoring of every document."""

import math
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from daybook.llm import k2_treap, lexical_search, queries
from daybook.workspace import stage
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

DOCS = [
    *(
        (seed * 37 % 211 - 20, generate_text(seed, 5 + seed % 60))
        for seed in range(150)
    ),
    *((1000 - n, "the same copy") for n in range(40)),
    (2000, generate_text(0, 50_000)),
    (2001, None),
    (2002, " ... "),
    (2003, "ÉCOLE École école x_y 世界，你好 The"),
    (2004, "twice over"),
    (2004, "twice over"),
    (None, "twice the same"),
]
ITEMS = [
    *((seed, generate_text(500 + seed, 12)) for seed in range(12)),
    (20, "the THE copy"),
    (21, "École,Y 世界，你好"),
    (22, None),
    (23, "unknown"),
    (24, "twice"),
    (24, "twice x"),
    (25, generate_text(1, 9000)),
    (None, "over"),
]


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def search_brute_force(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    doc_terms = [
        (key, Counter(extract_terms(text))) for key, text in docs if key is not None
    ]
    doc_terms = [(key, term_freq) for key, term_freq in doc_terms if term_freq]
    num_docs = len(doc_terms)
    total_length = sum(term_freq.total() for _, term_freq in doc_terms)
    doc_freq = Counter(term for _, term_freq in doc_terms for term in term_freq)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text))

    def compute_bm25(terms: set, term_freq: Counter) -> int:
        length_norm = 8 * (10 + 90 * term_freq.total() * num_docs // total_length)
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * term_freq[term] // (1000 * term_freq[term] + length_norm))
            for term in terms
        )

    return [
        (item_id, rank, doc_id, -neg_score)
        for item_id, terms in query_terms.items()
        for rank, (neg_score, doc_id) in enumerate(
            sorted(
                (-compute_bm25(terms, term_freq), key) for key, term_freq in doc_terms
            )[:k],
            1,
        )
        if neg_score
    ]


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, "item_id long, text string"))


def search_impact_matrix(
    impact_matrix: np.ndarray, weights: np.ndarray, k: int
) -> k2_treap.TopKRanking:
    """Run a top-k search on a term-document impact matrix, with one query per row of ``weights``."""
    query_ids, term_ids = np.nonzero(weights)
    treap = k2_treap.Treap(
        k2_treap.build_treap(
            *np.nonzero(impact_matrix), impact_matrix[impact_matrix > 0]
        )
    )
    ranking = k2_treap.TopKRanking(
        query_ids, weights[query_ids, term_ids], len(weights), k
    )
    ranking.search(treap, term_ids, np.arange(impact_matrix.shape[1]))
    return ranking


@pytest.mark.parametrize("shape", [(1, 1), (1, 70), (300, 3), (33, 65), (200, 700)])
@pytest.mark.parametrize(("density", "impacts"), [(0.02, 1000), (0.5, 3), (1, 2)])
def test_treap_returns_top_k_documents(shape, density, impacts):
    rng = np.random.default_rng(7)
    impact_matrix = rng.integers(1, impacts, shape) * (rng.random(shape) < density)
    impact_matrix[0, 0] = 1
    weights = rng.integers(1, 9, (6, shape[0])) * (rng.random((6, shape[0])) < 0.4)
    ranking = search_impact_matrix(impact_matrix, weights, k=5)
    for query_id, scores in enumerate(weights @ impact_matrix):
        top_docs = [
            doc_id
            for doc_id in np.argsort(-scores, kind="stable")[:5]
            if scores[doc_id]
        ]
        assert ranking.doc_ids[query_id, : len(top_docs)].tolist() == top_docs
        assert ranking.scores[query_id].tolist() == [
            *scores[top_docs],
            *[0] * (5 - len(top_docs)),
        ]


def test_prunes_ranges_that_cannot_reach_top_k():
    impact_matrix = np.ones((4, 1 << 14), np.int64)
    assert (
        search_impact_matrix(
            impact_matrix, np.ones((1, 4), np.int64), k=3
        ).ranges_opened
        < impact_matrix.shape[1] / 10
    )
    impact_matrix[:, [5, 9000, 16000]] = 50
    ranking = search_impact_matrix(impact_matrix, np.ones((1, 4), np.int64), k=3)
    assert ranking.doc_ids.tolist() == [[5, 9000, 16000]]
    assert ranking.ranges_opened < impact_matrix.shape[1] / 10


def test_serialized_treap_is_smaller_than_raw_coordinates():
    rng = np.random.default_rng(1)
    rows, columns = np.nonzero(rng.random((2000, 2000)) < 0.05)
    assert len(
        k2_treap.build_treap(rows, columns, rng.integers(1, 256, len(rows)))
    ) < 3 * len(rows)


@pytest.mark.parametrize(
    ("segments", "block_bytes"),
    [({}, 1 << 20), ({"segment_docs": 9, "segment_bytes": 900}, 9000)],
)
def test_search_matches_brute_force(spark, segments, block_bytes):
    index_df = lexical_search.build_index(documents(spark, DOCS), **segments)
    assert "Exchange" not in get_executed_plan(index_df)
    result_df = lexical_search.search(
        stage(index_df), make_benchmark_df(spark, ITEMS), 10, block_bytes
    )
    assert_same_rows(result_df.collect(), search_brute_force(DOCS, ITEMS, 10))
    assert ("CoGroup" in get_executed_plan(result_df)) == bool(segments)


@pytest.mark.parametrize(
    ("docs", "items"), [([], ITEMS), ([(1, "-")], ITEMS), (DOCS, [])]
)
def test_empty_index_or_benchmark_returns_no_results(spark, docs, items):
    index_df = stage(lexical_search.build_index(documents(spark, docs)))
    assert (
        lexical_search.search(index_df, make_benchmark_df(spark, items)).collect() == []
    )


def test_best_documents_query_matches_reference_sql(spark, medium_tables):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_tables}/{name}.parquet'"
            )
        expected = connection.sql(queries.BEST_DOCUMENTS_SQL).fetchall()
    assert_same_rows(queries.best_documents(spark, medium_tables).collect(), expected)
