import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, struct

from daybook.llm.frames import uniform
from daybook.llm.mixing import Mixture, mix_documents, plan_mix
from tests.llm.corpus import (
    preserves_extra_columns,
    get_executed_plan,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
CYCLE = Mixture((5, 2, 1), share=1.5, max_copies=2)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    sources = ["B", "a", "é", None]
    sizes = [int(rng.lognormvariate(4, 1)) + 1 for _ in range(1200)]
    rows = [
        (doc_id, "w\t" * size, sources[doc_id % 4]) for doc_id, size in enumerate(sizes)
    ]
    rows += [
        (-1, None, "a"),
        (-2, " ", "empty"),
        (None, "a\x0bb\xa0c\x1cd", "a"),
        rows[1],
        rows[2],
    ]
    return with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))


@pytest.fixture(scope="module")
def plan(corpus):
    return plan_mix(corpus, CYCLE).collect()


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"A": 100, "b": 400, "c": 300_000, None: 120_000}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    actual = plan_mix(table(spark, rows, DOCUMENTS_SCHEMA), CYCLE).collect()
    targets = {"A": 200, "b": 800, "c": 630_750 - 241_000, None: 240_000}
    assert {row.source: (row.source_size, row.target) for row in actual} == {
        source: (sizes[source], targets[source]) for source in sizes
    }


def test_plan_approximates_source_targets_with_whole_copies(plan):
    assert len(plan) == 1205
    sizes = {row.doc_id: row.size for row in plan}
    assert (sizes[-1], sizes[-2], sizes[None]) == (0, 0, 2)
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.01
        )
    for row in plan:
        base_copies = row.target // row.source_size if row.size else 0
        assert (
            row.copies in (base_copies, base_copies + bool(row.size))
            and row.copies <= 2
        )
        assert row.taken == row.copies * row.size


def test_mix_matches_plan_regardless_of_partitioning(corpus, plan):
    mixed_df = mix_documents(
        corpus.withColumn("copy", lit("old")).repartition(5), CYCLE
    )
    assert get_executed_plan(mixed_df).count("over_texts") == 1
    rows = mixed_df.collect()
    expected = Counter(
        (row.doc_id, copy + 1) for row in plan for copy in range(row.copies)
    )
    assert Counter((row.doc_id, row["copy"]) for row in rows) == expected
    assert preserves_extra_columns(rows)


def test_sampling_selects_lowest_pareto_ranks(spark):
    rows = [
        (doc_id, "a b c", "s" if doc_id < 1000 else "unnamed") for doc_id in range(1100)
    ]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "liking", col("doc_id") % 2 * 2 + 1
    )
    mixture = Mixture({"s": 1}, share=300 / 1100, preference="liking", seed=4)
    sampled_ids = {
        row.doc_id for row in plan_mix(docs_df, mixture).filter("copies = 1").collect()
    }
    draw_expr = uniform(
        "doc_id", struct(lit(False), "source"), lit(3).cast("long"), lit(4)
    )
    draws_df = docs_df.filter("source = 's'").select("doc_id", "liking", draw_expr)
    ranks = {
        doc_id: draw / (1 - draw) / (0.15 * weight / (1 - 0.15 * weight))
        for doc_id, weight, draw in draws_df.collect()
    }
    assert sampled_ids == set(sorted(ranks, key=ranks.get)[:300])
    assert sum(doc_id % 2 for doc_id in sampled_ids) == pytest.approx(225, abs=20)


def test_empty_table(spark):
    assert plan_mix(table(spark, [], DOCUMENTS_SCHEMA), CYCLE).count() == 0
