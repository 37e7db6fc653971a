"""Test the query plans used for large inputs on small datasets."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, rank

from daybook import Worklog
from daybook.cli import QUERIES
from daybook.keys import WORKER_DAY_KEY
from daybook.operators import reports, skew
from tests import samples
from tests.comparing import assert_same_frames, assert_same_rows


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Disable automatic broadcast joins and lower the skew threshold so many days exceed it."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "SPLIT_BETWEEN", (15, 15))


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_summary_prunes_notes_and_avoids_collect_list(spark, small_tables):
    plan = get_final_plan(QUERIES["employee_summary"](spark, small_tables))
    assert "notes" not in plan
    assert "collect_list" not in plan


def test_summary_shuffles_entries_twice_then_only_legs(spark, small_tables, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    worklog = Worklog.load(spark, small_tables)
    plan = get_final_plan(reports.employee_summary(worklog.days))
    plan_above_scan = plan[: plan.index("FileScan")]
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\(.*?(\w+)#\w+, \d+\)", plan_above_scan
    )
    assert shuffle_keys[::-1] == ["raw_name", "work_date", "dest_key", "work_month"]
    assert re.search(r"coalesce\(.*concat_ws\(.*\) AS dest_key", plan)
    idle_counts_df = (
        worklog.steps.whole.filter("dest IS NULL").groupBy(WORKER_DAY_KEY).count()
    )
    assert {row["count"] for row in idle_counts_df.collect()} == {1}


def test_aqe_splits_skewed_key_in_join_with_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 = 0, id % 50, 0) key"
    )
    counts_df = skew.aggregate_for_join(df, ["key"], count("*").alias("size"))
    assert "skew=true" in get_final_plan(
        df.join(counts_df, "key").selectExpr("sum(id * size)")
    )


@pytest.mark.parametrize("ties", [False, True])
def test_range_bucketed_rank_matches_window_rank(spark, ties):
    rng = random.Random(2)
    rows = [(n, rng.randint(1, 3), rng.randint(-40, 40)) for n in range(500)]
    df = samples.make_df(spark, rows, "id long, team long, value long")
    order_by = ["value"] if ties else ["value", "id"]
    actual_df = skew.rank_in_bands(
        df, ["team"], skew.id_block(col("value"), 7), order_by, "n", ties=ties
    )
    expected_df = df.withColumn(
        "n", rank().over(Window.partitionBy("team").orderBy(*order_by))
    )
    assert_same_frames(actual_df.select(expected_df.columns), expected_df)


def test_tiled_place_pairs_returns_each_pair_once(spark):
    places = {1: [f"p{n:02}" for n in range(23)], 2: ["a", "b"], 3: ["alone"]}
    rows = [(team, place) for team in places for place in places[team]]
    places_df = samples.make_df(spark, rows, "team_id long, place string")
    pairs_df = skew.place_pairs(places_df, tile_places=4)
    expected = [
        (team, *pair) for team in places for pair in combinations(places[team], 2)
    ]
    assert_same_rows(
        pairs_df.select("team_id", "a.place", "b.place").collect(), expected
    )
