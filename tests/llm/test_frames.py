import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from daybook.llm.frames import (
    NUM_SALTS,
    join_salted,
    salt_groups,
    with_group_aggregates,
)
from daybook.workspace import stage

NUM_ROWS = 30_000


@pytest.fixture
def plain_shuffles(spark):
    """Return a session with automatic broadcast joins and AQE (including skew handling) disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def make_skewed_df(spark):
    return spark.range(NUM_ROWS).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")


def test_salted_join_spreads_hot_key_across_partitions(plain_shuffles):
    skewed_df = make_skewed_df(plain_shuffles)
    group_stats_df = skewed_df.groupBy("key").agg(
        count("*").alias("size"), F.min("id").alias("least")
    )
    joined_df = join_salted(
        skewed_df, stage(salt_groups(group_stats_df, "size", NUM_ROWS)), ["key"], "id"
    )
    result_pdf = (
        joined_df.withColumn("task", spark_partition_id()).toPandas().sort_values("id")
    )
    assert list(result_pdf["least"]) == [i if i % 3 else 0 for i in range(NUM_ROWS)]
    assert result_pdf["task"].value_counts().max() < 1.5 * NUM_ROWS / 16


@pytest.mark.parametrize(
    "groups, size", [(1, 10**12), (NUM_SALTS - 1, 10**6), (5 * NUM_SALTS, 7), (3, 1)]
)
def test_salting_adds_a_bounded_number_of_rows(spark, groups, size):
    salted_df = salt_groups(
        spark.range(groups).withColumn("size", lit(size)), "size", groups * size
    )
    salts = [row.salt for row in salted_df.collect()]
    assert salts.count(0) == groups and len(salts) < groups + NUM_SALTS


def test_aggregates_are_null_for_groups_failing_having_condition(spark):
    count_expr = count("*").alias("copies")
    result_df = with_group_aggregates(
        make_skewed_df(spark), "key", "id", count_expr, having=col("copies") > 1
    )
    assert dict(result_df.groupBy("copies").count().collect()) == {
        10_000: 10_000,
        None: 20_000,
    }
