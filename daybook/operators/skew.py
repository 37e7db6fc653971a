"""Helpers that preserve parallelism when data is skewed towards one team, worker or name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    rank,
    sequence,
    struct,
    xxhash64,
)

from daybook.operators.tuning import spread

TILE_PLACES = 256

# Group row counts: splitting is never worthwhile below the first and always is above the second.
SPLIT_BETWEEN = 5_000, 100_000


def aggregate_for_join(
    rows: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate by ``keys`` in preparation for a join with a skewed table on the same keys.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle. A plain ``groupBy(keys)`` passes its partitioning to the join, which disables
    the split; grouping by a redundant extra key keeps it enabled. The extra key costs nothing
    when the result is small enough to broadcast.
    """
    extra_key = expr(f"hash({', '.join(keys)}) AS _key_hash")
    return rows.groupBy(*keys, extra_key).agg(*measures).drop("_key_hash")


def distinct_for_join(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys, prepared for a skewed join by ``aggregate_for_join``."""
    return aggregate_for_join(rows, keys, F.count("*")).select(*keys)


def task_row_limit(rows: DataFrame, total_rows: int) -> int:
    """Return the maximum number of rows one task should process from a single group.

    The limit is half of each core's share of ``total_rows``, clamped to ``SPLIT_BETWEEN``.
    """
    min_rows, max_rows = SPLIT_BETWEEN
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(max(total_rows // (2 * cores), min_rows), max_rows)


def row_limit_if_exceeded(group_sizes: DataFrame) -> int | None:
    """Return the ``task_row_limit``, or None if no group's ``size`` exceeds it."""
    total_rows, max_size = (
        value or 0
        for value in group_sizes.selectExpr("sum(size)", "max(size)").collect()[0]
    )
    limit = task_row_limit(group_sizes, total_rows)
    return limit if max_size > limit else None


def id_block(ids: Column, size: int) -> Column:
    """Round each id down to the start of its block of ``size`` consecutive ids."""
    return ids - pmod(ids, lit(size))


def rank_in_bands(
    rows: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[Column | str],
    name: str,
    *,
    ties: bool = False,
) -> DataFrame:
    """Rank each group's rows from 1 without shuffling the whole group to one task.

    ``bucket`` is a non-null, coarse version of the sort key. Rows are ranked per bucket, and only
    bucket counts go through the per-group window. With ``ties``, equal rows share a rank.
    """
    keys = [*group_cols, "_band"]
    bucketed = rows.withColumn("_band", bucket)
    running_window = Window.partitionBy(*group_cols).orderBy("_band")
    offsets = (
        bucketed.groupBy(keys)
        .count()
        .select(
            *keys, (F.sum("count").over(running_window) - col("count")).alias("_offset")
        )
    )
    rank_in_bucket = (rank() if ties else F.row_number()).over(
        Window.partitionBy(keys).orderBy(*order_cols)
    )
    return (
        bucketed.join(offsets, keys, "left")
        .withColumn(name, col("_offset") + rank_in_bucket)
        .drop("_band", "_offset")
    )


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    count: int,
    name: str,
) -> DataFrame:
    """Return the top ``count`` rows of each group, numbered from 1.

    Spark pushes this form of window limit into every map task before the shuffle, so a large
    group shuffles only ``count`` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return rows.withColumn(name, row_number).filter(col(name) <= count)


def place_pairs(places: DataFrame, tile_places: int = TILE_PLACES) -> DataFrame:
    """Return each team's place pairs as structs ``a`` and ``b`` with ``a.place < b.place``.

    Use this only for results that require a team's full distance matrix. The matrix is split
    into square tiles of about ``tile_places`` places per side, so a large team's self-join is
    distributed across many tasks.
    """
    block_counts = aggregate_for_join(
        places, ["team_id"], ceil(F.count("*") / tile_places).alias("_strips")
    )
    tiled = places.join(block_counts, "team_id")
    block_id = pmod(xxhash64("place"), col("_strips"))
    all_block_ids = explode(sequence(lit(0), col("_strips") - 1))
    place = struct(*places.drop("team_id").columns)
    tile_keys = ["team_id", "_row", "_column"]
    left = tiled.select(
        "team_id",
        block_id.alias("_row"),
        all_block_ids.alias("_column"),
        place.alias("a"),
    )
    right = tiled.select(
        "team_id",
        all_block_ids.alias("_row"),
        block_id.alias("_column"),
        place.alias("b"),
    )
    return (
        spread(left, *tile_keys)
        .join(spread(right, *tile_keys), tile_keys)
        .filter(col("a.place") < col("b.place"))
        .select("team_id", "a", "b")
    )
