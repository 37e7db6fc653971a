"""Performance tuning helpers that do not affect query results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

PUSHED_KEYS = 200
SIEVE_SLOTS = 1 << 22


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys``, or round-robin, before work that is expensive for its input size.

    The partition count is explicit because adaptive query execution considers only byte size and
    would coalesce these partitions into a few long-running tasks.
    """
    return rows.repartition(task_count(rows), *keys)


def task_count(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def computed_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns without re-evaluating them in downstream filters and joins.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    cannot do this through a generator, so the values pass through a single-row generator.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    generator = f"inline(array(struct({', '.join(columns)})))"
    return rows.withColumns(dict(columns)).selectExpr(*other_cols, generator)


def push_down_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter materialized ``rows`` for a join on all columns of the materialized ``keys``.

    Up to ``PUSHED_KEYS`` keys are pushed down as a filter, so the scan skips files and row groups.
    """
    collected_keys = keys.take(PUSHED_KEYS + 1)
    if len(collected_keys) <= PUSHED_KEYS:
        for name in keys.columns:
            rows = rows.filter(col(name).isin({key[name] for key in collected_keys}))
    return rows


def prefilter_by_key_hash(
    rows: DataFrame, keys: DataFrame, *, rest: bool = False
) -> DataFrame:
    """Keep the ``rows`` that match ``keys`` on a hash of all key columns, without shuffling them.

    Only the keys' hash buckets are broadcast, at most ``SIEVE_SLOTS`` for any number of keys.
    Collisions cause false positives, so an exact join must follow. ``rest`` inverts the filter.
    """
    # Cast to matching types, because equal numbers of different widths hash differently.
    cast_keys = (col(name).cast(rows.schema[name].dataType) for name in keys.columns)
    bucket = pmod(xxhash64(*cast_keys), lit(SIEVE_SLOTS))
    key_buckets = keys.select(bucket.alias("_slot")).distinct()
    return rows.join(
        broadcast(key_buckets), bucket == col("_slot"), "anti" if rest else "semi"
    )
