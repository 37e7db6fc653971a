"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from daybook.workspace import stage

NUM_SALTS = 1024


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``columns`` alongside it.

    This prevents column name collisions. Use ``select("row.*")`` to restore the input.
    """
    extra_cols = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *extra_cols)


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def salt_groups(groups: DataFrame, size_col: str, total_rows: int) -> DataFrame:
    """Replicate each group's row once per salt, for use with ``join_salted``.

    ``size_col`` holds the group's row count, and a group gets one salt per
    ``total_rows / NUM_SALTS`` rows. Fewer than ``NUM_SALTS`` groups therefore have multiple salts,
    and the table grows by fewer than ``NUM_SALTS`` rows.
    """
    num_salts = ceil(col(size_col) / max(total_rows / NUM_SALTS, 1))
    salt = explode(sequence(lit(0), col("salts") - 1))
    return groups.withColumn("salts", num_salts).withColumn("salt", salt).drop(size_col)


def join_salted(
    df: DataFrame, groups: DataFrame, keys: list[str], salt_by: str
) -> DataFrame:
    """Left join ``df`` to ``groups``, the staged output of ``salt_groups``.

    Rows with hot keys are salted by a hash of ``salt_by``, which avoids skew without relying on
    adaptive query execution. Only the hot keys are explicitly broadcast.
    """
    hot_keys = broadcast(groups.filter("salt = 1").select(*keys, "salts"))
    salt = zeroifnull(pmod(xxhash64(salt_by), "salts"))
    salted = df.join(hot_keys, keys, "left").withColumn("salt", salt)
    return salted.join(groups.drop("salts"), [*keys, "salt"], "left").drop(
        "salt", "salts"
    )


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, *agg_exprs: Column, having: Column
) -> DataFrame:
    """Add group aggregates to each row with a salted join. Groups failing ``having`` get nulls."""
    aggregates = (
        df.groupBy(key).agg(*agg_exprs, count("*").alias("group_rows")).filter(having)
    )
    salted = stage(salt_groups(aggregates, "group_rows", df.count()))
    return join_salted(df, salted, [key], salt_by)


def resolve_labels(labels: DataFrame, label_col: str, docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents labeled 0 or 1, resolving conflicts to 1."""
    int_labels = labels.select("doc_id", col(label_col).try_cast("int").alias("label"))
    grouped = int_labels.filter(col("label").isin(0, 1)).groupBy("doc_id")
    return grouped.agg(F.max("label").alias("label")).join(
        docs.select("doc_id"), "doc_id", "semi"
    )


def sample_documents(df: DataFrame, total_rows: int, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` of ``total_rows`` rows by hashing ``doc_id``.

    Rows are prefiltered at the scan, before sorting, regardless of the number of partitions.
    """
    sort_key = uniform("doc_id")
    return (
        df.filter(sort_key * total_rows < 2 * max_rows + 100)
        .orderBy(sort_key)
        .limit(max_rows)
    )
