"""Keyed tables that a stream upserts into, exactly once per micro-batch.

Entries may arrive months late, so no watermark can finalize a day and state is never evicted.
State is therefore stored in Parquet, partitioned by month and hash bucket and sorted by key. A
batch reads only the partitions of the affected keys (or only their row groups, when there are
few keys) and appends new revisions of those keys. Reads resolve each key to its latest revision,
and a partition is compacted only after it has accumulated several writes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    desc,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.times import month_key
from daybook.operators.lanes import SALT_COLUMN, salt_key
from daybook.operators.skew import distinct_for_join
from daybook.operators.tuning import push_down_keys, task_count
from daybook.sinks.store import Store, new_version
from daybook.workspace import scratch, stage

WRITES_BEFORE_COMPACTION = 8

# Up to this ratio of stored to new rows, filtering by key costs more than processing every row.
STORED_ROWS_PER_NEW_ROW = 8

# Session config key for a new stream's bucket count, which should match its data volume.
BUCKETS_SETTING = "spark.daybook.stream.buckets"


@dataclass(frozen=True)
class LiveTable:
    """A table in a store that supports upserts by key.

    Attributes:
        keys: the upsert key; all rows with a matching key are replaced. If it includes a date or
            month, the table is partitioned by month, unless ``spans_months`` is set.
        bucket_by: the key columns used for lookups and hash bucketing.
        alive: a SQL predicate. An upserted row that fails it is a tombstone and deletes the key.
        accumulates: append new rows to a key's existing rows instead of replacing them.
    """

    name: str
    keys: Sequence[str]
    bucket_by: Sequence[str]
    alive: str = "true"
    accumulates: bool = False
    spans_months: bool = False

    def read(self, store: Store, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by ``keys_df``, a materialized key table.

        Its columns must include ``bucket_by`` and, with monthly partitioning, the date or month.
        """
        rows = (
            store[self.name]
            if keys_df is None
            else _filter_by_keys(self._in_parts(store, keys_df), keys_df)
        )
        return self._latest(rows).drop("part", "revision", *self._month_column())

    def around(self, store: Store, keys_df: DataFrame) -> DataFrame:
        """Return all revisions matching ``keys_df``, possibly with other rows in their partitions.

        The semi join is skipped when there are many keys. ``get_updated_rows`` then drops the
        extra rows as part of a shuffle that is needed anyway.
        """
        rows = self._in_parts(store, keys_df)
        return (
            rows
            if rows.count() <= STORED_ROWS_PER_NEW_ROW * keys_df.count()
            else _filter_by_keys(rows, keys_df)
        )

    def upsert(self, store: Store, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` by key and return them as written. Call at most once per batch."""
        metadata_cols = {
            "revision": lit(store.version + 1),
            "part": self._part(store, rows),
        }
        versioned = rows.withColumns(self._month_column() | metadata_cols)
        written = store.append(self.name, versioned, "part", self.keys)
        self._compact(store)
        return written.select(rows.columns)

    def fold(
        self, store: Store, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge new rows with the stored rows for the same keys and upsert the result.

        ``merge`` must accept its own output as input and be independent of batch boundaries.
        """
        rows = merge(rows).drop(SALT_COLUMN)
        if self.name not in store:
            return self.upsert(store, rows)
        rows, revision = stage(rows), store.version + 1
        stored = self.around(store, rows.select(*self.keys)).select(
            *rows.columns, "revision"
        )
        combined = get_updated_rows(
            store, stored.union(rows.withColumn("revision", lit(revision))), self.keys
        )
        last_stored = expr(f"max(nullif(revision, {revision}))").over(
            Window.partitionBy(*self.keys)
        )
        is_current = (
            f"revision = {revision} OR (revision = last_stored AND ({self.alive}))"
        )
        current = (
            combined.withColumn("last_stored", last_stored)
            .filter(is_current)
            .select(rows.columns)
        )
        return self.upsert(store, merge(current))

    def _in_parts(self, store: Store, keys_df: DataFrame) -> DataFrame:
        partitions = keys_df.select(self._part(store, keys_df)).distinct().collect()
        return push_down_keys(
            store.read(self.name, (part for (part,) in partitions)), keys_df
        )

    def _month_column(self) -> dict[str, Column]:
        return (
            {"work_month": month_key("work_date")} if "work_date" in self.keys else {}
        )

    def _part(self, store: Store, rows: DataFrame) -> Column:
        """Build the partition column.

        The bucket count is fixed when the stream first starts, by default from the cluster size.
        """
        initial_buckets = store.spark.conf.get(BUCKETS_SETTING, None) or isqrt(
            task_count(rows)
        )
        num_buckets = store.marks.setdefault("buckets", int(initial_buckets))
        bucket = concat(lit("b"), pmod(xxhash64(*self.bucket_by), lit(num_buckets)))
        if self.spans_months or not {"work_date", "work_month"} & set(self.keys):
            return bucket
        month = (
            col("work_month")
            if "work_month" in rows.columns
            else month_key("work_date")
        )
        return concat_ws("-", month, bucket)

    def _latest(self, rows: DataFrame) -> DataFrame:
        if self.accumulates:
            return rows
        rank = F.rank().over(Window.partitionBy(*self.keys).orderBy(desc("revision")))
        return (
            rows.withColumn("age", rank)
            .filter(col("age") == 1)
            .filter(self.alive)
            .drop("age")
        )

    def _compact(self, store: Store) -> None:
        writes = store.writes(self.name)
        if to_compact := [
            part for part in writes if len(writes[part]) > WRITES_BEFORE_COMPACTION
        ]:
            current = self._latest(store.read(self.name, to_compact))
            store.replace_parts(self.name, current, to_compact, "part", self.keys)


def _filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    distinct_keys = distinct_for_join(keys_df, keys_df.columns)
    return rows.join(distinct_keys, keys_df.columns, "left_semi").select(rows.columns)


def get_updated_rows(store: Store, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose key has a revision from the current batch."""
    max_revision = F.max("revision").over(Window.partitionBy(*keys, *salt_key(rows)))
    return (
        rows.withColumn("newest", max_revision)
        .filter(f"newest > {store.version}")
        .drop("newest")
    )


def append_batch(store: Store, name: str, rows: DataFrame) -> None:
    """Write a batch to an append-only table, with tiered compaction.

    The folder count and the write amplification are logarithmic in the number of batches.
    """
    store.append(name, rows)
    batch_count = store.marks[f"batches_in_{name}"] = (
        store.marks.get(f"batches_in_{name}", 0) + 1
    )
    while batch_count % WRITES_BEFORE_COMPACTION == 0:
        store.merge_writes(name, WRITES_BEFORE_COMPACTION)
        batch_count //= WRITES_BEFORE_COMPACTION


def start_stream(
    rows: DataFrame,
    out: str,
    apply_batch: Callable[[Store, DataFrame], object],
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to the store at ``out``, which must be exclusive to this stream.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the stream processes
    the available data and stops. The batch ID is committed together with the batch's changes, so
    a batch that Spark replays after a restart is either applied in full or skipped.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with new_version(batch.sparkSession, out) as store, scratch():
            if batch_id <= store.marks.get("batch_id", -1):
                # Spark commits aggregation state only if the batch is fully consumed.
                batch.write.format("noop").mode("append").save()
            else:
                apply_batch(store, batch)
                store.marks["batch_id"] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        rows.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
