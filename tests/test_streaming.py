"""Test that streaming results match batch queries regardless of micro-batching and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daybook import Store, Worklog
from daybook.streaming import jobs, live_table
from tests import by_hand, samples
from tests.comparing import assert_same_rows


def run_with_failures(
    spark, tables_dir, table_name, landing_dir: Path, start_query, monkeypatch
) -> None:
    """Stream a table in three random micro-batches, failing once before and once after a commit."""
    source = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    indices = random.Random(3).sample(range(source.num_rows), source.num_rows)
    landing_dir.mkdir()
    for batch_id in range(3):
        pq.write_table(
            source.take(indices[batch_id::3]), landing_dir / f"{batch_id}.parquet"
        )

    original_publish = Store.publish
    outcomes = iter(["ok", "stop after", "stop before", "ok"])

    def flaky_publish(store):
        outcome = next(outcomes)
        if outcome != "stop before":
            original_publish(store)
        if outcome != "ok":
            raise RuntimeError("stopped on purpose")

    def run_query():
        start_query(
            jobs.read_arrivals(spark, str(landing_dir), table_name, 1)
        ).awaitTermination()

    monkeypatch.setattr(Store, "publish", flaky_publish)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            run_query()
    run_query()


def test_files_are_ingested_exactly_once(
    spark, medium_tables, tmp_path, out, monkeypatch
):
    def start_query(files_df):
        return jobs.ingest_inbox(files_df, out)

    run_with_failures(
        spark, medium_tables, "inbox_files", tmp_path / "in", start_query, monkeypatch
    )
    store = Store(spark, out)
    files = by_hand.read_inbox(medium_tables)
    assert_same_rows(
        store[jobs.UPLOADED_ENTRIES].collect(), by_hand.get_export_rows(files)
    )
    unreadable = [
        (file.file_id, file.reason)
        for file in files
        if file.reason and file.kind == "entries"
    ]
    assert_same_rows(
        store[jobs.UNREADABLE_FILES].select("file_id", "reason").collect(), unreadable
    )


@pytest.mark.parametrize("keys", [["id"], ["id", "work_date"]])
def test_compaction_preserves_current_rows(spark, out, monkeypatch, keys):
    monkeypatch.setattr(live_table, "WRITES_BEFORE_COMPACTION", 2)
    table = live_table.LiveTable("counts", keys, ["id"], alive="n > 0")
    store = Store(spark, out)
    store.marks["buckets"] = 1
    for first_id, count in [(0, 1), (1, 2), (2, 0)]:
        updates_df = spark.range(first_id, 3).selectExpr(
            "id", "DATE'2025-11-03' work_date", f"{count} n"
        )
        table.upsert(store, updates_df)
        store.publish()
    assert list(map(len, store.writes("counts").values())) == [1]
    assert dict(table.read(store).select("id", "n").collect()) == {0: 1, 1: 2}


def test_single_row_batch_reads_only_affected_state_partition(
    spark, tmp_path, out, monkeypatch
):
    entries = [
        samples.make_entry(
            10 * worker + month, f"03/0{month}/2026", "8:00", "9:00", "A", worker=worker
        )
        for worker in range(20)
        for month in (1, 2)
    ]
    worklog = Worklog.load(spark, samples.write_tables(tmp_path, {}))
    landing_dir = tmp_path / "in"
    landing_dir.mkdir()
    original_read, partitions_read = Store.read, []

    def spy_read(store, name, *partitions):
        df = original_read(store, name, *partitions)
        partitions_read.append(
            (name, len({Path(file).parent.name for file in df.inputFiles()}))
        )
        return df

    monkeypatch.setattr(Store, "read", spy_read)
    for name, batch in {"all": entries, "late": [(999, *entries[0][1:])]}.items():
        partitions_read.clear()
        pq.write_table(
            samples.make_arrow_table(batch, "time_entries"),
            landing_dir / f"{name}.parquet",
        )
        stream_df = jobs.read_arrivals(spark, str(landing_dir), "time_entries")
        jobs.travel_summary(stream_df, worklog, out).awaitTermination()
    assert len(Store(spark, out).writes("stops")) == 4
    assert partitions_read == [("stops", 1)]


def test_append_batch_compacts_to_limit_directory_count(spark, out, monkeypatch):
    monkeypatch.setattr(live_table, "WRITES_BEFORE_COMPACTION", 2)
    store, dir_counts = Store(spark, out), []
    for batch_id in range(5):
        live_table.append_batch(store, "rows", spark.range(batch_id, batch_id + 1))
        dir_counts += map(len, store.writes("rows").values())
    assert dir_counts == [1, 1, 2, 1, 2]
    assert sorted(row.id for row in store["rows"].collect()) == [0, 1, 2, 3, 4]
