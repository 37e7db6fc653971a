"""Incrementally load uploaded time exports into the stored entries.

Only new uploads are decoded. For ``time_entries``, only files whose size or modification time has
changed are read, and a checksum per file and worker identifies the workers whose entries differ.
The combined table is clustered by worker, so only files containing those workers are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, xxhash64, zeroifnull

from daybook.jobs.notices import report
from daybook.keys import WORKER_KEY
from daybook.operators.tuning import push_down_keys
from daybook.sinks.clustered import ClusteredTable
from daybook.sinks.store import Store, new_version
from daybook.sources import inbox
from daybook.sources.tracking import TrackedTable, find_changed_sources
from daybook.workspace import run_concurrently, stage

ENTRIES = "loaded_entries"
SEEN_FILES = "seen_files"
LOADED_ENTRIES = ClusteredTable(ENTRIES, [*WORKER_KEY, "input_no"])

_SOURCES_TABLE = "entry_sources"
_CHECKSUMS_TABLE = ClusteredTable("entry_checksums", ["source", *WORKER_KEY])


def load_inbox(time_entries: DataFrame, files: DataFrame, output_dir: str) -> DataFrame:
    """Load all unprocessed files and return the combined entry table.

    File IDs are committed atomically with their rows, so no file is loaded twice even if a run
    is interrupted. No version is published if nothing has changed.
    """
    with new_version(files.sparkSession, output_dir) as store:
        add_uploads(store, time_entries, files)
    return store[ENTRIES]


def add_uploads(store: Store, time_entries: DataFrame, files: DataFrame) -> None:
    """Update the combined entry table in the store's pending version."""
    tracked_entries = TrackedTable(time_entries)
    is_initial_load = ENTRIES not in store
    if not is_initial_load:
        files = files.join(store[SEEN_FILES], "file_id", "left_anti")
    sheets, changed_workers = run_concurrently(
        store.spark,
        lambda: stage(inbox.decode_exports(files)),
        lambda: _changed_workers(store, tracked_entries),
    )
    if not is_initial_load and sheets.isEmpty() and changed_workers.isEmpty():
        return
    processed_files = inbox.build_file_reports(sheets).select(
        "file_id", *WORKER_KEY, "reason"
    )
    run_concurrently(
        store.spark,
        lambda: _append_entries(
            store,
            tracked_entries,
            inbox.export_rows(sheets, "received_at"),
            changed_workers,
        ),
        lambda: store.append(SEEN_FILES, processed_files),
        lambda: report(
            store, "unreadable_files", inbox.get_ingest_errors(sheets), add=True
        ),
    )


def _compute_checksums(
    tracked_entries: TrackedTable, sources: list[str] | None = None
) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    columns = tracked_entries.rows.columns
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(28,0)")
    return (
        tracked_entries.read(sources)
        .groupBy("source", *WORKER_KEY)
        .agg(F.sum(row_hash).alias("checksum"))
    )


def _collect_sources(sources: DataFrame) -> list[str]:
    return [source for (source,) in sources.select("source").distinct().collect()]


def _changed_workers(store: Store, tracked_entries: TrackedTable) -> DataFrame:
    """Update the stored listing and checksums, and return the workers whose entries changed."""
    listing = tracked_entries.listing()
    if _SOURCES_TABLE not in store:
        store.replace(_SOURCES_TABLE, listing)
        _CHECKSUMS_TABLE.replace(store, _compute_checksums(tracked_entries))
        return store[_CHECKSUMS_TABLE.name].select(WORKER_KEY)
    changed_sources = stage(find_changed_sources(listing, store[_SOURCES_TABLE]))
    if not (paths := _collect_sources(changed_sources)):
        return store[_CHECKSUMS_TABLE.name].select(WORKER_KEY).limit(0)
    new_checksums = stage(_compute_checksums(tracked_entries, paths))
    old_checksums = _CHECKSUMS_TABLE.locate(store, changed_sources)
    changed_workers = stage(
        new_checksums.union(old_checksums.rows.withColumn("checksum", -col("checksum")))
        .groupBy(WORKER_KEY)
        .agg(F.sum("checksum").alias("difference"))
        .filter("difference <> 0")
        .select(WORKER_KEY)
    )
    if tracked_entries.has_files or not changed_workers.isEmpty():
        store.replace(_SOURCES_TABLE, listing)
        old_checksums.replace(new_checksums)
    return changed_workers


def _append_entries(
    store: Store,
    tracked_entries: TrackedTable,
    uploaded: DataFrame,
    changed_workers: DataFrame,
) -> None:
    """Append uploaded rows, renumbering workers with changed entries or out-of-order uploads."""
    if ENTRIES not in store:
        LOADED_ENTRIES.replace(
            store, inbox.union_entries(tracked_entries.rows, uploaded)
        )
        return
    new_entries = stage(inbox.union_entries(tracked_entries.rows.limit(0), uploaded))
    uploader_entries = LOADED_ENTRIES.locate(
        store, stage(new_entries.select(WORKER_KEY).distinct())
    )
    high_water_marks = uploader_entries.rows.groupBy(WORKER_KEY).agg(
        F.max("input_no").alias("last_no"), F.max("file_id").alias("last_file_id")
    )
    with_offsets = new_entries.join(stage(high_water_marks), WORKER_KEY, "left")
    out_of_order_workers = with_offsets.filter("file_id < last_file_id").select(
        WORKER_KEY
    )
    workers_to_rebuild = stage(changed_workers.union(out_of_order_workers).distinct())

    input_no = col("input_no") + zeroifnull("last_no")
    appended = with_offsets.withColumn("input_no", input_no).join(
        workers_to_rebuild, WORKER_KEY, "left_anti"
    )
    existing_entries = LOADED_ENTRIES.locate(store, workers_to_rebuild)
    sources = _collect_sources(
        store[_CHECKSUMS_TABLE.name].join(workers_to_rebuild, WORKER_KEY, "left_semi")
    )
    source_rows = push_down_keys(
        tracked_entries.read(sources if tracked_entries.has_files else None).drop(
            "source"
        ),
        workers_to_rebuild,
    )
    upload_rows = (
        existing_entries.rows.filter("file_id IS NOT NULL")
        .union(new_entries)
        .select(uploaded.columns)
    )
    rebuild_inputs = (
        df.join(workers_to_rebuild, WORKER_KEY, "left_semi")
        for df in (source_rows, upload_rows)
    )
    existing_entries.replace(
        inbox.union_entries(*rebuild_inputs).union(appended.select(new_entries.columns))
    )
