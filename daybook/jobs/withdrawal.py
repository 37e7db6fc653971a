"""Remove uploaded files from the published entries and reports without a full rebuild."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from daybook.jobs import config_upkeep, entry_loading, report_tables
from daybook.jobs.entry_loading import ENTRIES, LOADED_ENTRIES, SEEN_FILES
from daybook.jobs.notices import log_findings
from daybook.jobs.restatement import (
    record_rules,
    restate_months,
    load_stored_worklog,
    update_reports,
)
from daybook.keys import WORKER_MONTH_KEY, WORKER_KEY
from daybook.sinks.store import Store, new_version
from daybook.sources import inbox
from daybook.worklog import Worklog
from daybook.workspace import run_concurrently, stage

WITHDRAWN_FILES = "withdrawn_files"
WITHDRAWN_MONTHS = "withdrawn_months"

_METRIC_COLUMNS = ["break_hours", "net_hours", "km"]


def publish_loaded_summary(worklog: Worklog, out: str) -> Store:
    """Load the inbox and publish the employee summary of all entries, with its configuration.

    Subsequent runs rebuild only the worker-months whose entries or configuration have changed.
    """
    with new_version(worklog.spark, out) as store:
        entries = worklog.tables["time_entries"]
        files = worklog.tables["inbox_files"]
        run_concurrently(
            worklog.spark,
            partial(entry_loading.add_uploads, store, entries, files),
            partial(config_upkeep.store_configuration, store, worklog),
            partial(record_rules, store, worklog),
        )
        update_reports(store, [report_tables.SUMMARY])
    return store


def withdraw_files(
    spark: SparkSession, out: str, file_ids: DataFrame | Iterable[int]
) -> DataFrame:
    """Delete the rows loaded from ``file_ids`` in the store at ``out`` and restate its reports.

    Returns the before and after totals of each worker-month that had a valid entry removed. Only
    the data files containing those rows and months are rewritten, and the remaining entries keep
    their ``input_no``. Withdrawn files stay marked as seen, so reloading the inbox skips them.
    Repeating a withdrawal publishes nothing and returns the result of the files' latest withdrawal.
    """
    if not isinstance(file_ids, DataFrame):
        file_ids = spark.createDataFrame(
            [(file_id,) for file_id in file_ids], "file_id long"
        )
    requested = stage(file_ids.select("file_id").distinct())
    with new_version(spark, out) as store:
        worklog = load_stored_worklog(store)
        log_findings(
            store,
            "files never loaded",
            requested.join(store[SEEN_FILES], "file_id", "left_anti"),
        )
        pending = (
            store[SEEN_FILES]
            .join(requested, "file_id", "left_semi")
            .select(*WORKER_KEY, "file_id")
        )
        already_withdrawn = store.get(
            WITHDRAWN_FILES, pending.limit(0).withColumn("version", lit(0))
        )
        pending = stage(pending.join(already_withdrawn, "file_id", "left_anti"))
        if not pending.isEmpty():
            store.replace(WITHDRAWN_MONTHS, _apply_withdrawal(store, worklog, pending))
            store.append(
                WITHDRAWN_FILES, pending.withColumn("version", lit(store.version + 1))
            )
            return store[WITHDRAWN_MONTHS]
    if (
        version := already_withdrawn.join(requested, "file_id")
        .agg(F.max("version"))
        .first()[0]
    ):
        return Store(spark, out, version)[WITHDRAWN_MONTHS]
    empty_df = store[report_tables.SUMMARY].limit(0)
    return _build_change_summary(
        _count_removals(empty_df.withColumn("file_id", lit(0))), empty_df, empty_df
    )


def _apply_withdrawal(store: Store, worklog: Worklog, files: DataFrame) -> DataFrame:
    matched_entries = LOADED_ENTRIES.locate(store, files)
    removed = worklog.with_entries(
        inbox.to_time_entries(matched_entries.rows, "file_id")
    )
    removal_counts, _ = run_concurrently(
        store.spark,
        lambda: stage(_count_removals(removed.presence)),
        lambda: matched_entries.replace(None),
    )
    return _build_change_summary(
        removal_counts,
        *restate_months(store, worklog, removal_counts.select(WORKER_MONTH_KEY)),
    )


def _count_removals(presence: DataFrame) -> DataFrame:
    return presence.groupBy(WORKER_MONTH_KEY).agg(
        count_distinct("file_id").alias("withdrawn_files"),
        count("*").alias("removed_entries"),
    )


def _build_change_summary(
    removal_counts: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Add each month's before and after totals. The after totals are null if no entries remain."""
    return report_tables.with_month_totals(
        removal_counts, before, after, _METRIC_COLUMNS
    )
