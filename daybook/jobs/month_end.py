"""Month-end close: ingest all uploads and report how they change the monthly totals."""

from __future__ import annotations

import json
from dataclasses import astuple
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, struct, to_json, xxhash64, zeroifnull

from daybook.functions.times import SECONDS_PER_HOUR, decimal_hours
from daybook.jobs import config_upkeep, entry_loading, report_tables, restatement
from daybook.keys import WORKER_MONTH_KEY
from daybook.operators import reports
from daybook.operators.sets import union_all
from daybook.sinks.store import Store, new_version
from daybook.worklog import Worklog
from daybook.workspace import run_concurrently, stage

CHANGES_TABLE = "month_changes"
_METRIC_COLUMNS = ["net_hours", "km", "billable_hours"]


def close_month(worklog: Worklog, out: str) -> DataFrame:
    """Merge the uploads and publish entries, configuration and all five reports as one version.

    Returns each worker-month's totals before and after the merge, with a status of ``new``,
    ``withdrawn``, ``restated`` or ``same``. Both totals start from the tables in ``worklog``.

    If there are no new entries or files and the configuration matches the input or output of the
    last close, nothing is published and that close's result is returned. Otherwise, subsequent
    runs rewrite the reports only where entries or a team's configuration have changed.
    """
    entries = worklog.tables["time_entries"]
    files = worklog.tables["inbox_files"]
    with new_version(worklog.spark, out) as store:
        input_hash, _ = run_concurrently(
            worklog.spark,
            lambda: _hash_inputs(worklog, files),
            lambda: entry_loading.add_uploads(store, entries, files),
        )
        last_store_hash, *last_input_hashes = store.marks.get("last_close", [None])
        if (
            last_store_hash != _hash_store_files(store)
            or input_hash not in last_input_hashes
        ):
            restated = _restate(store, worklog)
            store.marks["last_close"] = [
                _hash_store_files(store),
                input_hash,
                _hash_inputs(restated, files),
            ]
    return store[CHANGES_TABLE]


def _restate(store: Store, worklog: Worklog) -> Worklog:
    """Write the merged configuration, reports and changes table, and return the stored worklog."""
    config_upkeep.back_up(store, worklog, *config_upkeep.CONFIG_TABLES)
    old_totals, *_ = run_concurrently(
        worklog.spark,
        lambda: stage(_compute_input_totals(worklog.with_entries(worklog.entries))),
        lambda: config_upkeep.merge_config_books(store, worklog),
        lambda: restatement.record_rules(store, worklog),
    )
    restatement.update_reports(store)
    new_totals = _compute_totals(store["employee_summary"], store["client_summary"])
    store.replace(CHANGES_TABLE, _compare_totals(old_totals, new_totals))
    return restatement.load_stored_worklog(store)


def _hash_store_files(store: Store) -> str:
    """Hash the file listings of the entry, configuration and report tables."""
    table_names = (
        entry_loading.ENTRIES,
        *config_upkeep.CONFIG_TABLES,
        *report_tables.REPORTS,
    )
    return _hash_json([sorted(store.writes(name).items()) for name in table_names])


def _hash_inputs(worklog: Worklog, files: DataFrame) -> str:
    """Hash the rules, configuration rows and uploaded file IDs."""
    config_tables = config_upkeep.configuration_of(worklog).values()
    tables = *config_tables, worklog.tables["project_renames"], files.select("file_id")
    row_hashes = union_all(
        df.select(xxhash64(to_json(struct("*"))).cast("decimal(28,0)").alias("hash"))
        for df in tables
    )
    return _hash_json(
        [str(row_hashes.agg(F.sum("hash")).first()[0]), astuple(worklog.rules)]
    )


def _hash_json(values: list) -> str:
    return sha256(json.dumps(values).encode()).hexdigest()


def _compute_input_totals(worklog: Worklog) -> DataFrame:
    project_columns = reports.project_columns(worklog.parse_once().billable)
    return _compute_totals(
        reports.employee_summary(worklog.days), reports.client_summary(project_columns)
    )


def _compute_totals(
    employee_summary: DataFrame, client_summary: DataFrame
) -> DataFrame:
    """Compute the totals for each worker-month.

    Each metric is a single division of integer seconds or metres, so it can be compared exactly.
    """
    billed_seconds = F.sum(
        rint(col("billable_hours") * SECONDS_PER_HOUR).cast("long")
    ).alias("billed_s")
    billed_totals = (
        client_summary.filter("is_total").groupBy(WORKER_MONTH_KEY).agg(billed_seconds)
    )
    return (
        employee_summary.filter("is_total")
        .join(billed_totals, WORKER_MONTH_KEY, "left")
        .withColumn("billable_hours", decimal_hours(zeroifnull("billed_s")))
        .select(*WORKER_MONTH_KEY, struct(*_METRIC_COLUMNS).alias("totals"))
    )


def _compare_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    joined = old.toDF(*WORKER_MONTH_KEY, "old").join(
        new.toDF(*WORKER_MONTH_KEY, "new"), WORKER_MONTH_KEY, "full"
    )
    return joined.selectExpr(
        *WORKER_MONTH_KEY,
        """CASE
            WHEN old IS NULL THEN 'new'
            WHEN new IS NULL THEN 'withdrawn'
            WHEN old <> new THEN 'restated'
            ELSE 'same'
        END AS month_status""",
        *(f"old.{metric} AS old_{metric}" for metric in _METRIC_COLUMNS),
        "new.*",
    )
