"""Queries that build, publish and validate the monthly reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs import month_end, monthly_run, report_tables, withdrawal
from daybook.keys import WORKER_MONTH_KEY
from daybook.operators import audit, reports
from daybook.operators.sets import union_all
from daybook.sinks import audit_texts, workbooks
from daybook.sinks.changes import changed_rows
from daybook.sources import inbox
from daybook.sources.tables import read_table
from daybook.worklog import Worklog
from daybook.workspace import make_temp_path, scratch

# Entries received at or after this time are late-arriving data for reports already issued.
CUT_OFF = datetime(2026, 3, 1)


def employee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's daily start, end, breaks, net hours and mileage, with monthly totals."""
    return reports.employee_summary(Worklog.load(spark, data_dir).days)


def client_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's monthly matrix of billable hours by date and project."""
    return reports.client_summary(
        reports.project_columns(Worklog.load(spark, data_dir).billable)
    )


def detailed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee summary extended with the hours for each active project."""
    return union_all(
        reports.detailed_report(worklog.days, reports.project_columns(worklog.billable))
        for worklog in Worklog.load(spark, data_dir).divided(parse_once=True)
    )


def project_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billable entries by worker, month and project, with notes and totals."""
    return reports.project_ledger(Worklog.load(spark, data_dir).billable)


def ledger_sheet_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's sheet name in its monthly workbook."""
    return reports.ledger_sheet_names(Worklog.load(spark, data_dir).billable).drop(
        "first_date"
    )


@scratch()
def monthly_report_run(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Generate workbooks and audit files from the uploads and return one row per workbook."""
    files, renames = (
        read_table(spark, data_dir, name) for name in ("inbox_files", "project_renames")
    )
    return monthly_run.run(files, out or make_temp_path(spark, "reports"), renames)


@scratch()
def export_workbooks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a values-only workbook per worker and month and return one row per sheet."""
    worklog = Worklog.load(spark, data_dir)
    return monthly_run.export_workbooks(
        worklog, out or make_temp_path(spark, "reports")
    )


@scratch()
def export_live_workbooks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write workbooks whose formulas recalculate on time edits and return one row per sheet."""
    worklog = Worklog.load(spark, data_dir)
    return monthly_run.export_workbooks(
        worklog, out or make_temp_path(spark, "reports"), live=True
    )


@scratch()
def write_audit_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each team's audit files and read the missing-distance lists back."""
    worklog = Worklog.load(spark, data_dir)
    store = monthly_run.write_audit_files(
        worklog, out or make_temp_path(spark, "reports")
    )
    return audit_texts.read_text(store, audit_texts.MISSING_DISTANCES)


@scratch()
def monthly_report_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the five reports as tables and return counts per table and month."""
    worklog = Worklog.load(spark, data_dir)
    return report_tables.publish_reports(
        worklog, out or make_temp_path(spark, "reports")
    )


@scratch()
def active_only_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the employee summary from billable entries only, ignoring tags."""
    worklog = Worklog.load(spark, data_dir)
    return report_tables.publish_active_only(
        worklog, out or make_temp_path(spark, "reports")
    )


@scratch()
def refresh_late_months(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Publish the employee summary as of a cut-off, then refresh it with late-arriving entries."""
    worklog = Worklog.load(spark, data_dir)
    out = out or make_temp_path(spark, "reports")
    on_time_entries = worklog.entries.filter(~report_tables.arrived_since(cut_off))
    report_tables.publish_summary(
        worklog.with_entries(on_time_entries), out, keep_other_months=False
    )
    return report_tables.refresh_summary(worklog, out, cut_off)


@scratch()
def reissue_workbooks(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Issue workbooks as of a cut-off, reissue those with late entries, and list the archive."""
    worklog = Worklog.load(spark, data_dir)
    out = out or make_temp_path(spark, "reports")
    on_time_entries = worklog.entries.filter(~report_tables.arrived_since(cut_off))
    monthly_run.issue_workbooks(worklog.with_entries(on_time_entries), out, run_no=1)
    archive = workbooks.read_totals(monthly_run.issue_workbooks(worklog, out, run_no=2))
    metric_cols = ["sheets", "work_days", "net_hours", "km"]
    return archive.select(
        *WORKER_MONTH_KEY, "run_no", "is_current", *metric_cols, "report_path"
    )


@scratch()
def month_end_close(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge all uploads, republish the reports and show which worker-months changed."""
    return month_end.close_month(
        Worklog.load(spark, data_dir), out or make_temp_path(spark, "reports")
    )


@scratch()
def withdraw_uploads(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the summary over all uploads, then roll back those superseded by a re-upload."""
    worklog = Worklog.load(spark, data_dir)
    out = out or make_temp_path(spark, "reports")
    withdrawal.publish_loaded_summary(worklog, out)
    return withdrawal.withdraw_files(
        spark, out, inbox.superseded_copies(worklog.tables["inbox_files"])
    )


@scratch()
def upload_effects(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the summary before and after loading the inbox and return the row-level diff."""
    worklog, out = Worklog.load(spark, data_dir), out or make_temp_path(
        spark, "reports"
    )
    baseline = Worklog.load(
        spark, data_dir, inbox_files=worklog.tables["inbox_files"].limit(0)
    )
    before, after = (
        withdrawal.publish_loaded_summary(source, out) for source in (baseline, worklog)
    )
    return changed_rows(before, after, report_tables.SUMMARY)


@scratch()
def zero_km_check(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the employee summary and return its zero-mileage days, with the cause."""
    worklog = Worklog.load(spark, data_dir)
    out = out or make_temp_path(spark, "reports")
    store = report_tables.publish_summary(worklog, out, with_travel=True)
    return audit.zero_km_days(store["employee_summary"], store["travel_summary"])


@scratch()
def first_days_check(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the employee summary and return its first five days for each month."""
    worklog = Worklog.load(spark, data_dir)
    out = out or make_temp_path(spark, "reports")
    return audit.first_days(
        report_tables.publish_summary(worklog, out)["employee_summary"]
    )
