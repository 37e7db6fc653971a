"""Queries on attendance and billed hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import attendance, audit, billing
from daybook.operators.sets import union_all
from daybook.sources.tables import empty_table
from daybook.vocabulary import Rules
from daybook.worklog import Worklog


def daily_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each worker's daily entry, exit, breaks, outside-hours time and net time."""
    return attendance.daily_attendance(Worklog.load(spark, folder).presence)


def corrected_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily attendance corrected for duplicates, negative overnight hours and overlaps."""
    return attendance.corrected_attendance(Worklog.load(spark, folder).presence)


def unlogged_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the intervals of a working day that no entry covers."""
    return attendance.unlogged_gaps(Worklog.load(spark, folder).presence)


def project_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return billable time per worker, day and project."""
    return billing.project_hours(Worklog.load(spark, folder).billable)


def project_hours_as_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Return billable time without aliases or renames, with filters matching whole names only."""
    rules = Rules(alias_hops=0, whole_names=True)
    worklog = Worklog.load(
        spark, folder, rules, project_renames=empty_table(spark, "project_renames")
    )
    return billing.project_hours(worklog.billable)


def project_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each project's monthly hours across its team, with its share and rank."""
    return billing.project_month_totals(Worklog.load(spark, folder).billable)


def billing_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Return hours charged and credited by arrival month, project and work month."""
    return billing.billing_journal(Worklog.load(spark, folder).presence)


def keyword_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the projects, entries and hours that each ignore keyword excludes from all reports."""
    worklog = Worklog.load(spark, folder)
    return billing.keyword_hits(worklog.entries, worklog.names)


def lost_billing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Find work logged under an active project name but unbilled due to an alias or name filter."""
    worklog = Worklog.load(spark, folder)
    return billing.lost_billing_hours(worklog.entries, worklog.names, worklog.catalog)


def overlapping_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of billed entries for the same worker that overlap in time."""
    return billing.overlapping_entries(Worklog.load(spark, folder).billable)


def hours_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each worker's monthly attendance with the hours billed."""
    return audit.hours_reconciliation(Worklog.load(spark, folder).presence)


def rule_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find days whose results differ under the legacy billed-entries-only rule."""
    worklogs = Worklog.load(spark, folder).divided(parse_once=True)
    return union_all(
        audit.rule_version_diff(worklog.days, worklog.active_only_days)
        for worklog in worklogs
    )


def unusual_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find days whose net hours or kilometres are outliers for the worker."""
    return audit.unusual_days(Worklog.load(spark, folder).days)
