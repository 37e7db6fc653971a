"""Queries that clean the raw entries and audit how each one was processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import audit, cleaning, names
from daybook.sources.tables import read_table
from daybook.worklog import Worklog


def clean_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw project name with its cleaned name and usage count."""
    return names.clean_names(read_table(spark, folder, "time_entries"))


def parse_entry_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each entry's date, month, start, end and duration."""
    entries = read_table(spark, folder, "time_entries")
    return cleaning.with_times(entries).select("entry_id", *cleaning.TIME_COLUMNS)


def parse_entry_details(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each entry's break duration and tags, and merge its notes."""
    entries = read_table(spark, folder, "time_entries")
    return cleaning.with_details(entries).select("entry_id", *cleaning.DETAIL_COLUMNS)


def resolve_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the billed project and visited place for each entry."""
    worklog = Worklog.load(spark, folder)
    return cleaning.with_resolved_names(worklog.entries, worklog.names).select(
        "entry_id", "clean_name", "first_hop", "project", "place"
    )


def entry_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each entry as rejected, presence-only or billed, with the reason."""
    return audit.entry_verdicts(Worklog.load(spark, folder).screened)


def presence_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parseable entries of all projects, including duplicates."""
    return Worklog.load(spark, folder).presence.select(cleaning.PRESENCE_COLUMNS)


def billable_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return entries of active projects, deduplicated to the last per worker, date and start."""
    return Worklog.load(spark, folder).billable.select(cleaning.BILLABLE_COLUMNS)


def displaced_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each entry dropped as a duplicate with the entry that replaced it."""
    return audit.displaced_entries(Worklog.load(spark, folder).screened)


def inactive_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Find projects that appear in the entries but are not active."""
    return names.inactive_projects(Worklog.load(spark, folder).names)


def run_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize rows read, rejected and removed, and projects and months found, per worker."""
    worklog = Worklog.load(spark, folder)
    return audit.run_profile(worklog.screened, worklog.names)
