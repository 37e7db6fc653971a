"""Queries on the uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.jobs import entry_loading
from daybook.jobs.notices import report
from daybook.sinks.store import new_version
from daybook.sources import config_books, inbox
from daybook.sources.tables import read_table
from daybook.workspace import make_temp_path, scratch, stage


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inbox_files")


def classify_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each upload by kind and format, and flag whether it is current."""
    return inbox.classify_files(_files(spark, data_dir)).select(
        "file_id", "team_id", "kind", "file_format", "is_current", "size_bytes"
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate time export uploads, whose breaks would be double-counted."""
    return inbox.resent_files(_files(spark, data_dir))


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV time exports into the eight entry columns."""
    return inbox.export_rows(inbox.decode_exports(_files(spark, data_dir), "csv"))


def read_workbook_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of each XLSX time export into the eight entry columns."""
    return inbox.export_rows(inbox.decode_exports(_files(spark, data_dir), "xlsx"))


def read_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every cell of every uploaded workbook as text."""
    workbooks = inbox.label_files(_files(spark, data_dir)).filter(
        col("file_format") == "xlsx"
    )
    return inbox.workbook_cells(inbox.decode_files(workbooks))


def ingest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time exports that cannot be read, with the reason."""
    return inbox.get_ingest_errors(
        inbox.decode_exports(_files(spark, data_dir), rows=False)
    )


def export_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column layouts of the readable time exports, with file and row counts."""
    return inbox.summarize_export_layouts(
        inbox.decode_exports(_files(spark, data_dir), rows=False)
    )


def inbox_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each team has uploaded the inputs required for a monthly run."""
    return config_books.check_readiness(
        inbox.decode_current(_files(spark, data_dir), rows=False)
    )


def config_book_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the project list from each team's configuration workbook."""
    return config_books.project_rows(
        inbox.decode_current(_files(spark, data_dir), "config")
    )


def config_book_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the settings from each team's configuration workbook."""
    return config_books.setting_rows(
        inbox.decode_current(_files(spark, data_dir), "config")
    )


def config_book_distances(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Read distances from each team's workbook or separate file, reporting unrecognized sources."""
    sheets = stage(inbox.decode_current(_files(spark, data_dir), "config", "distances"))
    unrecognized = config_books.unrecognized_distance_sources(sheets)
    with new_version(spark, out or make_temp_path(spark, "notices")) as store:
        report(store, "unrecognized_distance_sources", unrecognized)
    return config_books.distance_rows(sheets)


@scratch()
def load_inbox(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append the uploaded exports to the stored entries and return the combined table."""
    entries = read_table(spark, data_dir, "time_entries")
    out = out or make_temp_path(spark, "entries")
    return entry_loading.load_inbox(entries, _files(spark, data_dir), out).drop(
        "received_at"
    )
