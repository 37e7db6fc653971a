"""Merge each team's standalone distance file into its configuration workbook."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    exists,
    expr,
    inline,
    lit,
    lower,
    map_entries,
    map_values,
    sort_array,
    transform,
    when,
)

from daybook.jobs.notices import report
from daybook.operators.sets import union_all
from daybook.operators.tuning import spread
from daybook.sinks import cells, xlsx
from daybook.sinks.book_patch import copy_with_sheet
from daybook.sinks.store import new_version
from daybook.sources import inbox
from daybook.sources.formats import ReadOptions
from daybook.tasks import SharedFiles, map_partitions, register_module_by_value
from daybook.vocabulary import DISTANCES_SHEET, PROJECTS_SHEET
from daybook.workspace import run_concurrently, stage

register_module_by_value(__name__)

MERGED_BOOKS = "merged_config_books"
NOT_MERGED = "teams_not_merged"

_WRITE_RESULT_SCHEMA = (
    "team_id long, backup_path string, book_path string, reason string, detail string"
)


def merge_distance_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Replace each team's Distances sheet with its distance file, without validating the values.

    Returns one row per team with a usable workbook and a distance file: the current workbook's
    ``book_path``, an ``is_merged`` flag, and the ``backup_path`` of an exact copy of the upload.
    If a merge is impossible, the backup becomes the current workbook. If only the write fails, a
    workbook built from the same upload by a previous run stays current. ``teams_not_merged``
    records the reason for each unmerged team. Time exports and superseded uploads are not read.
    """
    classified_files = inbox.classify_files(files)
    current_files = stage(
        inbox.with_bytes(classified_files.filter("is_current AND kind <> 'entries'"))
    )
    read_options = {
        "config": ReadOptions(has_rows=False),
        "distances": ReadOptions(sheets={1}),
    }
    sheets = stage(inbox.decode_files(current_files, read_options))
    teams = stage(
        classified_files.select("team_id")
        .distinct()
        .join(_summarize_uploads(sheets), "team_id", "left")
    )
    teams = teams.withColumn("reason", _merge_failure_reason())
    is_eligible = expr("has_projects IS TRUE AND distance_file_id IS NOT NULL")
    eligible_teams = teams.filter(is_eligible)

    with new_version(files.sparkSession, output_dir) as store:
        folder = store.file_folder("merged_books", keep_earlier=True)
        write_results = _write_workbooks(
            eligible_teams, current_files, sheets, f"{store.root}/{folder}"
        )
        workbooks = write_results.join(
            eligible_teams.select("team_id", "config_file_id"), "team_id"
        ).selectExpr(
            "team_id",
            "config_file_id",
            "book_path",
            "reason IS NULL AS is_merged",
            "backup_path",
        )
        if MERGED_BOOKS in store:
            failed_writes = workbooks.join(
                write_results.filter("reason = 'write_failed'"), "team_id", "semi"
            )
            previous_workbooks = store[MERGED_BOOKS].join(
                failed_writes, ["team_id", "config_file_id"], "semi"
            )
            workbooks = workbooks.join(
                previous_workbooks, "team_id", "left_anti"
            ).unionByName(previous_workbooks)
        unmerged_teams = union_all(
            [teams.filter(~is_eligible), write_results.filter("reason IS NOT NULL")]
        )
        run_concurrently(
            store.spark,
            partial(
                store.replace, MERGED_BOOKS, workbooks.filter("book_path IS NOT NULL")
            ),
            partial(
                report,
                store,
                NOT_MERGED,
                unmerged_teams.select("team_id", "reason", "detail"),
            ),
        )
    return store[MERGED_BOOKS]


def _summarize_uploads(sheets: DataFrame) -> DataFrame:
    """Aggregate each team's current files into the IDs and flags that decide merge eligibility."""
    is_config = col("kind") == "config"
    sheet_name = col("sheet_name")
    is_too_large = (
        (col("row_count") >= xlsx.MAX_ROWS)
        | (col("width") > xlsx.MAX_COLUMNS)
        | exists("rows", lambda row: exists(map_values(row.cells), cells.is_too_long))
    )
    has_name_conflict = (lower(sheet_name) == DISTANCES_SHEET.lower()) & (
        sheet_name != DISTANCES_SHEET
    )
    return sheets.groupBy("team_id").agg(
        F.max(when(is_config, col("file_id"))).alias("config_file_id"),
        F.max(when(~is_config, col("file_id"))).alias("distance_file_id"),
        bool_or(is_config & (sheet_name == PROJECTS_SHEET)).alias("has_projects"),
        bool_or(is_config & has_name_conflict).alias("has_namesake"),
        bool_or(~is_config & col("reason").isNotNull()).alias("is_unreadable"),
        bool_or(~is_config & is_too_large).alias("is_too_large"),
    )


def _merge_failure_reason() -> Column:
    """Return why a team cannot be merged, or null. Sheet names must be unique ignoring case."""
    return expr("""CASE
            WHEN config_file_id IS NULL THEN 'no_config'
            WHEN has_projects IS NOT TRUE THEN 'bad_config'
            WHEN distance_file_id IS NULL THEN 'no_distances'
            WHEN is_unreadable THEN 'bad_distances'
            WHEN is_too_large THEN 'too_large'
            WHEN has_namesake THEN 'sheet_name_taken'
        END""")


def _write_workbooks(
    teams: DataFrame, files: DataFrame, sheets: DataFrame, uri: str
) -> DataFrame:
    """Write each team's workbook in one task, streaming the upload, then its rendered distances."""

    def render_cell(entry: Column) -> Column:
        return cells.text(cells.column_letters(entry.key - 1), entry.value)

    uploads = files.filter("kind = 'config'").join(teams, "team_id")
    distance_rows = (
        sheets.filter("kind = 'distances'")
        .join(teams.filter("reason IS NULL"), "team_id", "left_semi")
        .select("team_id", "file_format", inline("rows"))
        .withColumn("line_no", col("sheet_row") - 1)
        .withColumn(
            "xml", cells.row(transform(sort_array(map_entries("cells")), render_cell))
        )
    )
    records = union_all(
        [
            uploads.select("team_id", "reason", "file_bytes", lit(-1).alias("line_no")),
            distance_rows.select("team_id", "file_format", "xml", "line_no"),
        ]
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[dict]:
        for _, team_rows in groupby(rows, attrgetter("team_id")):
            yield _write_merged_workbook(uri, next(team_rows), team_rows)

    sorted_records = spread(records, "team_id").sortWithinPartitions(
        "team_id", "line_no"
    )
    return stage(map_partitions(sorted_records, write_partition, _WRITE_RESULT_SCHEMA))


def _write_merged_workbook(uri: str, upload: tuple, rows: Iterator[tuple]) -> dict:
    files = SharedFiles(f"{uri}/{upload.team_id}")
    folder = uri.removeprefix("file:")
    backup_path = "backup/Config.xlsx"
    merged_path = "Config.xlsx"
    result = {"team_id": upload.team_id, "reason": upload.reason}
    # Text read from a workbook is already in XLSX storage form, so only CSV text is converted.
    xml = (
        xlsx.stored_form(row.xml) if row.file_format == "csv" else row.xml.encode()
        for row in rows
    )
    try:
        files.save(backup_path, upload.file_bytes)
        result["backup_path"] = result["book_path"] = (
            f"{folder}/{upload.team_id}/{backup_path}"
        )
        if not upload.reason:
            with files.create(merged_path) as target:
                copy_with_sheet(upload.file_bytes, target, DISTANCES_SHEET, xml)
            result["book_path"] = f"{folder}/{upload.team_id}/{merged_path}"
    except OSError as error:
        result |= {"reason": "write_failed", "detail": ascii(error)}
    except Exception as error:
        # Parts of the upload that the readers skip may be corrupt and raise any exception.
        result |= {"reason": "damaged_config", "detail": ascii(error)}
    return result


def read_workbook_cells(workbooks: DataFrame, sheet: str | None = None) -> DataFrame:
    """Read the cells of each team's workbook at ``book_path``, from all sheets or the named one."""
    listing = spread(workbooks, "team_id").selectExpr(
        "team_id AS file_id",
        "team_id",
        "0L AS worker_id",
        "localtimestamp() AS received_at",
        "substring_index(book_path, '/', -1) AS file_name",
        "book_path AS uri",
        "0L AS size_bytes",
    )
    sheet_cells = inbox.read_sheet(listing, sheet).withColumnRenamed(
        "file_id", "team_id"
    )
    return sheet_cells.join(
        workbooks.select("team_id", "is_merged", "book_path"), "team_id"
    )
