"""Extract projects, settings and distances from decoded configuration workbooks.

Sheet layouts vary by team, so columns are located by matching keywords in their headers.
All functions take the decoded sheets of the current files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    count_if,
    forall,
    lit,
    transform,
    when,
)

from daybook import vocabulary as words
from daybook.functions.text import contains_any, contains_any_ignore_case
from daybook.sources.inbox import build_file_reports, select_columns_by_position


def _has_sheet(sheet_name: str) -> Column:
    return (col("kind") == "config") & array_contains(
        "config_tabs", sheet_name
    ).eqNullSafe(True)


def _config_sheet(sheets: DataFrame, sheet_name: str) -> DataFrame:
    """Return the named sheet of each valid workbook, i.e. each one that has a projects sheet."""
    return sheets.filter(
        _has_sheet(words.PROJECTS_SHEET) & (col("sheet_name") == sheet_name)
    )


def _header_positions(predicate: Callable[[Column], Column]) -> Column:
    return transform("header", lambda header, index: when(predicate(header), index + 1))


def _find_last_column(
    keywords: tuple[str, ...], *, unless: tuple[str, ...] = (), default: Column
) -> Column:
    positions = _header_positions(
        lambda header: contains_any_ignore_case(header, keywords)
        & ~contains_any_ignore_case(header, unless)
    )
    return coalesce(array_max(positions), default)


def _find_first_column(keywords: tuple[str, ...]) -> Column:
    return array_min(_header_positions(lambda header: contains_any(header, keywords)))


def check_readiness(sheets: DataFrame) -> DataFrame:
    """Return each team's run status: ``ready``, or the first check that its uploads fail."""
    kind = col("kind")
    status = (
        when(col("config_file_id").isNull(), "no_config")
        .when(~col("has_projects"), "bad_config")
        .when(~col("has_distances"), "no_distances")
        .when(col("entry_files") == 0, "no_entries")
        .otherwise("ready")
    )
    has_distances = _has_sheet(words.DISTANCES_SHEET) | (kind == "distances")
    return (
        build_file_reports(sheets)
        .groupBy("team_id")
        .agg(
            F.max(when(kind == "config", col("file_id"))).alias("config_file_id"),
            count_if((kind == "entries") & col("reason").isNull()).alias("entry_files"),
            bool_or(_has_sheet(words.PROJECTS_SHEET)).alias("has_projects"),
            bool_or(has_distances).alias("has_distances"),
        )
        .select("team_id", "config_file_id", "entry_files", status.alias("run_status"))
    )


def find_invalid_workbooks(sheets: DataFrame) -> DataFrame:
    """Return the configuration workbooks that are unreadable or have no projects sheet."""
    return (
        build_file_reports(sheets)
        .filter((col("kind") == "config") & ~_has_sheet(words.PROJECTS_SHEET))
        .select("team_id", "file_id", "file_name", "reason", "detail")
        .fillna(
            {
                "reason": "no_projects",
                "detail": f"no sheet is named {words.PROJECTS_SHEET}",
            }
        )
    )


def project_rows(sheets: DataFrame) -> DataFrame:
    """Return the raw project rows. Without a separate active column, all projects are active."""
    third_column = when(col("width") >= 3, 3).otherwise(0)
    higher_priority_hints = words.PROJECT_HINTS + words.ALIAS_HINTS
    positions = {
        "project": _find_last_column(words.PROJECT_HINTS, default=lit(1)),
        "map_to": _find_last_column(
            words.ALIAS_HINTS, unless=words.PROJECT_HINTS, default=lit(0)
        ),
        "active": _find_last_column(
            words.ACTIVE_HINTS, unless=higher_priority_hints, default=third_column
        ),
    }
    project_sheets = _config_sheet(sheets, words.PROJECTS_SHEET).withColumn(
        "all_active", positions["active"].isin(0, positions["project"])
    )
    active = when(col("all_active"), "yes").otherwise(col("active"))
    return (
        select_columns_by_position(project_sheets, positions, "team_id", "all_active")
        .filter(col("project").isNotNull())
        .select("team_id", "row_no", "project", "map_to", active.alias("active"))
    )


def setting_rows(sheets: DataFrame) -> DataFrame:
    """Return the raw setting rows. The key and value columns may appear in either order."""
    positions = {
        "setting_key": _find_last_column(words.KEY_HINTS, default=lit(1)),
        "setting_value": _find_last_column(
            words.VALUE_HINTS, unless=words.KEY_HINTS, default=lit(2)
        ),
    }
    settings = select_columns_by_position(
        _config_sheet(sheets, words.SETTINGS_SHEET), positions, "team_id"
    )
    return settings.dropna(how="all", subset=list(positions))


def _distance_sources(sheets: DataFrame) -> DataFrame:
    """Return each team's distances sheet, falling back to its standalone distance file."""
    workbooks_without_distances = build_file_reports(sheets).filter(
        _has_sheet(words.PROJECTS_SHEET) & ~_has_sheet(words.DISTANCES_SHEET)
    )
    standalone_sheets = sheets.filter(
        (col("kind") == "distances") & (col("sheet_no") == 1)
    )
    positions = {
        "origin": _find_first_column(words.ORIGIN_HINTS),
        "dest": _find_first_column(words.DEST_HINTS),
        "km_text": _find_first_column(words.KM_HINTS),
    }
    return (
        _config_sheet(sheets, words.DISTANCES_SHEET)
        .unionByName(
            standalone_sheets.join(workbooks_without_distances, "team_id", "left_semi")
        )
        .withColumns(positions)
        .withColumn(
            "is_recognized", forall(array(*positions), lambda pos: pos.isNotNull())
        )
    )


def distance_rows(sheets: DataFrame) -> DataFrame:
    """Return the raw distance rows. ``sheets`` is read more than once, so it should be staged."""
    columns = ["origin", "dest", "km_text"]
    sources = _distance_sources(sheets).filter("is_recognized")
    return (
        select_columns_by_position(
            sources, {name: col(name) for name in columns}, "team_id", "file_id"
        )
        .dropna(how="all", subset=columns)
        .select("team_id", "row_no", "file_id", *columns)
    )


def unrecognized_distance_sources(sheets: DataFrame) -> DataFrame:
    """Return distance sources that yield no rows because they are unreadable or lack a column."""
    return (
        _distance_sources(sheets)
        .filter(~col("is_recognized") & (col("slice_no") == 0))
        .select("team_id", "file_id", "file_name", "reason", "header")
        .fillna({"reason": "unknown_headers"})
    )


def uploaded_tables(sheets: DataFrame) -> dict[str, DataFrame]:
    """Return the three config tables in their stored schemas, with ``row_id`` numbered per team."""
    tables = {
        "project_rows": project_rows(sheets),
        "setting_rows": setting_rows(sheets).withColumn(
            "worker_id", lit(None).cast("long")
        ),
        "distance_rows": distance_rows(sheets).drop("file_id"),
    }
    row_id = col("row_no").cast("long")
    return {
        name: df.withColumn("row_id", row_id).drop("row_no")
        for name, df in tables.items()
    }
