"""Monthly reports per worker.

Windows and arrays cover the days or billed entries of one worker-month. Both are bounded: a
month has at most 31 days, and a day at most one billed entry per second. Salted input must have
one ``lane`` value per worker-month (see ``Worklog.divided``) and keeps its partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    length,
    lit,
    posexplode,
    row_number,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from daybook.functions.lengths import metres_to_km
from daybook.functions.text import (
    normalize_case_sql,
    contains_any_ignore_case,
    safe_label,
)
from daybook.functions.times import decimal_hours
from daybook.keys import WORKER_DAY_KEY, WORKER_MONTH_KEY
from daybook.operators.lanes import salted_left_join, salt_key
from daybook.operators.tuning import spread
from daybook.vocabulary import HEADINGS, KM_UNIT, SUMMARY_SHEETS

LEDGER_KEY = [*WORKER_MONTH_KEY, "project"]

_LINE_COLUMNS = ["line_no", "is_total", "work_date"]
_SUMMARY_LEFT = [*WORKER_MONTH_KEY, *_LINE_COLUMNS, "entry_s", "exit_s"]
_SUMMARY_RIGHT = ["break_hours", "net_hours", "km"]
SUMMARY_COLUMNS = [*_SUMMARY_LEFT, *_SUMMARY_RIGHT]
DETAILED_COLUMNS = [
    *_SUMMARY_LEFT,
    "project_names",
    "hours_by_project",
    *_SUMMARY_RIGHT,
]

# Project names that could be mistaken for a blank or for a fixed column of the detailed report.
_RESERVED_NAMES = (
    "",
    "nan",
    "None",
    *(HEADINGS[key] for key in ("date", "entry", "exit", "breaks")),
)
_RESERVED_WORDS = ("km", KM_UNIT)

_MAX_SHEET_NAME_LENGTH = 31


def with_totals(
    lines: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Number the rows in each group and append a total row that sums the measures.

    The total row is exploded from the group's last row, so both steps share one shuffle.
    """
    ordered_window = (
        f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order_cols)}"
    )
    full_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    total_cols = {name: f"_total_{name}" for name in measures}
    value_cols = [name for name in lines.columns if name not in group_cols]
    return (
        lines.selectExpr(
            "*",
            f"row_number() OVER ({ordered_window}) AS _position",
            f"count(*) OVER ({full_window}) AS _lines",
            *(
                f"sum({name}) OVER ({full_window}) AS {total}"
                for name, total in total_cols.items()
            ),
        )
        .selectExpr(
            "*",
            "explode(if(_position = _lines, array(false, true), array(false))) AS is_total",
        )
        .selectExpr(
            *group_cols,
            "_position + int(is_total) AS line_no",
            "is_total",
            *(
                f"if(is_total, {total_cols.get(name, 'NULL')}, {name}) AS {name}"
                for name in value_cols
            ),
        )
    )


def summary_lines(days: DataFrame) -> DataFrame:
    """Return the employee summary rows, including the unrounded seconds and metres."""
    measures = ["break_s", "outside_s", "net_s", "metres"]
    month_keys = [*WORKER_MONTH_KEY, *salt_key(days)]
    lines = days.select(*month_keys, "work_date", "entry_s", "exit_s", *measures)
    return with_totals(lines, month_keys, ["work_date"], measures).withColumns(
        {
            "break_hours": decimal_hours("break_s"),
            "net_hours": decimal_hours("net_s"),
            "km": metres_to_km("metres"),
        }
    )


def employee_summary(days: DataFrame) -> DataFrame:
    """Return daily entry, exit, breaks, net hours and kilometres, with a total per month."""
    return summary_lines(days).select(SUMMARY_COLUMNS)


def travel_summary(days: DataFrame) -> DataFrame:
    """Return each day's route and distance, excluding days with no entries that need travel."""
    return days.filter(col("points") > 0).select(
        *WORKER_DAY_KEY,
        "route",
        "legs",
        "missing_legs",
        metres_to_km("metres").alias("km"),
    )


def project_columns(billable: DataFrame) -> DataFrame:
    """Collect each worker-month's projects into an array sorted by name.

    An array is used instead of a pivot because each report has different columns. A project's
    ``seconds`` are indexed by day of month, with the monthly total at index 0.
    """
    daily_sums = ", ".join(
        f"sum(duration_s) FILTER (WHERE day_no = {day})" for day in range(1, 32)
    )
    salt_cols = salt_key(billable)
    return (
        (billable if salt_cols else spread(billable, *WORKER_MONTH_KEY))
        .withColumn("day_no", F.day("work_date"))
        .groupBy(*LEDGER_KEY, *salt_cols)
        .agg(
            expr("min(work_date) AS first_date"),
            expr(f"array(sum(duration_s), {daily_sums}) AS seconds"),
        )
        .groupBy(*WORKER_MONTH_KEY, *salt_cols)
        .agg(
            expr(
                "sort_array(collect_list(struct(project, first_date, seconds))) AS projects"
            )
        )
    )


def client_lines(monthly_projects: DataFrame) -> DataFrame:
    """Return the client summary with one row per billed date, followed by a total row."""
    billed_days = "filter(sequence(1, 31), n -> exists(projects, it -> it.seconds[n] IS NOT NULL))"
    lines = monthly_projects.selectExpr(
        "*", f"posexplode({billed_days} || array(0)) AS (position, day_no)"
    )
    return lines.selectExpr(
        *WORKER_MONTH_KEY,
        "position + 1 AS line_no",
        "day_no = 0 AS is_total",
        "if(day_no = 0, NULL, trunc(projects[0].first_date, 'month') + (day_no - 1)) AS work_date",
        "projects.project AS project_names",
        "transform(projects, it -> coalesce(it.seconds[day_no], 0)) AS seconds",
    )


def client_summary(monthly_projects: DataFrame) -> DataFrame:
    """Return each worker's monthly billable hours by date and project, in long format."""
    cells = client_lines(monthly_projects).select(
        "*", posexplode("seconds").alias("position", "cell_s")
    )
    return cells.select(
        *WORKER_MONTH_KEY,
        *_LINE_COLUMNS,
        (col("position") + 1).alias("column_no"),
        get("project_names", "position").alias("project"),
        decimal_hours("cell_s").alias("billable_hours"),
    )


def visible_projects(projects: Column) -> Column:
    """Return the projects shown in the detailed report, ordered by first billed date."""

    def is_visible(item: Column) -> Column:
        name = item.project
        return ~name.isin(*_RESERVED_NAMES) & ~contains_any_ignore_case(
            name, _RESERVED_WORDS
        )

    def to_sort_struct(item: Column) -> Column:
        return struct(
            *(
                item[field].alias(field)
                for field in ("first_date", "project", "seconds")
            )
        )

    return sort_array(transform(F.filter(projects, is_visible), to_sort_struct))


def detailed_lines(days: DataFrame, monthly_projects: DataFrame) -> DataFrame:
    """Join ``summary_lines`` with the hours for each of the month's projects."""
    visible = visible_projects(col("projects"))
    day_no = zeroifnull(F.day("work_date"))
    hours = transform(
        "projects", lambda project: decimal_hours(project.seconds[day_no])
    )
    return (
        salted_left_join(
            summary_lines(days),
            monthly_projects.withColumn("projects", visible),
            WORKER_MONTH_KEY,
        )
        .withColumns(
            {
                "project_names": coalesce("projects.project", array()),
                "hours_by_project": coalesce(hours, array()),
            }
        )
        .drop("projects")
    )


def detailed_report(days: DataFrame, monthly_projects: DataFrame) -> DataFrame:
    """Return the employee summary with billed hours per project, null where there are none."""
    return detailed_lines(days, monthly_projects).select(DETAILED_COLUMNS)


def ledger_lines(billable: DataFrame) -> DataFrame:
    """Return the project ledger rows, including the unrounded seconds."""
    lines = billable.filter(col("project") != "").select(
        *LEDGER_KEY,
        "work_date",
        "start_s",
        "end_s",
        "full_notes",
        (col("end_s") - col("start_s")).alias("line_s"),
    )
    return with_totals(
        lines, LEDGER_KEY, ["work_date", "start_s"], ["line_s"]
    ).withColumn("line_hours", decimal_hours("line_s"))


def project_ledger(billable: DataFrame) -> DataFrame:
    """List billed entries by month and project. Hours are end minus start, with no midnight wrap."""
    return ledger_lines(billable).drop("line_s")


def ledger_sheet_names(billable: DataFrame) -> DataFrame:
    """Assign each project ledger a sheet name that is unique in its workbook, ignoring case.

    Empty, reserved or duplicate labels are padded and given a numeric suffix, for a length of 31
    characters. Unsuffixed labels have at most 30, so they cannot collide with suffixed names.
    """
    label = col("safe_label")
    label_count = count("*").over(
        Window.partitionBy(*WORKER_MONTH_KEY, expr(normalize_case_sql("safe_label")))
    )
    needs_suffix = label.isin("", *SUMMARY_SHEETS.values()) | (label_count > 1)
    position = row_number().over(
        Window.partitionBy(WORKER_MONTH_KEY).orderBy("project")
    )
    suffix = concat(lit("~"), col("position"))
    suffixed_label = concat(
        rpad(label, _MAX_SHEET_NAME_LENGTH - length(suffix), lit("_")), suffix
    )
    return (
        spread(billable.filter(col("project") != ""), *WORKER_MONTH_KEY)
        .groupBy(LEDGER_KEY)
        .agg(F.min("work_date").alias("first_date"))
        .withColumn("safe_label", safe_label("project"))
        .withColumns({"needs_suffix": needs_suffix, "position": position})
        .withColumn(
            "sheet_name", when(col("needs_suffix"), suffixed_label).otherwise(label)
        )
        .drop("position")
    )
