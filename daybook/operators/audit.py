"""Data quality checks that profile a run and flag results for review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    median,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from daybook.functions.lengths import METRES_PER_KM, metres_to_km
from daybook.functions.times import SECONDS_PER_HOUR, decimal_hours, month_key
from daybook.keys import WORKER_DAY_KEY, WORKER_MONTH_KEY, SLOT_KEY, WORKER_KEY
from daybook.operators.attendance import (
    attendance_aggregates,
    with_net_time,
    with_attendance_metrics,
)
from daybook.operators.cleaning import presence_entries
from daybook.operators.lanes import salted_left_join, salt_key
from daybook.operators.skew import aggregate_for_join
from daybook.workspace import stage


def _find_duplicate_starts(active: DataFrame, *columns: str) -> DataFrame:
    """Find start times shared by multiple active entries, with ``columns`` from the retained entry."""
    latest_values = (
        max_by(name, "entry_id").alias(f"kept_{name}")
        for name in ("entry_id", *columns)
    )
    starts = aggregate_for_join(
        active, SLOT_KEY, count("*").alias("rivals"), *latest_values
    )
    return starts.filter(col("rivals") > 1)


def entry_verdicts(validated: DataFrame) -> DataFrame:
    """Label each entry with its rejection reason, or as inactive, duplicate or billable."""
    unbilled_reason = coalesce("rejection", when(~col("is_active"), "inactive"))
    entries = stage(
        validated.select("entry_id", *SLOT_KEY, unbilled_reason.alias("verdict"))
    )
    active = entries.filter(col("verdict").isNull())
    status = when(col("entry_id") < col("kept_entry_id"), "duplicate").otherwise(
        "billable"
    )
    return (
        active.join(_find_duplicate_starts(active), SLOT_KEY, "left")
        .withColumn("verdict", status)
        .select(entries.columns)
        .unionByName(entries.filter(col("verdict").isNotNull()))
        .select("entry_id", *WORKER_KEY, "verdict")
    )


def displaced_entries(validated: DataFrame) -> DataFrame:
    """Pair each entry dropped as a duplicate with the one that is billed in its place."""
    compare_cols = ["project", "end_s", "duration_s"]
    active = stage(
        presence_entries(validated)
        .filter("is_active")
        .select("entry_id", *SLOT_KEY, *compare_cols)
    )
    difference = (
        when(col("project") != col("kept_project"), "project")
        .when(col("end_s") != col("kept_end_s"), "end")
        .otherwise("none")
    )
    return (
        active.join(_find_duplicate_starts(active, *compare_cols), SLOT_KEY)
        .filter(col("entry_id") < col("kept_entry_id"))
        .select(
            "entry_id",
            "kept_entry_id",
            *WORKER_DAY_KEY,
            "project",
            "kept_project",
            (col("kept_duration_s") - col("duration_s")).alias("change_s"),
            difference.alias("difference"),
        )
    )


def run_profile(validated: DataFrame, names: DataFrame) -> DataFrame:
    """Summarize rows read and rejected, duplicates removed, and projects and months found per worker."""
    is_valid = col("rejection").isNull()
    active_id = when(is_valid & col("is_active"), col("entry_id"))
    starts = validated.groupBy(SLOT_KEY).agg(
        count("*").alias("raw"),
        count_if(is_valid).alias("present"),
        count(active_id).alias("active"),
        max_by("project", active_id).alias("billed_project"),
    )
    report_month = when(col("present") > 0, month_key("work_date"))
    counts = starts.groupBy(WORKER_KEY).agg(
        F.sum("raw").alias("raw_entries"),
        F.sum(col("raw") - col("present")).alias("rejected_entries"),
        (F.sum("active") - count("billed_project")).alias("duplicates_removed"),
        count_distinct("billed_project").alias("billable_projects"),
        size(collect_set(report_month)).cast("long").alias("report_months"),
    )
    valid_name = when(col("name_filter").isNull(), col("project"))
    projects = names.groupBy(WORKER_KEY).agg(
        sort_array(collect_set(valid_name)).alias("projects_seen")
    )
    return counts.join(projects, WORKER_KEY).select(
        *WORKER_KEY,
        "raw_entries",
        "rejected_entries",
        "duplicates_removed",
        "projects_seen",
        "billable_projects",
        "report_months",
    )


def hours_reconciliation(presence: DataFrame) -> DataFrame:
    """Reconcile each worker's monthly attendance against billed and unbilled hours.

    Unexplained hours come from gaps, overlaps and work past midnight. Attendance and billing are
    rolled up together, from start times to days to months, in one pass.
    """
    is_active = col("is_active")
    duration_s = col("duration_s")
    starts = (
        with_attendance_metrics(presence)
        .groupBy(SLOT_KEY)
        .agg(
            *attendance_aggregates(),
            max_by(duration_s, when(is_active, col("entry_id"))).alias("billable_s"),
            F.sum(when(is_active, duration_s)).alias("active_s"),
            F.sum(when(~is_active, duration_s)).alias("inactive_s"),
        )
    )

    def total(name: str) -> Column:
        return zeroifnull(F.sum(name))

    billing_aggs = [
        total(name).alias(name) for name in ("billable_s", "active_s", "inactive_s")
    ]
    days = with_net_time(
        starts.groupBy(WORKER_DAY_KEY).agg(*attendance_aggregates(), *billing_aggs)
    )
    unexplained_s = (
        total("net_s") + total("break_s") - total("billable_s") - total("inactive_s")
    )
    return days.groupBy(*WORKER_KEY, month_key("work_date").alias("work_month")).agg(
        decimal_hours(total("net_s")).alias("net_hours"),
        decimal_hours(total("break_s")).alias("break_hours"),
        decimal_hours(total("billable_s")).alias("billable_hours"),
        decimal_hours(total("inactive_s")).alias("inactive_hours"),
        decimal_hours(total("active_s") - total("billable_s")).alias("duplicate_hours"),
        decimal_hours(unexplained_s).alias("unexplained_hours"),
        count_if(col("net_s") < 0).alias("negative_days"),
    )


def rule_version_diff(days: DataFrame, active_only_days: DataFrame) -> DataFrame:
    """Return the days whose attendance or mileage changes when only billed entries count."""
    metrics = struct("entry_s", "exit_s", "net_s", "metres")

    def flatten_metrics(struct_col: str, prefix: str) -> list[Column]:
        return [
            col(f"{struct_col}.entry_s").alias(f"{prefix}entry_s"),
            col(f"{struct_col}.exit_s").alias(f"{prefix}exit_s"),
            decimal_hours(f"{struct_col}.net_s").alias(f"{prefix}net_hours"),
            metres_to_km(f"{struct_col}.metres").alias(f"{prefix}km"),
        ]

    key_cols = [*WORKER_DAY_KEY, *salt_key(days)]
    baseline = active_only_days.select(*key_cols, metrics.alias("old"))
    return (
        salted_left_join(
            days.select(*key_cols, metrics.alias("new")), baseline, WORKER_DAY_KEY
        )
        .filter(~col("new").eqNullSafe(col("old")))
        .select(
            *WORKER_DAY_KEY,
            *flatten_metrics("new", ""),
            *flatten_metrics("old", "old_"),
        )
    )


def unusual_days(
    days: DataFrame, tolerance: float = 5, min_days: int = 10
) -> DataFrame:
    """Find days whose net time or mileage is an outlier for the worker.

    An outlier is more than ``tolerance`` times the median absolute deviation from the median.
    Each window partition holds one row per date that the worker was present.
    """
    measures = array(
        *(
            struct(
                lit(measure).alias("measure"),
                col(column).alias("value"),
                lit(unit).alias("unit"),
            )
            for measure, column, unit in [
                ("net_hours", "net_s", SECONDS_PER_HOUR),
                ("km", "metres", METRES_PER_KM),
            ]
        )
    )
    window = Window.partitionBy(*WORKER_KEY, "measure")
    deviation = F.abs(col("value") - col("usual"))
    return (
        days.select(*WORKER_DAY_KEY, inline(measures))
        .withColumns(
            {"usual": median("value").over(window), "days": count("*").over(window)}
        )
        .filter(col("days") >= min_days)
        .withColumn("spread", median(deviation).over(window))
        .filter((col("spread") > 0) & (deviation > tolerance * col("spread")))
        .select(
            *WORKER_DAY_KEY,
            "measure",
            (col("value") / col("unit")).alias("day_value"),
            (col("usual") / col("unit")).alias("usual_value"),
            (col("spread") / col("unit")).alias("spread"),
        )
    )


def zero_km_days(summary: DataFrame, travel: DataFrame) -> DataFrame:
    """Return the zero-mileage days in an employee summary, with the cause of each.

    Map-side aggregation means only monthly summary rows are shuffled, with at most 31 dates each.
    """
    is_zero = col("km") == 0
    cause = (
        when(col("legs").isNull(), "no_travel")
        .when(col("legs") == 0, "no_legs")
        .when(col("missing_legs") > 0, "missing_distance")
        .otherwise("stored_zero")
    )
    return (
        summary.filter(~col("is_total"))
        .groupBy(WORKER_MONTH_KEY)
        .agg(
            count_if(is_zero).alias("zero_days"),
            count("*").alias("work_days"),
            collect_list(when(is_zero, col("work_date"))).alias("dates"),
        )
        .withColumn("work_date", explode("dates"))
        .join(
            travel.filter(is_zero).select(*WORKER_DAY_KEY, "legs", "missing_legs"),
            WORKER_DAY_KEY,
            "left",
        )
        .select(
            *WORKER_DAY_KEY,
            "work_month",
            cause.alias("cause"),
            "zero_days",
            "work_days",
        )
    )


def first_days(summary: DataFrame, num_days: int = 5) -> DataFrame:
    """Return the first ``num_days`` work days of each month in an employee summary, for spot checks."""
    return summary.filter(~col("is_total") & (col("line_no") <= num_days)).select(
        *WORKER_MONTH_KEY, "line_no", "work_date", "entry_s", "exit_s", "net_hours"
    )
