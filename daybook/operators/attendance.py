"""Compute each worker's daily entry time, exit time and net working time.

Daily metrics are sums, minima and maxima, so partial aggregates can be merged in any order. The
same definitions therefore work for batch, streaming and days split across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daybook.keys import WORKER_DAY_KEY, SLOT_KEY
from daybook.operators.cleaning import latest_per_start

ATTENDANCE_COLUMNS = [
    *WORKER_DAY_KEY,
    "entries",
    "entry_s",
    "exit_s",
    "break_s",
    "outside_s",
    "net_s",
]

# Metric name -> (aggregate function, SQL expression for a single entry).
ATTENDANCE_METRICS = {
    "entries": ("sum", "1"),
    "break_s": ("sum", "break_s"),
    "outside_s": ("sum", "if(is_outside, end_s - start_s, 0)"),
    "first_start_s": ("min", "start_s"),
    "last_end_s": ("max", "end_s"),
    "first_regular_start_s": ("min", "if(is_outside, NULL, start_s)"),
    "last_regular_end_s": ("max", "if(is_outside, NULL, end_s)"),
}


def with_attendance_metrics(presence: DataFrame) -> DataFrame:
    """Add the per-entry value of each attendance metric, ready for aggregation."""
    return presence.withColumns(
        {name: F.expr(expr) for name, (_, expr) in ATTENDANCE_METRICS.items()}
    )


def attendance_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge a day's attendance metrics."""
    return [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (agg_func, _) in ATTENDANCE_METRICS.items()
    ]


def with_net_time(metrics: DataFrame, *, count_outside_once: bool = False) -> DataFrame:
    """Add entry, exit and net time. Gaps between entries count as work.

    Outside-hours work is added to net time without extending the day's span. On days with no
    regular work it also defines the span, so it counts twice unless ``count_outside_once`` is set.
    """
    regular_span = "coalesce(last_regular_end_s - first_regular_start_s, 0)"
    span = regular_span if count_outside_once else "exit_s - entry_s"
    return metrics.selectExpr(
        "*",
        "coalesce(first_regular_start_s, first_start_s) AS entry_s",
        "coalesce(last_regular_end_s, last_end_s) AS exit_s",
        f"{span} - break_s + greatest(outside_s, 0) AS net_s",
    )


def daily_attendance(
    presence: DataFrame,
    *,
    wrap_midnight: bool = False,
    count_outside_once: bool = False,
) -> DataFrame:
    """Aggregate attendance per worker and day. Without ``wrap_midnight``, 22:00 to 02:00 is -20 hours."""
    if wrap_midnight:
        presence = presence.withColumn("end_s", col("start_s") + col("duration_s"))
    metrics = (
        with_attendance_metrics(presence)
        .groupBy(WORKER_DAY_KEY)
        .agg(*attendance_aggregates())
    )
    return with_net_time(metrics, count_outside_once=count_outside_once).select(
        ATTENDANCE_COLUMNS
    )


def corrected_attendance(presence: DataFrame) -> DataFrame:
    """Compute payroll attendance: deduplicate, handle overnight entries and count outside hours once."""
    entries = presence.select(
        *SLOT_KEY, "entry_id", "duration_s", "break_s", "is_outside"
    )
    return daily_attendance(
        latest_per_start(entries), wrap_midnight=True, count_outside_once=True
    )


def unlogged_gaps(presence: DataFrame) -> DataFrame:
    """Find the gaps between regular-hours entries for each worker and day.

    Pre-aggregating to one row per start time bounds each window partition by the seconds in a day.
    """
    window = (
        Window.partitionBy(WORKER_DAY_KEY)
        .orderBy("start_s")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        presence.filter(~col("is_outside") & (col("duration_s") > 0))
        .groupBy(SLOT_KEY)
        .agg(F.max(col("start_s") + col("duration_s")).alias("until_s"))
        .select(
            *WORKER_DAY_KEY,
            F.max("until_s").over(window).alias("gap_start_s"),
            col("start_s").alias("gap_end_s"),
        )
        .withColumn("gap_s", col("gap_end_s") - col("gap_start_s"))
        .filter(col("gap_s") > 0)
    )
