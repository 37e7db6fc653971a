"""Forecast each project's billable hours from their recent trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from daybook.functions.times import decimal_hours
from daybook.keys import PROJECT_KEY


def forecast_hours(
    billable: DataFrame, month: str, history_months: int = 6
) -> DataFrame:
    """Forecast hours for ``month`` (``yyyy-MM``) from a least-squares line over preceding months.

    A month without work counts as zero. The months are evenly spaced, so the fit reduces to
    two integer sums.
    """
    if history_months < 2:
        raise ValueError("A trend needs at least two months of history")
    year, month_no = map(int, month.split("-"))
    months_back = (year - F.year("work_date")) * 12 + month_no - F.month("work_date")
    # Offset from the midpoint of the history window, doubled to keep it an integer.
    offset = history_months + 1 - 2 * col("months_back")
    mean = F.sum("duration_s") / history_months
    slope = F.sum(offset * col("duration_s")) * 6 / (history_months**3 - history_months)
    forecast = greatest(mean + slope * (history_months + 1) / 2, lit(0.0))
    return (
        billable.withColumn("months_back", months_back)
        .filter(col("months_back").between(1, history_months))
        .groupBy(*PROJECT_KEY, "months_back")
        .agg(F.sum("duration_s").alias("duration_s"))
        .groupBy(PROJECT_KEY)
        .agg(
            count("*").alias("billed_months"),
            decimal_hours(mean).alias("mean_hours"),
            decimal_hours(slope).alias("trend_hours"),
            decimal_hours(forecast).alias("forecast_hours"),
        )
    )
