"""Estimate workforce-wide metrics using sketches and sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    posexplode,
    xxhash64,
    zeroifnull,
)

from daybook.functions.lengths import metres_to_km
from daybook.functions.times import decimal_hours
from daybook.keys import WORKER_DAY_KEY, PROJECT_KEY, WORKER_KEY
from daybook.operators.distances import canonical_pair
from daybook.operators.skew import aggregate_for_join, top_per_group
from daybook.workspace import stage, stage_and_measure

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_DISTINCT_COUNT_KEYS = {
    "workers": WORKER_KEY,
    "projects": PROJECT_KEY,
    "worker_days": WORKER_DAY_KEY,
}

# A quantile's rank error is at most the number of days divided by this value.
_QUANTILE_ACCURACY = 2000


def monthly_sketches(presence: DataFrame) -> DataFrame:
    """Compute monthly entry counts and HyperLogLog sketches of workers, projects and days."""
    sketches = [
        hll_sketch_agg(xxhash64(*keys), _SKETCH_BITS).alias(name)
        for name, keys in _DISTINCT_COUNT_KEYS.items()
    ]
    return presence.groupBy("work_month").agg(count("*").alias("entries"), *sketches)


def profile_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month and for ``all`` months without rescanning the entries."""
    counts = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_KEYS
    ]
    return (
        sketches.withColumn("work_month", explode(array("work_month", lit("all"))))
        .groupBy("work_month")
        .agg(F.sum("entries").alias("entries"), *counts)
    )


def day_quantiles(
    days: DataFrame, percent_levels: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of daily net hours and kilometres per month, across all teams."""
    probabilities = [level / 100 for level in percent_levels]
    measures = {"net_hours": decimal_hours("net_s"), "km": metres_to_km("metres")}
    quantiles = [
        percentile_approx(value, probabilities, _QUANTILE_ACCURACY).alias(name)
        for name, value in measures.items()
    ]
    level = get(lit(list(percent_levels)), "position")
    return (
        days.groupBy("work_month")
        .agg(count("*").alias("work_days"), *quantiles)
        .unpivot(["work_month", "work_days"], list(measures), "measure", "values")
        .select("*", posexplode("values").alias("position", "day_value"))
        .select(
            "work_month",
            "measure",
            level.alias("percent_level"),
            "work_days",
            "day_value",
        )
    )


def find_frequent_legs(legs: DataFrame, one_in_n: int = 5000) -> DataFrame:
    """Return the place pairs that account for at least ``1 / one_in_n`` of all legs driven.

    The counts are exact: map-side aggregation leaves so little data to shuffle that a sketch
    would save nothing.
    """
    counts = legs.groupBy("team_id", *canonical_pair()).agg(count("*").alias("legs"))
    counts, total_legs = stage_and_measure(counts, zeroifnull(F.sum("legs")))
    return counts.filter(col("legs") * one_in_n >= total_legs).withColumn(
        "total_legs", lit(total_legs).cast("long")
    )


def sample_days(days: DataFrame, per_stratum: int = 5, seed: int = 0) -> DataFrame:
    """Return a random sample of days, stratified by team and month, with sampling weights.

    The days with the lowest hashes are selected, so the sample is deterministic for a given seed
    regardless of row order or task retries.
    """
    stratum_key = ["team_id", "work_month"]
    measures = [
        decimal_hours("net_s").alias("net_hours"),
        metres_to_km("metres").alias("km"),
    ]
    days = stage(days.select(*WORKER_DAY_KEY, "work_month", *measures))
    hash_order = [xxhash64(lit(seed), *WORKER_DAY_KEY), "worker_id", "work_date"]
    stratum_sizes = aggregate_for_join(
        days, stratum_key, count("*").alias("stratum_days")
    )
    weight = col("stratum_days") / least("stratum_days", lit(per_stratum))
    return (
        top_per_group(days, stratum_key, hash_order, per_stratum, "draw")
        .join(stratum_sizes, stratum_key)
        .select(*days.columns, "stratum_days", weight.alias("sample_weight"))
    )
