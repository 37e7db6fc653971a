"""Queries on routes and mileage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.lengths import metres_to_km
from daybook.keys import WORKER_DAY_KEY
from daybook.operators import distances, mileage, reports, routes
from daybook.operators.sets import union_all
from daybook.worklog import Worklog
from daybook.workspace import stage


def travel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's daily round trip from home, with its distance."""
    return reports.travel_summary(Worklog.load(spark, data_dir).days)


def route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every route leg with its distance, flagging missing distances."""
    return Worklog.load(spark, data_dir).priced_legs.select(
        *WORKER_DAY_KEY,
        "leg_no",
        "origin",
        "dest",
        metres_to_km("metres").alias("km"),
        "is_missing",
    )


def missing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the travelled location pairs that have no known distance."""
    return mileage.missing_pairs(Worklog.load(spark, data_dir).priced_legs)


def calculation_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a step-by-step trace of each day's mileage calculation."""
    worklog = Worklog.load(spark, data_dir)
    return routes.calculation_trace(worklog.steps, worklog.lookup).drop("is_missing")


def monthly_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's monthly and year-to-date kilometres."""
    return mileage.monthly_mileage(Worklog.load(spark, data_dir).days)


def site_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kilometres attributed to each site, by team and month."""
    return mileage.site_mileage(Worklog.load(spark, data_dir).priced_legs)


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's five most frequent routes."""
    worklogs = Worklog.load(spark, data_dir).divided()
    return union_all(mileage.frequent_routes(worklog.days) for worklog in worklogs)


def mileage_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in monthly kilometres if imported distances replaced the stored ones."""
    worklog = Worklog.load(spark, data_dir)
    imports = worklog.tables["distance_imports"]
    importing_teams = stage(distances.distinct_teams(imports))
    affected = worklog.with_entries(
        worklog.entries.join(importing_teams, "team_id", "left_semi")
    )
    return mileage.mileage_repricing(
        affected.legs, worklog.lookup, distances.distance_lookup(imports)
    )
