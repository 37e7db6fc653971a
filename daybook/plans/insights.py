"""Estimates, samples and models over the whole workforce."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs.notices import publish_scores
from daybook.models import blank_projects, forecast, geography, no_travel, work_patterns
from daybook.operators import attendance, distances, estimates, network
from daybook.sinks.store import new_version
from daybook.sources.tables import read_table
from daybook.worklog import Worklog
from daybook.workspace import make_temp_path, stage

TRAIN_BEFORE = date(2026, 2, 1)


def approx_run_profile(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Estimate distinct workers, projects and days per month and overall from stored sketches."""
    sketches = estimates.monthly_sketches(Worklog.load(spark, folder).presence)
    with new_version(spark, out or make_temp_path(spark, "sketches")) as store:
        store.replace_parts("profile_sketches", sketches)
    return estimates.profile_from_sketches(store["profile_sketches"])


def approx_day_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of daily net hours and kilometres per month."""
    return estimates.day_quantiles(Worklog.load(spark, folder).days)


def approx_heavy_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequently driven pairs of places across all teams."""
    return estimates.find_frequent_legs(Worklog.load(spark, folder).legs)


def audit_day_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic, weighted sample of five worker-days per team and month."""
    return estimates.sample_days(Worklog.load(spark, folder).days)


def predict_blank_projects(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict the project for blank and recent entries, and publish the holdout accuracy."""
    presence = Worklog.load(spark, folder).presence
    predictions = stage(blank_projects.predict_projects(presence, train_before))
    scores = blank_projects.accuracy(predictions)
    publish_scores(out or make_temp_path(spark, "scores"), "project_accuracy", scores)
    return predictions.drop("usual_project")


def predict_no_travel(
    spark: SparkSession, folder: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability that each recent entry needed no travel, to find missing tags."""
    return no_travel.score_no_travel(Worklog.load(spark, folder).presence, train_before)


def estimate_unknown_distances(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Estimate distances for unmeasured pairs and publish the error against imported distances."""
    known, measured = (
        network.build_road_network(
            distances.known_pairs(read_table(spark, folder, name))
        )
        for name in ("distance_rows", "distance_imports")
    )
    predictions = stage(
        geography.with_measurements(geography.estimate_distances(known), measured)
    )
    scores = geography.median_errors(predictions)
    publish_scores(out or make_temp_path(spark, "scores"), "distance_errors", scores)
    return predictions.drop("typical_km")


def work_pattern_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster workers into five work patterns."""
    presence = Worklog.load(spark, folder).presence
    return work_patterns.cluster_work_patterns(
        attendance.corrected_attendance(presence)
    )


def forecast_project_hours(
    spark: SparkSession, folder: str, month: str = "2026-03"
) -> DataFrame:
    """Forecast each project's billable hours for ``month`` from the previous six months."""
    return forecast.forecast_hours(Worklog.load(spark, folder).billable, month)
