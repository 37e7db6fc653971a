"""Estimate unmeasured distances by embedding each team's places in two dimensions.

Each connected component (``island``) is embedded separately. Its highest-degree places serve as
landmarks, positioned so that Euclidean distances match the shortest paths between them, and all
other places are initialized by trilateration. Joins then refine all positions against all known
roads. No task holds more than the small landmark matrix, regardless of team size.

Paths with many hops overestimate distance and are down-weighted. A distance mistyped as ten
times too large is harmless, because the shortest path bypasses that edge.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    hypot,
    lit,
    pandas_udf,
    percentile_approx,
    sort_array,
    when,
)

from daybook.functions.lengths import metres_to_km
from daybook.keys import PAIR_KEY, PLACE_KEY
from daybook.operators.distances import expand_both_directions
from daybook.operators.network import (
    connected_components,
    place_degrees,
    shortest_paths,
)
from daybook.operators.skew import place_pairs, aggregate_for_join, top_per_group
from daybook.operators.tuning import spread
from daybook.tasks import register_module_by_value
from daybook.workspace import IterationCheckpoint, stage

register_module_by_value(__name__)

LANDMARKS = 32

_ISLAND_KEY = ["team_id", "island"]
_ITERATIONS = 60
_REFINEMENT_PASSES = 3
_RELATIVE_ERROR_TOLERANCE = 0.25
_HOP_PENALTY = 4
_MIN_METRES = 100.0

# Typical ratio of straight-line distance to the length of a multi-hop path.
_STRAIGHT_LINE_RATIO = 0.8


def estimate_distances(network: DataFrame, landmarks: int = LANDMARKS) -> DataFrame:
    """Estimate the distance for every pair of a team's places that has no direct road.

    ``typical_km``, the team's median road length, is the baseline and the fallback for places in
    different connected components.
    """
    network = stage(network)
    team_medians = aggregate_for_join(
        network, ["team_id"], percentile_approx("metres", 0.5).alias("typical")
    )
    places = stage(
        place_degrees(network).join(
            connected_components(network).select(*PLACE_KEY, "island"), PLACE_KEY
        )
    )
    positions = _refine_positions(_embed_places(network, places, landmarks), network)
    embedded = stage(places.join(positions, PLACE_KEY).join(team_medians, "team_id"))
    euclidean_distance = hypot(col("a.x") - col("b.x"), col("a.y") - col("b.y"))
    in_component_distance = when(col("a.island") == col("b.island"), euclidean_distance)
    metres = greatest(coalesce(in_component_distance, "a.typical"), lit(_MIN_METRES))
    estimates = place_pairs(embedded.drop("degree")).select(
        "team_id",
        col("a.place").alias("place_a"),
        col("b.place").alias("place_b"),
        metres_to_km(metres).alias("estimated_km"),
        metres_to_km("a.typical").alias("typical_km"),
    )
    return estimates.join(network, PAIR_KEY, "left_anti")


def with_measurements(estimates: DataFrame, measured: DataFrame) -> DataFrame:
    """Add ``measured_km`` from an independent network as ground truth for the estimates."""
    return estimates.join(
        measured.select(*PAIR_KEY, metres_to_km("metres").alias("measured_km")),
        PAIR_KEY,
        "left",
    )


def median_errors(evaluation_df: DataFrame) -> DataFrame:
    """Return one row with the median absolute error of the model and baseline on measured pairs."""
    metrics = {"error_km": "estimated_km", "baseline_error_km": "typical_km"}
    return evaluation_df.filter(col("measured_km").isNotNull()).agg(
        F.count("*").alias("pairs"),
        *(
            percentile_approx(F.abs(col(estimate_col) - col("measured_km")), 0.5).alias(
                name
            )
            for name, estimate_col in metrics.items()
        ),
    )


def _embed_places(network: DataFrame, places: DataFrame, landmarks: int) -> DataFrame:
    top_by_degree = top_per_group(
        places, _ISLAND_KEY, [desc("degree"), "place"], landmarks, "n"
    )
    landmark_lists = aggregate_for_join(
        top_by_degree, _ISLAND_KEY, collect_list("place").alias("marks")
    )
    landmark_pairs = places.join(landmark_lists, _ISLAND_KEY).select(
        *_ISLAND_KEY,
        explode("marks").alias("origin"),
        col("place").alias("dest"),
        array_contains("marks", col("place")).alias("is_landmark"),
    )
    paths = stage(
        shortest_paths(network, stage(landmark_pairs)).select(
            *_ISLAND_KEY,
            col("origin").alias("landmark"),
            col("dest").alias("place"),
            "is_landmark",
            col("metres").cast("double").alias("length"),
            when(col("hops") > 0, F.pow("hops", -_HOP_PENALTY)).alias("weight"),
        )
    )
    anchors = stage(
        spread(paths.filter("is_landmark").fillna({"weight": 0.0}), *_ISLAND_KEY)
        .groupBy(_ISLAND_KEY)
        .applyInArrow(
            _embed_landmarks, "team_id long, place string, x double, y double"
        )
    )
    observations = flatten(
        sort_array(collect_list(array("x", "y", "length", "weight")))
    )
    position = pandas_udf(_trilaterate, "x double, y double")(observations)
    non_landmarks = (
        paths.filter("NOT is_landmark")
        .join(anchors.withColumnRenamed("place", "landmark"), ["team_id", "landmark"])
        .groupBy(PLACE_KEY)
        .agg(position.alias("position"))
        .select(*PLACE_KEY, "position.*")
    )
    return anchors.unionByName(non_landmarks)


def _refine_positions(positions: DataFrame, network: DataFrame) -> DataFrame:
    """Adjust positions to match edge lengths, down-weighting edges with large relative error."""
    edges = expand_both_directions(network.select(*PAIR_KEY, "metres")).toDF(
        *PLACE_KEY, "far", "metres"
    )
    checkpoint = IterationCheckpoint()
    for _ in range(_REFINEMENT_PASSES):
        positions = checkpoint.stage(positions)
        residuals = (
            edges.join(
                positions.toDF("team_id", "far", "far_x", "far_y"), ["team_id", "far"]
            )
            .join(positions, PLACE_KEY)
            .selectExpr(
                "*",
                "metres / (hypot(x - far_x, y - far_y) + 1) - 1 AS strain",
                f"1 / (1 + pow(strain / {_RELATIVE_ERROR_TOLERANCE}, 2)) AS weight",
            )
        )
        update_expr = (
            "max({0}) + sum(weight * strain * ({0} - far_{0})) / (1 + sum(weight))"
        )
        positions = residuals.groupBy(PLACE_KEY).agg(
            *(F.round(expr(update_expr.format(axis)), 1).alias(axis) for axis in "xy")
        )
    return positions


def _update_positions(
    points: np.ndarray, anchors: np.ndarray, lengths: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Move each point (a complex number) to the weighted mean of its per-anchor targets."""
    offsets = points[:, None] - anchors
    targets = anchors + lengths * offsets / (np.abs(offsets) + 1e-9)
    return (weights * targets).sum(axis=1) / weights.sum(axis=1)


def _embed_landmarks(paths: pa.Table) -> pa.Table:
    """Embed a component's landmarks using classical MDS, then weighted stress minimization."""
    paths = paths.sort_by([("landmark", "ascending"), ("place", "ascending")])
    count = isqrt(paths.num_rows)
    lengths, weights = (
        paths[name].to_numpy().reshape(count, count) for name in ("length", "weight")
    )
    lengths = np.where(weights < 1, lengths * _STRAIGHT_LINE_RATIO, lengths)
    centring_matrix = np.eye(count) - 1 / count
    eigenvalues, eigenvectors = np.linalg.eigh(
        -0.5 * centring_matrix @ lengths**2 @ centring_matrix
    )
    points = (eigenvectors[:, -2:] * np.sqrt(np.abs(eigenvalues[-2:]))) @ np.array(
        [1j, 1]
    )
    for exponent in np.linspace(1, 2, 3 * _ITERATIONS):
        # Multi-hop paths set the global layout; direct edges dominate as the exponent increases.
        points = (
            points + _update_positions(points, points, lengths, weights**exponent)
        ) / 2
    places = paths.slice(0, count).select(PLACE_KEY)
    return places.append_column("x", [points.real]).append_column("y", [points.imag])


def _trilaterate(observations: pd.Series) -> pd.DataFrame:
    """Position a batch of places, each a flat array of (x, y, length, weight) per landmark."""
    padded = np.zeros((len(observations), max(map(len, observations))))
    for row, values in zip(padded, observations):
        row[: len(values)] = values
    x, y, lengths, weights = (padded[:, field::4] for field in range(4))
    points = np.zeros(len(padded), complex)
    for step in range(1, _ITERATIONS + 1):
        # Start with near-uniform weights to converge on the correct side of the nearest landmarks.
        points = _update_positions(
            points, x + 1j * y, lengths, weights ** min(1, 2 * step / _ITERATIONS)
        )
    return pd.DataFrame({"x": points.real, "y": points.imag})
