"""Queries that validate and maintain the distance tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.lengths import metres_to_km
from daybook.jobs import config_upkeep
from daybook.keys import DIRECTED_PAIR_KEY
from daybook.operators import distances, mileage, network
from daybook.sources.tables import read_table
from daybook.worklog import Worklog
from daybook.workspace import make_temp_path, stage_all


def _read_distance_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "distance_rows")


def distance_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effective distance for each pair of places, in both directions."""
    return distances.distance_lookup(_read_distance_rows(spark, folder)).select(
        *DIRECTED_PAIR_KEY, metres_to_km("metres").alias("km"), "row_id"
    )


def distance_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of places stored with conflicting distances."""
    return distances.distance_conflicts(_read_distance_rows(spark, folder))


def distance_table_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairs that replacing the tables with the imports would add, remove or change."""
    imports = read_table(spark, folder, "distance_imports")
    return distances.distance_table_diff(_read_distance_rows(spark, folder), imports)


def distance_shortcuts(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored distances that are longer than a path through a third place."""
    return network.find_shortcuts(
        network.build_road_network(
            distances.known_pairs(_read_distance_rows(spark, folder))
        )
    )


def distance_islands(spark: SparkSession, folder: str) -> DataFrame:
    """Group each team's places into connected components, using known distances as edges."""
    return network.connected_components(
        distances.known_pairs(_read_distance_rows(spark, folder))
    )


def shortest_path_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Find the shortest path over known distances for each travelled pair with no distance."""
    worklog = Worklog.load(spark, folder)
    edges, missing_pairs = stage_all(
        network.build_road_network(
            distances.known_pairs(_read_distance_rows(spark, folder))
        ),
        mileage.missing_pairs(worklog.priced_legs).select(*DIRECTED_PAIR_KEY, "legs"),
    )
    return network.shortest_paths(edges, missing_pairs).select(
        *DIRECTED_PAIR_KEY, "legs", metres_to_km("metres").alias("path_km"), "hops"
    )


def complete_distance_matrix(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Publish a placeholder for every pair of a team's locations missing from its table."""
    worklog = Worklog.load(spark, folder)
    return config_upkeep.complete_distance_matrix(
        worklog, out or make_temp_path(spark, "config")
    )


def backfill_distances(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Publish requested pairs missing from the table, using the reverse distance if known."""
    worklog = Worklog.load(spark, folder)
    return config_upkeep.backfill_distances(
        worklog, out or make_temp_path(spark, "config")
    )


def append_distance_pairs(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Publish manually entered pairs in both directions, regardless of existing rows."""
    worklog = Worklog.load(spark, folder)
    return config_upkeep.append_distance_pairs(
        worklog, out or make_temp_path(spark, "config")
    )


def replace_distance_table(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Publish the distance table with each importing team's rows replaced by its imports."""
    worklog = Worklog.load(spark, folder)
    return config_upkeep.replace_distance_table(
        worklog, out or make_temp_path(spark, "config")
    )


def repair_missing_distances(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Publish imported distances or placeholders for travelled pairs with no distance."""
    worklog = Worklog.load(spark, folder)
    return config_upkeep.repair_missing_distances(
        worklog, out or make_temp_path(spark, "config")
    )
