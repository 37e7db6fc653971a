"""Graph operations on each team's road network: shortcuts, shortest paths and components.

Most teams have a few dozen roads, so iterative joins over all of them would be dominated by
scheduling overhead. The strategy is therefore chosen per team: a network of at most
``MAX_ROADS_PER_TASK`` roads is searched in memory within a task, and a larger one with distributed
joins. Both give the same exact result.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from daybook.functions.lengths import metres_to_km
from daybook.keys import DIRECTED_PAIR_KEY, PAIR_KEY, PLACE_KEY
from daybook.operators.aliases import resolve_alias_chains
from daybook.operators.distances import expand_both_directions, canonical_pair
from daybook.operators.skew import aggregate_for_join
from daybook.operators.tuning import spread
from daybook.tasks import register_module_by_value
from daybook.workspace import IterationCheckpoint, scratch, stage, stage_and_measure

register_module_by_value(__name__)

MAX_ROADS_PER_TASK = 500_000

# A network's searches are sharded across tasks, with its roads replicated to each shard.
_ROADS_PER_SHARD = 1_000
_MAX_SHARDS = 256

_SOURCE_KEY = ["team_id", "origin"]
_HOPS_PER_MERGE = 4


def build_road_network(known_pairs: DataFrame) -> DataFrame:
    """Return the drivable pairs as graph edges, dropping zero and negative distances."""
    return known_pairs.filter(col("metres") > 0).select(*PAIR_KEY, "metres")


def place_degrees(pairs: DataFrame) -> DataFrame:
    """Return each place's degree: the number of pairs it occurs in."""
    endpoints = pairs.select(
        "team_id", explode(array("place_a", "place_b")).alias("place")
    )
    return aggregate_for_join(endpoints, PLACE_KEY, count("*").alias("degree"))


def _team_sizes(network: DataFrame) -> tuple[DataFrame, int]:
    sizes = network.groupBy("team_id").agg(count("*").alias("size"))
    return stage_and_measure(sizes, zeroifnull(F.max("size")))


def _join_endpoint_column(
    pairs: DataFrame, places: DataFrame, column: str
) -> DataFrame:
    """Join a column of ``places`` onto both endpoints of each pair, suffixed ``_a`` and ``_b``."""
    for suffix in "ab":
        lookup = places.select(*PLACE_KEY, column).toDF(
            "team_id", f"place_{suffix}", f"{column}_{suffix}"
        )
        pairs = pairs.join(lookup, ["team_id", f"place_{suffix}"])
    return pairs


def find_shortcuts(network: DataFrame) -> DataFrame:
    """Find roads that are longer than a two-hop path through a third place.

    Paths are expanded from the lower-degree endpoint, which avoids joining a hub's edges with
    each other.
    """
    network = stage(network)
    edges = expand_both_directions(network)
    start_from_a = col("degree_a") <= col("degree_b")
    oriented = _join_endpoint_column(network, place_degrees(network), "degree").select(
        "team_id",
        when(start_from_a, col("place_a")).otherwise(col("place_b")).alias("origin"),
        when(start_from_a, col("place_b")).otherwise(col("place_a")).alias("dest"),
        "metres",
    )
    via_metres = col("there") + col("onward")
    return (
        spread(oriented, "team_id", "origin")
        .join(edges.toDF("team_id", "origin", "via", "there"), ["team_id", "origin"])
        .filter(col("there") < col("metres"))
        .join(
            edges.toDF("team_id", "via", "dest", "onward"), ["team_id", "via", "dest"]
        )
        .filter(via_metres < col("metres"))
        .groupBy("team_id", *canonical_pair(), "metres")
        .agg(F.min(struct(via_metres.alias("metres"), "via")).alias("best"))
        .select(
            *PAIR_KEY,
            metres_to_km("metres").alias("km"),
            "best.via",
            metres_to_km("best.metres").alias("via_km"),
            metres_to_km(col("metres") - col("best.metres")).alias("excess_km"),
        )
    )


def shortest_paths(
    network: DataFrame, trips: DataFrame, max_roads_per_task: int = MAX_ROADS_PER_TASK
) -> DataFrame:
    """Add the ``metres`` and ``hops`` of each trip's shortest path, or nulls if there is none.

    Ties are broken by fewest hops. Trips must be distinct directed pairs. Both inputs are read
    several times, so they should be staged.
    """
    sizes, max_size = _team_sizes(network)
    fits_in_task = col("size") <= max_roads_per_task
    sized_roads = network.join(sizes, "team_id")
    sized_trips = trips.select(DIRECTED_PAIR_KEY).join(sizes, "team_id")
    paths = _shortest_paths_in_memory(
        sized_roads.filter(fits_in_task), sized_trips.filter(fits_in_task)
    )
    if max_size > max_roads_per_task:
        paths = paths.unionByName(
            _shortest_paths_with_joins(
                sized_roads.filter(~fits_in_task), sized_trips.filter(~fits_in_task)
            )
        )
    return trips.join(paths, DIRECTED_PAIR_KEY, "left")


def _shortest_paths_in_memory(network: DataFrame, trips: DataFrame) -> DataFrame:
    num_shards = least(ceil(col("size") / _ROADS_PER_SHARD), lit(_MAX_SHARDS))
    shard_key = ["team_id", "shard"]
    all_shards = explode(sequence(lit(0), num_shards - 1)).alias("shard")
    origin_shard = pmod(xxhash64("origin"), num_shards).alias("shard")
    team = col("team_id").alias("team_id")
    return (
        spread(trips.select(team, origin_shard, "origin", "dest"), *shard_key)
        .groupBy(shard_key)
        .cogroup(
            spread(network.select(*PAIR_KEY, "metres", all_shards), *shard_key).groupBy(
                shard_key
            )
        )
        .applyInArrow(
            _dijkstra, "team_id long, origin string, dest string, metres long, hops int"
        )
    )


def _iter_tuples(table: pa.Table, *columns: str) -> zip:
    return zip(*(table[column].to_pylist() for column in columns))


def _dijkstra(trips: pa.Table, network: pa.Table) -> pa.Table:
    neighbours = defaultdict(list)
    for place_a, place_b, metres in _iter_tuples(
        network, "place_a", "place_b", "metres"
    ):
        neighbours[place_a].append((place_b, metres))
        neighbours[place_b].append((place_a, metres))
    trips = trips.select(DIRECTED_PAIR_KEY).sort_by("origin")
    results = []
    for origin, origin_trips in groupby(
        _iter_tuples(trips, "origin", "dest"), itemgetter(0)
    ):
        dests = [dest for _, dest in origin_trips]
        best_costs, queue, unvisited_dests = (
            {origin: (0, 0)},
            [(0, 0, origin)],
            set(dests),
        )
        while queue and unvisited_dests:
            metres, hops, place = heapq.heappop(queue)
            if best_costs[place] < (metres, hops):
                continue
            unvisited_dests.discard(place)
            for neighbour, length in neighbours[place]:
                cost = metres + length, hops + 1
                if neighbour not in best_costs or cost < best_costs[neighbour]:
                    best_costs[neighbour] = cost
                    heapq.heappush(queue, (*cost, neighbour))
        results += [best_costs.get(dest, (None, None)) for dest in dests]
    with_metres = trips.append_column(
        "metres", pa.array([result[0] for result in results], pa.int64())
    )
    return with_metres.append_column(
        "hops", pa.array([result[1] for result in results], pa.int32())
    )


def _shortest_paths_with_joins(network: DataFrame, trips: DataFrame) -> DataFrame:
    """Extend each origin's newly improved paths by one edge per iteration until convergence.

    An iteration stages only its frontier, the paths that it improved. Every few iterations the
    frontiers are merged into the best-paths table, then deleted along with its previous checkpoint.
    """
    edges = expand_both_directions(network.select(*PAIR_KEY, "metres")).toDF(
        "team_id", "dest", "onward", "length"
    )
    origins = trips.select(_SOURCE_KEY).distinct()
    best_paths = origins.selectExpr(
        *_SOURCE_KEY, "origin AS dest", "0L AS metres", "0 AS hops"
    )
    checkpoint = IterationCheckpoint()
    hops = 0
    converged = False
    while not converged:
        with scratch():
            frontier = best_paths.filter(col("hops") == hops)
            for _ in range(_HOPS_PER_MERGE):
                frontier, hops = (
                    stage(_expand_frontier(frontier, best_paths, edges, trips)),
                    hops + 1,
                )
                if converged := frontier.isEmpty():
                    break
                best_paths = best_paths.union(frontier)
            best_paths = checkpoint.stage(_keep_shortest_paths(best_paths))
    return best_paths


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    shortest = F.min(struct("metres", "hops")).alias("path")
    return (
        paths.groupBy(DIRECTED_PAIR_KEY)
        .agg(shortest)
        .select(*DIRECTED_PAIR_KEY, "path.*")
    )


def _expand_frontier(
    frontier: DataFrame, known_paths: DataFrame, edges: DataFrame, trips: DataFrame
) -> DataFrame:
    """Extend the frontier by one edge, keeping only paths that improve on the known ones.

    Once an origin has reached all its destinations, paths at least as long as the distance to
    the farthest one are pruned.
    """
    trip_paths = _keep_shortest_paths(
        trips.join(known_paths, DIRECTED_PAIR_KEY, "left")
    )
    upper_bound = when(count("metres") == count("*"), F.max("metres")).alias("horizon")
    extended = (
        frontier.join(
            aggregate_for_join(trip_paths, _SOURCE_KEY, upper_bound), _SOURCE_KEY
        )
        .join(edges, ["team_id", "dest"])
        .filter("horizon IS NULL OR metres + length < horizon")
        .selectExpr(
            *_SOURCE_KEY,
            "onward AS dest",
            "metres + length AS metres",
            "hops + 1 AS hops",
        )
    )
    known_distances = known_paths.drop("hops").toDF("team", "start", "end", "rival")
    is_dominated = (
        "team = team_id AND start = origin AND `end` = dest AND rival <= metres"
    )
    return _keep_shortest_paths(extended).join(
        known_distances, expr(is_dominated), "left_anti"
    )


def connected_components(
    known_pairs: DataFrame, max_roads_per_task: int = MAX_ROADS_PER_TASK
) -> DataFrame:
    """Find each team's connected components (``island``), labelled by their first place by name."""
    pairs = stage(known_pairs.select(*PAIR_KEY, "metres"))
    places = place_degrees(pairs).select(*PLACE_KEY, col("place").alias("island"))
    network = build_road_network(pairs).select(PAIR_KEY)
    while _team_sizes(network)[1] > max_roads_per_task:
        roots = _contract_graph(network)
        places = stage(_relabel_components(places, roots))
        network = stage(
            _join_endpoint_column(network, roots, "root")
            .filter(col("root_a") != col("root_b"))
            .select("team_id", *canonical_pair("root_a", "root_b"))
            .distinct()
        )
    edges_by_team = spread(network, "team_id").groupBy("team_id")
    places = stage(
        _relabel_components(
            places,
            edges_by_team.applyInArrow(
                _union_find, "team_id long, place string, root string"
            ),
        )
    )
    component_key = ["team_id", "island"]
    sizes = aggregate_for_join(places, component_key, count("*").alias("island_size"))
    largest = min_by("island", struct(-col("island_size"), "island")).alias("main")
    return (
        places.join(
            sizes.join(aggregate_for_join(sizes, ["team_id"], largest), "team_id"),
            component_key,
        )
        .withColumn("is_main", col("island") == col("main"))
        .select(*PLACE_KEY, "island", "island_size", "is_main")
    )


def _contract_graph(network: DataFrame) -> DataFrame:
    """Map each place to a ``root`` by repeatedly following its smallest neighbour by name."""
    parents = (
        expand_both_directions(network)
        .groupBy("team_id", col("origin").alias("name"))
        .agg(F.min(least("origin", "dest")).alias("target"))
    )
    return (
        resolve_alias_chains(stage(parents))
        .select("team_id", "name", "end")
        .toDF(*PLACE_KEY, "root")
    )


def _relabel_components(places: DataFrame, roots: DataFrame) -> DataFrame:
    component_roots = roots.withColumnRenamed("place", "island")
    return places.join(component_roots, ["team_id", "island"], "left").select(
        *PLACE_KEY, coalesce("root", "island").alias("island")
    )


def _union_find(team: tuple, network: pa.Table) -> pa.Table:
    parent: dict[str, str] = {}

    def find_root(place: str) -> str:
        while parent.setdefault(place, place) != place:
            parent[place] = parent[parent[place]]
            place = parent[place]
        return place

    for endpoints in _iter_tuples(network, "place_a", "place_b"):
        min_root, max_root = sorted(map(find_root, endpoints))
        parent[max_root] = min_root
    places = list(parent)
    team_ids = pa.repeat(team[0], len(places))
    return pa.table(
        {
            "team_id": team_ids,
            "place": places,
            "root": [find_root(place) for place in places],
        }
    )
