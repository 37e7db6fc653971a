"""Tests for alias chains, shortest paths, connected components and fuzzy matching against brute force."""

import random
from itertools import permutations, product

import pytest

from daybook.operators import aliases, near_names, network
from tests.comparing import assert_same_rows
from tests.samples import PAIRS_SCHEMA, make_df


def generate_random_edges(team: int, num_nodes: int, max_edges: int) -> list[tuple]:
    rng = random.Random(team)
    pairs = {
        tuple(sorted(f"p{n}" for n in rng.sample(range(num_nodes), 2)))
        for _ in range(max_edges)
    }
    return [(team, *pair, rng.randint(1, 3)) for pair in sorted(pairs)]


def compute_all_shortest_paths(edges: list[tuple]) -> dict[tuple, tuple[int, int]]:
    shortest = {
        (team, *pair): (metres, 1)
        for team, *endpoints, metres in edges
        for pair in permutations(endpoints)
    }
    for team in {edge[0] for edge in edges}:
        nodes = sorted(
            {origin for path_team, origin, _ in shortest if path_team == team}
        )
        shortest |= {(team, node, node): (0, 0) for node in nodes}
        for via, origin, dest in product(nodes, repeat=3):
            if (team, origin, via) in shortest and (team, via, dest) in shortest:
                candidate = tuple(
                    map(
                        sum, zip(shortest[team, origin, via], shortest[team, via, dest])
                    )
                )
                shortest[team, origin, dest] = min(
                    candidate, shortest.get((team, origin, dest), candidate)
                )
    return shortest


EDGES = (
    generate_random_edges(1, 20, 32)
    + generate_random_edges(2, 12, 7)
    + generate_random_edges(3, 40, 14)
)


@pytest.mark.parametrize("task_roads", [network.MAX_ROADS_PER_TASK, 8])
def test_shortest_paths(spark, task_roads):
    nodes = [f"p{n}" for n in range(9)]
    trips = list(product([1, 2, 3, 4], nodes[:6], nodes[4:]))
    actual_df = network.shortest_paths(
        make_df(spark, EDGES, PAIRS_SCHEMA),
        make_df(spark, trips, "team_id long, origin string, dest string"),
        task_roads,
    )
    shortest = compute_all_shortest_paths(EDGES) | {
        trip: (0, 0) for trip in trips if trip[1] == trip[2] and trip[0] != 4
    }
    assert_same_rows(
        actual_df.collect(),
        [(*trip, *shortest.get(trip, (None, None))) for trip in trips],
    )


@pytest.mark.parametrize("task_roads", [network.MAX_ROADS_PER_TASK, 0])
def test_connected_components(spark, task_roads):
    reachable = {}
    for team, origin, dest in compute_all_shortest_paths(EDGES):
        reachable.setdefault((team, origin), []).append(dest)
    actual_df = network.connected_components(
        make_df(spark, EDGES, PAIRS_SCHEMA), task_roads
    ).drop("is_main")
    assert_same_rows(
        actual_df.collect(),
        [(*key, min(nodes), len(nodes)) for key, nodes in reachable.items()],
    )


def test_alias_resolution_handles_long_chains_and_cycles(spark):
    chain = [(1, f"n{n}", f"n{n + 1}") for n in range(100)]
    chain_with_cycle = [(2, f"n{n}", f"n{n + 1 if n < 11 else 4}") for n in range(12)]
    aliases_df = make_df(
        spark, chain + chain_with_cycle, "team_id long, name string, target string"
    )
    expected = [(1, f"n{n}", "n100", 100 - n) for n in range(100)]
    expected += [(2, f"n{n}", None, None) for n in range(12)]
    assert_same_rows(aliases.resolve_alias_chains(aliases_df).collect(), expected)


def compute_edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("partners", [near_names.PARTNERS_PER_NAME, 0])
def test_suggest_aliases_finds_all_fuzzy_matches(spark, monkeypatch, partners):
    monkeypatch.setattr(near_names, "PARTNERS_PER_NAME", partners)
    rng, alphabet = random.Random(5), "abcABש😀"
    catalog, unlisted, expected = [], [], []
    for team in range(1, 25):
        suffixes = ("".join(rng.choices(alphabet, k=team)) for _ in range(4))
        team_catalog = {
            "shared " * (team % 3) + suffix: rng.random() < 0.5 for suffix in suffixes
        }
        mutated_names = set()
        for name in list(team_catalog) * 40:
            for _ in range(rng.randint(1, 3)):
                position = rng.randint(0, len(name))
                inserted = rng.choice(["", "", *alphabet])
                name = name[:position] + inserted + name[position + rng.randint(0, 1) :]
            mutated_names.add(name)
        catalog += [(team, *item) for item in team_catalog.items()]
        for name in mutated_names - {"", *team_catalog}:
            distance, _, closest = min(
                (
                    compute_edit_distance(name.lower(), project.lower()),
                    not team_catalog[project],
                    project,
                )
                for project in team_catalog
            )
            unlisted.append((team, name, False, 1))
            expected.append(
                (
                    team,
                    name,
                    1,
                    *((closest, distance) if distance <= 2 else (None, None)),
                )
            )
    actual_df = aliases.suggest_aliases(
        make_df(
            spark,
            unlisted,
            "team_id long, project string, is_listed boolean, entries long",
        ),
        make_df(spark, catalog, "team_id long, project string, is_active boolean"),
    )
    assert_same_rows(actual_df.collect(), expected)


def test_shared_prefix_does_not_produce_cartesian_product(spark):
    def make_names_df(first_id: int):
        name_expr = (
            "'maintenance of the northern line ' || substr(md5(string(id)), 1, 10)"
        )
        return spark.range(first_id, first_id + 20_000).selectExpr("1L", name_expr)

    pairs_df = near_names.candidate_pairs(make_names_df(0), make_names_df(19_990))
    candidate_count, exact_match_count = pairs_df.selectExpr(
        "count(*)", "count_if(typed = listed)"
    ).first()
    assert candidate_count < 10 * 20_000 and exact_match_count >= 10
