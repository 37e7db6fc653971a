"""Test approximate aggregates against exact values, and models against held-out data."""

from collections import Counter
from itertools import combinations, islice, product

import numpy as np
import pandas as pd
import pytest

from daybook import Store
from daybook.models import geography
from daybook.plans import insights
from tests import samples
from tests.comparing import get_reference_rows

WORKER_KEYS = ["team_id", "worker_id"]


def get_reference_df(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.DataFrame(get_reference_rows(tables_dir, name))


@pytest.fixture(scope="module")
def presence(medium_tables):
    return get_reference_df(medium_tables, "presence_entries")


@pytest.fixture(scope="module")
def days(medium_tables):
    return get_reference_df(medium_tables, "employee_summary").query("not is_total")


def test_approximate_counts_are_within_tolerance(spark, medium_tables, presence):
    profile = insights.approx_run_profile(spark, medium_tables).collect()
    groups = {"all": presence, **dict(list(presence.groupby("work_month")))}
    assert sorted(row.work_month for row in profile) == sorted(groups)
    for month, entry_count, *estimates in profile:
        group_df = groups[month]
        key_sets = [WORKER_KEYS, ["team_id", "project"], [*WORKER_KEYS, "work_date"]]
        assert entry_count == len(group_df)
        assert estimates == pytest.approx(
            [group_df.groupby(keys).ngroups for keys in key_sets], rel=0.05
        )


def test_project_predictions_beat_most_frequent_baseline(
    spark, medium_tables, presence, out
):
    is_training = (presence.project != "") & (
        presence.work_date < insights.TRAIN_BEFORE
    )
    train_df = presence[is_training]
    result = insights.predict_blank_projects(spark, medium_tables, out).toPandas()
    assert sorted(result.entry_id) == sorted(presence[~is_training].entry_id)
    assert result.confidence.between(0, 1).all()
    known_projects = set(zip(train_df.team_id, train_df.project))
    assert set(zip(result.team_id, result.predicted_project)) <= known_projects

    baseline = (
        train_df.groupby(WORKER_KEYS).project.agg(lambda s: s.mode()[0]).rename("habit")
    )
    test_df = result.dropna().merge(presence).join(baseline, on=WORKER_KEYS)
    accuracy = (test_df.predicted_project == test_df.project).mean()
    assert accuracy > (test_df.habit == test_df.project).mean() + 0.15
    assert Store(spark, out)["project_accuracy"].first().accuracy == pytest.approx(
        accuracy
    )


def test_models_handle_minimal_training_data(spark, tmp_path):
    entries = [
        samples.make_entry(1, "05/01/2026", "8:00", "9:00", "Pumps", text="pump"),
        samples.make_entry(2, "06/01/2026", "8:00", "9:00", "Pumps"),
        samples.make_entry(
            3, "02/02/2026", "8:00", "9:00", "Secret", text="unheard of"
        ),
        samples.make_entry(4, "02/02/2026", "8:00", "9:00", None, worker=2),
        (5, 2, *samples.make_entry(5, "02/02/2026", "8:00", "9:00", "Only")[2:]),
    ]
    tables_dir = samples.write_tables(tmp_path, {"time_entries": entries})
    assert sorted(insights.predict_blank_projects(spark, tables_dir).collect()) == [
        (3, 1, "Secret", "Pumps", 1.0),
        (4, 1, None, "Pumps", 1.0),
        (5, 2, "Only", None, None),
    ]
    assert {
        row.score for row in insights.predict_no_travel(spark, tables_dir).collect()
    } == {0.0}
    assert {
        row[-2:] for row in insights.work_pattern_clusters(spark, tables_dir).collect()
    } == {(1, 0)}


def test_predicts_most_likely_project_for_long_descriptions(spark, tmp_path):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(
            prefix + "".join(chars)
            for chars in islice(product("bcdfg", repeat=5), num_words)
        )

    entries = [
        samples.make_entry(
            n,
            "05/01/2026",
            "8:00",
            "9:00",
            "AB"[n % 2],
            text=make_text("xy"[n % 2], 500),
        )
        for n in range(41)
    ]
    unlabeled_text = f"{make_text('x', 400)} {make_text('y', 500)}"
    entries.append(
        samples.make_entry(99, "02/02/2026", "8:00", "9:00", None, text=unlabeled_text)
    )
    tables_dir = samples.write_tables(tmp_path, {"time_entries": entries})
    assert insights.predict_blank_projects(spark, tables_dir).collect() == [
        (99, 1, None, "B", 1.0)
    ]


def test_no_travel_scores_rank_tagged_entries_first(spark, medium_tables, presence):
    result = insights.predict_no_travel(spark, medium_tables).toPandas()
    test_df = presence[presence.work_date >= insights.TRAIN_BEFORE]
    assert sorted(result.entry_id) == sorted(test_df.entry_id)
    assert result.score.between(0, 1).all()
    assert (result.is_suspect == ((result.score >= 0.5) & ~result.is_no_travel)).all()
    num_positives = result.is_no_travel.sum()
    u_statistic = (
        result.score.rank()[result.is_no_travel].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert u_statistic / (num_positives * (len(result) - num_positives)) >= 0.85


def test_distance_estimates_beat_median_baseline(spark, medium_tables):
    known_df = get_reference_df(medium_tables, "distance_lookup").query("km > 0")
    result = insights.estimate_unknown_distances(spark, medium_tables).toPandas()
    place_counts = known_df.groupby("team_id").origin.nunique()
    assert (
        len(result) == ((place_counts * (place_counts - 1)).sum() - len(known_df)) / 2
    )
    assert (np.isfinite(result.estimated_km) & (result.estimated_km > 0)).all()
    test_df = result.dropna().join(
        known_df.groupby("team_id").km.median(), on="team_id"
    )
    median_error = (test_df.estimated_km - test_df.measured_km).abs().median()
    assert median_error < 0.3 * (test_df.km - test_df.measured_km).abs().median()


def test_estimates_distances_within_small_connected_component(spark):
    rng = np.random.default_rng(2)
    names = [f"a{n:02}" for n in range(60)] + [f"b{n:02}" for n in range(14)]
    coords = {name: complex(*rng.uniform(0, 1e5, 2)) for name in names}
    pairs = [
        (a, b) for a, b in combinations(names, 2) if a[0] == b[0] and rng.random() < 0.6
    ]
    edges = [(1, a, b, round(abs(coords[a] - coords[b]))) for a, b in pairs]
    result = geography.estimate_distances(
        samples.make_df(spark, edges, samples.PAIRS_SCHEMA)
    ).collect()
    errors = [
        abs(km - abs(coords[a] - coords[b]) / 1000)
        for _, a, b, km, _ in result
        if a >= "b"
    ]
    assert len(errors) > 20 and np.median(errors) < 2


def test_estimates_distances_for_non_landmark_places(spark):
    rng = np.random.default_rng(1)
    coords = {f"p{n:03}": complex(*rng.uniform(0, 1e5, 2)) for n in range(120)}
    pairs = [(a, b) for a in coords for b in coords if a < b and rng.random() < 0.3]
    edges = [(1, a, b, round(abs(coords[a] - coords[b]))) for a, b in pairs] + [
        (1, "x", "y", 5)
    ]
    edges_df = samples.make_df(spark, edges, samples.PAIRS_SCHEMA)
    result = geography.estimate_distances(edges_df, landmarks=16).collect()
    assert all(
        row.estimated_km == row.typical_km for row in result if row.place_b in "xy"
    )
    errors = [
        abs(km - abs(coords[a] - coords[b]) / 1000)
        for _, a, b, km, _ in result
        if b in coords
    ]
    assert np.median(errors) < 2


def test_work_pattern_features_and_cluster_assignments(spark, medium_tables):
    result = (
        insights.work_pattern_clusters(spark, medium_tables)
        .toPandas()
        .sort_values(WORKER_KEYS)
    )
    attendance = get_reference_df(medium_tables, "corrected_attendance").groupby(
        WORKER_KEYS
    )
    features = attendance[["entry_s", "net_s", "entries"]].mean().to_numpy() / [
        3600,
        3600,
        1,
    ]
    assert result.iloc[:, 2:5].to_numpy() == pytest.approx(features)

    scaled = (features - features.mean(0)) / features.std(0)
    labels = result.pattern_no.to_numpy() - 1
    assert set(labels) == set(range(5))
    centroids = np.array([scaled[labels == cluster].mean(0) for cluster in range(5)])
    distances = np.linalg.norm(scaled[:, None] - centroids, axis=2)
    assert result.centre_distance.to_numpy() == pytest.approx(
        distances[np.arange(len(labels)), labels]
    )
    assert (distances.argmin(1) == labels).mean() >= 0.99
    assert (result.centre_distance**2).mean() <= 1


def test_five_distinct_schedules_form_five_clusters(spark, tmp_path):
    start_hours = [8] * 40 + [9, 10, 11, 20]
    entries = [
        samples.make_entry(n, "05/01/2026", f"{hour}:07", f"{hour}:27", "A", worker=n)
        for n, hour in enumerate(start_hours)
    ]
    tables_dir = samples.write_tables(tmp_path, {"time_entries": entries})
    result = insights.work_pattern_clusters(spark, tables_dir).collect()
    assert Counter(row.pattern_no for row in result) == {1: 40, 2: 1, 3: 1, 4: 1, 5: 1}
    assert max(row.centre_distance for row in result) < 1e-9
