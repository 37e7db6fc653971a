"""Test that rows are shuffled only when necessary and updates shuffle only the affected keys."""

import uuid
from itertools import combinations

import pytest

from daybook import Store, Worklog
from daybook.cli import QUERIES
from daybook.keys import WORKER_DAY_KEY
from daybook.operators import audit, distances, lanes, routes, skew, tuning
from daybook.plans.definitions import sql_definition
from daybook.sinks import audit_texts, clustered
from daybook.vocabulary import HOME_KEY
from tests import samples
from tests.comparing import assert_same_table, run_sql

TABLE = clustered.ClusteredTable("numbers", ["key", "id"])


@pytest.fixture
def shuffled(spark, configure):
    """Disable auto-broadcast and provide a runner returning an action's result and max shuffle rows."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sc = spark.sparkContext

    def measure_shuffle(action, aggregate=max):
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
        try:
            result = action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
        stage_ids = [
            sid for job in jobs for sid in job.stageIds if tracker.getStageInfo(sid)
        ]
        return result, aggregate(
            status_store.lastStageAttempt(sid).shuffleWriteRecords()
            for sid in stage_ids
        )

    return measure_shuffle


@pytest.fixture
def store(spark, out) -> Store:
    store = Store(spark, out)
    TABLE.replace(
        store, spark.range(1000).selectExpr("nullif(id % 10, 0) AS key", "id")
    )
    return store


def test_locate_shuffles_keys_instead_of_rows(spark, store, shuffled, monkeypatch):
    monkeypatch.setattr(tuning, "PUSHED_KEYS", 0)
    selection, shuffle_rows = shuffled(
        lambda: TABLE.locate(store, spark.range(3, 5).toDF("key"))
    )
    assert shuffle_rows < 50
    assert selection.rows.count() == 200


@pytest.mark.parametrize(("slots", "all_collide"), [(1 << 22, False), (1, True)])
def test_unselected_months_are_filtered_before_shuffle(
    spark, tmp_path, shuffled, monkeypatch, slots, all_collide
):
    monkeypatch.setattr(skew, "SPLIT_BETWEEN", (200, 200))
    monkeypatch.setattr(tuning, "SIEVE_SLOTS", slots)
    entries = [
        samples.make_entry(
            n, f"03/{n % 12 + 1:02}/2025", "9:00", "10:00", "A", worker=n // 180
        )
        for n in range(360)
    ]
    worklog = Worklog.load(
        spark, samples.write_tables(tmp_path, {"time_entries": entries})
    )
    schema = "team_id int, worker_id int, work_month string"
    months_df = spark.createDataFrame(
        [(1, 0, "2025-01"), (1, 0, "2025-01"), (1, 1, None)], schema
    )
    parsed, shuffle_rows = shuffled(lambda: worklog.parse_once(months=months_df))
    assert shuffle_rows >= len(entries) if all_collide else shuffle_rows <= 100
    assert sorted(row.entry_id for row in parsed.presence.collect()) == list(
        range(0, 180, 12)
    )


@pytest.mark.parametrize(("most_keys", "most_shuffled"), [(2, 10), (1, 1000)])
def test_delete_limits_shuffle_and_keeps_files_sorted(
    spark, store, shuffled, monkeypatch, most_keys, most_shuffled
):
    monkeypatch.setattr(clustered, "BROADCAST_KEYS", most_keys)
    selection = TABLE.locate(store, spark.range(3, 5).toDF("key"))
    _, shuffle_rows = shuffled(lambda: selection.replace(None))
    assert shuffle_rows <= most_shuffled
    remaining_df = store[TABLE.name]
    assert sorted(row.id for row in remaining_df.collect()) == [
        n for n in range(1000) if not 2 < n % 10 < 5
    ]
    for file in remaining_df.inputFiles():
        sort_keys = [
            (row.key or 0, row.id) for row in spark.read.parquet(file).collect()
        ]
        assert sort_keys == sorted(sort_keys)


@pytest.fixture
def teams(tmp_path, monkeypatch) -> str:
    """Write four teams that each fit one salt bucket: 480 entries (two per day), 960 trace lines."""
    monkeypatch.setattr(skew, "SPLIT_BETWEEN", (200, 200))
    entries = []
    for n in range(480):
        day, site = f"{n // 2 % 20 + 1:02}/11/2025", "ABCDEFG"[n % 7]
        entry = samples.make_entry(
            n, day, f"{9 + n % 2}:00", "12:00", site, worker=n // 40
        )
        entries.append((n, n // 120, *entry[2:]))
    team_sites = [(team, site) for team in range(4) for site in "ABCDE"]
    home_settings = [(team, team, None, HOME_KEY, "Home") for team in range(4)]
    tables = {
        "time_entries": entries,
        "project_rows": [
            (n, team, site, site, "1") for n, (team, site) in enumerate(team_sites)
        ],
        "setting_rows": home_settings,
        "distance_rows": [
            (n, team, "Home", site, "7") for n, (team, site) in enumerate(team_sites)
        ],
    }
    return samples.write_tables(tmp_path, tables)


def assert_logs_match_trace(store: Store, worklog: Worklog) -> None:
    trace_df = routes.calculation_trace(worklog.steps, worklog.lookup).orderBy(
        *WORKER_DAY_KEY, "step_no"
    )
    actual_df = audit_texts.read_text(store, audit_texts.CALCULATION_LOG).orderBy(
        "team_id", "line_no"
    )
    expected = trace_df.select("team_id", audit_texts._log_line()).collect()
    assert len(expected) == 960
    assert actual_df.drop("line_no").collect() == expected


def test_non_contiguous_lines_are_read_back_in_order(spark, out):
    df = samples.make_df(
        spark, [(1, n) for n in (0, 1, 10, 11, 2)], "team_id long, position long"
    )
    store = Store(spark, out)
    audit_texts._write_text(store, "text", df.coalesce(1), df.position.cast("string"))
    lines = audit_texts.read_text(store, "text").orderBy("line_no").collect()
    assert [row.line_text for row in lines] == ["0", "1", "2", "10", "11"]


def test_price_legs_shuffles_each_distance_once(spark, shuffled):
    distance_rows = samples.add_row_ids(
        [("Home", f"Site {n}", "7") for n in range(100)]
    )
    lookup_df = distances.distance_lookup(
        samples.make_df(spark, distance_rows, "distance_rows")
    )
    legs = [(1, 1, "day", "Home", "Site 3"), (1, 1, "day", "Site 3", "Home")]
    schema = (
        "team_id long, worker_id long, work_date string, origin string, dest string"
    )
    result, shuffle_rows = shuffled(
        routes.price_legs(samples.make_df(spark, legs, schema), lookup_df).collect
    )
    assert shuffle_rows == 100
    assert [row.metres for row in result] == [7000, 7000]


@pytest.fixture
def one_oversized(teams, tmp_path, monkeypatch) -> str:
    """Extend `teams` so the first team has too many distances to replicate per salt bucket."""
    monkeypatch.setattr(lanes, "COPIED_ROWS", 20)
    extra_rows = [
        (100 + n, 0, a, b, str(n))
        for n, (a, b) in enumerate(combinations("GFEDCBA", 2))
    ]
    return samples.write_tables(
        tmp_path / "more", {"distance_rows": extra_rows}, on_top_of=teams
    )


def check_and_measure_large_shuffles(
    spark, tables_dir: str, measure_shuffle, query_name: str
) -> list[int]:
    """Check a query against its reference SQL and return the sizes of shuffles over 100 rows."""
    actual, shuffle_sizes = measure_shuffle(
        lambda: QUERIES[query_name](spark, tables_dir).toArrow(), sorted
    )
    assert_same_table(actual, run_sql(tables_dir, sql_definition(query_name)))
    assert len(actual)
    return [size for size in shuffle_sizes if size > 100]


@pytest.fixture
def uneven(one_oversized, tmp_path) -> str:
    """Add skew to `one_oversized`: a team 1 worker fills two salt buckets; team 2 has many workers."""
    entries = []
    for n in range(500):
        day = f"{n % 9 + 1:02}/11/2025"
        site = "ABCDEFG"[n % 7]
        team = 1 + n % 2
        worker = 50 if team == 1 else n % 16
        entry = samples.make_entry(
            n, day, f"{6 + n % 5}:00", "12:00", site, worker=worker
        )
        entries.append((1000 + n, team, *entry[2:]))
    return samples.write_tables(
        tmp_path / "uneven", {"time_entries": entries}, one_oversized
    )


def test_zero_km_days_aggregates_before_shuffle(spark, shuffled):
    days_df = spark.range(600, numPartitions=2).selectExpr(
        *(
            "1L team_id",
            "id div 30 worker_id",
            "'2025-11' work_month",
            "false is_total",
        ),
        "date'2025-11-01' + int(id % 30) work_date",
        *("if(id % 60 < 2, 0, 5) km", "2 legs", "id % 2 missing_legs"),
    )
    result, shuffle_rows = shuffled(audit.zero_km_days(days_df, days_df).collect)
    assert shuffle_rows == 20
    assert sorted((row.worker_id, row.work_date.day, *row[4:]) for row in result) == [
        (worker, day, cause, 2, 30)
        for worker in range(0, 20, 2)
        for day, cause in [(1, "stored_zero"), (2, "missing_distance")]
    ]
