"""Test that salted entries are shuffled once and produce the same rows as unsalted joins."""

import random
import re

import pyarrow.parquet as pq
import pytest

from daybook import Store, Worklog
from daybook.keys import WORKER_KEY
from daybook.operators import lanes, skew
from daybook.sources import inbox
from daybook.streaming import live_table
from tests import samples
from tests.comparing import assert_same_frames


@pytest.fixture
def small_tasks(configure, monkeypatch):
    """Disable automatic broadcast joins and target 40 rows per task."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "SPLIT_BETWEEN", (40, 40))


@pytest.fixture
def team(tmp_path, small_tasks) -> str:
    """Write tables for a team with several salt buckets (lanes) and many duplicate start times."""
    rng = random.Random(5)
    entries = [
        samples.make_entry(
            n,
            rng.choice(["03/11/2025", "04/11/2025", "01/12/2025", "02/12/2025", None]),
            f"{rng.randint(8, 11)}:00",
            "12:00",
            rng.choice(["A", "B", "C", None]),
            worker=n % 6,
        )
        for n in range(150)
    ]
    team_id = entries[0][1]
    tables = {
        "time_entries": entries,
        "project_rows": [(1, team_id, "A", "A", "1"), (2, team_id, "B", "B", "1")],
        "distance_rows": [(1, team_id, "A", "B", "7")],
    }
    return samples.write_tables(tmp_path, tables)


def get_shuffle_keys(df) -> list[str]:
    """Run the query and return the last partition key of each shuffle of its first table, in order."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("FileScan")[0]
    return re.findall(r"Exchange \w+partitioning\(.*?(\w+)#[\w ]+, \d+\)", plan)[::-1]


@pytest.mark.parametrize("keys", [["team_id", "name"], [*WORKER_KEY, "name"]])
def test_salted_join_matches_left_join(spark, small_tasks, keys):
    rng = random.Random(1)
    ids = [1] * 9 + [-2, 3, None]
    rows = [
        (n, *rng.choices(ids, k=2), rng.choice(["a", "b", None])) for n in range(400)
    ]
    df = samples.make_df(
        spark, rows * 2, "id long, team_id long, worker_id long, name string"
    )
    lookup_df = df.filter("id < 60").groupBy(keys).count()
    salting = lanes.plan_salting(df, lookup_df)
    salted_df = salting.deal(df, "id")
    assert (
        max(
            row["count"]
            for row in salted_df.groupBy("team_id", "lane").count().collect()
        )
        < 150
    )
    expected_df = df.join(lookup_df, keys, "left")
    assert_same_frames(
        salting.join(salted_df, lookup_df, keys).select(expected_df.columns),
        expected_df,
    )


def test_skips_salting_when_lookup_is_too_large_to_replicate(spark, team, monkeypatch):
    monkeypatch.setattr(lanes, "COPIED_ROWS", 0)
    assert Worklog.load(spark, team).lanes == lanes.NO_SALTING


def test_parse_once_filters_months_and_flags_billed_entries(spark, team):
    months_df = samples.make_df(
        spark, [(2, "2025-11")] * 2, "worker_id long, work_month string"
    )
    worklog = Worklog.load(spark, team)
    expected_df = worklog.billable.join(months_df, months_df.columns, "left_semi")
    parsed = worklog.with_entries(worklog.entries).parse_once(months=expected_df)
    assert (
        parsed.presence.filter("is_billed IS NULL").isEmpty()
        and not expected_df.isEmpty()
    )
    assert_same_frames(
        parsed.billable.select("entry_id"), expected_df.select("entry_id")
    )


def test_union_entries_numbers_and_sorts_rows_in_one_shuffle(spark, team):
    entries_df = Worklog.load(spark, team).entries.filter("entry_id < 120")
    uploaded_df = entries_df.selectExpr(
        "* EXCEPT (entry_id)", "entry_id div 50 file_id", "entry_id row_no"
    )
    numbered_df = inbox.union_entries(entries_df, uploaded_df).orderBy(
        *WORKER_KEY, "input_no"
    )
    assert get_shuffle_keys(numbered_df) == ["worker_id"]
    worker_rows = [
        (row.input_no, row.entry_id, row.row_no)
        for row in numbered_df.collect()
        if row.worker_id == 0
    ]
    stored_rows = [(n + 1, 6 * n, None) for n in range(20)]
    assert worker_rows == stored_rows + [(n + 21, None, 6 * n) for n in range(20)]


@pytest.mark.parametrize("changed", [20, 300])
def test_fold_merges_latest_rows_for_batch_keys_only(spark, out, changed):
    table = live_table.LiveTable("counts", ["id"], ["id"])
    store = Store(spark, out)

    def merge_counts(df):
        return df.groupBy("id").sum("n").toDF("id", "n")

    for batch_size in (900, changed, changed):
        written_df = table.fold(
            store, spark.range(batch_size).selectExpr("id", "1L AS n"), merge_counts
        )
        store.publish()
    assert dict(written_df.collect()) == dict.fromkeys(range(changed), 3)
    assert table.read(store).groupBy().sum("n").first()[0] == 900 + 2 * changed
    stored_df = table.around(store, written_df.select("id"))
    assert "Join" not in stored_df._jdf.queryExecution().optimizedPlan().toString()
