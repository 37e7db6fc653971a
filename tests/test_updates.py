"""Test that jobs commit once and incremental updates read and rewrite only the affected files."""

import os
from itertools import count
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from daybook import Store
from daybook.jobs import entry_loading, withdrawal
from daybook.plans import reporting
from daybook.sinks.store import new_version
from daybook.sources.tables import read_table
from daybook.workspace import run_concurrently
from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import (
    DATE,
    END,
    PROJECT,
    START,
    make_csv,
    make_entry,
    add_row_ids,
    make_upload,
    make_workbook,
)

HEADER = [DATE, START, END, PROJECT, "הפסקות"]
EXPORT = make_csv(HEADER, ["2/3/2026", "8:00", "12:00", "A", "0:30"], ["junk"])
CONFIG = {
    "project_rows": add_row_ids([("A", None, "yes")]),
    "setting_rows": add_row_ids([(None, "Home_Location", "H")]),
    "distance_rows": add_row_ids([("H", "A", "25")]),
}
HISTORY = [
    make_entry(worker * 100 + day, f"{day}/11/2025", "8:00", "9:00", "A", worker=worker)
    for worker in range(1, 41)
    for day in range(1, 6)
]


@pytest.fixture
def small_files(configure):
    configure({"spark.sql.files.maxRecordsPerFile": "20"})


@pytest.fixture
def closing(tmp_path) -> str:
    files = [
        make_upload(
            1, "Config.xlsx", make_workbook({"Projects": [["Project"], ["B"]]})
        ),
        make_upload(2, "march.csv", EXPORT),
    ]
    tables = {"time_entries": HISTORY[:2], "inbox_files": files}
    return samples.write_tables(tmp_path / "in", CONFIG | tables)


def get_rewritten_fraction(spark, store_path: str, name: str) -> float:
    """Return the fraction of a table's rows stored in files added since the previous version."""
    store = Store(spark, store_path)
    new_files = set(store[name].inputFiles()) - set(
        Store(spark, store_path, store.version - 1)[name].inputFiles()
    )
    num_rewritten = sum(
        pq.read_metadata(unquote(urlparse(file).path)).num_rows for file in new_files
    )
    return num_rewritten / store[name].count()


def test_job_steps_cannot_commit_independently(spark, out):
    with new_version(spark, out) as store:
        store.replace("table", spark.range(1))
        for step in (
            store.publish,
            Store(spark, out).publish,
            new_version(spark, out).__enter__,
        ):
            with pytest.raises(RuntimeError):
                run_concurrently(spark, step)
        assert Store(spark, out).version == 0
    with new_version(spark, out):
        pass
    assert Store(spark, out).versions() == [1]


def test_correcting_an_entry_rewrites_one_file(spark, tmp_path, out, small_files):
    table_dir = tmp_path / "in [1]+" / "time_entries.parquet"
    table_dir.mkdir(parents=True)
    files_df = samples.make_df(
        spark, [make_upload(1, "a.csv", EXPORT, worker=7)], "inbox_files"
    )
    rows_by_file = {f"part{n}.parquet": HISTORY[50 * n : 50 * n + 50] for n in range(4)}

    def load_and_verify(*changed_files: str) -> None:
        for name in changed_files:
            pq.write_table(
                samples.make_arrow_table(rows_by_file[name], "time_entries"),
                table_dir / name,
            )
        entries_df = read_table(spark, str(tmp_path / "in*"), "time_entries")
        loaded_df = entry_loading.load_inbox(entries_df, files_df, out)
        rows = sorted(
            (row[2], row[0], row[6])
            for file_rows in rows_by_file.values()
            for row in file_rows
        )
        counters = {worker: count(1) for worker, *_ in rows}
        rows += [(7, None, "12:00"), (7, None, None)]
        expected = [(next(counters[row[0]]), *row) for row in rows]
        columns = "input_no", "worker_id", "entry_id", "end_text"
        assert_same_rows(loaded_df.select(*columns).collect(), expected)

    load_and_verify(*rows_by_file)
    # Corrupt these files but preserve their size and mtime to verify that they are not reread.
    for name in ("part1.parquet", "part2.parquet"):
        original_stat = (table_dir / name).stat()
        (table_dir / name).write_bytes(bytes(original_stat.st_size))
        os.utime(
            table_dir / name, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
        )
    load_and_verify()
    assert Store(spark, out).version == 1

    rows_by_file["part0.parquet"][31] = make_entry(
        702, "2/11/2025", "8:00", "17:00", "A", worker=7
    )
    load_and_verify("part0.parquet")
    assert 0 < get_rewritten_fraction(spark, out, "loaded_entries") <= 0.1

    del rows_by_file["part3.parquet"]
    (table_dir / "part3.parquet").unlink()
    rows_by_file["late.parquet"] = [
        make_entry(1, "1/10/2025", "8:00", "8:30", "A", worker=7)
    ]
    load_and_verify("late.parquet")


def test_withdraws_duplicate_uploads(spark, tmp_path, out, small_files, stopped):
    files = [
        *(make_upload(file_id, "a.csv", EXPORT) for file_id in (1, 2, 3)),
        make_upload(4, "overlap.csv", EXPORT + "\n"),
        make_upload(5, "a.csv", EXPORT, worker=2),
    ]
    tables = {"time_entries": HISTORY, "inbox_files": files}
    tables_dir = samples.write_tables(tmp_path / "in", CONFIG | tables)
    expected = [(1, 1, "2026-03", 2, 2, 2.0, 2.0, 50.0, 1.0, 3.0, 50.0)]
    assert reporting.withdraw_uploads(spark, tables_dir, out).collect() == expected
    assert get_rewritten_fraction(spark, out, "loaded_entries") < 0.1
    assert get_rewritten_fraction(spark, out, "employee_summary") < 0.1

    with stopped():
        withdrawal.withdraw_files(spark, out, [3])
    assert withdrawal.withdraw_files(spark, out, [1, 2]).collect() == expected
    assert withdrawal.withdraw_files(spark, out, [99]).collect() == []
    input_dfs = (
        read_table(spark, tables_dir, name) for name in ("time_entries", "inbox_files")
    )
    loaded_df = (
        entry_loading.load_inbox(*input_dfs, out)
        .filter("worker_id = 1")
        .orderBy("input_no")
    )
    assert [row.file_id for row in loaded_df.collect()] == [None] * 5 + [3, 3, 4, 4]
    assert Store(spark, out).versions() == [1, 2]
