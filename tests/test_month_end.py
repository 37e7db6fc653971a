"""Tests for month-end close, workbook reissue and configuration export."""

from datetime import datetime
from pathlib import Path

from daybook import Store
from daybook.jobs import entry_loading
from daybook.workspace import stage
from tests import samples
from tests.samples import (
    DATE,
    END,
    PROJECT,
    START,
    make_csv,
    make_entry,
    add_row_ids,
    make_upload,
)

HEADER = [DATE, START, END, PROJECT]
CONFIG = {
    "project_rows": add_row_ids(
        [("A", None, "yes"), (None, None, None), (" B<&>\r", "B", "no")]
    ),
    "setting_rows": add_row_ids(
        [(None, "Home_Location", "H"), (2, "Home_Location", "Elsewhere")]
    ),
    "distance_rows": add_row_ids([("H", "A", "25")]),
}


def make_late_arrival(row: tuple) -> tuple:
    return *row[:3], datetime(2026, 3, 2), *row[4:]


def test_reload_picks_up_new_stored_entries_and_keeps_previous_errors(spark, out):
    entries = [
        make_entry(n, "03/11/2025", "8:00", "9:00", "A", worker=1 + n // 9)
        for n in (5, 9, 7)
    ]
    files = [
        make_upload(1, "a.csv", make_csv(HEADER, ["x"])),
        make_upload(2, "b", ""),
        make_upload(3, "c", ""),
    ]
    for count in (2, 3):
        loaded_df = entry_loading.load_inbox(
            samples.make_df(spark, entries[:count], "time_entries"),
            samples.make_df(spark, files[:count], "inbox_files"),
            out,
        )
    expected = [(1, 1, 5, None), (1, 2, 7, None), (1, 3, None, 1), (2, 1, 9, None)]
    for df in (loaded_df, Store(spark, out)["loaded_entries"]):
        assert sorted(row[1:5] for row in df.collect()) == expected
    assert sorted(
        row.file_id for row in Store(spark, out)["unreadable_files"].collect()
    ) == [2, 3]
