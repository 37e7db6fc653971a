"""Tests for the inbox queries and jobs against Python reference implementations on the same files."""

from collections import Counter

import pytest

from daybook import Store
from daybook.jobs import entry_loading
from daybook.plans import uploads
from daybook.sources import inbox
from daybook.sources.tables import read_table
from daybook.vocabulary import ENTRY_HEADERS
from tests import by_hand, samples
from tests.comparing import (
    assert_same_rows,
)
from tests.samples import (
    DATE,
    DISTANCE_HEADERS,
    END,
    PROJECT,
    START,
    make_csv,
    make_upload,
    make_workbook,
)

EXPORT = make_csv([DATE, START, END, PROJECT], ["01/03/2026", "08:00", "10:00", "A"])
DISTANCES = make_csv(DISTANCE_HEADERS, ["H", "A", "4"], ["", "", ""])

# Synthetic uploads with unusual layouts, some deliberately malformed.
EDGE_CASE_UPLOADS = [
    make_upload(
        1,
        "Config.xlsx",
        make_workbook({"Projects": [["Active"], ["A"]], "Distances": []}),
    ),
    make_upload(2, "Distance.csv", DISTANCES),
    make_upload(
        3,
        "a.csv",
        make_csv([f" {END}", "x", END], ["1", "2", "3"], ["", "only unknown"]),
    ),
    make_upload(
        4, "b.xlsx", make_workbook({"one": [[], [DATE], ["x"]], "two": [[DATE], ["y"]]})
    ),
    make_upload(5, "c.CSV", EXPORT),
    make_upload(
        6, "Config.xlsx", make_workbook({"Projects": [["Project"], ["old"]]}), team=2
    ),
    make_upload(7, "Config.xlsx", b"PK", team=2),
    make_upload(8, "Config.csv", "Projects\nA", team=3),
    make_upload(
        9,
        "Config Distance.xlsx",
        make_workbook(
            {
                "Settings": [
                    ["Value", "Setting key"],
                    ["H", "Home_Location"],
                    [None, None, "x"],
                ],
                "Projects": [
                    ["x", "Project alias"],
                    ["1", "A", "yes"],
                    ["2", None, "no"],
                ],
            }
        ),
        team=4,
    ),
    make_upload(10, "מיקומים.csv", DISTANCES, team=4),
    make_upload(11, "a.csv", EXPORT, team=4),
    make_upload(12, "a.csv", EXPORT, team=4),
]


@pytest.fixture(scope="module")
def folder(medium_tables, tmp_path_factory):
    rows = {"inbox_files": EDGE_CASE_UPLOADS}
    return samples.write_tables(
        tmp_path_factory.mktemp("inbox"), rows, on_top_of=medium_tables
    )


@pytest.fixture(scope="module")
def files(folder):
    return by_hand.read_inbox(folder)


def test_classify_files(spark, folder, files):
    def is_current(file):
        return (
            file.kind == "entries"
            or by_hand.get_latest_files(files, file.kind)[file.team_id] is file
        )

    expected = [
        (f.file_id, f.team_id, f.kind, f.file_format, is_current(f), f.size)
        for f in files
    ]
    assert_same_rows(uploads.classify_files(spark, folder).collect(), expected)


@pytest.mark.parametrize(
    ("query", "file_format"),
    [(uploads.read_csv_exports, "csv"), (uploads.read_workbook_exports, "xlsx")],
)
def test_export_rows(spark, folder, files, query, file_format):
    expected = by_hand.get_export_rows(
        [file for file in files if file.file_format == file_format]
    )
    assert_same_rows(query(spark, folder).collect(), expected)


def test_chunked_decoding_preserves_results(spark, folder, files):
    labelled_df = inbox.label_files(read_table(spark, folder, "inbox_files"))
    sheets_df = inbox.decode_files(labelled_df, slice_bytes=1500)
    assert_same_rows(
        inbox.export_rows(sheets_df).collect(), by_hand.get_export_rows(files)
    )
    assert inbox.build_file_reports(sheets_df).count() == len(files)


def test_workbook_cells(spark, folder, files):
    expected = [
        (file.file_id, sheet_no, row_no, col_no, name, cell)
        for file in files
        if file.file_format == "xlsx"
        for sheet_no, (name, rows) in enumerate(file.sheets.items(), 1)
        for row_no, cells in rows.items()
        for col_no, cell in enumerate(cells, 1)
        if cell
    ]
    assert_same_rows(uploads.read_workbook_cells(spark, folder).collect(), expected)


def test_ingest_errors(spark, folder, files):
    errors_df = (
        uploads.ingest_errors(spark, folder)
        .filter("detail <> ''")
        .select("file_id", "reason")
    )
    expected = [
        (file.file_id, file.reason)
        for file in files
        if file.reason and file.kind == "entries"
    ]
    assert_same_rows(errors_df.collect(), expected)


def test_export_layouts(spark, folder, files):
    column_by_header = {header: name for name, header in ENTRY_HEADERS.items()}
    file_counts, entry_counts = Counter(), Counter()
    for file in (f for f in files if f.kind == "entries" and not f.reason):
        columns = dict.fromkeys(
            column_by_header[h]
            for h in by_hand.get_headers(file.first_sheet)
            if h in column_by_header
        )
        is_usable = {"date_text", "start_text", "end_text"} <= columns.keys()
        key = file.file_format, ",".join(columns), is_usable
        file_counts[key] += 1
        entry_counts[key] += len(by_hand.get_export_rows([file]))
    expected = [
        (*key[:2], file_counts[key], entry_counts[key], key[2]) for key in file_counts
    ]
    assert_same_rows(uploads.export_layouts(spark, folder).collect(), expected)


@pytest.mark.parametrize(
    ("query", "loops"),
    [
        (uploads.inbox_readiness, by_hand.readiness),
        (uploads.config_book_projects, by_hand.project_rows),
        (uploads.config_book_settings, by_hand.setting_rows),
        (uploads.config_book_distances, by_hand.distance_rows),
    ],
)
def test_config_readers_match_reference(spark, folder, files, query, loops):
    assert_same_rows(query(spark, folder).collect(), loops(files))


def test_load_inbox_numbers_existing_rows_first(spark, folder, files, out):
    existing_rows = sorted(read_table(spark, folder, "time_entries").collect())
    rows = [
        (entry[1], entry[2], entry[0], None, None, *entry[4:])
        for entry in existing_rows
    ]
    rows += [
        (entry[2], entry[3], None, entry[0], entry[1], *entry[4:])
        for entry in by_hand.get_export_rows(files)
    ]
    counts_by_worker, expected = Counter(), []
    for row in rows:
        counts_by_worker[row[:2]] += 1
        expected.append((*row[:2], counts_by_worker[row[:2]], *row[2:]))
    assert_same_rows(uploads.load_inbox(spark, folder, out).collect(), expected)
    assert uploads.load_inbox(spark, folder, out).count() == len(expected)
    assert Store(spark, out).version == 1


def test_load_inbox_incrementally(spark, out):
    existing_df = samples.make_df(
        spark, samples.WORKED_EXAMPLE["time_entries"][:1], "time_entries"
    )
    for file_ids in ([5], [5, 9], [5, 7, 9]):
        files_df = samples.make_df(
            spark,
            [make_upload(file_id, "a.csv", EXPORT) for file_id in file_ids],
            "inbox_files",
        )
        loaded_df = entry_loading.load_inbox(existing_df, files_df, out).select(
            "input_no", "file_id"
        )
        assert sorted(loaded_df.collect()) == list(enumerate([None, *file_ids], 1))
