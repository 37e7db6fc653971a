"""Test file skipping, column pruning and input splits. Files are synthetic, some deliberately corrupt."""

import os
import random

import pytest
from pyspark.sql.functions import size

from daybook.sources import inbox, split_csv
from daybook.sources.uploads import read_files, read_upload_tree
from daybook.workspace import stage
from tests import samples
from tests.comparing import assert_same_frames
from tests.samples import BOM, DATE, PROJECT, make_csv, make_upload, make_workbook

EXPORT = [
    [f" {DATE}", "private", PROJECT],
    ["1/3/2026", "secret", "A"],
    [None, "secret"],
]


@pytest.fixture
def books(spark):
    config = {"Notes": [["secret"]], "Projects": [["Project", "x.y"], ["A", "1"]]}
    files = [
        make_upload(
            1, "a.xlsx", make_workbook({"March": EXPORT, "Notes": [["secret"]]})
        ),
        make_upload(
            2, "b.xlsx", make_workbook({"March": EXPORT, "Notes": "<row><c></row>"})
        ),
        make_upload(
            3, "c.csv", make_csv(*([cell or "" for cell in row] for row in EXPORT))
        ),
        make_upload(4, "Config.xlsx", make_workbook(config)),
        make_upload(5, "Config.xlsx", make_workbook({"Notes": [["secret"]]}), team=2),
    ]
    return samples.make_df(spark, files, "inbox_files")


def test_decoder_validates_but_prunes_unused_sheets_and_columns(books):
    sheets_df = stage(inbox.decode_current(books))
    assert "secret" not in str(sheets_df.collect())
    actual = sorted(
        sheets_df.select("file_id", "sheet_name", "reason", "is_first").collect()
    )
    assert [row[:3] for row in actual] == [
        (1, "March", None),
        (2, None, "bad_workbook"),
        (3, "", None),
        (4, "Projects", None),
        (5, None, None),
    ]
    assert all(row.is_first for row in actual)
    export_df = (
        inbox.export_rows(sheets_df)
        .filter("file_id = 1")
        .select("date_text", "project")
    )
    assert export_df.collect() == [("1/3/2026", "A"), (None, None)]
    assert inbox.decode_current(books, rows=False).filter(size("rows") > 0).isEmpty()


def test_read_sheet_by_name(books):
    selected_df = inbox.read_sheet(books, "Projects", ["x.y", "absent"])
    assert selected_df.columns[2:] == ["x.y", "absent"] and selected_df.collect() == [
        (4, 1, "1", None)
    ]
    cells = sorted(inbox.read_sheet(books, "Notes").collect())
    assert cells == [
        (*sheet_key, 1, 1, "Notes", "secret") for sheet_key in [(1, 2), (4, 1), (5, 1)]
    ]


def test_superseded_files_on_disk_are_never_opened(spark, tmp_path):
    upload_dir = tmp_path / "1" / "1"
    upload_dir.mkdir(parents=True)
    names = [
        "old Config.xlsx",
        "old Distance.csv",
        "Config.xlsx",
        "Distance.csv",
        "gone.csv",
    ]
    for mtime_offset, name in enumerate(names):
        (upload_dir / name).write_bytes(
            b"a,b" if name.endswith("csv") else make_workbook({"Projects": []})
        )
        os.utime(upload_dir / name, (0, 1_700_000_000 + mtime_offset))
    files_df, _ = read_upload_tree(spark, str(tmp_path))
    # Replace the superseded files with directories, so opening one would fail the job.
    for name in (*names[:2], "gone.csv"):
        (upload_dir / name).unlink()
    for name in names[:2]:
        (upload_dir / name).mkdir()
    assert inbox.classify_files(files_df).filter("size_bytes = 3").count() == 3
    decoded_rows = (
        inbox.decode_current(files_df).select("file_name", "reason").collect()
    )
    assert dict(decoded_rows) == {
        "Config.xlsx": None,
        "Distance.csv": None,
        "gone.csv": "empty",
    }


def decode_split_and_whole(spark, paths, read_options=None):
    files_df = inbox.label_files(read_files(spark, list(map(str, paths))))
    return [
        stage(inbox.decode_files(files_df, read_options, whole_file_bytes=limit))
        for limit in (0, 1 << 30)
    ]


def assert_split_matches_whole(split_df, whole_df):
    assert_same_frames(*map(inbox.workbook_cells, (split_df, whole_df)))
    assert_same_frames(
        *(inbox.build_file_reports(df).drop("detail") for df in (split_df, whole_df))
    )
    assert_same_frames(*map(inbox.export_rows, (split_df, whole_df)))


def test_large_csv_is_split_across_tasks(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(3)
    notes = [
        "",
        "plain",
        '5" pipe',
        '"a,\r\n""b""\n\n"x',
        '"\n1/3/2026,looks like,a row\n"',
        '""',
    ]
    rows = [[f"{n}/3/2026", rng.choice(notes), rng.choice(notes)] for n in range(4000)]
    rows[1234][2] = '"' + "a cell longer than a split\n" * 2000 + '"'
    path = tmp_path / "שעות [1]+%20.csv"
    path.write_bytes((BOM + make_csv([DATE, "other", PROJECT], [], *rows)).encode())
    split_df, whole_df = decode_split_and_whole(
        spark, [path], inbox.READ_OPTIONS_BY_KIND
    )
    assert_split_matches_whole(split_df, whole_df)
    assert split_df.count() == 5 and inbox.export_rows(split_df).count() == len(rows)
    assert (
        split_csv._read_lines(split_df, [str(path)]).select("split").distinct().count()
        > 8
    )


def test_split_read_matches_whole_file_read_for_arbitrary_text(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "24",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(5)
    tokens = ['"', '"', '""', ",", "\n", "\n", "\r\n", "\r", "a", "ש", " "]
    texts = ["a,b,c,d\n" + "".join(rng.choices(tokens, k=n % 30)) for n in range(90)]
    texts += [
        BOM,
        BOM + "\r\n",
        "\r\r\n",
        "a\r",
        BOM + "a\n\r",
        "a,,\n,,b",
        ",\n,,",
        '""',
        "",
    ]
    contents = {f"{n}.csv": text.encode() for n, text in enumerate(texts)}
    contents |= {"latin.csv": b'a\n"\xe9', "_hidden.csv": b"a\nb", "12:30.csv": b"a\nb"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    split_df, whole_df = decode_split_and_whole(
        spark, [tmp_path / name for name in [*contents, "1.csv"]]
    )
    assert_split_matches_whole(split_df, whole_df)
    assert {row.reason for row in split_df.collect()} == {
        None,
        "empty",
        "bad_csv",
        "bad_encoding",
    }
