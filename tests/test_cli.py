"""End-to-end CLI tests, from input files on disk to reports."""

import csv
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daybook import Store
from daybook.cli import QUERIES, main
from daybook.sources.inbox import with_bytes
from daybook.sources.uploads import read_upload_tree
from tests import samples
from tests.samples import (
    DATE,
    DISTANCE_HEADERS,
    END,
    PROJECT,
    START,
    make_csv,
    make_workbook,
)


@pytest.fixture
def uploads(tmp_path) -> list[Path]:
    config = {
        "Projects": [["Project", "Map_To", "Active"], ["Mill", None, "כן"]],
        "Settings": [["Key", "Value"], ["Home_Location", "Home"]],
        "Distances": [DISTANCE_HEADERS, ["Home", "Mill", "12.5"]],
    }
    header = [DATE, START, END, PROJECT]
    contents = {
        "Config.xlsx": make_workbook(config),
        "שעות (1).csv": make_csv(
            header, ["2/3/2026", "8:00", "12:00", "Mill"]
        ).encode(),
        "corrected.xlsx": make_workbook(
            {"1": [header, ["2/3/2026", "8:00", "11:00", "Mill"]]}
        ),
    }
    upload_dir = tmp_path / "uploads" / "7" / "42"
    upload_dir.mkdir(parents=True)
    for index, (name, content) in enumerate(contents.items()):
        (upload_dir / name).write_bytes(content)
        os.utime(upload_dir / name, (0, 1_700_000_000 + 45 * index))
    return [upload_dir / name for name in contents]


def test_report_from_single_worker_files(spark, uploads, tmp_path):
    out = str(tmp_path / "my reports")
    assert main(["report", "--out", out, "--files", *map(str, uploads)]) == 0
    (summary,) = Store(spark, out)["run_summary"].collect()
    assert (summary.net_hours, summary.billable_hours, summary.km) == (4, 3, 25)
    assert Path(summary.report_path).is_file()


def test_loads_uploads_in_order_and_reports_misplaced_files(spark, uploads):
    root = uploads[0].parents[2]
    for index, (name, content) in enumerate(
        {"empty.csv": b"", "_march.csv": b"x"}.items()
    ):
        uploads.append(root / "7" / "42" / name)
        uploads[-1].write_bytes(content)
        os.utime(uploads[-1], (0, 1_800_000_000 + index / 10))
    misplaced_paths = [
        root / "top.csv",
        root / "7" / "Config.xlsx",
        root / "7" / "42" / "old" / "a.csv",
    ]
    misplaced_paths[-1].parent.mkdir()
    for path in misplaced_paths:
        path.write_bytes(b"x")
    files_df, misplaced_df = read_upload_tree(spark, str(root))
    sorted_df = with_bytes(files_df).orderBy("file_id")
    actual_df = sorted_df.select("team_id", "worker_id", "file_name", "file_bytes")
    assert actual_df.collect() == [
        (7, 42, path.name, path.read_bytes()) for path in uploads
    ]
    assert {row.uri for row in misplaced_df.collect()} == {
        f"file:{path}" for path in misplaced_paths
    }


def test_downstream_jobs_use_published_config(spark, tmp_path, out):
    imports = samples.add_row_ids([("Depot", "Home", "6")])
    rows = {**samples.WORKED_EXAMPLE, "distance_imports": imports}
    table_args = ["--tables", samples.write_tables(tmp_path / "in", rows)]
    config_dir = str(tmp_path / "config")
    main(["run", "repair-distances", *table_args, "--out", config_dir])
    main(["run", "summary", *table_args, "--store", config_dir, "--out", out])
    main(
        [
            "show",
            out,
            "employee_summary",
            "--save",
            str(tmp_path / "csv"),
            "--format",
            "csv",
        ]
    )
    (november_csv,) = (tmp_path / "csv" / "work_month=2025-11").glob("*.csv")
    records = csv.DictReader(november_csv.read_text().splitlines())
    assert [record["km"] for record in records if record["is_total"] == "true"] == [
        "195.0"
    ]


def test_stream_and_show(spark, tmp_path, out, capsys):
    entries = samples.make_arrow_table(
        samples.WORKED_EXAMPLE["time_entries"], "time_entries"
    )
    (tmp_path / "in").mkdir()
    pq.write_table(entries, tmp_path / "in" / "first.parquet")
    main(
        ["stream", "arrival-quality", "--arrivals", str(tmp_path / "in"), "--out", out]
    )
    main(["show", out, "arrival_quality"])
    assert "|1|2026-01-01|16|2|14|59|" in capsys.readouterr().out.replace(" ", "")


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
