"""Tests for merging distance files into config workbooks. Some files are deliberately malformed."""

import zipfile
from pathlib import Path

from daybook import Store
from daybook.cli import main
from daybook.jobs import book_merging
from tests import samples
from tests.samples import make_upload, make_workbook

PROJECTS = '<row><c t="str"><f>"A"</f><v>A</v></c></row>'
CONFIG = make_workbook(
    {"Projects": PROJECTS, "Distances": [["old", "rows"]] * 9, "Empty": []}
)
DISTANCES = 'from,to,km\n H<&>,"A\r\nB",\n,,7\n'
UPLOADS = {
    1: {
        "old Distance.csv": "never,read",
        "Config.xlsx": CONFIG,
        "Distance.csv": DISTANCES,
    },
    2: {
        "Config.xlsx": make_workbook({"Projects": []}),
        "Distance.xlsx": make_workbook(
            {"x": '<row r="4"><c r="AB4"><v>7</v></c></row>', "y": [["z"]]}
        ),
    },
    3: {"Config.xlsx": CONFIG, "Distance.csv": '"never closed'},
    4: {"Config.xlsx": CONFIG, "Distance.csv": "x" * 40_000},
    5: {
        "Config.xlsx": make_workbook({"Projects": [], "DISTANCES": []}),
        "Distance.csv": DISTANCES,
    },
    6: {"Config.xlsx": CONFIG},
    7: {"Config.xlsx": b"PK", "Distance.csv": DISTANCES},
    8: {"march.csv": "a"},
}


def make_inbox_df(spark, teams):
    uploads = [
        (name, data, team) for team in teams for name, data in UPLOADS[team].items()
    ]
    return samples.make_df(
        spark,
        [make_upload(n, *upload) for n, upload in enumerate(uploads)],
        "inbox_files",
    )


def sheets(path: str) -> list:
    return samples.parse_sheets(Path(path).read_bytes(), "xlsx")


def test_merges_distance_files_and_reports_failures(spark, out, tmp_path):
    merged_df = book_merging.merge_distance_files(make_inbox_df(spark, UPLOADS), out)
    workbooks = {row.team_id: row for row in merged_df.collect()}
    assert {team: row.is_merged for team, row in workbooks.items()} == {
        n: n < 3 for n in range(1, 6)
    }
    for team, workbook in workbooks.items():
        assert Path(workbook.backup_path).read_bytes() == UPLOADS[team]["Config.xlsx"]
        assert workbook.is_merged == (workbook.book_path != workbook.backup_path)
    distance_rows = [
        (1, ["from", "to", "km"]),
        (2, [" H<&>", "A\r\nB"]),
        (3, [None, None, "7"]),
    ]
    expected_team_1 = [
        ("Projects", [(1, ["A"])]),
        ("Distances", distance_rows),
        ("Empty", []),
    ]
    assert sheets(workbooks[1].book_path) == expected_team_1
    expected_team_2 = [("Projects", []), ("Distances", [(4, [None] * 27 + ["7"])])]
    assert sheets(workbooks[2].book_path) == expected_team_2
    with zipfile.ZipFile(workbooks[1].book_path) as archive:
        content = b"".join(map(archive.read, archive.namelist()))
    assert PROJECTS.encode() in content and b">old<" not in content
    assert (
        book_merging.read_workbook_cells(
            merged_df.filter("team_id = 1"), "Distances"
        ).count()
        == 6
    )
    assert dict(Store(spark, out)["teams_not_merged"].drop("detail").collect()) == {
        3: "bad_distances",
        4: "too_large",
        5: "sheet_name_taken",
        6: "no_distances",
        7: "bad_config",
        8: "no_config",
    }

    (tmp_path / "Distance.csv").write_bytes(DISTANCES.encode())
    rerun_paths = [workbooks[1].book_path, str(tmp_path / "Distance.csv")]
    assert main(["merge-distances", "--out", out, "--files", *rerun_paths]) == 0
    assert (
        sheets(Store(spark, out)["merged_config_books"].first().book_path)
        == expected_team_1
    )


def test_failed_write_keeps_previous_workbook(spark, out, blocked):
    files_df = make_inbox_df(spark, [1, 2])
    first_run = sorted(book_merging.merge_distance_files(files_df, out).collect())
    with blocked("1/Config.xlsx"):
        second_run = sorted(book_merging.merge_distance_files(files_df, out).collect())
    assert (
        second_run[0] == first_run[0]
        and second_run[1].book_path != first_run[1].book_path
    )
    assert Store(spark, out)["teams_not_merged"].first()[:2] == (1, "write_failed")
