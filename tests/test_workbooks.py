"""Tests for the contents, formatting and formulas of exported workbooks."""

import io
import random
import re
import tracemalloc
import zipfile
from pathlib import Path
from string import ascii_uppercase
from xml.etree import ElementTree

import pyarrow as pa
import pytest

from daybook import Store
from daybook.operators import reports
from daybook.plans import reporting
from tests import samples

NOVEMBER_REPORT_PATH = "workbooks/v1/1/1/Report_2025-11.xlsx"


def read_workbook_rows(path) -> dict[str, list[list]]:
    sheets = samples.parse_sheets(Path(path).read_bytes(), "xlsx")
    return {name: [cells for _, cells in rows] for name, rows in sheets}


def parse_sheet_xml(path) -> list[ElementTree.Element]:
    with zipfile.ZipFile(path) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    return [tree for name, tree in parts.items() if "worksheets/" in name]


def test_sheet_names_are_unique_ignoring_case(spark):
    projects = ["ΟΔΟΣ", "οδοσ", "Site", "site", "(site)", "[]", "סיכום מפורט", "Plain"]
    billable_df = samples.make_df(
        spark, [(name,) for name in projects], "project string"
    ).selectExpr(
        "*",
        "1 team_id",
        "1 worker_id",
        "'2025-11' work_month",
        "DATE'2025-11-03' work_date",
    )
    sheets = reports.ledger_sheet_names(billable_df).collect()
    assert [row.sheet_name for row in sheets if not row.needs_suffix] == ["Plain"]
    assert len({row.sheet_name.casefold() for row in sheets}) == len(projects)


def test_workbook_failure_is_isolated_and_rerun_succeeds(
    spark, worked_example, out, blocked
):
    with blocked("1/1/Report_2025-11.xlsx"):
        written_df = reporting.export_workbooks(spark, worked_example, out)
    assert {row.work_month for row in written_df.collect()} == {"2025-12"}
    (failure,) = Store(spark, out)["failed_workbooks"].collect()
    assert failure.work_month == "2025-11"

    november_path = Path(out, NOVEMBER_REPORT_PATH.replace("v1", "v2"))
    reporting.export_workbooks(spark, worked_example, out)
    assert Store(spark, out)["failed_workbooks"].isEmpty()
    assert len(list(november_path.parent.iterdir())) == 2

    workbook = read_workbook_rows(november_path)
    client, detailed, employee, travel, alpha, _ = workbook.values()
    assert list(workbook)[3:] == ["סיכום נסיעות", "Alpha", "Beta"]
    assert client[0] == ["תאריך", "Alpha", "Beta"]
    assert client[2] == ["2025-11-04 00:00:00", None, "3.5"]
    assert detailed[0] == [
        "תאריך",
        "כניסה",
        "יציאה",
        "Alpha",
        "Beta",
        "הפסקות",
        'סה"כ',
        'ק"מ',
    ]
    assert detailed[1][1:] == [
        "08:00:00",
        "17:00:00",
        "5.5",
        "3.5",
        "0.5",
        "10.0",
        "63.0",
    ]
    assert employee[4][1:] == ["19:00:00", "21:00:00", None, "4.0"]
    assert employee[-1] == ["Total", None, None, "1.0", "-1.0", "183.0"]
    assert travel[3][1:] == ["Home -> Alpha -> Home", "50.0"]
    assert alpha[-1] == ["Total", None, None, None, "-14.5"]
    for tree in parse_sheet_xml(november_path):
        assert tree.find(".//{*}sheetView").get("rightToLeft") == "1"
        assert tree.find(".//{*}f") is None


def evaluate_formula(formula: str, values: dict[str, float]) -> float:
    if sum_match := re.fullmatch(r"SUM\(([A-Z]+)2:\1(\d+)\)", formula):
        return sum(
            values.get(f"{sum_match[1]}{row}", 0)
            for row in range(2, int(sum_match[2]) + 1)
        )
    duration_match = re.fullmatch(r"\((\w+)-(\w+)\)\*24(?:-(\w+))?(?:\+(.+))?", formula)
    end, start, break_hours = (
        values.get(address, 0) for address in duration_match.groups()[:3]
    )
    return (end - start) * 24 - break_hours + float(duration_match[4] or 0)


def test_live_workbook_with_many_projects_and_long_notes(spark, tmp_path, out):
    notes = "😀 made up\r\n" * 4000 + "end"
    projects = [f"P{number:02}" for number in range(30)]
    tables = dict(samples.WORKED_EXAMPLE)
    tables["project_rows"] = samples.add_row_ids(
        [(p, None, "yes") for p in [*projects, "Alpha"]]
    )
    tables["time_entries"] = [
        *tables["time_entries"],
        samples.make_entry(50, "11/11/2025", "9:00", "9:00", "P00", notes=notes),
        samples.make_entry(51, "12/11/2025", "9:00", "9:01", "P00", notes="bell\a"),
        *(
            samples.make_entry(100 + n, "10/11/2025", f"8:{n}", "9:00", projects[n])
            for n in range(30)
        ),
    ]
    reporting.export_live_workbooks(
        spark, samples.write_tables(tmp_path / "in", tables), out
    )

    formula_cells = []
    for tree in parse_sheet_xml(Path(out, NOVEMBER_REPORT_PATH)):
        cells = {cell.get("r"): cell for cell in tree.iterfind(".//{*}c")}
        values = {
            address: float(cell.findtext("{*}v", "0"))
            for address, cell in cells.items()
        }
        formulas = {
            address: text
            for address, cell in cells.items()
            if (text := cell.findtext("{*}f"))
        }
        for address, formula in formulas.items():
            assert evaluate_formula(formula, values) == pytest.approx(values[address])
        formula_cells.append(set(formulas))
    assert {"AJ2", "AK10"} <= formula_cells[1]
    assert formula_cells[2] == {f"E{row}" for row in range(2, 11)} | {"D10", "F10"}

    ledger = read_workbook_rows(Path(out, NOVEMBER_REPORT_PATH))["P00"]
    assert ledger[2][3] + "".join(ledger[2][5:]) == notes
    assert all(len(cell.encode("utf-16-le")) <= 2 * 32767 for cell in ledger[2])
    assert ledger[3][3] == "bell_x0007_"
