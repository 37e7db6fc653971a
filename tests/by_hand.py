"""Pure-Python reference implementations of the inbox readers, processing one file at a time."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow.parquet as pq

from daybook.sources.formats import UnreadableFileError
from daybook.vocabulary import ENTRY_HEADERS
from tests.samples import parse_sheets


@dataclass
class File:
    file_id: int
    team_id: int
    worker_id: int
    name: str
    size: int
    kind: str
    file_format: str
    reason: str | None
    sheets: dict[str, dict[int, list]]

    @property
    def first_sheet(self) -> dict[int, list]:
        return next(iter(self.sheets.values()), {})


def read_inbox(data_dir: str) -> list[File]:
    files = []
    for row in (
        pq.read_table(f"{data_dir}/inbox_files.parquet").sort_by("file_id").to_pylist()
    ):
        name, data = row["file_name"], row["file_bytes"]
        kind = "distances" if "Distance" in name or "מיקומים" in name else "entries"
        kind_and_format = "config" if "Config" in name else kind, (
            "csv" if name.endswith("csv") else "xlsx"
        )
        try:
            parse_result = None, {
                sheet_name: dict(rows)
                for sheet_name, rows in parse_sheets(data, kind_and_format[1])
            }
        except UnreadableFileError as exc:
            parse_result = exc.args[0], {}
        ids = row["file_id"], row["team_id"], row["worker_id"]
        files.append(File(*ids, name, len(data), *kind_and_format, *parse_result))
    return files


def get_latest_files(files: list[File], kind: str) -> dict[int, File]:
    return {file.team_id: file for file in files if file.kind == kind}


def get_valid_config_workbooks(files: list[File]) -> list[File]:
    return [
        workbook
        for workbook in get_latest_files(files, "config").values()
        if "Projects" in workbook.sheets
    ]


def get_headers(sheet: dict[int, list]) -> list[str]:
    return [(cell or "").strip() for cell in sheet.get(1, [])]


def get_data_rows(sheet: dict[int, list], columns: list[int | None]) -> list[tuple]:
    return [
        (row_no - 1, *(dict(enumerate(cells)).get(column) for column in columns))
        for row_no, cells in sheet.items()
        if row_no > 1
    ]


def get_export_rows(files: list[File]) -> list[tuple]:
    rows = []
    for file in (f for f in files if f.kind == "entries"):
        headers = get_headers(file.first_sheet)
        columns = [
            headers.index(header) if header in headers else None
            for header in ENTRY_HEADERS.values()
        ]
        for row_no, *cells in get_data_rows(file.first_sheet, columns):
            rows.append((file.file_id, row_no, file.team_id, file.worker_id, *cells))
    return rows


def readiness(files: list[File]) -> list[tuple]:
    rows = []
    for team_id in {file.team_id for file in files}:
        workbook = get_latest_files(files, "config").get(team_id)
        export_count = sum(
            f.team_id == team_id and f.kind == "entries" and not f.reason for f in files
        )
        if not workbook:
            status = "no_config"
        elif "Projects" not in workbook.sheets:
            status = "bad_config"
        elif "Distances" not in workbook.sheets and team_id not in get_latest_files(
            files, "distances"
        ):
            status = "no_distances"
        else:
            status = "ready" if export_count else "no_entries"
        rows.append((team_id, workbook and workbook.file_id, export_count, status))
    return rows


def match_column_roles(
    sheet: dict[int, list], role_keywords: list[tuple[str, ...]]
) -> dict[int, int]:
    column_by_role = {}
    for column, header in enumerate(get_headers(sheet)):
        matching_roles = [
            i
            for i, keywords in enumerate(role_keywords)
            if any(keyword in header.lower() for keyword in keywords)
        ]
        column_by_role.update({role: column for role in matching_roles[:1]})
    return column_by_role


def project_rows(files: list[File]) -> list[tuple]:
    role_keywords = [
        ("project", "פרויקט", "שם"),
        ("map", "alias", "מיפוי"),
        ("active", "פעיל", "לכלול"),
    ]
    rows = []
    for workbook in get_valid_config_workbooks(files):
        sheet = workbook.sheets["Projects"]
        default_active_column = (
            2 if any(len(cells) > 2 for cells in sheet.values()) else None
        )
        columns = list(
            (
                {0: 0, 1: None, 2: default_active_column}
                | match_column_roles(sheet, role_keywords)
            ).values()
        )
        always_active = columns[2] in (None, columns[0])
        for row_no, project, map_to, active in get_data_rows(sheet, columns):
            if project:
                rows.append(
                    (
                        workbook.team_id,
                        row_no,
                        project,
                        map_to,
                        "yes" if always_active else active,
                    )
                )
    return rows


def setting_rows(files: list[File]) -> list[tuple]:
    rows = []
    for workbook in get_valid_config_workbooks(files):
        sheet = workbook.sheets.get("Settings", {})
        columns = {0: 0, 1: 1} | match_column_roles(
            sheet, [("key",), ("value", "setting", "ערך")]
        )
        rows += [
            (workbook.team_id, *row)
            for row in get_data_rows(sheet, list(columns.values()))
            if any(row[1:])
        ]
    return rows


def distance_rows(files: list[File]) -> list[tuple]:
    rows = []
    for workbook in get_valid_config_workbooks(files):
        source, sheet = workbook, workbook.sheets.get("Distances")
        if sheet is None:
            source = get_latest_files(files, "distances").get(workbook.team_id)
            sheet = source.first_sheet if source else {}
        columns = [
            next(
                (i for i, header in enumerate(get_headers(sheet)) if keyword in header),
                None,
            )
            for keyword in ("מיקום א", "מיקום ב", "מרחק")
        ]
        for row_no, *cells in get_data_rows(sheet, columns):
            if None not in columns and any(cells):
                rows.append((workbook.team_id, row_no, source.file_id, *cells))
    return rows
