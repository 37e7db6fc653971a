"""Synthetic input rows and files for the tests, many of them deliberately malformed."""

from __future__ import annotations

import io
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from daybook.sources.formats import read_file
from daybook.sources.tables import SCHEMAS

OUTSIDE = "מחוץ לשעות העבודה"
NO_TRAVEL = "ללא נסיעה"
DATE = "תאריך"
START = "שעת התחלה"
END = "שעת סיום"
PROJECT = "פרויקט"
DISTANCE_HEADERS = ["מיקום א'", "מיקום ב'", 'מרחק (ק"מ)']
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"
NO_BREAK = "\N{NO-BREAK SPACE}"
BOM = "\N{BYTE ORDER MARK}"
PAIRS_SCHEMA = "team_id long, place_a string, place_b string, metres long"
RECEIVED_AT = datetime(2026, 1, 1)

_ARROW_TYPES = {
    "long": pa.int64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows. `schema` is an input table name or a DDL string."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[dtype])
            for (name, dtype), values in zip(fields, columns)
        }
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_tables(
    output_dir: Path, rows_by_table: dict[str, list], on_top_of: str | None = None
) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        table = make_arrow_table(rows_by_table.get(name, []), name)
        if on_top_of:
            base_table = pq.read_table(f"{on_top_of}/{name}.parquet").cast(table.schema)
            table = pa.concat_tables([base_table, table])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_entry(
    entry_id,
    day,
    start,
    end,
    project,
    breaks=None,
    tags=None,
    *,
    worker=1,
    text=None,
    notes=None,
) -> tuple:
    return (
        entry_id,
        1,
        worker,
        RECEIVED_AT,
        day,
        start,
        end,
        project,
        text,
        breaks,
        notes,
        tags,
    )


def add_row_ids(rows: list[tuple], team: int = 1) -> list[tuple]:
    return [(row_id, team, *row) for row_id, row in enumerate(rows, 1)]


WORKED_EXAMPLE = {
    "time_entries": [
        make_entry(1, "03/11/2025", "08:00", "09:00", "Gamma"),
        make_entry(2, "03/11/2025", "09:00", "12:00", "Alpha", "0:30"),
        make_entry(3, "03/11/2025", "12:00", "13:00", "A-old"),
        make_entry(4, "03/11/2025", "13:30", "17:00", "Beta"),
        make_entry(
            5, "03/11/2025", "20:00", "21:30", "Alpha", None, f"{OUTSIDE}, {NO_TRAVEL}"
        ),
        make_entry(6, "04/11/2025", "09:00", "12:00", "Alpha", "0:15"),
        make_entry(7, "04/11/2025", "09:00", "12:30", "Beta", "0:15"),
        make_entry(8, "05/11/2025", "22:00", "02:00", "Alpha"),
        make_entry(
            9, "06/11/2025", "19:00", "21:00", "Beta", None, f"{OUTSIDE}, {NO_TRAVEL}"
        ),
        make_entry(10, "07/11/2025", "08:00", "10:00", "Delta"),
        make_entry(11, "07/11/2025", "10:00", "11:00", "Backend"),
        make_entry(12, "07/11/2025", "00:00", "23:00", "Total"),
        make_entry(13, "n/a", "08:00", "09:00", "Alpha"),
        make_entry(14, "07/11/2025", "14:00", None, "Alpha"),
        make_entry(15, "01/12/2025", "09:00", "10:00", "בית"),
        make_entry(16, "02/12/2025", "09:00", "11:00", None),
    ],
    "project_rows": add_row_ids(
        [
            ("Alpha", None, "yes"),
            ("Beta", None, "1"),
            ("Gamma", None, "no"),
            ("A-old", "Alpha", "no"),
            ("Delta", "Depot", "yes"),
        ]
    ),
    "setting_rows": add_row_ids(
        [(None, "Home_Location", "Home"), (None, "Ignore_Keywords", "Total")]
    ),
    "distance_rows": add_row_ids(
        [
            ("Home", "Alpha", "25"),
            ("Alpha", "Beta", "15"),
            ("Beta", "Home", "30"),
            ("Home", "Gamma", "10"),
            ("Gamma", "Alpha", "7"),
            ("Alpha", "Gamma", "8"),
        ]
    ),
}

_PLAIN_NAMES = ["A", "B", "C", "D", "E", "a"]
_EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        " A\t",
        f"{ZERO_WIDTH} A",
        f"B {BOM}",
        f"{NO_BREAK}C",
        "בית",
        "הבית",
    ),
    *(
        "Backend",
        "total",
        "x''y",
        'x"y',
        "x``y",
        "a -> b",
        "two\nlines",
        "KM post",
        "nan",
        "[?]",
    ),
    *(
        "(draft",
        "tmp1",
        "ΟΔΟΣ",
        "οδοσ",
        "😀",
        "\N{FULLWIDTH TILDE}",
        "סיכום מפורט",
        "R&D <1>",
    ),
    *(
        "a name that is longer than thirty: one",
        "a name that is longer than thirty: two",
    ),
]
_DATES = [
    "30/11/2025",
    "1.12.2025",
    "2025-12-01 08:00",
    "31-12-2025",
    "01/01/2026",
    "2/2/2026",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "31/02/2025",
    "1/1/1678",
    "1/1/1677",
    "2261-12-31",
    "1/1/26",
    "2026-1-1",
]
_TIMES = [
    "08:00",
    "9:00",
    "0.375",
    "09:00:30",
    "12:00",
    "17:30",
    "22:00",
    "00:00",
    "2:00",
]
_EDGE_CASE_TIMES = [
    None,
    "25:00",
    "8",
    "-0.5",
    "9:5:77",
    "2025-01-01 23:59:59",
    f"{NO_BREAK}7:00\n",
]
_BREAKS = [
    None,
    None,
    "0:30",
    "-1:30",
    "1 : 2 : 3",
    "nu0:1ll",
    "null0:25",
    "30",
    "999999:0",
]
_KEYWORDS = [
    None,
    "",
    ",",
    "Total",
    "(draft",
    r"^tmp\d$, οδος",
    "x``y,e",
    "[",
    f"{ZERO_WIDTH} ,D",
]
_KMS = [
    "5",
    "7.25",
    "12",
    '3 ק"מ',
    "120",
    "0",
    "-4",
    "0.0005",
    "1,5",
    "far",
    None,
    " ",
    "1e3",
]


def generate_edge_case_rows(
    num_teams: int = 14, seed: int = 7
) -> dict[str, list[tuple]]:
    """Generate random team data from low-cardinality names, dates and times to force collisions."""
    rng = random.Random(seed)
    rows: dict[str, list[tuple]] = {name: [] for name in SCHEMAS}

    def weighted_choice(
        common_values: list, edge_cases: list, common_probability: float = 0.85
    ):
        return rng.choice(
            common_values if rng.random() < common_probability else edge_cases
        )

    def generate_name():
        return weighted_choice(_PLAIN_NAMES, _EDGE_CASE_NAMES, 0.5)

    def generate_project():
        return (
            generate_name(),
            weighted_choice([None], [generate_name()], 0.6),
            weighted_choice(["YES"], [" 1"]),
        )

    def generate_distance():
        return generate_name(), generate_name(), rng.choice(_KMS)

    def generate_setting():
        worker = rng.choice([None, None, 1, 2])
        home = (
            rng.choice(["Home_Location", " Home_Location", "home_location"]),
            generate_name(),
        )
        return worker, *rng.choice(
            [home, home, ("Ignore_Keywords", rng.choice(_KEYWORDS))]
        )

    def generate_time_entry():
        return (
            rng.randint(1, 3),
            datetime(2026, 3, 1) + timedelta(hours=rng.randint(-2000, 300)),
            weighted_choice(_DATES, _EDGE_CASE_DATES),
            weighted_choice(_TIMES, _EDGE_CASE_TIMES),
            weighted_choice(_TIMES, _EDGE_CASE_TIMES),
            generate_name(),
            rng.choice([None, " fix\r\npump", "phone call"]),
            rng.choice(_BREAKS),
            rng.choice([None, "", "<&> 😀 "]),
            rng.choice(
                [None, None, None, OUTSIDE, NO_TRAVEL, f"{NO_TRAVEL};{OUTSIDE}"]
            ),
        )

    row_factories = {
        "time_entries": (200, generate_time_entry),
        "project_rows": (40, generate_project),
        "project_renames": (3, lambda: (generate_name(), generate_name())),
        "setting_rows": (6, generate_setting),
        "distance_rows": (60, generate_distance),
        "distance_imports": (25, generate_distance),
    }
    for team in range(-2, num_teams - 2):
        for table, (max_rows, make_row) in row_factories.items():
            row_count = rng.choice([0, max_rows // 4, max_rows, max_rows, max_rows])
            rows[table] += [(team, *make_row()) for _ in range(row_count)]
        kms = [None, 0.0, 2.5, -1.0, 1e7, float("nan"), float("inf")]
        rows["pair_requests"] += 2 * [
            (team, generate_name(), generate_name(), rng.choice(kms)) for _ in range(8)
        ]
    uploads = [
        ("a.csv", "x"),
        ("b.csv", "x"),
        ("Distance.csv", "x"),
        ("a.csv", ""),
        ("a.csv", ""),
    ]
    rows["inbox_files"] = [
        make_upload(file_id, *file) for file_id, file in enumerate(uploads)
    ]
    for table in row_factories:
        ids = rng.sample(range(-400_000, 400_000), len(rows[table]))
        rows[table] = [(row_id, *row) for row_id, row in zip(ids, rows[table])]
    return rows


def make_upload(
    file_id: int, name: str, data: bytes | str, team: int = 1, worker: int = 1
) -> tuple:
    return (
        file_id,
        team,
        worker,
        RECEIVED_AT,
        name,
        data.encode() if isinstance(data, str) else data,
    )


def parse_sheets(
    data: bytes, file_format: str
) -> list[tuple[str, list[tuple[int, list]]]]:
    """Parse a file into sheets, with each row as a dense list ending at its last value."""

    def to_dense_row(cells: dict[int, str]) -> list[str | None]:
        return [cells.get(column) for column in range(1, max(cells, default=0) + 1)]

    sheets = read_file(data, file_format)
    return [
        (sheet.name, [(row_no, to_dense_row(cells)) for row_no, cells in sheet.rows])
        for sheet in sheets
    ]


def make_csv(*rows: list[str]) -> str:
    return "".join(",".join(row) + "\r\n" for row in rows)


_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_workbook(
    sheets: dict[str, list | str], shared: str = "", styles: str = "", options: str = ""
) -> bytes:
    """Build an XLSX file from rows of strings or raw XML. Sheet parts are numbered in reverse order."""

    def build_sheet_xml(rows: list | str) -> str:
        if isinstance(rows, str):
            return rows
        format_cell = '<c t="inlineStr"><is><t>{}</t></is></c>'.format
        xml_rows = (
            "".join(format_cell(escape(value or "")) for value in row) for row in rows
        )
        return "".join(f"<row>{xml_row}</row>" for xml_row in xml_rows)

    def build_relationships_xml(targets: dict[str, tuple[str, str]]) -> str:
        relationships = "".join(
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        return f"<Relationships>{relationships}</Relationships>"

    sheet_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="t{n}"/>'
        for name, n in sheet_numbers.items()
    )
    targets = {
        f"t{n}": ("worksheet", f"/xl/worksheets/sheet{n}.xml")
        for n in sheet_numbers.values()
    }
    targets |= {
        "s": ("sharedStrings", "sharedStrings.xml"),
        "y": ("styles", "styles.xml"),
    }
    parts = {
        "_rels/.rels": build_relationships_xml(
            {"w": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{options}<sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(targets),
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared}</sst>",
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}>{styles}</styleSheet>",
    }
    for name, sheet_no in sheet_numbers.items():
        content = f"<worksheet {_MAIN_XMLNS}><sheetData>{build_sheet_xml(sheets[name])}</sheetData></worksheet>"
        parts[f"xl/worksheets/sheet{sheet_no}.xml"] = content
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for part, content in parts.items():
            archive.writestr(part, content)
    return buffer.getvalue()
