"""Tests for parsing individual files into cells. Files are synthetic, some deliberately corrupted."""

import csv
import io
import tracemalloc

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.sources import formats
from daybook.sources.formats import UnreadableFileError, read_file
from tests.samples import BOM, parse_sheets, make_workbook


def parse_csv_rows(data: bytes) -> list[tuple]:
    (sheet,) = read_file(data, "csv")
    return list(sheet.rows)


def to_sparse_rows(rows: list[list]) -> list[tuple]:
    cells = (
        {column: value for column, value in enumerate(row, 1) if value} for row in rows
    )
    return list(enumerate(cells, 1))


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (f"{BOM}a,b\r\n\r\n1,\n\n2", [["a", "b"], ["1", None], ["2"]]),
        ('a,b\n"x,""y""\r\nz",5"\n', [["a", "b"], ['x,"y"\r\nz', '5"']]),
        ('a\n""\n \n', [["a"], [None], [" "]]),
        ('a,b\n"x"y, "z"', [["a", "b"], ["xy", ' "z"']]),
        ("a,b\nx\ry,", [["a", "b"], ["x\ry", None]]),
        ("a\n" + "x" * 300_000, [["a"], ["x" * 300_000]]),
    ],
    ids=[
        "blank lines",
        "quoting",
        "quoted blank",
        "stray quotes",
        "lone return",
        "long cell",
    ],
)
def test_csv_syntax(content, expected):
    assert parse_csv_rows(content.encode()) == to_sparse_rows(expected)


@settings(database=None)
@given(st.lists(st.lists(st.text('a,"\r\n ש'), min_size=2, max_size=2), min_size=1))
def test_csv_round_trip(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert parse_csv_rows(buffer.getvalue().encode()) == to_sparse_rows(rows)


def test_csv_parser_matches_stdlib_on_uploads(medium_tables):
    files = pq.read_table(f"{medium_tables}/inbox_files.parquet").to_pylist()
    for data in (
        file["file_bytes"] for file in files if file["file_name"].endswith("csv")
    ):
        try:
            records = csv.reader(
                io.StringIO(data.decode("utf-8-sig"), newline=""), strict=True
            )
            rows = [[cell or None for cell in record] for record in records if record]
        except (UnicodeDecodeError, csv.Error):
            rows = []
        if rows and max(map(len, rows)) == len(rows[0]):
            assert parse_csv_rows(data) == to_sparse_rows(rows)
        else:
            with pytest.raises(UnreadableFileError):
                read_file(data, "csv")


@pytest.mark.parametrize(
    ("file_format", "reason", "data"),
    [
        ("xlsx", "empty", b""),
        ("csv", "empty", f"{BOM}\r\n\n".encode()),
        ("csv", "bad_encoding", "תאריך".encode("cp1255")),
        ("csv", "bad_csv", b'a\n"x""'),
        ("csv", "bad_csv", b"a\n1\n1,\n"),
        ("xlsx", "bad_workbook", b"a,b\n"),
        ("xlsx", "bad_workbook", make_workbook({"one": [["a"]]})[:-40]),
        ("xlsx", "bad_workbook", make_workbook({"one": [["a"]], "two": "<row>"})),
        (
            "xlsx",
            "bad_workbook",
            make_workbook({"one": '<row><c t="s"><v>3</v></c></row>'}),
        ),
        (
            "xlsx",
            "bad_workbook",
            make_workbook({"one": '<row r="99999999999"><c><v>1</v></c></row>'}),
        ),
        ("xlsx", "bad_workbook", make_workbook({})),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_unreadable_files_raise_with_reason(file_format, reason, data):
    with pytest.raises(UnreadableFileError) as exc_info:
        read_file(data, file_format)
    assert exc_info.value.args[0] == reason
    assert exc_info.value.args[1]


def test_workbook_cell_types():
    format_codes = {164: "[h]:mm", 165: "0.0 &quot;days&quot;;[Red]0\\h"}
    formats_xml = "".join(
        f'<numFmt numFmtId="{n}" formatCode="{code}"/>'
        for n, code in format_codes.items()
    )
    styles_xml = "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165)
    )
    cells = {
        '<c t="s"><v>0</v></c>': " rich",
        '<c t="b"><v>0</v></c>': "False",
        '<c t="e"><v>#N/A</v></c>': None,
        '<c t="str"><f>A1</f><v>made</v></c>': "made",
        "<c><v>1.50</v></c>": "1.50",
        '<c s="1"><v>45964.5</v></c>': "2025-11-03 12:00:00",
        '<c s="2"><v>2.0833333E-2</v></c>': "00:30:00",
        '<c s="2"><v>0.9999999</v></c>': "1899-12-31 00:00:00",
        '<c s="1"><v>-1</v></c>': "-1",
        '<c s="1"><v>3000000</v></c>': "3000000",
        '<c s="3"><v>2.5</v></c>': "2.5",
    }
    sparse_row = '<row r="4"><c r="AB4"><v>7</v></c></row>'
    data = make_workbook(
        {"first": f"<row>{''.join(cells)}</row>", "last": sparse_row},
        shared="<si><r><t> ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>",
        styles=f"<numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs>",
    )
    assert parse_sheets(data, "xlsx") == [
        ("first", [(1, list(cells.values()))]),
        ("last", [(4, [None] * 27 + ["7"])]),
    ]


@pytest.mark.parametrize(("is_1904", "day"), [(0, "2023-03-15"), (1, "2027-03-16")])
def test_dates_respect_workbook_date_system(is_1904, day):
    data = make_workbook(
        {"one": "<row><c><v>45000</v></c></row>"},
        styles='<cellXfs><xf numFmtId="14"/></cellXfs>',
        options=f'<workbookPr date1904="{is_1904}"/>',
    )
    assert parse_sheets(data, "xlsx") == [("one", [(1, [f"{day} 00:00:00"])])]


def test_large_sparse_sheet_decodes_in_bounded_memory():
    format_row = '<row><c r="XFD{}" t="s"><v>{}</v></c></row>'.format
    data = make_workbook(
        {
            "wide": "".join(
                format_row(row_no, row_no % 50) for row_no in range(1, 100_001)
            )
        },
        shared="".join(f"<si><t>{index:x>2000}</t></si>" for index in range(50)),
    )
    tracemalloc.start()
    try:
        (sheet,) = read_file(data, "xlsx")
        match_count = sum(
            cells == {16_384: f"{row_no % 50:x>2000}"} for row_no, cells in sheet.rows
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (match_count, sheet.width, sheet.row_count) == (100_000, 16_384, 99_999)
    assert peak_bytes < 8 << 20


def test_small_workbooks_are_read_without_streaming(monkeypatch):
    cells = '<c r="B1" t="s"><v>1</v></c><c r="AA1" t="s"><v>0</v></c>'
    shared_strings = "<si><t>plain</t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    data = make_workbook({"Sheet": f'<row r="1">{cells}</row>'}, shared_strings)
    expected = [(1, {2: "rich", 27: "plain"})]
    with monkeypatch.context() as patch:
        patch.delattr(formats, "_elements")
        assert list(read_file(data, "xlsx")[0].rows) == expected
    monkeypatch.setattr(formats, "_SMALL_SHEET_BYTES", 0)
    assert list(read_file(data, "xlsx")[0].rows) == expected
