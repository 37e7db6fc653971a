"""Parse an uploaded CSV or XLSX file into rows of text cells. Runs on the executors.

Rows are streamed and hold only non-empty cells, so memory use scales with the file size rather
than the sheet dimensions. Interpreting the cell values is left to Spark.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from bisect import bisect_right
from collections.abc import Callable, Collection, Iterable, Iterator
from datetime import datetime, timedelta
from functools import lru_cache, partial
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from daybook.functions.text import WHITE_SPACE
from daybook.tasks import chunk_by_weight, register_module_by_value

register_module_by_value(__name__)

# (row number, {column number: cell text}). Both numbers are 1-based.
Row = tuple[int, dict[int, str]]
LazySheet = tuple[str, Callable[[], Iterable[Row]]]

# Groups: optional quoted content, its closing quote, any unquoted text, and the delimiter.
_CSV_CELL = re.compile(
    r'(?:"((?:[^"]++|"")*+)("?))?((?:[^,\r\n]++|\r(?!\n))*+)(,|\r?\n|\Z)'
)

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
    *range(71, 82),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
# XLSX escape sequence for characters that are illegal in XML. Surrogates are left escaped.
_ESCAPE = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_DAY_ZERO = datetime(1899, 12, 30)
_DAY_ZERO_1904 = datetime(1904, 1, 1)
_LAST_ROW, _LAST_COLUMN = 1 << 20, 1 << 14
_KEPT_BYTES = 16 << 20
_STRING_BLOCK_BYTES = 1 << 14
_CELL_BYTES = 64
_SMALL_SHEET_BYTES = 1 << 18
_COLUMN_LETTER_OFFSET = ord("A") - 1


class UnreadableFileError(Exception):
    """Raised with a reason code and a message when a file cannot be parsed."""


class Sheet(NamedTuple):
    """A validated sheet. ``row_count`` excludes the header."""

    name: str
    header: list[str | None]
    width: int
    row_count: int
    rows: Iterable[Row]


class ReadOptions(NamedTuple):
    """Which parts of a file to return. The rest is still validated, then discarded.

    Attributes:
        sheets: sheet names or 1-based positions, or None for all sheets.
        columns: trimmed headers, or None for all columns. Rows with no value in them are kept.
        has_rows: False to return only sheet metadata (names, headers and dimensions).
        unescapes: whether to decode XLSX escape sequences such as ``_x000B_``.
    """

    sheets: Collection[int | str] | None = None
    columns: Collection[str] | None = None
    has_rows: bool = True
    unescapes: bool = False

    def includes(self, sheet_no: int, name: str) -> bool:
        return self.sheets is None or sheet_no in self.sheets or name in self.sheets


def read_file(
    data: bytes, file_format: str, options: ReadOptions = ReadOptions()
) -> list[Sheet]:
    """Parse a file into sheets; a CSV file has one. Any error rejects the whole file.

    The entire file is therefore validated up front. Rows that do not fit in the buffer are re-read
    lazily. Sheets excluded by ``options`` are returned without rows.
    """
    if not data:
        raise UnreadableFileError("empty", "the file has no bytes")
    if file_format == "csv":
        return _validate_sheets([("", partial(_parse_csv_rows, data))], options)
    try:
        return _validate_sheets(
            open_workbook_sheets(data, unescape=options.unescapes), options
        )
    except Exception as error:
        raise UnreadableFileError("bad_workbook", ascii(error)) from error


def row_bytes(row: Row) -> int:
    """Estimate a row's in-memory size in bytes."""
    return _CELL_BYTES * (1 + len(row[1])) + sum(map(len, row[1].values()))


def _validate_sheets(lazy_sheets: list[LazySheet], options: ReadOptions) -> list[Sheet]:
    sheets, remaining_bytes = [], _KEPT_BYTES
    for sheet_no, (name, read_rows) in enumerate(lazy_sheets, 1):
        include_rows = options.has_rows and options.includes(sheet_no, name)
        header = []
        width = 0
        row_count = 0
        buffered_rows = []
        for row in read_rows():
            row_no, cells = row
            last_column = max(cells, default=0)
            if row_no == 1 and not header:
                header = [cells.get(column) for column in range(1, last_column + 1)]
            width = max(width, last_column)
            row_count = row_count + (row_no > 1)
            if (
                include_rows
                and (remaining_bytes := remaining_bytes - row_bytes(row)) >= 0
            ):
                buffered_rows.append(row)
        rows = read_rows() if include_rows and remaining_bytes < 0 else buffered_rows
        if options.columns is not None:
            rows = _select_columns(rows, header, width, options.columns)
        sheets.append(Sheet(name, header, width, row_count, rows))
    return sheets


def _select_columns(
    rows: Iterable[Row], header: list[str | None], width: int, columns: Collection[str]
) -> Iterable[Row]:
    positions = {
        pos
        for pos, text in enumerate(header, 1)
        if text and text.strip(WHITE_SPACE) in columns
    }
    if len(positions) == width:
        return rows
    return (
        (row_no, {pos: cells[pos] for pos in cells if pos in positions})
        for row_no, cells in rows
    )


def _parse_csv_rows(data: bytes) -> Iterator[Row]:
    try:
        text = data.decode("utf-8-sig")
    except UnicodeDecodeError as error:
        raise UnreadableFileError(
            "bad_encoding", f"byte {error.start} is not UTF-8"
        ) from error
    if not text.strip("\r\n"):
        raise UnreadableFileError("empty", "the file has only empty lines")
    row_no, column, header_width, cells = 1, 0, 0, {}
    for match in _CSV_CELL.finditer(text):
        quoted, closing_quote, unquoted, delimiter = match.groups()
        if closing_quote == "":
            raise UnreadableFileError(
                "bad_csv", f"a quote in record {row_no} is never closed"
            )
        column += 1
        if quoted or unquoted:
            cells[column] = quoted.replace('""', '"') + unquoted if quoted else unquoted
        if delimiter == ",":
            continue
        if 0 < header_width < column:
            raise UnreadableFileError(
                "bad_csv", f"record {row_no} is longer than the header"
            )
        if closing_quote or cells or column > 1:
            yield row_no, cells
            row_no = row_no + 1
            header_width = header_width or column
        column, cells = 0, {}


def links_part(part: str) -> str:
    """Return the path of the relationships (``.rels``) file for a workbook part."""
    folder, name = posixpath.split(part)
    return posixpath.join(folder, "_rels", f"{name}.rels")


def read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the paths that ``part`` references, keyed by both relationship ID and type."""
    folder = posixpath.dirname(part)
    return {
        key: posixpath.normpath(posixpath.join("/", folder, rel.get("Target"))).lstrip(
            "/"
        )
        for rel in ElementTree.fromstring(archive.read(links_part(part)))
        for key in (rel.get("Id"), posixpath.basename(rel.get("Type")))
    }


def open_workbook_sheets(
    data: bytes, *, unescape: bool = False, figures: bool = False
) -> list[LazySheet]:
    """Return each sheet's name and a function that streams its rows, without validating them first.

    The date epoch is 1899-12-30, or 1904-01-01 if the workbook uses the 1904 date system.
    ``figures`` speeds up reading a report's numbers by leaving dates as serial day numbers.
    """
    archive = zipfile.ZipFile(io.BytesIO(data))

    def parse_part(part: str) -> Element:
        return ElementTree.fromstring(archive.read(part))

    workbook_part = read_relationships(archive, "")["officeDocument"]
    workbook = parse_part(workbook_part)
    parts = read_relationships(archive, workbook_part)
    string_items = (
        _iter_elements(archive, parts["sharedStrings"], "si")
        if "sharedStrings" in parts
        else []
    )
    shared = _SharedStrings(map(_extract_text, string_items))
    date_style_ids = (
        _date_styles(parse_part(parts["styles"]))
        if "styles" in parts and not figures
        else set()
    )
    is_1904 = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.iterfind("{*}workbookPr")
    )
    epoch = _DAY_ZERO_1904 if is_1904 else _DAY_ZERO

    def read_rows(part: str) -> Iterator[Row]:
        raw_rows = _parse_sheet_rows(
            _iter_elements(archive, part, "row"), shared, date_style_ids, epoch
        )
        return map(_unescape_row, raw_rows) if unescape else raw_rows

    sheets = []
    for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
        rel_id = next(value for key, value in sheet.items() if key.endswith("}id"))
        sheets.append((sheet.attrib["name"], partial(read_rows, parts[rel_id])))
    if not sheets:
        raise ValueError("the workbook has no sheets")
    return sheets


def _iter_elements(archive: zipfile.ZipFile, part: str, name: str) -> Iterable[Element]:
    """Return a part's elements by tag name. Small parts are parsed whole, which is much faster."""
    if archive.getinfo(part).file_size > _SMALL_SHEET_BYTES:
        return _elements(archive, part, name)
    with archive.open(part) as xml:
        root = ElementTree.parse(xml)
        tag_suffix = "}" + name
    return [element for element in root.iter() if element.tag.endswith(tag_suffix)]


def _elements(archive: zipfile.ZipFile, part: str, name: str) -> Iterator[Element]:
    """Stream a part's elements by tag name, removing each from the tree once it is consumed."""
    parents, tag_suffix = [], "}" + name
    with archive.open(part) as xml:
        for event, element in ElementTree.iterparse(xml, ("start", "end")):
            if event == "start":
                parents.append(element)
            elif parents.pop().tag.endswith(tag_suffix):
                yield element
                parents[-1].clear()


class _SharedStrings:
    """A shared string table held in compressed blocks, with an LRU cache of decompressed ones."""

    def __init__(self, strings: Iterable[str]):
        self._firsts, blocks = [0], []
        for block in chunk_by_weight(
            strings, lambda text: len(text) + 1, _STRING_BLOCK_BYTES
        ):
            blocks.append(zlib.compress("\0".join(block).encode(), 1))
            self._firsts.append(self._firsts[-1] + len(block))
        self._opened = lru_cache(1024)(
            lambda i: zlib.decompress(blocks[i]).decode().split("\0")
        )

    def __getitem__(self, index: int) -> str:
        if not 0 <= index < self._firsts[-1]:
            raise IndexError(f"there is no shared string {index}")
        block_index = bisect_right(self._firsts, index) - 1
        return self._opened(block_index)[index - self._firsts[block_index]]


def _parse_sheet_rows(
    rows: Iterable[Element],
    shared: _SharedStrings,
    date_style_ids: set[str],
    epoch: datetime,
) -> Iterator[Row]:
    row_no = 0
    for row in rows:
        row_no = int(row.get("r", row_no + 1))
        namespace = row.tag[: -len("row")]
        cells = {}
        column = 0
        for cell in row.findall(namespace + "c"):
            column = _column_number(cell.get("r", "")) or column + 1
            cell_type = cell.get("t", "n")
            value = cell.findtext(namespace + "v")
            if cell_type == "inlineStr":
                value = "".join(map(_extract_text, cell.findall(namespace + "is")))
            elif not value or cell_type == "e":
                continue
            elif cell_type == "s":
                value = shared[int(value)]
            elif cell_type == "b":
                value = str(value in ("1", "true"))
            elif cell_type == "d":
                value = value.replace("T", " ")
            elif cell_type == "n" and cell.get("s", "0") in date_style_ids:
                value = _format_serial_date(value, epoch)
            if value:
                cells[column] = value
        if cells:
            if not (
                0 < row_no <= _LAST_ROW and 0 < min(cells) <= max(cells) <= _LAST_COLUMN
            ):
                raise ValueError(f"row {row_no} has a cell outside the sheet")
            yield row_no, cells


def _unescape_row(row: Row) -> Row:
    unescape = partial(_ESCAPE.sub, lambda match: chr(int(match[1], 16)))
    return row[0], {
        pos: unescape(text) if "_x" in text else text for pos, text in row[1].items()
    }


def _column_number(cell_ref: str) -> int:
    number, letters = 0, cell_ref.rstrip("0123456789")
    if len(letters) == 1:
        return ord(letters) - _COLUMN_LETTER_OFFSET
    for letter in letters:
        number = number * 26 + ord(letter) - _COLUMN_LETTER_OFFSET
    return number


def _extract_text(item: Element) -> str:
    """Extract the text of a plain or rich text element, skipping phonetic runs."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        return item[0].text or ""
    return "".join(
        child.text or "" if child.tag.endswith("}t") else _extract_text(child)
        for child in item
        if child.tag.endswith(("}t", "}r"))
    )


def _date_styles(styles: Element) -> set[str]:
    """Return the IDs of the cell styles with a date, time or duration number format."""
    format_codes = {
        int(fmt.get("numFmtId")): _FORMAT_LITERALS.sub(
            "", fmt.get("formatCode", "")
        ).lower()
        for fmt in styles.iterfind("{*}numFmts/{*}numFmt")
    }
    date_format_ids = {
        format_id
        for format_id, code in format_codes.items()
        if set(code) & set("dmyhs")
    }
    date_format_ids |= _DATE_FORMAT_IDS - format_codes.keys()
    return {
        str(style_id)
        for style_id, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if int(style.get("numFmtId", 0)) in date_format_ids
    }


def _format_serial_date(serial: str, epoch: datetime) -> str:
    """Format an Excel serial date as a time or datetime. Invalid values are returned unchanged."""
    try:
        days = float(serial)
        timestamp = epoch + timedelta(seconds=int(days * 86400 + 0.5))
    except (ValueError, OverflowError):
        return serial
    if days < 0:
        return serial
    return str(timestamp.time() if timestamp.date() == epoch.date() else timestamp)
