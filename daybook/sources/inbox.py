"""Classify uploaded files, decode them on the executors, and extract the time entries.

``decode_files`` turns both CSV and XLSX files into a single *sheets* DataFrame, which all other
readers query. Input files either include their ``file_bytes``, or come as a listing with ``uri``
and ``size_bytes``. Listed files are opened lazily, only when they are decoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from daybook.functions.text import contains_any, string_array_sql, trim_whitespace
from daybook.keys import WORKER_KEY
from daybook.operators.skew import row_limit_if_exceeded, id_block, rank_in_bands
from daybook.sources import split_csv
from daybook.sources.formats import (
    ReadOptions,
    UnreadableFileError,
    read_file,
    row_bytes,
)
from daybook.tasks import (
    chunk_by_weight,
    load_file,
    map_partitions,
    register_module_by_value,
)
from daybook.vocabulary import (
    CONFIG_FILE_HINTS,
    CONFIG_HEADERS,
    DISTANCE_FILE_HINTS,
    ENTRY_HEADERS,
)
from daybook.workspace import stage

register_module_by_value(__name__)

SLICE_BYTES = 2 << 20
WHOLE_FILE_BYTES = 64 << 20
EXPORT_COLUMNS = ["file_id", "row_no", *WORKER_KEY, *ENTRY_HEADERS]

# The sheets and columns that the jobs need from each kind of file.
READ_OPTIONS_BY_KIND = {
    "entries": ReadOptions(sheets={1}, columns=set(ENTRY_HEADERS.values())),
    "config": ReadOptions(sheets=set(CONFIG_HEADERS), unescapes=True),
    "distances": ReadOptions(sheets={1}, unescapes=True),
}

_FILE_COLUMNS = [
    "file_id",
    *WORKER_KEY,
    "received_at",
    "file_name",
    "kind",
    "file_format",
]
_SHEETS_SCHEMA = (
    "file_id long, team_id long, worker_id long, received_at timestamp_ntz, file_name string, "
    "kind string, file_format string, reason string, detail string, config_tabs array<string>, "
    "sheet_no int, sheet_name string, header array<string>, width int, row_count long, "
    "slice_no int, is_first boolean, rows array<struct<sheet_row: int, cells: map<int, string>>>"
)
_NUMBERING_BLOCK = 1 << 20


def label_files(files: DataFrame) -> DataFrame:
    """Add ``kind`` and ``file_format``, both inferred from the file name alone."""
    file_name = col("file_name")
    kind = (
        when(contains_any(file_name, CONFIG_FILE_HINTS), "config")
        .when(contains_any(file_name, DISTANCE_FILE_HINTS), "distances")
        .otherwise("entries")
    )
    file_format = when(file_name.endswith("csv"), "csv").otherwise("xlsx")
    return files.withColumns({"kind": kind, "file_format": file_format})


def classify_files(files: DataFrame) -> DataFrame:
    """Label files and flag as current all exports and each team's latest of every other kind."""
    labelled_files = label_files(files)
    is_export = col("kind") == "entries"
    latest_files = (
        labelled_files.filter(~is_export)
        .groupBy("team_id", "kind")
        .agg(F.max("file_id").alias("file_id"))
        .select("file_id", lit(True).alias("is_current"))
    )
    size = (
        col("size_bytes") if _is_listing(files) else length("file_bytes").cast("long")
    )
    return labelled_files.join(latest_files, "file_id", "left").withColumns(
        {"is_current": coalesce("is_current", is_export), "size_bytes": size}
    )


def _is_listing(files: DataFrame) -> bool:
    return "file_bytes" not in files.columns


def _read_content(file: tuple) -> bytes:
    """Return a file's bytes. A file deleted since it was listed is treated as empty."""
    if hasattr(file, "file_bytes"):
        return file.file_bytes
    try:
        return load_file(file.uri)
    except FileNotFoundError:
        return b""


def with_bytes(files: DataFrame) -> DataFrame:
    """Add ``file_bytes`` if it is missing. This reads every listed file, so filter first."""
    if not _is_listing(files):
        return files

    def load_partition(partition: Iterator[tuple]) -> Iterator[dict]:
        return (
            file._asdict() | {"file_bytes": _read_content(file)} for file in partition
        )

    schema = f"{files.schema.toDDL()}, file_bytes binary"
    return map_partitions(
        files, load_partition, schema, lambda file: 1 + len(file["file_bytes"]) // 1024
    )


def resent_files(files: DataFrame) -> DataFrame:
    """Find byte-identical exports uploaded by the same worker. Only their hashes are shuffled.

    Billing deduplicates the entries, but attendance double-counts their breaks.
    """
    return (
        with_bytes(label_files(files).filter("kind = 'entries'"))
        .filter("length(file_bytes) > 0")
        .groupBy(*WORKER_KEY, sha2("file_bytes", 256).alias("sha256"))
        .agg(
            count("*").alias("copies"),
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
        )
        .filter("copies > 1")
    )


def superseded_copies(files: DataFrame) -> DataFrame:
    """Return the ``file_id`` of exports with a later duplicate (same worker, format and bytes)."""
    dedup_key = [*WORKER_KEY, "file_format", "sha256"]
    exports = with_bytes(label_files(files).filter("kind = 'entries'"))
    hashed = exports.withColumn("sha256", sha2("file_bytes", 256))
    digests = stage(hashed.select("file_id", *dedup_key))
    latest_files = digests.groupBy(dedup_key).agg(F.max("file_id").alias("file_id"))
    return digests.join(latest_files, "file_id", "left_anti").select("file_id")


def decode_files(
    labelled_files: DataFrame,
    options_by_kind: Mapping[str, ReadOptions] | None = None,
    slice_bytes: int = SLICE_BYTES,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Decode labelled files into sheet slices with their headers, in the tasks that read them.

    ``options_by_kind`` selects the sheets and columns to return for each kind; the default is all.
    An unreadable file yields a single row with a ``reason`` and no content. So does a file with no
    selected sheets, but its reason is null. ``is_first`` marks one representative row per file.

    Listed CSV files larger than ``whole_file_bytes`` are read in parallel, one task per split.
    """
    options_by_kind = {
        kind: (options_by_kind or {}).get(kind, ReadOptions())
        for kind in READ_OPTIONS_BY_KIND
    }
    if not _is_listing(labelled_files):
        return _decode_whole_files(
            labelled_files.select(*_FILE_COLUMNS, "file_bytes"),
            options_by_kind,
            slice_bytes,
        )
    # Spark's readers skip file names starting with "." or "_", and cannot open those with a colon.
    should_split = expr(
        f"file_format = 'csv' AND size_bytes > {whole_file_bytes} "
        "AND NOT substring_index(uri, '/', -1) RLIKE '^[._]|:'"
    )
    whole_files, split_files = (
        labelled_files.filter(condition) for condition in (~should_split, should_split)
    )
    sheets = _decode_whole_files(
        whole_files.select(*_FILE_COLUMNS, "uri"), options_by_kind, slice_bytes
    )
    if uris := [uri for (uri,) in split_files.select("uri").distinct().collect()]:
        csv_slices = split_csv.scan(
            stage(split_files.select(*_FILE_COLUMNS, "uri", "size_bytes")), uris
        )
        sheets = sheets.union(
            _apply_read_options(csv_slices, options_by_kind).select(sheets.columns)
        )
    return sheets


def _apply_read_options(
    slices: DataFrame, options_by_kind: Mapping[str, ReadOptions]
) -> DataFrame:
    """Apply each file kind's read options to CSV slices."""

    def case_by_kind(build_expr: Callable[[ReadOptions], Column]) -> Column:
        return coalesce(
            *(
                when(col("kind") == kind, build_expr(options_by_kind[kind]))
                for kind in options_by_kind
            )
        )

    def prune_columns(options: ReadOptions) -> Column:
        if options.columns is None:
            return col("rows")
        predicate_sql = f"array_contains({string_array_sql(options.columns)}, try_element_at(headings, at))"
        cells_sql = (
            f"map_filter(it.cells, (at, cell) -> {predicate_sql} IS TRUE) AS cells"
        )
        return expr(
            f"transform(rows, it -> struct(it.sheet_row AS sheet_row, {cells_sql}))"
        )

    is_selected = case_by_kind(lambda options: lit(options.includes(1, "")))
    has_rows = is_selected & case_by_kind(lambda options: lit(options.has_rows))
    return (
        slices.filter(has_rows | col("is_first"))
        .withColumn(
            "headings", transform("header", lambda header: trim_whitespace(header))
        )
        .withColumn("rows", when(has_rows, case_by_kind(prune_columns)))
    )


def _decode_whole_files(
    files: DataFrame, options_by_kind: Mapping[str, ReadOptions], slice_bytes: int
) -> DataFrame:
    def decode_partition(partition: Iterator[tuple]) -> Iterator[dict]:
        for file in partition:
            file_metadata = dict(zip(_FILE_COLUMNS, file))
            slices = _iter_slices(
                _read_content(file),
                file.file_format,
                options_by_kind[file.kind],
                slice_bytes,
            )
            for index, sheet_slice in enumerate(slices):
                yield file_metadata | sheet_slice | {"is_first": index == 0}

    def estimate_size_kb(sheet_slice: dict) -> int:
        return (
            1
            + (
                sum(map(row_bytes, sheet_slice.get("rows", ())))
                + 8 * sheet_slice.get("width", 0)
            )
            // 1024
        )

    return map_partitions(files, decode_partition, _SHEETS_SCHEMA, estimate_size_kb)


def _iter_slices(
    data: bytes, file_format: str, options: ReadOptions, slice_bytes: int
) -> Iterator[dict]:
    try:
        sheets = read_file(data, file_format, options)
    except UnreadableFileError as error:
        yield {
            "sheet_no": 1,
            "slice_no": 0,
            "reason": error.args[0],
            "detail": error.args[1],
        }
        return
    config_tabs = sorted({sheet.name for sheet in sheets} & set(CONFIG_HEADERS))
    selected_sheets = [
        (pos, sheet)
        for pos, sheet in enumerate(sheets, 1)
        if options.includes(pos, sheet.name)
    ]
    if not selected_sheets:
        yield {"config_tabs": config_tabs, "slice_no": 0}
    for sheet_no, sheet in selected_sheets:
        sheet_metadata = {
            "config_tabs": config_tabs,
            "sheet_no": sheet_no,
            "sheet_name": sheet.name,
            "header": sheet.header,
            "width": sheet.width,
            "row_count": sheet.row_count,
        }
        chunks = chunk_by_weight(sheet.rows, row_bytes, slice_bytes)
        for slice_no, rows in enumerate(chain([next(chunks, [])], chunks)):
            yield sheet_metadata | {"slice_no": slice_no, "rows": rows}


def _build_read_options(has_rows: bool) -> dict[str, ReadOptions]:
    return {
        kind: options._replace(has_rows=has_rows)
        for kind, options in READ_OPTIONS_BY_KIND.items()
    }


def decode_exports(files: DataFrame, *formats: str, rows: bool = True) -> DataFrame:
    """Decode the time exports using ``READ_OPTIONS_BY_KIND``, optionally filtered by format."""
    exports = label_files(files).filter(col("kind") == "entries")
    if formats:
        exports = exports.filter(col("file_format").isin(*formats))
    return decode_files(exports, _build_read_options(rows))


def decode_current(files: DataFrame, *kinds: str, rows: bool = True) -> DataFrame:
    """Decode the current files using ``READ_OPTIONS_BY_KIND``, optionally filtered by kind."""
    current_files = classify_files(files).filter("is_current")
    if kinds:
        current_files = current_files.filter(col("kind").isin(*kinds))
    return decode_files(current_files, _build_read_options(rows))


def read_sheet(
    files: DataFrame, sheet: int | str | None = 1, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a sheet, by name or position, from every readable file that has it; None reads all.

    Returns one row per cell, like ``workbook_cells``. If ``columns`` lists headers, returns sheet
    rows instead: file_id, row_no and one column per header. The decoder prunes everything else.
    """
    options = ReadOptions(None if sheet is None else {sheet}, columns)
    sheets = decode_files(
        label_files(files), dict.fromkeys(READ_OPTIONS_BY_KIND, options)
    )
    if columns is None:
        return workbook_cells(sheets)
    positions = _find_header_positions(
        {f"column_{i}": header for i, header in enumerate(columns)}
    )
    return select_columns_by_position(sheets, positions, "file_id").toDF(
        "file_id", "row_no", *columns
    )


def build_file_reports(sheets: DataFrame) -> DataFrame:
    """Return one metadata row per decoded file."""
    return sheets.filter("is_first").drop("rows")


def select_columns_by_position(
    sheets: DataFrame, positions: dict[str, Column], *passthrough_columns: str
) -> DataFrame:
    """Explode slices into data rows, with the cells at the given 1-based positions as columns.

    The header is skipped. Positions are evaluated once per slice, and 0 means a missing column.
    """
    return (
        sheets.select(
            *passthrough_columns,
            "rows",
            *(pos.alias(name) for name, pos in positions.items()),
        )
        .select(*passthrough_columns, *positions, inline("rows"))
        .filter(col("sheet_row") > 1)
        .select(
            *passthrough_columns,
            (col("sheet_row") - 1).alias("row_no"),
            *(
                try_element_at("cells", col(name).cast("int")).alias(name)
                for name in positions
            ),
        )
    )


def workbook_cells(sheets: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its sheet, row and column number."""
    sheet_columns = ["file_id", "sheet_no", "sheet_name"]
    return (
        sheets.select(*sheet_columns, inline("rows"))
        .select(
            *sheet_columns, "sheet_row", explode("cells").alias("col_no", "cell_text")
        )
        .withColumnRenamed("sheet_row", "row_no")
        .select("file_id", "sheet_no", "row_no", "col_no", "sheet_name", "cell_text")
    )


def _find_header_positions(headers: Mapping[str, str]) -> dict[str, Column]:
    trimmed_headers = transform("header", lambda header: trim_whitespace(header))
    return {
        name: array_position(trimmed_headers, header)
        for name, header in headers.items()
    }


def export_rows(sheets: DataFrame, *extra_columns: str) -> DataFrame:
    """Return time export rows mapped to the eight entry columns, regardless of file layout."""
    first_sheets = sheets.filter((col("kind") == "entries") & (col("sheet_no") == 1))
    entries = select_columns_by_position(
        first_sheets,
        _find_header_positions(ENTRY_HEADERS),
        "file_id",
        *WORKER_KEY,
        *extra_columns,
    )
    return entries.select(*EXPORT_COLUMNS, *extra_columns)


def get_ingest_errors(sheets: DataFrame) -> DataFrame:
    """Return the time exports that could not be read, with the failure reason."""
    return sheets.filter((col("kind") == "entries") & col("reason").isNotNull()).select(
        "file_id", *WORKER_KEY, "file_name", "reason", "detail"
    )


def summarize_export_layouts(sheets: DataFrame) -> DataFrame:
    """Summarize exports by format and column order, flagging layouts with all required columns."""
    column_positions = array(
        *(
            struct(pos.alias("position"), lit(name).alias("column"))
            for name, pos in _find_header_positions(ENTRY_HEADERS).items()
        )
    )
    columns = F.filter(sort_array(column_positions), lambda x: x.position > 0)["column"]
    required_columns = array(*map(lit, ["date_text", "start_text", "end_text"]))
    return (
        build_file_reports(sheets)
        .filter((col("kind") == "entries") & col("reason").isNull())
        .groupBy("file_format", columns.alias("columns"))
        .agg(count("*").alias("files"), F.sum("row_count").alias("entries"))
        .select(
            "file_format",
            array_join("columns", ",").alias("layout"),
            "files",
            "entries",
            (F.size(array_except(required_columns, "columns")) == 0).alias("is_usable"),
        )
    )


def union_entries(stored: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Union stored and uploaded entries, adding a 1-based ``input_no`` per worker, stored first."""
    entries = stored.unionByName(uploaded, allowMissingColumns=True)
    bucket = struct(
        col("entry_id").isNull().alias("is_uploaded"),
        coalesce(id_block(col("entry_id"), _NUMBERING_BLOCK), "file_id").alias(
            "source"
        ),
        id_block(zeroifnull("row_no"), _NUMBERING_BLOCK).alias("rows"),
    )
    order_columns = ["entry_id", "row_no"]
    if (
        row_limit_if_exceeded(entries.groupBy(WORKER_KEY).agg(count("*").alias("size")))
        is None
    ):
        # Range partitioning by worker also matches the order in which the rows are written.
        row_number = F.row_number().over(
            Window.partitionBy(WORKER_KEY).orderBy(bucket, *order_columns)
        )
        has_worker = col("team_id").isNotNull() & col("worker_id").isNotNull()
        input_no = when(has_worker, row_number.cast("long"))
        numbered_entries = entries.repartitionByRange(*WORKER_KEY).withColumn(
            "input_no", input_no
        )
    else:
        numbered_entries = rank_in_bands(
            entries, WORKER_KEY, bucket, order_columns, "input_no"
        )
    return numbered_entries.select(
        *WORKER_KEY,
        "input_no",
        "entry_id",
        "file_id",
        "row_no",
        "received_at",
        *ENTRY_HEADERS,
    )


def to_time_entries(numbered_entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Project numbered entries to the reports' input schema. Order matters only within a worker."""
    output_columns = [*WORKER_KEY, "received_at", *ENTRY_HEADERS, *extra_columns]
    return numbered_entries.selectExpr("input_no AS entry_id", *output_columns)
