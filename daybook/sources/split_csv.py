"""Read large CSV files in parallel in the JVM, matching the whole-file parser's rows and order.

Quoted cells may contain newlines, so a task that starts mid-file cannot know whether it is inside
quotes, and Spark's built-in CSV reader uses a single task for such files. Here each split is
evaluated under both initial quote states and summarized in one row. These summaries determine each
split's actual state and first record number. Lines are then grouped into slices of whole records.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    last,
    lit,
    octet_length,
    size,
    sort_array,
)
from pyspark.sql.window import WindowSpec

from daybook.files import escape_globs
from daybook.functions.text import quoted
from daybook.workspace import stage

SLICE_RECORDS = 1000

_QUOTED = '"((?:[^"]++|"")*+)"'
_CELL = rf'(?:{_QUOTED}|(?!"))[^,\n]*+'
_RECORD = f"{_CELL}(?:,{_CELL})*+"
_INITIAL_QUOTE_STATES = "false", "true"


def scan(files: DataFrame, uris: Iterable[str]) -> DataFrame:
    """Read the ``files`` at ``uris`` into slices, in the same format as ``inbox.decode_files``.

    ``files`` must have ``uri`` and ``size_bytes``, and its columns are passed through. A file with
    any error yields a single row with the ``reason``.
    """
    lines = stage(_read_lines(files, uris))
    splits = stage(_resolve_split_states(lines))
    text_checks = _validate_file_text(
        files.select("uri", "size_bytes").distinct(), splits
    )
    slices = stage(
        _group_into_slices(
            lines, splits.join(text_checks.filter("reason IS NULL"), "uri")
        )
    )
    layouts = slices.groupBy("uri").agg(
        *(
            F.max(name).alias(name)
            for name in ("header", "header_cells", "most_cells", "width")
        ),
        (F.sum(size("rows")) - 1).alias("row_count"),
    )
    reason = coalesce("reason", expr("if(most_cells > header_cells, 'bad_csv', NULL)"))
    validation_results = text_checks.join(layouts, "uri", "left").withColumn(
        "reason", reason
    )
    checked_files = stage(files.join(validation_results, "uri"))
    layout_columns = ["header", "width", "row_count"]
    valid_files = checked_files.filter("reason IS NULL").select(
        *files.columns, *layout_columns
    )
    valid_slices = valid_files.join(
        slices.select("uri", "slice_no", "rows"), "uri"
    ).withColumns({"sheet_name": lit(""), "config_tabs": array().cast("array<string>")})
    detail_sql = """CASE reason
        WHEN 'bad_encoding' THEN 'a line is not UTF-8'
        WHEN 'empty' THEN 'the file has only empty lines'
        ELSE 'a quote is never closed, or a record is longer than the header'
    END AS detail"""
    invalid_files = checked_files.filter("reason IS NOT NULL")
    invalid_files = invalid_files.selectExpr(
        *files.columns, "reason", detail_sql, "0 AS slice_no"
    )
    return valid_slices.unionByName(
        invalid_files, allowMissingColumns=True
    ).withColumns({"sheet_no": lit(1), "is_first": col("slice_no") == 0})


def _with_quote_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``inside_<x>``: whether each row starts inside quotes, given the initial state ``x``.

    ``open_<state>`` is true if a row starting in that state ends inside quotes. Each row thus
    preserves, toggles or sets the state, so the current state is the last one set, toggled once
    for every toggling row since.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    is_odd = (
        count_if(expr("open_false AND NOT open_true")).over(preceding_window) % 2 == 1
    )
    last_set = last(expr("if(open_false = open_true, open_true <> is_odd, NULL)"), True)
    states = {
        f"inside_{state}": expr(f"coalesce(last_set, {state}) <> is_odd")
        for state in _INITIAL_QUOTE_STATES
    }
    with_parity = df.withColumn("is_odd", is_odd).withColumn(
        "last_set", last_set.over(preceding_window)
    )
    return with_parity.withColumns(states).drop("is_odd", "last_set")


def _read_lines(files: DataFrame, uris: Iterable[str]) -> DataFrame:
    """Read lines with their quote state under each initial state ``x``.

    ``records_<x>`` is the running count of records started within the split.
    """
    raw_lines = files.sparkSession.read.text(
        [escape_globs(uri) for uri in uris], lineSep="\n"
    )
    record_pattern = quoted(rf"\A{_RECORD}\z")
    split_window = Window.partitionBy("uri", "split").orderBy("position")
    lines = raw_lines.selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS uri",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
        "make_valid_utf8(value) AS line",
        "is_valid_utf8(value) AS is_text",
        f"contains(value, '\"') AND NOT value RLIKE {record_pattern} AS open_false",
        f"NOT contains(value, '\"') OR NOT concat('\"', value) RLIKE {record_pattern} AS open_true",
    )
    running_window = split_window.rowsBetween(Window.unboundedPreceding, 0)
    starts_record_sql = "NOT inside_{} AND line NOT IN ('', '\\r')".format
    record_counts = {
        f"records_{state}": count_if(expr(starts_record_sql(state))).over(
            running_window
        )
        for state in _INITIAL_QUOTE_STATES
    }
    return _with_quote_states(lines, split_window).withColumns(record_counts)


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Resolve each split's actual initial quote state (``starts_inside``) and record offset."""
    file_window = Window.partitionBy("uri").orderBy("split")
    end_state_sql = (
        "max_by(if(inside_{0}, open_true, open_false), position) AS open_{0}".format
    )
    split_summaries = lines.groupBy("uri", "split").agg(
        *(expr(end_state_sql(state)) for state in _INITIAL_QUOTE_STATES),
        *(
            F.max(f"records_{state}").alias(f"records_{state}")
            for state in _INITIAL_QUOTE_STATES
        ),
        bool_and("is_text").alias("is_text"),
        bool_and(btrim("line", lit("\r")) == "").alias("is_blank"),
        F.sum(octet_length("line") + 1).alias("bytes"),
        F.max("position").alias("last_position"),
    )
    record_count = expr("if(inside_false, records_true, records_false)")
    return _with_quote_states(split_summaries, file_window).select(
        *["uri", "split", "is_text", "is_blank", "bytes", "last_position"],
        col("inside_false").alias("starts_inside"),
        expr("if(inside_false, open_true, open_false) AS ends_inside"),
        (F.sum(record_count).over(file_window) - record_count).alias("records_before"),
    )


def _validate_file_text(files: DataFrame, splits: DataFrame) -> DataFrame:
    """Return each file's first text-level error and the split, if any, with no trailing newline."""
    reason_sql = """CASE
        WHEN NOT bool_and(is_text) THEN 'bad_encoding'
        WHEN bool_and(is_blank) IS NOT FALSE THEN 'empty'
        WHEN max_by(ends_inside, split) THEN 'bad_csv'
    END AS reason"""
    # Byte counts assume one line feed per line and exclude the three-byte BOM, if present.
    unterminated_split_sql = (
        "if(sum(bytes) - size_bytes IN (1, -2), max(split), NULL) AS unended_split"
    )
    per_file = files.join(splits, "uri", "left").groupBy("uri", "size_bytes")
    return per_file.agg(expr(reason_sql), expr(unterminated_split_sql)).drop(
        "size_bytes"
    )


def _group_into_slices(lines: DataFrame, splits: DataFrame) -> DataFrame:
    numbered_lines = lines.join(splits, ["uri", "split"]).selectExpr(
        "uri",
        "if(starts_inside, inside_true, inside_false) AS is_inside",
        "split <=> unended_split AND position = last_position AS is_unended",
        """if(
            endswith(line, '\\r') AND NOT is_unended AND NOT if(is_inside, open_true, open_false),
            left(line, length(line) - 1),
            line
        ) AS text""",
        """records_before + if(starts_inside, records_true, records_false)
            + int(is_unended AND line = '\\r') AS record_no""",
        "struct(split, position, concat(text, '\\n') AS text) AS piece",
    )
    unquote_sql = f"""if(
        startswith(cell, '"'),
        replace(regexp_extract(cell, {quoted(_QUOTED)}), '""', '"')
            || regexp_replace(cell, {quoted("^" + _QUOTED)}, ''),
        cell
    )"""
    cells_sql = f"""if(
        contains(record, '"'),
        transform(regexp_extract_all(record || ',', {quoted(f"({_CELL}),")}), cell -> {unquote_sql}),
        split(record, ',')
    )"""
    records_sql = f"regexp_extract_all(text, {quoted(f'({_RECORD})' + chr(10))})"
    non_empty_cells_sql = "map_filter(map_from_arrays(sequence(1, size(it)), it), (at, cell) -> cell <> '')"
    row_sql = f"struct(slice_no * {SLICE_RECORDS} + n + 1 AS sheet_row, {non_empty_cells_sql} AS cells)"
    return (
        numbered_lines.filter("is_inside OR text <> ''")
        .groupBy("uri", expr(f"int((record_no - 1) DIV {SLICE_RECORDS}) AS slice_no"))
        .agg(array_join(sort_array(collect_list("piece"))["text"], "").alias("text"))
        .selectExpr(
            "uri",
            "slice_no",
            f"transform({records_sql}, record -> {cells_sql}) AS records",
        )
        .selectExpr("*", f"transform(records, (it, n) -> {row_sql}) AS rows")
        .selectExpr(
            "*",
            "transform(rows, it -> zeroifnull(array_max(map_keys(it.cells)))) widths",
        )
        .selectExpr(
            *["uri", "slice_no", "rows"],
            "array_max(widths) AS width",
            "array_max(transform(records, it -> size(it))) AS most_cells",
            "if(slice_no = 0, size(records[0]), NULL) AS header_cells",
            """if(
                slice_no = 0, transform(slice(records[0], 1, widths[0]), it -> nullif(it, '')), NULL
            ) AS header""",
        )
    )
