"""Write and read each team's missing-distance list and mileage log as UTF-8 text.

Each output is a directory such as ``missing_distances_texts/v3/team_id=7``, whose part files are
read in name order. Most teams get a single part file; a large team's output is written by many
tasks. Tasks write the files directly, because committing a Spark write partitioned by team would
rename the directories sequentially. An index table of the same name lists the current part files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from math import ceil
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
)

from daybook.keys import WORKER_DAY_KEY, DIRECTED_PAIR_KEY
from daybook.operators.tuning import prefilter_by_key_hash, spread, task_count
from daybook.sinks.store import Store
from daybook.tasks import (
    SharedFiles,
    chunk_by_weight,
    concat_text_runs,
    map_partitions,
    register_module_by_value,
)
from daybook.workspace import run_concurrently, stage, stage_and_measure

register_module_by_value(__name__)

MISSING_DISTANCES = "missing_distances"
CALCULATION_LOG = "calculation_log"

_LINES_PER_PART = 200_000
_LINES_PER_TASK = 500_000
_LOG_ORDER = [*WORKER_DAY_KEY, "step_no"]
_PARTS_SCHEMA = "team_id long, path string, lines long"


def stage_trace(trace: DataFrame) -> DataFrame:
    """Stage a calculation trace without a shuffle, sorting each partition in log order."""
    return stage(trace.sortWithinPartitions(_LOG_ORDER))


def write_audit_texts(store: Store, missing_pairs: DataFrame, trace: DataFrame) -> None:
    """Write both audit outputs. They replace the previous ones when the store is published.

    ``missing_pairs`` should be materialized, since range partitioning adds a sampling pass.
    ``trace`` must come from ``stage_trace``.
    """
    pair_line = concat_ws(" <--> ", "origin", "dest")
    sorted_pairs = _range_sort(missing_pairs, DIRECTED_PAIR_KEY, missing_pairs.count())
    run_concurrently(
        store.spark,
        lambda: _write_text(store, MISSING_DISTANCES, sorted_pairs, pair_line),
        lambda: _write_text(
            store, CALCULATION_LOG, _with_log_position(trace), _log_line()
        ),
    )


def _range_sort(df: DataFrame, sort_cols: Sequence[str], lines: int) -> DataFrame:
    """Sort ``lines`` rows into bounded range partitions and add an increasing ``position``."""
    num_partitions = max(task_count(df), ceil(lines / _LINES_PER_TASK))
    sorted_df = df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return sorted_df.withColumn("position", monotonically_increasing_id())


def _with_log_position(trace: DataFrame) -> DataFrame:
    """Add ``position``. Teams contained in one file are already sorted and skip the shuffle."""
    indexed_df = trace.withColumn("position", col("_metadata.row_index"))
    row_counts = (
        trace.select("team_id", "_metadata.file_name")
        .groupBy("team_id", "file_name")
        .count()
    )
    team_stats = row_counts.groupBy("team_id").agg(
        expr("count(*) files"), expr("sum(count) lines")
    )
    multi_file_teams, line_count = stage_and_measure(
        team_stats.filter("files > 1"), F.sum("lines")
    )
    if not line_count:
        return indexed_df
    team_ids = multi_file_teams.select("team_id")
    sorted_df = _range_sort(
        prefilter_by_key_hash(trace, team_ids), _LOG_ORDER, line_count
    )
    return prefilter_by_key_hash(indexed_df, team_ids, rest=True).unionByName(sorted_df)


def _log_line() -> Column:
    def format_field(label: str, value: Column | str, unit: str = "") -> Column:
        return concat(lit(f"{label} "), value, lit(unit))

    return concat_ws(
        "; ",
        format_field("worker", "worker_id"),
        format_field("date", "work_date"),
        format_field("step", "step_no"),
        format_field("skipped", "skipped"),
        format_field("points", "points"),
        format_field("route", "route"),
        format_field("from", "origin"),
        format_field("to", "dest"),
        format_field("leg", "leg_km", " km"),
        format_field("so far", "running_km", " km"),
        format_field("day", "day_km", " km"),
    )


def _write_text(store: Store, name: str, df: DataFrame, line: Column) -> None:
    """Write each team's consecutive lines to part files named after their first position."""
    root = store.root
    folder = store.file_folder(f"{name}_texts")

    def write_parts(blocks: Iterator[tuple]) -> Iterator[dict]:
        files = SharedFiles(root)
        for (team_id, _), group in _group_contiguous_blocks(blocks):
            for chunk in chunk_by_weight(group, attrgetter("rows"), _LINES_PER_PART):
                path = f"{folder}/team_id={team_id}/part-{chunk[0].position:019}.txt"
                files.save(path, b"".join(block.text for block in chunk))
                yield {
                    "team_id": team_id,
                    "path": path,
                    "lines": sum(block.rows for block in chunk),
                }

    single_line = replace(replace(line, lit("\r"), lit(" ")), lit("\n"), lit(" "))
    text = concat(single_line, lit("\n")).cast("binary")
    lines = df.select("team_id", "position", text.alias("text"))
    store.replace(
        name,
        map_partitions(lines, write_parts, _PARTS_SCHEMA, condense=_concat_team_lines),
    )


def _concat_team_lines(lines: pa.RecordBatch) -> pa.RecordBatch:
    team_ids, positions = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("team_id", "position")
    )
    is_contiguous = (team_ids == np.roll(team_ids, 1)) & (
        positions == np.roll(positions, 1) + 1
    )
    return concat_text_runs(lines, "text", ~is_contiguous)


def _group_contiguous_blocks(
    blocks: Iterator[tuple],
) -> Iterator[tuple[tuple[int, int], Iterator[tuple]]]:
    """Group blocks by team and position offset, since a task may read non-adjacent splits."""
    lines_read = 0

    def get_group_key(block: tuple) -> tuple[int, int]:
        nonlocal lines_read
        offset, lines_read = block.position - lines_read, lines_read + block.rows
        return block.team_id, offset

    return groupby(blocks, get_group_key)


def read_text(store: Store, name: str) -> DataFrame:
    """Read each team's lines from its part files, numbering them from 1."""
    root = store.root

    def read_parts(parts: Iterator[tuple]) -> Iterator[dict]:
        files = SharedFiles(root)
        for part in parts:
            lines = files.load(part.path).decode().split("\n")[:-1]
            for line_no, text in enumerate(lines, part.lines_before + 1):
                yield {"team_id": part.team_id, "line_no": line_no, "line_text": text}

    running_total = F.sum("lines").over(Window.partitionBy("team_id").orderBy("path"))
    parts = spread(
        store[name].withColumn("lines_before", running_total - col("lines")), "path"
    )
    return map_partitions(
        parts, read_parts, "team_id long, line_no long, line_text string"
    )
