"""Generate fuzzy-match candidates: typed and listed names that may be within edit distance 2.

Names are first blocked by team and listed-name length. A block with too many pairs is split by
dividing its listed names into five segments. Two edits affect at most two segments, so a near
match shares the other three. Segment boundaries evenly divide the positions at which the block's
names differ, so a common prefix cannot keep a block large. Blocking produces no false negatives.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    from_json,
    get,
    length,
    lit,
    size,
    sort_array,
    substring,
    xxhash64,
)

from daybook.operators.sets import union_all
from daybook.operators.tuning import spread
from daybook.workspace import stage

MAX_EDITS = 2

# Splitting replicates every name many times, so it only pays off above this many pairs per name.
PARTNERS_PER_NAME = 32

_SEGMENTS = 5
_BLOCKING_KEY = ["team_id", "length", "block"]


def candidate_pairs(typed: DataFrame, listed: DataFrame) -> DataFrame:
    """Pair two (team_id, name) tables into (team_id, typed, listed). May return duplicates."""
    names = stage(
        union_all(
            [_assign_initial_blocks(typed, False), _assign_initial_blocks(listed, True)]
        )
    )
    final_blocks = []
    while not (oversized_blocks := _find_oversized_blocks(names)).isEmpty():
        final_blocks.append(names.join(oversized_blocks, _BLOCKING_KEY, "left_anti"))
        names = stage(_split_blocks(names.join(oversized_blocks, _BLOCKING_KEY)))
    names = union_all([*final_blocks, names])
    typed, listed = (
        names.filter(condition).selectExpr(*_BLOCKING_KEY, f"name AS {side}")
        for side, condition in (("typed", "NOT is_listed"), ("listed", "is_listed"))
    )
    return typed.join(listed, _BLOCKING_KEY).select("team_id", "typed", "listed")


def _assign_initial_blocks(names: DataFrame, is_listed: bool) -> DataFrame:
    tolerance = 0 if is_listed else MAX_EDITS
    lengths_sql = (
        f"sequence(greatest(length(name) - {tolerance}, 1), length(name) + {tolerance})"
    )
    distinct_names = names.toDF("team_id", "name").distinct()
    return distinct_names.selectExpr(
        "*",
        f"{is_listed} AS is_listed",
        f"explode({lengths_sql}) AS length",
        "0L AS block",
    )


def _find_oversized_blocks(names: DataFrame) -> DataFrame:
    """Return the blocks worth splitting, with their segment boundaries in ``edges``.

    Blocks whose listed names differ in at most two positions are skipped: those names are all
    near matches, so no split could separate them.
    """
    sizes = names.groupBy(_BLOCKING_KEY).agg(
        count("*").alias("n"), count_if("is_listed").alias("m")
    )
    oversized = stage(
        sizes.filter(f"double(m) * (n - m) > {PARTNERS_PER_NAME} * n").select(
            _BLOCKING_KEY
        )
    )
    if oversized.isEmpty():
        return oversized
    boundaries = (
        f"varying[int(size(varying) * {i} / {_SEGMENTS})]" for i in range(1, _SEGMENTS)
    )
    return stage(
        spread(names.filter("is_listed").join(oversized, _BLOCKING_KEY), "name")
        .selectExpr(*_BLOCKING_KEY, "posexplode(split(name, '')) AS (position, letter)")
        .groupBy(*_BLOCKING_KEY, "position")
        .agg(expr("min(ascii(letter)) < max(ascii(letter)) AS varies"))
        .filter("varies")
        .groupBy(_BLOCKING_KEY)
        .agg(sort_array(collect_list("position")).alias("varying"))
        .filter(size("varying") > MAX_EDITS)
        .select(
            *_BLOCKING_KEY,
            array(lit(0), *map(expr, boundaries), "length").alias("edges"),
        )
    )


def _split_blocks(names: DataFrame) -> DataFrame:
    """Assign each name to a sub-block per pair of edited segments, keyed by the other segments."""
    first, second, first_delta, second_delta = (col("cut")[i] for i in range(4))
    length_delta = first_delta + second_delta

    def slice_segments(
        begin: Column | int, end: Column | int, offset: Column | int
    ) -> Column:
        start = get("edges", begin)
        return substring("name", start + offset + 1, get("edges", end) - start)

    unedited = slice_segments(0, first, 0), slice_segments(
        first + 1, second, first_delta
    )
    block = xxhash64(
        "block",
        first,
        second,
        *unedited,
        slice_segments(second + 1, _SEGMENTS, length_delta),
    )
    return (
        spread(names, "name")
        .withColumn(
            "cut",
            explode(
                from_json(lit(str(_segment_edit_combinations())), "array<array<int>>")
            ),
        )
        .filter(length("name") == col("length") + length_delta)
        .filter(~col("is_listed") | (first_delta == 0))
        .select("team_id", "length", block.alias("block"), "name", "is_listed")
        .distinct()
    )


def _segment_edit_combinations() -> list[list[int]]:
    """List each pair of edited segments with their length deltas in the typed name.

    Adjacent segments are treated as one.
    """
    non_adjacent_deltas = list(product((-1, 0, 1), repeat=2))
    adjacent_deltas = [(0, delta) for delta in range(-MAX_EDITS, MAX_EDITS + 1)]
    return [
        [first, second, *deltas]
        for first, second in combinations(range(_SEGMENTS), 2)
        for deltas in (adjacent_deltas if second == first + 1 else non_adjacent_deltas)
    ]
