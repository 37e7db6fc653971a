"""Reconstruct each day's route from home through the sites and back, and look up leg distances.

Legs are derived by comparing each stop with the previous one in a per-day window, so mileage
needs no arrays. Legs are collected only for results that include the route as a string.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, spark_partition_id, struct

from daybook.functions.lengths import METRES_PER_KM
from daybook.functions.times import month_key
from daybook.keys import (
    WORKER_DAY_KEY,
    DIRECTED_PAIR_KEY,
    WORKER_MONTH_KEY,
    SLOT_KEY,
    WORKER_KEY,
)
from daybook.operators.attendance import ATTENDANCE_METRICS, with_net_time
from daybook.operators.lanes import SALT_COLUMN, NO_SALTING, SaltPlan, salt_key
from daybook.operators.sets import union_all
from daybook.operators.tuning import task_count
from daybook.workspace import stage

ROUTE_SEPARATOR = " -> "

# The presence columns required to build the daily rows.
INPUT_COLUMNS = [
    *SLOT_KEY,
    "entry_id",
    "end_s",
    "break_s",
    "is_outside",
    "is_no_travel",
    "place",
    "home",
]

_BY_DAY = f"PARTITION BY {', '.join(WORKER_DAY_KEY)}"
_STOP_ORDER = ["is_stop", "start_s", "entry_id"]
_LEG_ORDER = "start_s, entry_id, is_homeward"
_CHUNK_KEY = [*WORKER_DAY_KEY, "piece"]
_IS_LEG = "dest IS NOT NULL"
_DAY_METRICS = {**ATTENDANCE_METRICS, "points": ("sum", "int(NOT is_no_travel)")}


class RouteSteps(NamedTuple):
    """One row per leg, plus a row with null endpoints for a day or chunk not ending in a leg.

    The last step of each day or chunk holds its attendance metrics, so the entries are no longer
    needed. Each day in ``whole`` is processed by one task; days in ``pieces`` may span many.
    ``whole`` is salted by ``lanes``, so its distance join and aggregation need no extra shuffle.
    """

    whole: DataFrame
    pieces: DataFrame | None
    lanes: SaltPlan = NO_SALTING


def find_skewed_workers(
    df: DataFrame, group_cols: list[str], limit: int, entries: str = "1"
) -> DataFrame | None:
    """Return the workers with more than ``limit`` entries in any group, or None if there are none.

    For pre-aggregated input, ``entries`` names the count column.
    """
    counts = df.groupBy(group_cols).agg(F.expr(f"sum({entries}) AS entries"))
    skewed_workers = stage(
        counts.filter(f"entries > {limit}").select(WORKER_KEY).distinct()
    )
    return None if skewed_workers.isEmpty() else skewed_workers


def split_by_skew(df: DataFrame, skewed_workers: DataFrame | None) -> list[DataFrame]:
    """Split into ``[non_skewed, skewed]`` rows, or return ``[df]`` if no worker is skewed."""
    if skewed_workers is None:
        return [df]
    return [
        df.join(skewed_workers, WORKER_KEY, how) for how in ("left_anti", "left_semi")
    ]


def build_route_steps(
    presence: DataFrame,
    skewed_presence: DataFrame | None = None,
    *,
    lanes: SaltPlan = NO_SALTING,
) -> RouteSteps:
    """Convert entries into route legs (see ``split_by_skew`` for the two inputs)."""
    stops = lanes.deal(_with_stops(presence), "work_date")
    unchunked = _build_steps(stops, [*WORKER_DAY_KEY, *salt_key(stops)])
    if skewed_presence is None:
        return RouteSteps(unchunked, None, lanes)
    return RouteSteps(
        unchunked,
        stage(_build_chunked_steps(stage(_with_stops(skewed_presence)))),
        lanes,
    )


def union_steps(salted: RouteSteps, unsalted: RouteSteps) -> RouteSteps:
    """Union the steps of salted and unsalted teams, treating each whole unsalted day as a chunk."""
    day_chunks = stage(unsalted.whole.withColumn("piece", lit(0)))
    chunks = (
        df for df in (day_chunks, unsalted.pieces, salted.pieces) if df is not None
    )
    return salted._replace(pieces=union_all(chunks))


def _with_stops(presence: DataFrame) -> DataFrame:
    return presence.selectExpr(
        *(name for name in INPUT_COLUMNS if name != "place"),
        *salt_key(presence),
        "if(is_no_travel OR place = '', NULL, place) AS stop",
        "stop IS NOT NULL AS is_stop",
    )


def _build_steps(
    entries: DataFrame,
    group_cols: list[str],
    start_at: str = "home",
    ends_day: str = "true",
) -> DataFrame:
    """Link each group's consecutive stops and attach its attendance metrics to its last step."""
    ordered_window = (
        f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(_STOP_ORDER)}"
    )
    full_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    linked = entries.selectExpr(
        *(*group_cols, "start_s", "entry_id", "stop", "home"),
        f"coalesce(lag(stop) OVER ({ordered_window}), {start_at}) AS previous",
        f"lead(entry_id) OVER ({ordered_window}) IS NULL AS is_last",
        f"{ends_day} AS ends_day",
        *(
            f"{agg_fn}({expr}) OVER ({full_window}) AS {name}"
            for name, (agg_fn, expr) in _DAY_METRICS.items()
        ),
    )
    homeward_flags = """CASE
        WHEN returns AND moves THEN array(false, true)
        WHEN returns THEN array(true)
        WHEN moves OR is_last THEN array(false)
    END"""
    return (
        linked.selectExpr(
            "*",
            "stop <> previous AS moves",
            "(is_last AND ends_day AND stop <> home) AS returns",
        )
        .selectExpr("*", f"explode({homeward_flags}) AS is_homeward")
        .selectExpr(
            *(*group_cols, "start_s", "entry_id", "is_homeward"),
            "if(stop IS NULL, NULL, home) AS home",
            "CASE WHEN is_homeward THEN stop WHEN moves THEN previous END AS origin",
            "CASE WHEN is_homeward THEN home WHEN moves THEN stop END AS dest",
            *(
                f"if(if(returns, is_homeward, is_last), {name}, NULL) AS {name}"
                for name in _DAY_METRICS
            ),
        )
    )


def _build_chunked_steps(entries: DataFrame) -> DataFrame:
    """Run ``_build_steps`` on days of any size; routes include duplicates, so size is unbounded.

    Entries are range-partitioned into equal chunks in route order. Stops are linked within each
    chunk, and only the last stop of each chunk goes through the per-day window.
    """
    partitioned = entries.repartitionByRange(
        task_count(entries), *WORKER_DAY_KEY, *_STOP_ORDER
    )
    chunks = stage(partitioned.withColumn("piece", spark_partition_id()))
    boundaries = (
        chunks.groupBy(_CHUNK_KEY)
        .agg(max_by("stop", struct(*_STOP_ORDER)).alias("last_stop"))
        .selectExpr(
            *_CHUNK_KEY,
            f"lag(last_stop) OVER ({_BY_DAY} ORDER BY piece) AS stop_before",
            f"lead(piece) OVER ({_BY_DAY} ORDER BY piece) IS NULL AS is_final",
        )
    )
    joined = chunks.join(boundaries, _CHUNK_KEY, "left")
    return _build_steps(
        joined, _CHUNK_KEY, start_at="coalesce(stop_before, home)", ends_day="is_final"
    )


def _running_sums(legs: DataFrame, **measures: str) -> DataFrame:
    """Add each measure's running sum and daily total (``day_<name>``) to chunked legs.

    Running sums are computed per chunk, and only the chunk totals go through the per-day window.
    """
    totals = legs.groupBy(_CHUNK_KEY).agg(
        *(F.expr(f"sum({expr}) {name}") for name, expr in measures.items())
    )
    offsets = totals.selectExpr(
        *_CHUNK_KEY,
        *(
            f"sum({name}) OVER ({_BY_DAY} ORDER BY piece) - {name} AS before_{name}"
            for name in measures
        ),
        *(f"sum({name}) OVER ({_BY_DAY}) AS day_{name}" for name in measures),
    )
    running_window = f"PARTITION BY {', '.join(_CHUNK_KEY)} ORDER BY {_LEG_ORDER} ROWS UNBOUNDED PRECEDING"
    sums = (
        f"before_{name} + sum({expr}) OVER ({running_window}) AS {name}"
        for name, expr in measures.items()
    )
    return legs.join(offsets, _CHUNK_KEY).selectExpr("*", *sums)


def route_legs(steps: RouteSteps) -> DataFrame:
    """Return each pair of consecutive places on a route, numbered from 1 within the day."""
    salt_cols = salt_key(steps.whole)
    leg_no = f"row_number() OVER ({', '.join([_BY_DAY, *salt_cols])} ORDER BY {_LEG_ORDER}) AS leg_no"
    parts = [steps.whole.filter(_IS_LEG).selectExpr("*", leg_no)]
    if steps.pieces is not None:
        parts.append(_running_sums(steps.pieces.filter(_IS_LEG), leg_no="1"))
        salt_cols = []
    columns = [
        *WORKER_DAY_KEY,
        "int(leg_no) AS leg_no",
        "origin",
        "dest",
        "home",
        *salt_cols,
    ]
    legs = union_all(part.selectExpr(*columns) for part in parts)
    return legs.withColumn("work_month", month_key("work_date"))


def price_legs(
    legs: DataFrame, lookup: DataFrame, lanes: SaltPlan = NO_SALTING
) -> DataFrame:
    """Add ``metres`` to each leg. Pairs without a distance get 0 and are flagged ``is_missing``.

    A day without legs has one step with null endpoints. Both ends of its join key are set to the
    worker and date, which matches no distance and avoids a hot key.

    ``lookup`` is symmetric, so only one direction of each pair is joined to the legs.
    """
    placeholder_key = "concat_ws(' ', worker_id, work_date)"
    key_functions = {"origin_key": "least", "dest_key": "greatest"}
    key_exprs = (
        f"coalesce({fn}(origin, dest), {placeholder_key}) AS {name}"
        for name, fn in key_functions.items()
    )
    join_keys = ["team_id", *key_functions]
    distances = (
        lookup.filter("origin < dest")
        .select(*DIRECTED_PAIR_KEY, "metres")
        .toDF(*join_keys, "metres")
    )
    return lanes.join(
        legs.selectExpr("*", *key_exprs), distances, join_keys
    ).selectExpr(
        *legs.columns,
        "coalesce(metres, 0) AS metres",
        "dest IS NOT NULL AND metres IS NULL AS is_missing",
    )


def _aggregate_days(steps_with_distance: DataFrame) -> DataFrame:
    """Aggregate steps per day. Spark prunes unused aggregates, so most queries skip ``trail``."""
    leg = f"if(dest IS NULL, NULL, struct({_LEG_ORDER}, dest, metres, is_missing))"
    days = steps_with_distance.groupBy(
        *WORKER_MONTH_KEY, "work_date", *salt_key(steps_with_distance)
    )
    return days.agg(
        *(
            F.expr(f"{agg_fn}({name}) AS {name}")
            for name, (agg_fn, _) in _DAY_METRICS.items()
        ),
        F.expr("count(dest) AS legs"),
        F.expr("count_if(is_missing) AS missing_legs"),
        F.expr("sum(metres) AS metres"),
        F.expr("max(home) AS home"),
        F.expr(f"sort_array(collect_list({leg})) AS trail"),
    ).selectExpr(
        "*",
        f"if(points > 0, concat_ws('{ROUTE_SEPARATOR}', home, trail.dest), NULL) AS route",
    )


def _price_steps(
    steps: DataFrame, lookup: DataFrame, lanes: SaltPlan = NO_SALTING
) -> DataFrame:
    return price_legs(steps, lookup, lanes).withColumn(
        "work_month", month_key("work_date")
    )


def work_days(
    steps: RouteSteps, lookup: DataFrame, *, keep_lane: bool = False
) -> DataFrame:
    """Return one row per worker and day with its attendance, route and mileage.

    ``points`` counts the entries that need travel. The route is null if there are none, empty if
    none of them has a place, and only the home location for a day spent at home.
    """
    unchunked = _price_steps(steps.whole, lookup, steps.lanes)
    # Without salting, days and reports share one shuffle by month. Large days are aggregated first.
    parts = [
        (
            unchunked
            if SALT_COLUMN in unchunked.columns
            else unchunked.repartition(*WORKER_MONTH_KEY)
        )
    ]
    if steps.pieces is not None:
        parts.append(_price_steps(steps.pieces, lookup))
    return with_net_time(union_all(map(_aggregate_days, parts))).selectExpr(
        *WORKER_DAY_KEY,
        "work_month",
        *("entry_s", "exit_s", "break_s", "outside_s", "net_s"),
        *("points", "route", "legs", "missing_legs", "metres"),
        *([SALT_COLUMN] if keep_lane else []),
    )


def calculation_trace(steps: RouteSteps, lookup: DataFrame) -> DataFrame:
    """Break down daily mileage into a header row at step 0 and each leg with its running total."""
    day_keys = [*WORKER_DAY_KEY, *salt_key(steps.whole)]
    running_window = f"PARTITION BY {', '.join(day_keys)}, work_month ORDER BY step_no ROWS UNBOUNDED PRECEDING"
    # Extract each row's leg first, so the window sort does not carry the trail array on every row.
    lines = (
        _aggregate_days(_price_steps(steps.whole, lookup, steps.lanes))
        .selectExpr("*", "explode(sequence(0, size(trail))) AS step_no")
        .selectExpr(
            *(*day_keys, "work_month", "step_no"),
            "if(step_no = 0, entries - points, NULL) AS skipped",
            "if(step_no = 0, points, NULL) AS points",
            "if(step_no = 0, route, NULL) AS route",
            "if(step_no = 1, home, get(trail, step_no - 2).dest) AS origin",
            *(
                f"get(trail, step_no - 1).{field} AS {field}"
                for field in ("dest", "metres", "is_missing")
            ),
            "metres AS day_driven",
        )
        .selectExpr("*", f"sum(metres) OVER ({running_window}) AS driven")
    )
    if steps.pieces is not None:
        steps_with_distance = stage(_price_steps(steps.pieces, lookup))
        header_exprs = [
            "0 AS step_no",
            "entries - points AS skipped",
            "points",
            "route",
        ]
        headers = _aggregate_days(steps_with_distance).selectExpr(
            *WORKER_DAY_KEY, *header_exprs, "metres AS day_driven"
        )
        legs = _running_sums(
            steps_with_distance.filter(_IS_LEG).drop("points"),
            step_no="1",
            driven="metres",
        )
        for part in (headers, legs):
            lines = lines.unionByName(part, allowMissingColumns=True)
    return lines.selectExpr(
        *WORKER_DAY_KEY,
        "int(step_no) AS step_no",
        *("skipped", "points", "route", "origin", "dest"),
        f"metres / {METRES_PER_KM} AS leg_km",
        f"coalesce(driven, 0) / {METRES_PER_KM} AS running_km",
        f"day_driven / {METRES_PER_KM} AS day_km",
        "is_missing",
    )
