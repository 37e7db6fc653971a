"""Streaming jobs, each of which converges to exactly the same rows as its batch counterpart.

Results do not depend on batch boundaries, arrival order or restarts, and late entries are never
dropped. ``log`` supplies the configuration. Read a result with its table's ``read(Store(...))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.times import month_key
from daybook.keys import (
    WORKER_DAY_KEY,
    DIRECTED_PAIR_KEY,
    WORKER_MONTH_KEY,
    SLOT_KEY,
    WORKER_KEY,
)
from daybook.operators import attendance, billing, cleaning, reports, routes
from daybook.operators.lanes import salt_key, plan_salting
from daybook.operators.skew import row_limit_if_exceeded
from daybook.sinks.store import Store
from daybook.sources import inbox
from daybook.sources.tables import SCHEMAS
from daybook.streaming.live_table import (
    LiveTable,
    append_batch,
    start_stream,
    get_updated_rows,
)
from daybook.worklog import Worklog
from daybook.workspace import run_concurrently, stage

UPLOADED_ENTRIES = "uploaded_entries"
UNREADABLE_FILES = "unreadable_files"

PROJECT_HOURS = LiveTable("project_hours", WORKER_DAY_KEY, WORKER_KEY)
DAILY_ATTENDANCE = LiveTable("daily_attendance", WORKER_DAY_KEY, WORKER_KEY)
TRAVEL_SUMMARY = LiveTable("travel_summary", WORKER_DAY_KEY, WORKER_KEY)
MISSING_PAIRS = LiveTable(
    "missing_pairs", DIRECTED_PAIR_KEY, DIRECTED_PAIR_KEY, alive="legs > 0"
)
ARRIVAL_QUALITY = LiveTable("arrival_quality", ["team_id", "arrival_date"], ["team_id"])
RESULTS = {
    table.name: table
    for table in (
        PROJECT_HOURS,
        DAILY_ATTENDANCE,
        TRAVEL_SUMMARY,
        MISSING_PAIRS,
        ARRIVAL_QUALITY,
    )
}

_BILLED_ENTRIES = LiveTable("billed_entries", WORKER_DAY_KEY, WORKER_KEY)
_STOPS = LiveTable("stops", WORKER_DAY_KEY, WORKER_KEY, accumulates=True)
_MONTHLY_GAPS = LiveTable(
    "monthly_gaps", [*WORKER_MONTH_KEY, "origin", "dest"], WORKER_KEY, alive="legs > 0"
)
_GAPS_BY_PAIR = LiveTable(
    "gaps_by_pair",
    [*DIRECTED_PAIR_KEY, "worker_id", "work_month"],
    DIRECTED_PAIR_KEY,
    alive="legs > 0",
    spans_months=True,
)


def read_arrivals(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def ingest_inbox(
    files: DataFrame, out: str, *, every: str | None = None
) -> StreamingQuery:
    """Append the rows of incoming time exports to one table, and unreadable files to another."""

    def apply_batch(store: Store, batch: DataFrame) -> None:
        sheets = stage(inbox.decode_exports(batch))
        run_concurrently(
            store.spark,
            lambda: append_batch(store, UPLOADED_ENTRIES, inbox.export_rows(sheets)),
            lambda: append_batch(
                store, UNREADABLE_FILES, inbox.get_ingest_errors(sheets)
            ),
        )

    return start_stream(files, out, apply_batch, every=every)


def project_hours(
    entries: DataFrame, log: Worklog, out: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``PROJECT_HOURS``. A correction retracts the hours of the entry it supersedes."""
    log.stage_configuration()

    def apply_batch(store: Store, batch: DataFrame) -> None:
        active = log.with_entries(batch).presence_by_day().filter("is_active")
        candidates = active.select(
            *SLOT_KEY, "entry_id", "project", "duration_s", *salt_key(active)
        )
        billed = _BILLED_ENTRIES.fold(store, candidates, cleaning.latest_per_start)
        PROJECT_HOURS.upsert(store, billing.project_hours(billed))

    return start_stream(entries, out, apply_batch, every=every)


def daily_attendance(
    entries: DataFrame, log: Worklog, out: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_ATTENDANCE``. Each row stores partial aggregates for the next batch."""
    log.stage_configuration()

    def merge_attendance(days: DataFrame) -> DataFrame:
        totals = days.groupBy(*WORKER_DAY_KEY, *salt_key(days)).agg(
            *attendance.attendance_aggregates()
        )
        return attendance.with_net_time(totals)

    def apply_batch(store: Store, batch: DataFrame) -> None:
        presence = log.with_entries(batch).presence_by_day()
        DAILY_ATTENDANCE.fold(
            store, attendance.with_attendance_metrics(presence), merge_attendance
        )

    return start_stream(entries, out, apply_batch, every=every)


def _recompute_route_steps(
    store: Store, log: Worklog, batch: DataFrame, period_key: list[str]
) -> routes.RouteSteps:
    """Rebuild all route steps of the days or months (``period_key``) with new stops in the batch.

    Stops are not deduplicated, because a later batch may insert a stop between two duplicates.
    """
    batch_log = log.with_entries(batch)
    is_first_batch = _STOPS.name not in store
    stops = _STOPS.upsert(
        store,
        batch_log.presence.filter("NOT is_no_travel").select(routes.INPUT_COLUMNS),
    )
    affected_keys = stops.withColumn("work_month", month_key("work_date")).select(
        period_key
    )
    if not is_first_batch:
        stops = _STOPS.around(store, affected_keys)
    salt_plan = plan_salting(stops, log.tables["distance_rows"])
    if (
        row_limit_if_exceeded(stops.groupBy(WORKER_KEY).agg(count("*").alias("size")))
        is None
    ):
        salted = salt_plan.deal(
            stops, "work_date" if is_first_batch else period_key[-1]
        )
        return routes.build_route_steps(
            salted if is_first_batch else get_updated_rows(store, salted, period_key),
            lanes=salt_plan,
        )
    # A high-volume worker's day or month may be too large for a single window partition.
    if not is_first_batch:
        stops = _STOPS.read(store, affected_keys)
    row_limit = row_limit_if_exceeded(
        stops.groupBy(WORKER_DAY_KEY).agg(count("*").alias("size"))
    )
    skewed_workers = (
        None
        if row_limit is None
        else routes.find_skewed_workers(stops, WORKER_DAY_KEY, row_limit)
    )
    return routes.build_route_steps(
        *routes.split_by_skew(stops, skewed_workers), lanes=salt_plan
    )


def travel_summary(
    entries: DataFrame, log: Worklog, out: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``TRAVEL_SUMMARY``. Late stops are inserted into the route by start time."""
    lookup = stage(log.stage_configuration().lookup)

    def apply_batch(store: Store, batch: DataFrame) -> None:
        days = routes.work_days(
            _recompute_route_steps(store, log, batch, WORKER_DAY_KEY), lookup
        )
        # Stage first: a sorted write samples its input, which would compute every route twice.
        TRAVEL_SUMMARY.upsert(store, stage(reports.travel_summary(days)))

    return start_stream(entries, out, apply_batch, every=every)


def missing_pairs(
    entries: DataFrame, log: Worklog, out: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``MISSING_PAIRS``, retracting legs that a late stop has split.

    Distinct worker counts and min/max dates do not support retraction, so missing legs are
    pre-aggregated per worker and month, and the affected pairs are recomputed from those rows.
    The aggregates are stored twice: by worker and month for updates, and by pair for the rollup.
    """
    lookup = stage(log.stage_configuration().lookup)

    def apply_batch(store: Store, batch: DataFrame) -> None:
        steps = _recompute_route_steps(store, log, batch, WORKER_MONTH_KEY)
        priced_legs = stage(
            routes.price_legs(routes.route_legs(steps), lookup, steps.lanes)
        )
        missing_legs = priced_legs.filter("is_missing").select(
            *_MONTHLY_GAPS.keys, "work_date"
        )
        if _MONTHLY_GAPS.name in store:
            existing_keys = _MONTHLY_GAPS.read(
                store, priced_legs.select(WORKER_MONTH_KEY)
            ).select(_MONTHLY_GAPS.keys)
            missing_legs = missing_legs.unionByName(
                existing_keys, allowMissingColumns=True
            )
        monthly_totals = missing_legs.groupBy(_MONTHLY_GAPS.keys).agg(
            count("work_date").alias("legs"),
            F.min("work_date").alias("first_date"),
            F.max("work_date").alias("last_date"),
        )
        upserted = _GAPS_BY_PAIR.upsert(
            store, _MONTHLY_GAPS.upsert(store, monthly_totals)
        )
        affected_pairs = upserted.select(DIRECTED_PAIR_KEY).distinct()
        pair_totals = (
            _GAPS_BY_PAIR.read(store, affected_pairs)
            .groupBy(DIRECTED_PAIR_KEY)
            .agg(
                F.sum("legs").alias("legs"),
                count_distinct("worker_id").alias("workers"),
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
            )
        )
        MISSING_PAIRS.upsert(
            store, affected_pairs.join(pair_totals, DIRECTED_PAIR_KEY, "left").fillna(0)
        )

    return start_stream(entries, out, apply_batch, every=every)


def count_arrivals(entries: DataFrame) -> DataFrame:
    """Count total, unparseable and late (earlier-month) entries per team and arrival date."""
    arrival_date = col("received_at").cast("date")
    work_date = when(col("time_fault").isNull(), col("work_date"))
    return (
        cleaning.with_times(entries)
        .groupBy("team_id", arrival_date.alias("arrival_date"))
        .agg(
            count("*").alias("entries"),
            count("time_fault").alias("unreadable"),
            count_if(work_date < trunc(arrival_date, "month")).alias("late_entries"),
            F.max(datediff(arrival_date, work_date)).alias("max_lag_days"),
        )
    )


def arrival_quality(
    entries: DataFrame, out: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``ARRIVAL_QUALITY``. One small row per team and day fits in Spark's state store."""
    return start_stream(
        count_arrivals(entries), out, ARRIVAL_QUALITY.upsert, every=every
    )
