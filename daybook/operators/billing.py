"""Aggregate billable hours per project and detect billing discrepancies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    least,
    sequence,
    size,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from daybook.functions.text import null_to_empty
from daybook.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    decimal_hours,
    month_key,
)
from daybook.keys import WORKER_DAY_KEY, SLOT_KEY, WORKER_KEY
from daybook.operators.cleaning import latest_per_start, with_resolved_names, with_times
from daybook.operators.names import RAW_NAME_KEY
from daybook.operators.skew import id_block, rank_in_bands, aggregate_for_join
from daybook.workspace import stage


def project_hours(billable: DataFrame) -> DataFrame:
    """Sum billable time per worker, day and project. Breaks are not subtracted."""
    return (
        billable.groupBy(*WORKER_DAY_KEY, "project")
        .agg(count("*").alias("entries"), F.sum("duration_s").alias("duration_s"))
        .withColumn("billable_hours", decimal_hours("duration_s"))
    )


def project_pivot(billable: DataFrame, projects: Sequence[str]) -> DataFrame:
    """Pivot hours per worker and day into one column per given project, sorted by name.

    A workforce has too many projects for one wide table, so the caller chooses them;
    ``reports.client_summary`` has no such limit.
    """
    names = sorted(set(projects))
    conditions = [col("project") == name for name in names]
    hours = [
        decimal_hours(F.sum(when(cond, col("duration_s")).otherwise(0)))
        for cond in conditions
    ]
    return billable.groupBy(WORKER_DAY_KEY).agg(*hours).toDF(*WORKER_DAY_KEY, *names)


def project_month_totals(billable: DataFrame) -> DataFrame:
    """Compute monthly project totals for invoicing, with each project's share and rank in its team."""
    team_month_key = ["team_id", "work_month"]
    # Count distinct days with a day-of-month bitmask to avoid another level of grouping.
    day_bit = expr("shiftleft(1L, day(work_date))")
    totals = stage(
        billable.groupBy(*team_month_key, "project", "worker_id")
        .agg(
            count("*").alias("entries"),
            bit_count(bit_or(day_bit)).alias("days"),
            F.sum("duration_s").alias("duration_s"),
        )
        .groupBy(*team_month_key, "project")
        .agg(
            F.sum("entries").alias("entries"),
            count("*").alias("workers"),
            F.sum("days").alias("worker_days"),
            F.sum("duration_s").alias("duration_s"),
        )
    )
    duration_desc = -col("duration_s")
    ranked = rank_in_bands(
        totals,
        team_month_key,
        id_block(duration_desc, 60),
        [duration_desc],
        "rank",
        ties=True,
    )
    team_totals = aggregate_for_join(
        totals, team_month_key, F.sum("duration_s").alias("team_s")
    )
    return ranked.join(team_totals, team_month_key).select(
        *team_month_key,
        "project",
        "entries",
        "workers",
        "worker_days",
        decimal_hours("duration_s").alias("billable_hours"),
        try_divide("duration_s", "team_s").alias("hours_share"),
        col("rank").cast("int").alias("hours_rank"),
    )


def lost_billing_hours(
    entries: DataFrame, names: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Sum hours logged under an active project but excluded from billing by an alias or name filter.

    Exclusion depends only on the name, so only entries with an affected name are parsed.
    """
    active_names = catalog.filter("is_active").selectExpr(
        "team_id", "project AS clean_name"
    )
    unbilled_reason = coalesce("name_filter", when(~col("is_active"), "inactive"))
    excluded_names = stage(
        names.withColumn("verdict", unbilled_reason)
        .filter("verdict IS NOT NULL")
        .join(active_names, ["team_id", "clean_name"], "left_semi")
    )
    excluded_entries = (
        with_times(
            with_resolved_names(entries, excluded_names).filter("verdict IS NOT NULL")
        )
        .filter("time_fault IS NULL")
        .select(*SLOT_KEY, "entry_id", "clean_name", "project", "verdict", "duration_s")
    )
    return (
        latest_per_start(excluded_entries)
        .groupBy("team_id", "clean_name", "project", "verdict")
        .agg(
            count("*").alias("entries"),
            decimal_hours(F.sum("duration_s")).alias("lost_hours"),
        )
    )


def keyword_hits(entries: DataFrame, names: DataFrame) -> DataFrame:
    """Summarize excluded entries per ignore keyword and project to find overly broad keywords.

    An entry counts under every keyword it matches. ``sole_entries`` match no other keyword, so
    removing this one would restore them. Only matching entries are parsed.
    """
    matched_names = names.filter("name_filter = 'keyword'").select(
        *RAW_NAME_KEY, "project", "keywords_hit"
    )
    keyed_entries = entries.withColumn("raw_name", null_to_empty("project")).drop(
        "project"
    )
    return (
        with_times(keyed_entries.join(stage(matched_names), RAW_NAME_KEY))
        .withColumn("keyword", explode("keywords_hit"))
        .groupBy("team_id", "keyword", "project")
        .agg(
            count("*").alias("entries"),
            count_if(size("keywords_hit") == 1).alias("sole_entries"),
            count_distinct("worker_id").alias("workers"),
            decimal_hours(zeroifnull(F.sum("duration_s"))).alias("hit_hours"),
        )
    )


def billing_journal(presence: DataFrame) -> DataFrame:
    """Build a journal of billable hours by project and work month, posted in the month received.

    An entry is charged if it is the last input row for its start at the end of its arrival month.
    The superseded entry is credited in that same month, under its own project, so late-arriving
    data never changes a posting. ``billed_hours`` is the balance after the month's postings.

    Duplicates are reduced to one row per start time and month before the shuffle, and both windows
    hold only one row per month in each partition.
    """
    entry = struct("entry_id", "project", "duration_s")
    posting_month = month_key("received_at").alias("posting_month")
    by_month = Window.orderBy("posting_month")
    prior_months = by_month.partitionBy(SLOT_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    account_key = ["team_id", "project", "work_month"]
    postings = (
        presence.filter("is_active")
        .groupBy(*SLOT_KEY, posting_month)
        .agg(F.max(entry).alias("latest"))
        .withColumn("billed", F.max("latest").over(prior_months))
        .filter("billed IS NULL OR latest.entry_id > billed.entry_id")
        .selectExpr("*", "stack(2, true, latest, false, billed) AS (is_charge, entry)")
        .filter("entry IS NOT NULL")
        .select("*", "entry.*", month_key("work_date").alias("work_month"))
        .groupBy(*account_key, "posting_month")
        .agg(
            expr("count_if(is_charge) AS charged_entries"),
            expr("count_if(NOT is_charge) AS credited_entries"),
            expr("sum(if(is_charge, duration_s, 0)) AS charged_s"),
            expr("sum(if(is_charge, 0, duration_s)) AS credited_s"),
        )
    )
    balance = F.sum(col("charged_s") - col("credited_s")).over(
        by_month.partitionBy(account_key)
    )
    durations = {
        "charged_hours": "charged_s",
        "credited_hours": "credited_s",
        "billed_hours": balance,
    }
    hour_cols = {name: decimal_hours(seconds) for name, seconds in durations.items()}
    return postings.withColumns(hour_cols).drop("charged_s", "credited_s")


def overlapping_entries(billable: DataFrame) -> DataFrame:
    """Find all pairs of a worker's billed entries that overlap by at least one second.

    The range join is binned by hour: each entry joins only those starting in an hour it spans.
    Billed start times are unique per worker, so at most 3,600 entries start in any bin.
    """
    start_epoch_s = unix_date("work_date").cast("long") * SECONDS_PER_DAY + col(
        "start_s"
    )
    interval = struct(
        "entry_id",
        "work_date",
        "project",
        start_epoch_s.alias("begin"),
        (start_epoch_s + col("duration_s")).alias("end"),
    )
    intervals = stage(
        billable.filter(col("duration_s") > 0).select(
            *WORKER_KEY, interval.alias("span")
        )
    )
    first_hour = floor(col("span.begin") / SECONDS_PER_HOUR)
    last_hour = floor((col("span.end") - 1) / SECONDS_PER_HOUR)
    by_spanned_hour = intervals.select(
        *WORKER_KEY,
        explode(sequence(first_hour, last_hour)).alias("hour"),
        col("span").alias("earlier"),
    )
    by_start_hour = intervals.select(
        *WORKER_KEY, first_hour.alias("hour"), col("span").alias("later")
    )
    overlap_s = least("earlier.end", "later.end") - col("later.begin")
    return (
        by_spanned_hour.join(by_start_hour, [*WORKER_KEY, "hour"])
        .filter((col("earlier.begin") < col("later.begin")) & (overlap_s > 0))
        .select(
            col("earlier.entry_id").alias("earlier_entry_id"),
            col("later.entry_id").alias("later_entry_id"),
            *WORKER_KEY,
            "later.work_date",
            overlap_s.cast("int").alias("overlap_s"),
            (col("earlier.project") == col("later.project")).alias("same_project"),
        )
    )
