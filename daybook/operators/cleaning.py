"""Parse, validate and deduplicate raw entries into the two datasets used by all metrics.

*Presence* contains all valid entries, including duplicates and inactive projects; it drives
attendance and mileage. *Billable* is its active subset, deduplicated by start time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from daybook.functions.text import has_tag, merge_notes, null_to_empty
from daybook.functions.times import (
    entry_duration,
    month_key,
    parse_break,
    parse_clock,
    parse_date,
    usual_clock,
    usual_date,
)
from daybook.keys import SLOT_KEY, WORKER_KEY
from daybook.operators.lanes import SALT_COLUMN, NO_SALTING, SaltPlan, salt_key
from daybook.operators.names import RAW_NAME_KEY
from daybook.operators.tuning import computed_once, prefilter_by_key_hash
from daybook.vocabulary import DEFAULT_RULES, Rules

TIME_COLUMNS = ["work_date", "work_month", "start_s", "end_s", "duration_s"]
DETAIL_COLUMNS = ["break_s", "is_outside", "is_no_travel", "full_notes"]
BILLABLE_COLUMNS = [
    "entry_id",
    *WORKER_KEY,
    *TIME_COLUMNS,
    "project",
    "place",
    "break_s",
]
PRESENCE_COLUMNS = [*BILLABLE_COLUMNS, "is_outside", "is_no_travel"]

_PARSED_CELLS = ["date_text", "start_text", "end_text", "breaks", "notes", "tags"]


def normalize_time_formats(entries: DataFrame) -> DataFrame:
    """Normalize common date and time formats to those that ``with_times`` parses."""
    time_cols = {name: usual_clock(name) for name in ("start_text", "end_text")}
    return entries.withColumns({"date_text": usual_date("date_text"), **time_cols})


def with_times(entries: DataFrame) -> DataFrame:
    """Add the parsed date and times, and ``time_fault``: the first field that failed to parse."""
    parsed_cols = {
        "work_date": parse_date("date_text"),
        "start_s": parse_clock("start_text"),
        "end_s": parse_clock("end_text"),
    }
    parse_error = expr("""CASE
            WHEN work_date IS NULL THEN 'bad_date'
            WHEN start_s IS NULL THEN 'bad_start'
            WHEN end_s IS NULL THEN 'bad_end'
        END""")
    return computed_once(entries, parsed_cols).withColumns(
        {
            "work_month": month_key("work_date"),
            "duration_s": entry_duration("start_s", "end_s"),
            "time_fault": parse_error,
        }
    )


def with_details(entries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the break duration, the two tag flags and the merged notes."""
    return entries.withColumns(
        {
            "break_s": parse_break("breaks"),
            "is_outside": has_tag("tags", rules.outside_tag),
            "is_no_travel": has_tag("tags", rules.no_travel_tag),
            "full_notes": merge_notes("description", "notes"),
        }
    )


def with_resolved_names(
    entries: DataFrame, names: DataFrame, salt_plan: SaltPlan = NO_SALTING
) -> DataFrame:
    """Replace the raw project name with the resolved name from ``resolve_names``."""
    keyed_entries = entries.withColumn("raw_name", null_to_empty("project")).drop(
        "project"
    )
    name_lookup = names.drop("entries", "keywords_hit", "patterns", "is_summary")
    # Salt by date to co-locate each day's entries, and by entry ID for null dates to avoid skew.
    salted = salt_plan.deal(
        keyed_entries, "work_date, if(work_date IS NULL, entry_id, NULL)"
    )
    return salt_plan.join(salted, name_lookup, RAW_NAME_KEY)


def validate_entries(
    entries: DataFrame,
    names: DataFrame,
    rules: Rules = DEFAULT_RULES,
    salt_plan: SaltPlan = NO_SALTING,
    months: DataFrame | None = None,
) -> DataFrame:
    """Parse entries, resolve project names and add a ``rejection`` reason, null for valid entries.

    If ``months`` provides worker-month keys, most other entries are dropped before any shuffle.
    """
    df = with_details(with_times(entries), rules).drop(*_PARSED_CELLS)
    resolved = with_resolved_names(
        df if months is None else prefilter_by_key_hash(df, months), names, salt_plan
    )
    return resolved.withColumn("rejection", coalesce("name_filter", "time_fault"))


def presence_entries(validated: DataFrame) -> DataFrame:
    """Return entries that pass the name filters and have a valid date, start and end."""
    return validated.filter("rejection IS NULL")


def latest_per_start(entries: DataFrame) -> DataFrame:
    """Keep the last input row per worker, date and start time, regardless of project or end time.

    Using an aggregation removes duplicates map-side, before the shuffle.
    """
    keys = [*SLOT_KEY, *salt_key(entries)]
    latest_values = [
        expr(f"max_by({col}, entry_id) AS {col}")
        for col in entries.columns
        if col not in keys
    ]
    return entries.groupBy(keys).agg(*latest_values)


def mark_billed(presence: DataFrame) -> DataFrame:
    """Add ``is_billed`` if the input is salted, since its duplicates are then already co-located."""
    if not salt_key(presence):
        return presence
    window_spec = f"PARTITION BY {', '.join(SLOT_KEY)}, {SALT_COLUMN} ORDER BY is_active DESC, entry_id DESC"
    is_billed = expr(f"is_active IS TRUE AND row_number() OVER ({window_spec}) = 1")
    return presence.withColumn("is_billed", is_billed)


def billable_entries(presence: DataFrame) -> DataFrame:
    """Return deduplicated active entries. An inactive entry never supersedes an active one."""
    if "is_billed" in presence.columns:
        billed, unmarked = (
            presence.filter(f"is_billed IS {value}") for value in ("TRUE", "NULL")
        )
        return billable_entries(unmarked.drop("is_billed")).unionByName(
            billed.drop("is_billed")
        )
    deduplicated = latest_per_start(presence.filter("is_active").drop("work_month"))
    return deduplicated.withColumn("work_month", month_key("work_date"))
