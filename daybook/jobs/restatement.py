"""Incrementally refresh a store's reports to match its entries and configuration.

The store records the last version in which its reports were up to date. Diffing that version's
tables against the current ones identifies the worker-months that may be stale, regardless of which
jobs changed them.
"""

from __future__ import annotations

import json
from collections import ChainMap
from collections.abc import Collection
from dataclasses import asdict

from pyspark.sql import DataFrame

from daybook.jobs.config_upkeep import CONFIG_TABLES
from daybook.jobs.entry_loading import ENTRIES, LOADED_ENTRIES
from daybook.jobs.report_tables import REPORTS, SUMMARY, rebuild_months, replace_reports
from daybook.keys import WORKER_MONTH_KEY, WORKER_KEY
from daybook.operators.sets import union_all
from daybook.sinks.changes import changed_rows
from daybook.sinks.store import Store
from daybook.sources import inbox
from daybook.vocabulary import Rules
from daybook.worklog import Worklog
from daybook.workspace import stage, stage_all

_RENAMES_TABLE = "applied_renames"
_REPORTS_VALID_IN = "reports_right_in"


def record_rules(store: Store, worklog: Worklog) -> None:
    """Save the rules and project renames that reports depend on, for ``load_stored_worklog``."""
    store.replace(_RENAMES_TABLE, worklog.tables["project_renames"])
    # Round-trip through JSON so the rules can be compared with those read from another version.
    store.marks["rules"] = json.loads(json.dumps(asdict(worklog.rules)))


def load_stored_worklog(store: Store) -> Worklog:
    """Build a worklog from the stored entries and the reports' configuration and rules."""
    if _RENAMES_TABLE not in store:
        raise ValueError(f"{store.root} holds no reports of loaded entries")
    entries = inbox.to_time_entries(store[ENTRIES])
    overrides = {"time_entries": entries, "project_renames": store[_RENAMES_TABLE]}
    return Worklog(ChainMap(overrides, store), Rules(**store.marks["rules"]))


def update_reports(
    store: Store, report_names: Collection[str] = REPORTS.keys()
) -> None:
    """Refresh the summary, the named reports and any other stored reports to match a full rebuild.

    An entry change rebuilds its worker-month, and a configuration change rebuilds all of that
    team's months. A full rebuild runs only if a report is new, the rules have changed, or another
    job has written reports.
    """
    worklog = load_stored_worklog(store)
    report_names = {SUMMARY, *report_names}
    baseline = Store(store.spark, store.root, store.marks.get(_REPORTS_VALID_IN, 0))
    can_update_incrementally = (
        report_names <= baseline.keys()
        and baseline.marks.get("rules") == store.marks["rules"]
        and all(baseline.writes(name) == store.writes(name) for name in REPORTS)
    )
    if not can_update_incrementally:
        replace_reports(store, worklog, report_names)
    elif not (stale_months := _find_stale_months(baseline, store, worklog)).isEmpty():
        _rebuild_from_store(store, worklog, stale_months)
    store.marks[_REPORTS_VALID_IN] = store.version + 1


def restate_months(
    store: Store, worklog: Worklog, months: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the worker-months whose entries the current job has changed.

    Returns their summary rows before and after the rebuild. Reports that were up to date stay
    marked as up to date.
    """
    if store.marks.get(_REPORTS_VALID_IN) == store.version:
        store.marks[_REPORTS_VALID_IN] += 1
    return _rebuild_from_store(store, worklog, months)


def _rebuild_from_store(
    store: Store, worklog: Worklog, months: DataFrame
) -> tuple[DataFrame, DataFrame]:
    worker_entries = LOADED_ENTRIES.locate(
        store, months.select(WORKER_KEY).distinct()
    ).rows
    return rebuild_months(
        store, worklog.with_entries(inbox.to_time_entries(worker_entries)), months
    )


def _find_stale_months(baseline: Store, store: Store, worklog: Worklog) -> DataFrame:
    """Return the worker-months affected by entry or configuration changes since ``baseline``.

    A configuration change affects all of a team's months, whether already reported or new.
    """
    config_changes = (
        changed_rows(baseline, store, name).select("team_id")
        for name in (*CONFIG_TABLES, _RENAMES_TABLE)
    )
    changed_teams, changed_entries = stage_all(
        union_all(config_changes).distinct(), changed_rows(baseline, store, ENTRIES)
    )
    entries = changed_entries.drop("change").union(
        LOADED_ENTRIES.locate(store, changed_teams).rows
    )
    presence = worklog.with_entries(inbox.to_time_entries(entries)).presence
    summary_rows = REPORTS[SUMMARY].locate(store, changed_teams).rows
    return stage(
        presence.select(WORKER_MONTH_KEY)
        .union(summary_rows.select(WORKER_MONTH_KEY))
        .distinct()
    )
