"""Validate reports against hand-calculated values for one worker's 16 time entries."""

import pytest

from daybook import Rules, Worklog
from daybook.operators import attendance, audit, billing, names, reports


@pytest.fixture(scope="module")
def log(spark, worked_example):
    return Worklog.load(spark, worked_example).parse_once("full_notes")


def collect_sorted(df, order_by, *columns):
    values = [
        tuple(row) for row in df.orderBy(*order_by.split()).select(*columns).collect()
    ]
    return values if len(columns) > 1 else [value for (value,) in values]


def test_classify_entries_assigns_expected_verdicts(log):
    assert collect_sorted(
        audit.entry_verdicts(log.screened), "entry_id", "verdict"
    ) == [
        *(
            "inactive",
            "billable",
            "billable",
            "billable",
            "billable",
            "duplicate",
            "billable",
        ),
        *(
            "billable",
            "billable",
            "inactive",
            "summary",
            "keyword",
            "bad_date",
            "bad_end",
        ),
        *("inactive", "inactive"),
    ]


def test_detailed_report(log):
    report_df = reports.detailed_report(log.days, reports.project_columns(log.billable))
    columns = [
        "entry_s",
        "exit_s",
        "hours_by_project",
        "break_hours",
        "net_hours",
        "km",
    ]
    assert collect_sorted(report_df, "work_month line_no", *columns) == [
        (28800, 61200, [5.5, 3.5], 0.5, 10, 63),
        (32400, 45000, [None, 3.5], 0.5, 3, 70),
        (79200, 7200, [4, None], 0, -20, 50),
        (68400, 75600, [None, 2], 0, 4, 0),
        (28800, 36000, [None, None], 0, 2, 0),
        (None, None, [9.5, 9], 1, -1, 183),
        (32400, 36000, [], 0, 1, 0),
        (32400, 39600, [], 0, 2, 0),
        (None, None, [], 0, 3, 0),
    ]


def test_travel_summary_routes(log):
    assert collect_sorted(reports.travel_summary(log.days), "work_date", "route") == [
        "Home -> Gamma -> Alpha -> Beta -> Home",
        "Home -> Alpha -> Beta -> Home",
        "Home -> Alpha -> Home",
        "Home -> Depot -> Home",
        "Home",
        "",
    ]


def test_ledger_does_not_wrap_at_midnight(log):
    totals_df = reports.project_ledger(log.billable).filter("is_total")
    assert collect_sorted(totals_df, "project", "project", "line_hours") == [
        ("Alpha", -14.5),
        ("Beta", 9),
    ]


def test_legacy_rule_uses_billable_entries_only(log):
    summary_df = reports.employee_summary(log.active_only_days)
    assert collect_sorted(summary_df, "line_no", "net_hours") == [
        12,
        3.25,
        -20,
        2,
        -2.75,
    ]


def test_attendance_options(log):
    days_df = attendance.daily_attendance(
        log.presence, wrap_midnight=True, count_outside_once=True
    )
    assert [
        net_s / 3600 for net_s in collect_sorted(days_df, "work_date", "net_s")
    ] == [10, 3, 4, 2, 2, 1, 2]


def test_pivot_has_one_column_per_selected_project(log):
    pivot_df = billing.project_pivot(log.billable, ["Beta", "Alpha", "a.b"])
    assert pivot_df.columns[3:] == ["Alpha", "Beta", "a.b"]
    rows = [row[3:] for row in pivot_df.orderBy("work_date").collect()]
    assert rows == [(5.5, 3.5, 0), (0, 3.5, 0), (4, 0, 0), (0, 2, 0)]


def test_rules_can_disable_alias_resolution_and_keep_partial_matches(
    spark, worked_example
):
    log = Worklog.load(spark, worked_example, Rules(alias_hops=0, whole_names=True))
    presence_df = log.presence.filter("entry_id IN (10, 11, 12)")
    assert collect_sorted(presence_df, "entry_id", "project", "place", "is_active") == [
        ("Delta", "Depot", True),
        ("Backend", "Backend", False),
    ]
