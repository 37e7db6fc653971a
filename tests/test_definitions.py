"""Tests that queries expressible in SQL match their reference SQL definitions."""

import pytest

from daybook import Worklog
from daybook.cli import QUERIES
from daybook.plans.definitions import list_definition_names
from tests import samples

QUERIES_WITH_REFERENCE_SQL = [
    name for name in list_definition_names() if name in QUERIES
]


@pytest.fixture(scope="module")
def resolved_names(spark, awkward_tables):
    return Worklog.load(spark, awkward_tables).names


@pytest.fixture
def shared_names(resolved_names, monkeypatch):
    """Resolve the names once for all queries that load the tables with the default rules."""
    original_load = Worklog.load

    def load_with_names(spark, folder, *rules, **tables):
        worklog = original_load(spark, folder, *rules, **tables)
        if not rules and not tables:
            worklog.names = resolved_names
        return worklog

    monkeypatch.setattr(Worklog, "load", load_with_names)


@pytest.mark.parametrize(
    "name",
    [
        "approx_run_profile",
        "estimate_unknown_distances",
        "monthly_report_run",
        "monthly_report_tables",
        "predict_no_travel",
        "refresh_late_months",
        "work_pattern_clusters",
        "write_audit_files",
    ],
)
def test_empty_tables_return_empty_result(spark, tmp_path, name):
    assert QUERIES[name](spark, samples.write_tables(tmp_path, {})).collect() == []
