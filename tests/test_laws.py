"""Invariance tests: input changes that must not affect a result."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from daybook import Worklog
from daybook.operators import billing, cleaning, config, distances, reports
from daybook.operators.sets import union_all
from daybook.workspace import stage
from tests.comparing import assert_same_frames
from tests.samples import NO_TRAVEL


@pytest.fixture(scope="module")
def log(spark, awkward_tables):
    return Worklog.load(spark, awkward_tables).parse_once()


@pytest.fixture(scope="module")
def summary(log):
    return stage(reports.employee_summary(log.days))


def with_table_columns(worklog: Worklog, table_name: str, **columns) -> Worklog:
    return Worklog(
        {**worklog.tables, table_name: worklog.tables[table_name].withColumns(columns)}
    )


def test_summary_is_invariant_to_row_order_and_partitioning(log, summary):
    reordered = {
        name: df.orderBy(F.hash(*df.columns)) for name, df in log.tables.items()
    }
    reordered["time_entries"] = stage(reordered["time_entries"].repartition(5))
    assert_same_frames(reports.employee_summary(Worklog(reordered).days), summary)


def test_active_flags_only_affect_billing(log, summary):
    inactive_log = with_table_columns(log, "project_rows", active=lit("no"))
    assert_same_frames(reports.employee_summary(inactive_log.days), summary)
    assert inactive_log.billable.isEmpty()


def test_no_travel_tag_only_affects_kilometres(log, summary):
    tagged_log = with_table_columns(
        log, "time_entries", tags=concat_ws(",", "tags", lit(NO_TRAVEL))
    )
    assert_same_frames(
        reports.employee_summary(tagged_log.days), summary.withColumn("km", lit(0.0))
    )
    assert_same_frames(
        billing.project_hours(tagged_log.billable), billing.project_hours(log.billable)
    )


def test_distance_lookup_is_symmetric(log):
    swapped_log = with_table_columns(
        log, "distance_rows", origin=col("dest"), dest=col("origin")
    )
    assert_same_frames(swapped_log.lookup, log.lookup)


def test_deduplication_is_idempotent(log):
    deduped_df = stage(log.billable)
    assert_same_frames(
        cleaning.latest_per_start(deduped_df).select(deduped_df.columns), deduped_df
    )


def test_matrix_completion_is_idempotent_and_preserves_lookup(log):
    stored_df = log.tables["distance_rows"]
    places_df = config.team_locations(log.catalog, log.settings)
    placeholders_df = distances.to_distance_rows(
        distances.complete_matrix(stored_df, places_df)
    )
    completed_df = stage(
        union_all([stored_df, placeholders_df.withColumn("row_id", lit(1 << 60))])
    )
    assert distances.complete_matrix(completed_df, places_df).isEmpty()
    assert_same_frames(distances.distance_lookup(completed_df), log.lookup)
