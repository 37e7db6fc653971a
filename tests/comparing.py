"""Compare a DataFrame with the result of its reference SQL query."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.plans.definitions import sql_definition
from daybook.sources.tables import SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def get_reference_rows(data_dir: str, query_name: str) -> list[dict]:
    return run_sql(data_dir, sql_definition(query_name)).to_pylist()


def assert_matches_reference_sql(
    result_df: DataFrame, data_dir: str, query_name: str
) -> None:
    assert_same_table(
        result_df.toArrow(), run_sql(data_dir, sql_definition(query_name))
    )


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, with a float tolerance for summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> str:
    return repr(
        [round(value, 6) + 0.0 if type(value) is float else value for value in row]
    )


def _close(actual, wanted) -> bool:
    if actual == wanted:
        return True
    if isinstance(actual, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(actual) == len(wanted) and all(map(_close, actual, wanted))
    both_floats = isinstance(actual, float) and isinstance(wanted, float)
    return both_floats and math.isclose(actual, wanted, rel_tol=1e-11, abs_tol=1e-9)
