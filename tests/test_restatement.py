"""Test that incremental report updates match a full build. All entries and uploads are synthetic."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from daybook import Store
from daybook.cli import main
from daybook.sinks.changes import changed_rows
from daybook.sinks.clustered import ClusteredTable
from daybook.sinks.store import new_version
from daybook.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.samples import make_entry, add_row_ids


def copy_to_second_team(rows: list[tuple]) -> list[tuple]:
    return [(row[0] + 100_000, 2, *row[2:]) for row in rows]


def test_changed_rows_skips_files_shared_between_versions(
    spark, tmp_path, out, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": "5"})
    table = ClusteredTable("table", ["key"])
    schema = "key long, value string"
    with new_version(spark, out) as old_store:
        table.replace(
            old_store, spark.createDataFrame([(key, None) for key in range(30)], schema)
        )
    with new_version(spark, out) as new_store:
        selection = table.locate(new_store, spark.range(7, 10).toDF("key"))
        selection.replace(
            spark.createDataFrame([(7, "corrected"), *[(8, None)] * 3], schema)
        )
    initial_changes_df = changed_rows(Store(spark, out, 0), old_store, "table")
    assert_same_rows(
        initial_changes_df.collect(), [(key, None, 1) for key in range(30)]
    )

    shared_files = set(old_store["table"].inputFiles()) & set(
        new_store["table"].inputFiles()
    )
    assert len(shared_files) >= 4
    for file in shared_files:
        Path(unquote(urlparse(file).path)).write_bytes(b"made unreadable by the test")
    expected = [(7, None, -1), (7, "corrected", 1), (8, None, 2), (9, None, -1)]
    main(
        [
            "show",
            out,
            "table",
            "--changes-since",
            "1",
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "saved")).collect(), expected)
    assert changed_rows(new_store, new_store, "table").isEmpty()
    with pytest.raises(KeyError):
        changed_rows(old_store, new_store, "unknown")
