"""Detect which parts of an input table need to be re-read, using file metadata."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybook.files import escape_globs
from daybook.functions.text import quoted


class TrackedTable:
    """An input table that tags each row with its ``source`` for change detection.

    For a direct file scan, each file is a source. Any other table, such as a filtered one, is
    treated as a single source without metadata, so it always counts as changed.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows
        is_scan = rows._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
        self._files = rows.inputFiles() if is_scan else []

    @property
    def has_files(self) -> bool:
        return bool(self._files)

    def listing(self) -> DataFrame:
        """List each ``source`` with its ``size`` and ``modified`` time, without opening files."""
        spark = self.rows.sparkSession
        if not self.has_files:
            return spark.sql(
                "SELECT '' source, bigint(NULL) size, timestamp(NULL) modified"
            )
        paths = [escape_globs(unquote(file)) for file in self._files]
        return (
            spark.read.format("binaryFile")
            .load(paths)
            .selectExpr(
                "_metadata.file_path source", "length size", "modificationTime modified"
            )
        )

    def read(self, sources: list[str] | None = None) -> DataFrame:
        """Read the given sources (all by default), adding a ``source`` column."""
        source_expr = "_metadata.file_path" if self.has_files else "''"
        if sources is None:
            return self.rows.withColumn("source", expr(source_expr))
        predicate = (
            f"{source_expr} IN ({', '.join(map(quoted, sources))})"
            if sources
            else "false"
        )
        return self.rows.filter(predicate).withColumn("source", expr(source_expr))


def find_changed_sources(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the sources that were added, removed or modified between two listings."""
    removed = previous.join(current, current.columns, "left_anti")
    added = current.join(previous, current.columns, "left_anti")
    return removed.union(added).select("source").distinct()
