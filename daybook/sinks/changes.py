"""Row-level diff between two versions of a stored table, reading only the files that differ."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from daybook.files import HadoopPath
from daybook.operators.sets import union_all
from daybook.sinks.store import Store


def changed_rows(old: Store, new: Store, name: str) -> DataFrame:
    """Return rows whose count differs between ``old`` and ``new``, with the delta in ``change``.

    An updated row appears twice: the old values with -1 and the new values with 1. Rows that only
    moved to another file are omitted, and a table missing from one version is treated as empty.
    Data files are immutable, so files shared by both versions are skipped.
    """
    if name not in old and name not in new:
        raise KeyError(name)
    old_paths, new_paths = (
        set(chain(*store.writes(name).values())) for store in (old, new)
    )
    old_paths, new_paths = _files(old, old_paths - new_paths), _files(
        new, new_paths - old_paths
    )
    deltas = union_all(
        store.read_files(name, sorted(files)).withColumn("change", lit(sign))
        for store, files, sign in (
            (old, old_paths - new_paths, -1),
            (new, new_paths - old_paths, 1),
        )
        if name in store
    )
    net_changes = deltas.groupBy(deltas.columns[:-1]).agg(
        F.sum("change").alias("change")
    )
    return net_changes.filter("change <> 0")


def _files(store: Store, paths: set[str]) -> set[str]:
    """Expand paths to Parquet files. Manifests list intact writes by directory, others by file."""
    child_paths = (
        f"{path}/{child}"
        for path in paths
        if not path.endswith(".parquet")
        for child in HadoopPath(store.spark, f"{store.root}/{path}").children()
    )
    return {path for path in chain(paths, child_paths) if path.endswith(".parquet")}
