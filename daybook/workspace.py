"""Materialize intermediate tables in shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from daybook.files import HadoopPath

_staged_in_scope: ContextVar[list[HadoopPath] | None] = ContextVar(
    "staged_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    is_cluster = not sc.master.startswith("local")
    if folder:
        if is_cluster and HadoopPath(spark, folder).uri.startswith("file:"):
            warnings.warn(
                f"{folder} must be mounted on every machine of the cluster",
                stacklevel=1,
            )
        return folder.rstrip("/")
    if is_cluster:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/daybook/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Return a temp path, deleted when the enclosing ``scratch`` block or the application ends."""
    folder = make_temp_path(spark, prefix)
    staged_paths = _staged_in_scope.get()
    if staged_paths is None:
        HadoopPath(spark, folder).create_until_exit()
    else:
        staged_paths.append(HadoopPath(spark, folder))
    return folder


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder and read them back.

    This truncates the lineage and gives Spark accurate size statistics, so it can choose between
    a broadcast join and a shuffle join. The files are deleted when the enclosing ``scratch``
    block exits or, if there is none, when the application ends.
    """
    return _write_and_read(rows, temporary_folder(rows.sparkSession, "staged"))


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stage_all(*tables: DataFrame) -> list[DataFrame]:
    """Stage several independent tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *(partial(stage, rows) for rows in tables)
    )


def stage_and_measure(rows: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Stage ``rows`` and return the staged DataFrame with the value of ``agg_expr`` over it."""
    staged = stage(rows)
    return staged, staged.agg(agg_expr).collect()[0][0]


class IterationCheckpoint:
    """A checkpoint for an iterative algorithm that retains only the latest iteration's state."""

    def __init__(self) -> None:
        self._folder: str | None = None
        self._scope = copy_context()

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage the next state and delete the previous one, which can then no longer be read."""
        spark = rows.sparkSession
        previous_folder = self._folder
        self._folder = self._scope.run(temporary_folder, spark, "pass")
        staged = _write_and_read(rows, self._folder)
        if previous_folder:
            HadoopPath(spark, previous_folder).remove()
        return staged


@contextmanager
def scratch() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables staged inside the block, or the decorated function, on exit.

    Yields a ``stage`` function bound to the outer scope, for results that must outlive the block.
    """
    staged_paths: list[HadoopPath] = []
    outer_context = copy_context()
    token = _staged_in_scope.set(staged_paths)
    try:
        yield partial(outer_context.run, stage)
    finally:
        _staged_in_scope.reset(token)
        for folder in staged_paths:
            folder.remove()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
