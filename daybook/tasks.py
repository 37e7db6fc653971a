"""Helpers for the few steps that run Python on executors, such as decoding and writing files."""

from __future__ import annotations

import posixpath
import re
import sys
import uuid
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

_MAX_BATCH_WEIGHT = 4096
_BUFFER_BYTES = 1 << 18


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_module_by_value(__name__)


def chunk_by_weight(
    items: Iterable[T], weight_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Yield consecutive chunks of items, ending each once its total weight reaches ``limit``."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        if (total := total + weight_fn(item)) >= limit:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def concat_text_runs(
    batch: pa.RecordBatch, text_col: str, is_run_start: np.ndarray
) -> pa.RecordBatch:
    """Collapse each run of rows into its first row, concatenating ``text_col``.

    A run starts at the first row of the batch and wherever ``is_run_start`` is true. The added
    ``rows`` column holds the run length.
    """
    starts = np.flatnonzero(is_run_start | (np.arange(len(batch)) == 0))
    offsets = np.append(starts, len(batch))
    runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), batch[text_col])
    aggregates = {
        text_col: pc.binary_join(runs, pa.scalar("", batch[text_col].type)),
        "rows": np.diff(offsets),
    }
    return pa.record_batch(
        dict(zip(batch.schema.names, batch.take(starts).columns)) | aggregates
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[dict]],
    schema: str,
    weight_fn: Callable[[dict], int] = lambda result: 1,
    condense: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
) -> DataFrame:
    """Stream each partition through ``func`` as named tuples, using Arrow for input and output.

    Numeric input columns must not contain nulls. ``weight_fn`` estimates an output row's size in
    kilobytes, to limit the size of output batches. ``condense`` can pre-aggregate each input
    batch before its rows are converted to Python objects.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        row_type = None
        for batch in map(condense, batches):
            row_type = row_type or namedtuple("Row", batch.schema.names)
            columns = (
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
            yield from map(row_type._make, zip(*columns))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in chunk_by_weight(
            func(iter_rows(batches)), weight_fn, _MAX_BATCH_WEIGHT
        ):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(map_batches, output_schema)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI or plain path to an Arrow file system and path."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def load_file(uri: str) -> bytes:
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        return file.read()


class SharedFiles:
    """Executor-side access to the files under a root folder, given as a Hadoop URI."""

    def __init__(self, uri: str):
        self._system, self._root = resolve_filesystem(uri)

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._system.open_input_file(f"{self._root}/{path}")

    def stream(self, path: str) -> pa.NativeFile:
        """Open a file for sequential reads."""
        return self._system.open_input_stream(
            f"{self._root}/{path}", None, _BUFFER_BYTES
        )

    def load(self, path: str) -> bytes:
        with self.open(path) as file:
            return file.read()

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Write to a temp file and rename it, so failed or retried tasks leave no partial file."""
        target = f"{self._root}/{path}"
        folder = posixpath.dirname(target)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        self._system.create_dir(folder)
        stream = self._system.open_output_stream(temp_path, None, _BUFFER_BYTES)
        try:
            with stream:
                yield stream
            self._system.move(temp_path, target)
        except BaseException:
            self._system.delete_file(temp_path)
            raise

    def save(self, path: str, data: bytes) -> None:
        with self.create(path) as stream:
            stream.write(data)
