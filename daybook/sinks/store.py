"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to its own directory, and a JSON manifest per version lists the directories
that make up each table. Nothing is overwritten or deleted: a failed job commits nothing, and
every earlier version remains as a backup. A store supports a single writer at a time, which
must write inside ``new_version``.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from daybook.files import HadoopPath
from daybook.functions.times import month_key
from daybook.operators.sets import empty_dataframe

# Maximum rows per file of a sorted table, unless spark.sql.files.maxRecordsPerFile is set.
ROWS_PER_FILE = 1_000_000

_PARTITION_COLUMN = "work_month"
_UNPARTITIONED = ""

_roots_in_use: set[str] = set()


class Store(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames for one version, by default the latest.

    Changes are visible through this object immediately, and to other readers after ``publish``.
    ``marks`` is saved with the version; jobs use it to record applied work and stay idempotent.
    ``file_folders`` lists the directories containing the version's workbooks and text files.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = HadoopPath(spark, root).uri
        self.version = self._latest_version() if version is None else version
        manifest = self._saved(self.version)
        self._tables: dict[str, dict] = manifest.get("tables", {})
        if version is not None and self._manifest(version + 1).exists():
            self._tables |= self._saved(version + 1).get("originals", {})
        self._originals: dict[str, dict] = {}
        self.marks: dict = manifest.get("marks", {})
        self.file_folders: dict[str, list[str]] = manifest.get("file_folders", {})

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def versions(self) -> list[int]:
        """Return the published versions, oldest first."""
        return list(range(1, self._latest_version() + 1))

    def writes(self, name: str) -> dict[str, list[str]]:
        """Map each partition of a table, such as a month, to the paths written for it."""
        partitions = self._tables[name]["parts"] if name in self else {}
        return {partition: list(paths) for partition, paths in partitions.items()}

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table. If partitioned, pass ``partitions`` to prune the rest before listing."""
        partition_paths = self._tables[name]["parts"]
        selected = (
            partition_paths if partitions is None else {_UNPARTITIONED, *partitions}
        )
        return self.read_files(
            name, [path for key in selected for path in partition_paths.get(key, [])]
        )

    def read_files(self, name: str, paths: list[str]) -> DataFrame:
        """Read specific files or directories of a table, given relative to the store root."""
        schema = StructType.fromJson(self._tables[name]["schema"])
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        return reader.parquet(*(f"{self.root}/{path}" for path in paths)).select(
            schema.names
        )

    def drop(self, name: str) -> None:
        """Drop a table from the next version, if it exists."""
        self._tables.pop(name, None)

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or replace a table."""
        self._tables[name] = {
            "schema": df.schema.jsonValue(),
            "parts": self._write(name, df),
        }

    def adopt(self, name: str, df: DataFrame) -> None:
        """Import an input table that is about to be modified.

        Once the change is published, the previous version exposes the table as it was imported.
        """
        self.replace(name, df)
        self._originals[name] = deepcopy(self._tables[name])

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partitions: Iterable[str] = (),
        partition_by: str | None = _PARTITION_COLUMN,
        sort_cols: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others in ``partitions``."""
        existing = self.writes(name)
        retained = {key: existing[key] for key in existing.keys() - set(partitions)}
        written = self._write(name, df, partition_by, sort_cols)
        self._tables[name] = {
            "schema": df.schema.jsonValue(),
            "parts": retained | written,
        }

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        sort_cols: Sequence[str] = (),
        *,
        is_clustered: bool = False,
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return them as written.

        Set ``is_clustered`` to skip the shuffle when ``df`` is already clustered by ``sort_cols``.
        """
        written = self._write(name, df, partition_by, sort_cols, is_clustered)
        table = self._tables.setdefault(
            name, {"schema": df.schema.jsonValue(), "parts": {}}
        )
        for partition, folders in written.items():
            table["parts"].setdefault(partition, []).extend(folders)
        return self.read_files(name, list(chain(*written.values())))

    def drop_files(self, name: str, files: Iterable[str]) -> None:
        """Remove files from a table's manifest entry, listing their siblings individually."""
        dropped = set(files)
        affected_folders = {file.rpartition("/")[0] for file in dropped}

        def get_remaining_paths(path: str) -> list[str]:
            if path not in affected_folders:
                return [] if path in dropped else [path]
            child_paths = (
                f"{path}/{child}" for child in self._location(path).children()
            )
            return [
                file
                for file in child_paths
                if file.endswith(".parquet") and file not in dropped
            ]

        partitions = {
            key: list(chain(*map(get_remaining_paths, paths)))
            for key, paths in self.writes(name).items()
        }
        self._tables[name]["parts"] = {
            key: paths for key, paths in partitions.items() if paths
        }

    def merge_writes(self, name: str, num_writes: int) -> None:
        """Compact the last ``num_writes`` writes of an unpartitioned table into one."""
        folders = self._tables[name]["parts"][_UNPARTITIONED]
        compacted_df = self.read_files(name, folders[-num_writes:]).hint("rebalance")
        folders[-num_writes:] = self._write(name, compacted_df)[_UNPARTITIONED]

    def file_folder(self, name: str, *, keep_earlier: bool = False) -> str:
        """Allocate a root-relative directory for the next version's files, e.g. ``workbooks/v3``.

        It supersedes earlier directories of that name, or is added to them with ``keep_earlier``.
        """
        base_path = f"{name}/v{self.version + 1}"
        candidates = chain(
            [base_path], (f"{base_path}.{attempt}" for attempt in count(2))
        )
        folder = next(path for path in candidates if not self._location(path).exists())
        previous_folders = self.file_folders.get(name, []) if keep_earlier else []
        self.file_folders[name] = [*previous_folders, folder]
        return folder

    def publish(self) -> None:
        """Atomically commit pending changes as the next version. Raises inside ``new_version``."""
        if self.root in _roots_in_use:
            raise RuntimeError(
                f"A job is writing to {self.root}, and publishes only when it ends"
            )
        manifest = self._contents() | {"originals": self._originals}
        self._manifest(self.version + 1).create_text(
            json.dumps(manifest, indent=1, sort_keys=True)
        )
        self.version, self._originals = self.version + 1, {}

    def unused_folders(self) -> list[str]:
        """List directories this version does not reference: backups and orphans of failed jobs."""
        partition_paths = (
            paths for name in self for paths in self.writes(name).values()
        )
        referenced = {
            "/".join(path.split("/")[:2])
            for path in chain(*partition_paths, *self.file_folders.values())
        }
        all_folders = (
            f"{name}/{child}"
            for name in sorted({*self, *self.file_folders})
            for child in self._location(name).children()
        )
        return [
            f"{self.root}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _contents(self) -> dict:
        return {
            "tables": self._tables,
            "marks": self.marks,
            "file_folders": self.file_folders,
        }

    def _saved(self, version: int) -> dict:
        return json.loads(self._manifest(version).read_text()) if version else {}

    def _location(self, path: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/{path}")

    def _manifest(self, version: int) -> HadoopPath:
        return self._location(f"_versions/{version:08}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so a few probes suffice even after many streaming commits.
        """
        upper_bound = 1
        while self._manifest(upper_bound).exists():
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        offset = bisect_left(
            candidates, True, key=lambda version: not self._manifest(version).exists()
        )
        return upper_bound // 2 + offset

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        sort_cols: Sequence[str] = (),
        is_clustered: bool = False,
    ) -> dict[str, list]:
        folder = f"{name}/write=v{self.version + 1}-{uuid.uuid4().hex}"
        partition_cols = [partition_by] if partition_by else []
        if sort_cols:
            max_records = (
                int(self.spark.conf.get("spark.sql.files.maxRecordsPerFile"))
                or ROWS_PER_FILE
            )
            sort = df.sortWithinPartitions if is_clustered else df.orderBy
            writer = sort(*partition_cols, *sort_cols).write.option(
                "maxRecordsPerFile", max_records
            )
        else:
            # Rebalancing avoids small files while still splitting large partitions across tasks.
            writer = (df.hint("rebalance", partition_by) if partition_by else df).write
        writer.partitionBy(partition_cols).parquet(f"{self.root}/{folder}")
        if not partition_by:
            return {_UNPARTITIONED: [folder]}
        return {
            child.removeprefix(f"{partition_by}="): [f"{folder}/{child}"]
            for child in self._location(folder).children()
            if child.startswith(f"{partition_by}=")
        }


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[Store]:
    """Open a store transaction whose changes are committed as a single version on exit.

    Publishing to the same root is rejected inside the block, from any thread or ``Store``. If the
    block raises or makes no changes, no new version is created.
    """
    store = Store(spark, root)
    if store.root in _roots_in_use:
        raise RuntimeError(f"A job is already writing to {store.root}")
    initial_contents = deepcopy(store._contents())
    _roots_in_use.add(store.root)
    try:
        yield store
    finally:
        _roots_in_use.remove(store.root)
    if store._contents() != initial_contents:
        store.publish()


def store_relative_path(uri_col: str) -> Column:
    """Extract a data file's path relative to the store root from a URI column."""
    return regexp_extract(uri_col, ".*/([^/]+/write=v.*)", 1)


def collect_months(df: DataFrame) -> list[str]:
    """Collect the sorted distinct work months. The valid date range caps them at about 7,000."""
    return sorted(
        month for (month,) in df.select(month_key("work_date")).distinct().collect()
    )
