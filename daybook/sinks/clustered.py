"""Tables clustered by key, so that updating a few keys rewrites only the affected files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, input_file_name

from daybook.operators.tuning import push_down_keys
from daybook.sinks.store import Store, store_relative_path

# Maximum number of keys to broadcast so that their rows can be deleted without a shuffle.
BROADCAST_KEYS = 200_000


@dataclass(frozen=True)
class ClusteredTable:
    """A table whose writes are sorted by the partition column, if any, and then by ``order``.

    Adjacent keys are colocated in the same file, and a heavily skewed key spans several files.
    """

    name: str
    order: Sequence[str]
    split_by: str | None = None

    def replace(
        self, store: Store, rows: DataFrame, parts: Iterable[str] | None = None
    ) -> None:
        """Overwrite the table or, given ``parts``, those partitions and any present in ``rows``."""
        parts = store.writes(self.name) if parts is None else parts
        store.replace_parts(self.name, rows, parts, self.split_by, self.order)

    def locate(self, store: Store, keys: DataFrame) -> KeyLocations:
        """Find the files with rows matching ``keys``, a materialized table of some key columns.

        Only those columns are read, from the partitions that the keys reference. For small key
        sets, Parquet min/max statistics skip most files. Keys are deduplicated per file before
        the join.
        """
        partitions = None
        if self.split_by in keys.columns:
            partitions = [
                value for (value,) in keys.select(self.split_by).distinct().collect()
            ]
        files = (
            push_down_keys(store.read(self.name, partitions), keys)
            .select(*keys.columns, input_file_name().alias("uri"))
            .distinct()
            .join(keys, keys.columns, "left_semi")
            .select("uri")
            .distinct()
            .select(store_relative_path("uri"))
        )
        return KeyLocations(self, store, keys, [file for (file,) in files.collect()])


@dataclass(frozen=True)
class KeyLocations:
    """A set of keys and the data files that contain them, valid until the table changes."""

    table: ClusteredTable
    store: Store
    keys: DataFrame
    files: list[str]

    @property
    def rows(self) -> DataFrame:
        """The rows that match the keys."""
        return self._in_files(self.keys, "left_semi")

    def replace(self, rows: DataFrame | None) -> None:
        """Replace matching rows, or delete them if ``rows`` is None. Other files are untouched."""
        skip_shuffle = rows is None and self.keys.count() <= BROADCAST_KEYS
        retained_df = self._in_files(
            broadcast(self.keys) if skip_shuffle else self.keys, "left_anti"
        )
        output_df = retained_df if rows is None else retained_df.unionByName(rows)
        table = self.table
        self.store.append(
            table.name,
            output_df,
            table.split_by,
            table.order,
            is_clustered=skip_shuffle,
        )
        self.store.drop_files(table.name, self.files)

    def _in_files(self, keys: DataFrame, how: str) -> DataFrame:
        existing_df = self.store.read_files(self.table.name, self.files)
        return existing_df.join(keys, keys.columns, how).select(existing_df.columns)
