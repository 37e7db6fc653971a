"""Schemas and readers for the stored input tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.operators.sets import empty_dataframe

_DISTANCES_SCHEMA = (
    "row_id long, team_id long, origin string, dest string, km_text string"
)

SCHEMAS = {
    "time_entries": (
        "entry_id long, team_id long, worker_id long, received_at timestamp_ntz, "
        "date_text string, start_text string, end_text string, project string, "
        "description string, breaks string, notes string, tags string"
    ),
    "inbox_files": (
        "file_id long, team_id long, worker_id long, received_at timestamp_ntz, "
        "file_name string, file_bytes binary"
    ),
    "project_rows": "row_id long, team_id long, project string, map_to string, active string",
    "project_renames": "row_id long, team_id long, old_name string, new_name string",
    "setting_rows": (
        "row_id long, team_id long, worker_id long, setting_key string, setting_value string"
    ),
    "distance_rows": _DISTANCES_SCHEMA,
    "distance_imports": _DISTANCES_SCHEMA,
    "pair_requests": "team_id long, origin string, dest string, km double",
}

Tables = Mapping[str, DataFrame]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory.

    Uploads are slow to decode, so the inbox is repartitioned if it has fewer partitions than cores.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if name == "inbox_files" and df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, "file_id")
    return df


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema, as a placeholder for an optional input."""
    return empty_dataframe(spark, StructType.fromDDL(SCHEMAS[name]))


class TableFolder(Mapping[str, DataFrame]):
    """A lazy mapping of a folder's tables by name. Only the tables accessed need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self._spark, self._folder, name)

    def __contains__(self, name: object) -> bool:
        return name in SCHEMAS

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)
