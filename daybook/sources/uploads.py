"""Build an inbox table from a file system listing, without opening any files.

Directories are listed directly in tasks, because Spark's built-in file sources would silently
skip empty files and names that begin with an underscore or a dot.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    regexp_extract,
    struct,
    substr,
    substring_index,
    timestamp_millis,
)

from daybook.files import HadoopPath
from daybook.keys import WORKER_KEY
from daybook.operators.skew import rank_in_bands
from daybook.operators.tuning import spread
from daybook.tasks import resolve_filesystem, map_partitions, register_module_by_value
from daybook.workspace import stage

register_module_by_value(__name__)

_IDS_PER_SECOND = 1 << 30
_LISTING_SCHEMA = "uri string, modified_ms long, size_bytes long, is_folder boolean"


def read_files(
    spark: SparkSession, paths: Sequence[str], team_id: int = 1, worker_id: int = 1
) -> DataFrame:
    """List one worker's files as an inbox table. Later paths take precedence over earlier ones."""
    rows = []
    for file_id, path in enumerate(paths, 1):
        uri = HadoopPath(spark, path).uri
        filesystem, fs_path = resolve_filesystem(uri)
        listing_row = _to_listing_row(uri, filesystem.get_file_info(fs_path))
        rows.append((file_id, team_id, worker_id, *listing_row.values()))
    schema = f"file_id long, team_id long, worker_id long, {_LISTING_SCHEMA}"
    return _to_inbox_files(spark.createDataFrame(rows, schema))


def read_upload_tree(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the files at ``<folder>/<team_id>/<worker_id>/<name>`` and the ``uri`` of all others.

    File IDs are derived from the modification time in seconds and the file's rank within that
    second, so they follow modification order and are stable across runs.
    """
    root = HadoopPath(spark, folder).uri
    listing = spark.createDataFrame([(root, 0, 0, True)], _LISTING_SCHEMA)
    for recursive in (False, False, True):
        listing = _opened(spread(listing, "uri"), recursive)
    rel_path = substr("uri", lit(len(root) + 1))
    key_cols = {
        name: regexp_extract(rel_path, r"\A/(-?\d+)/(-?\d+)/[^/]+\z", group).try_cast(
            "long"
        )
        for group, name in enumerate(WORKER_KEY, 1)
    }
    files = stage(
        listing.withColumns({**key_cols, "second": expr("modified_ms DIV 1000")})
    )
    has_worker_key = col("team_id").isNotNull() & col("worker_id").isNotNull()
    band = struct("modified_ms", pmod(F.hash(*WORKER_KEY), lit(1024)).alias("lane"))
    ranked = rank_in_bands(
        files.filter(has_worker_key), ["second"], band, ["uri"], "rank"
    )
    with_ids = ranked.withColumn(
        "file_id", col("second") * _IDS_PER_SECOND + col("rank")
    )
    return _to_inbox_files(spread(with_ids, "uri")), files.filter(
        ~has_worker_key
    ).select("uri")


def _opened(listing: DataFrame, recursive: bool) -> DataFrame:
    """Replace each folder in the listing with its contents."""

    def expand_folders(entries: Iterator[tuple]) -> Iterator[dict]:
        for entry in entries:
            if not entry.is_folder:
                yield entry._asdict()
                continue
            filesystem, path = resolve_filesystem(entry.uri)
            for file_info in filesystem.get_file_info(
                fs.FileSelector(path, recursive=recursive)
            ):
                if file_info.is_file or not recursive:
                    yield _to_listing_row(
                        entry.uri + file_info.path.removeprefix(path), file_info
                    )

    return map_partitions(listing, expand_folders, _LISTING_SCHEMA)


def _to_listing_row(uri: str, file_info: fs.FileInfo) -> dict:
    return {
        "uri": uri,
        "modified_ms": (file_info.mtime_ns or 0) // 1_000_000,
        "size_bytes": file_info.size or 0,
        "is_folder": file_info.type == fs.FileType.Directory,
    }


def _to_inbox_files(files: DataFrame) -> DataFrame:
    return stage(
        files.select(
            "file_id",
            *WORKER_KEY,
            timestamp_millis("modified_ms").cast("timestamp_ntz").alias("received_at"),
            substring_index("uri", "/", -1).alias("file_name"),
            "uri",
            "size_bytes",
        )
    )
