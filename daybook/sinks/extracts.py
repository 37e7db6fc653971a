"""Plain Parquet or CSV extracts for tools that cannot read the versioned store format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

from daybook.keys import WORKER_KEY

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_monthly(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write to a new directory, partitioned by ``work_month`` if that column exists.

    Rows are clustered by worker within each month. In CSV, array columns are serialized as JSON.
    """
    options = {}
    if file_format == "csv":
        array_cols = [name for name, dtype in df.dtypes if dtype.startswith("array")]
        df, options = (
            df.withColumns({name: to_json(name) for name in array_cols}),
            _CSV_OPTIONS,
        )
    partition_cols = [name for name in df.columns if name == "work_month"]
    sort_cols = [
        name for name in (*WORKER_KEY, "project", "line_no") if name in df.columns
    ]
    output_df = (
        df.orderBy(*partition_cols, *sort_cols)
        if partition_cols and sort_cols
        else df.hint("rebalance", *partition_cols)
    )
    output_df.write.partitionBy(partition_cols).save(path, file_format, **options)
