"""Synthetic documents and helpers for testing the corpus operators."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row member root fingerprint key salt score label matches spans size origin lot copies "
    "site shape content page first it piece turns segment vector a.b"
).split()

_SYLLABLES = "ka lo mi ne ru sa te vo bé zü".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic random text from a 1,000-word vocabulary."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with doc_id, text and all ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def preserves_extra_columns(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))
