"""Build a training mix from raw documents.

Each stage takes the session, the previous stage's output documents, and the table directory.
Its output is written as Parquet to the shared directory before the next stage reads it. All
stages preserve their input columns, and the last adds ``copy``. See each operator for how it
handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.decontamination import drop_contaminated
from daybook.llm.mixing import mix_documents
from daybook.llm.queries import (
    MIXTURE,
    NEAR_DUPLICATE_CONFIG,
    read_table,
    training_labels,
)
from daybook.llm.secret_scan import SecretScanner
from daybook.llm.simhash import drop_near_duplicates
from daybook.llm.toxicity import drop_toxic, fit_toxicity
from daybook.workspace import IterationCheckpoint


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_CONFIG)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents."""
    return SecretScanner().redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target word count."""
    return mix_documents(docs, MIXTURE)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents``. At most two stage outputs exist at a time."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, step in STAGES:
        docs = checkpoint.stage(step(spark, docs, sf_dir))
    return docs
