"""Predict an entry's project from its worker and description.

The model is naive Bayes, stored in DataFrames because every team has its own classes. Each
project's prior comes from the worker's own history. A word associated with a project, as learned
from the whole team, multiplies the prior by its *lift*. Scoring is therefore a join on words, and
only projects that match an entry's words are evaluated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    least,
    lit,
    log,
    min_by,
    nullif,
    nullifzero,
    struct,
    zeroifnull,
)

from daybook.functions.text import null_to_empty
from daybook.keys import PROJECT_KEY, WORKER_KEY
from daybook.models.features import words
from daybook.operators.skew import aggregate_for_join
from daybook.operators.tuning import spread
from daybook.workspace import stage, stage_all

# A word is associated with a project if it is this many times more frequent there than elsewhere.
_MIN_LIFT = 2
# Word frequencies are smoothed as if there were this many additional entries without words.
_DAMPING = 10

_TEXT_KEY = [*WORKER_KEY, "description"]


def predict_projects(presence: DataFrame, train_before: date) -> DataFrame:
    """Train on labelled entries before ``train_before`` and predict the project of all others.

    ``usual_project`` is the baseline: the worker's most frequent project, falling back to the
    team's for a worker with no history.
    """
    is_training = (col("project") != "") & (col("work_date") < lit(train_before))
    entries = stage(
        presence.withColumn("description", null_to_empty("description")).select(
            "entry_id", *_TEXT_KEY, "project", is_training.alias("is_training")
        )
    )
    training_df = entries.filter("is_training")
    scoring_df = entries.filter(~col("is_training"))
    history, lifts = stage_all(
        training_df.groupBy(*WORKER_KEY, "project").agg(count("*").alias("entries")),
        _compute_word_lifts(training_df),
    )
    baseline = coalesce("own", "team")
    # ``rank`` is the negative log weight, so the smallest struct is best, with ties broken by name.
    baseline_candidate = struct(
        (-log(baseline.entries)).alias("rank"), baseline.project.alias("project")
    )
    best = least("best", baseline_candidate)
    # Scale weights relative to the best candidate to avoid overflow on long descriptions.
    unmatched_weight = exp(
        log(baseline.total - zeroifnull("matched_entries")) + best.rank
    )
    matched_weight = col("matched_weight") * exp(best.rank - col("best.rank"))
    total_weight = nullifzero(zeroifnull(unmatched_weight) + zeroifnull(matched_weight))
    return (
        scoring_df.join(
            stage(_best_matches(scoring_df, history, lifts)), _TEXT_KEY, "left"
        )
        .join(_most_frequent(history, WORKER_KEY, "own"), WORKER_KEY, "left")
        .join(_most_frequent(history, ["team_id"], "team"), "team_id", "left")
        .select(
            "entry_id",
            "team_id",
            nullif("project", lit("")).alias("actual_project"),
            best.project.alias("predicted_project"),
            (1 / total_weight).alias("confidence"),
            baseline.project.alias("usual_project"),
        )
    )


def _compute_word_lifts(training_df: DataFrame) -> DataFrame:
    def sum_counts(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
        return aggregate_for_join(df, keys, F.sum("count").alias(output_col))

    text_counts = stage(training_df.groupBy(*PROJECT_KEY, "description").count())
    tokens = text_counts.withColumn("word", explode(words("description")))
    project_freq = col("together") / (col("project_entries") + _DAMPING)
    other_entries = col("team_entries") - col("project_entries")
    background_freq = (col("word_entries") - col("together") + 1) / (
        other_entries + _DAMPING
    )
    return (
        sum_counts(tokens, [*PROJECT_KEY, "word"], "together")
        .join(sum_counts(text_counts, PROJECT_KEY, "project_entries"), PROJECT_KEY)
        .join(
            sum_counts(tokens, ["team_id", "word"], "word_entries"), ["team_id", "word"]
        )
        .join(sum_counts(text_counts, ["team_id"], "team_entries"), "team_id")
        .filter(project_freq > _MIN_LIFT * background_freq)
        .select(
            *PROJECT_KEY, "word", log(project_freq / background_freq).alias("log_lift")
        )
    )


def _best_matches(
    scoring_df: DataFrame, history: DataFrame, lifts: DataFrame
) -> DataFrame:
    """Return the best project and the total weight of all matches per worker and description."""
    texts = spread(scoring_df.select(_TEXT_KEY).distinct(), *_TEXT_KEY)
    # Sum as decimals so the total, and hence the outcome of a near tie, is independent of row order.
    total_log_lift = F.sum(col("log_lift").cast("decimal(8,6)"))
    min_rank = F.min("rank").over(Window.partitionBy(_TEXT_KEY))
    matches = (
        texts.withColumn("word", explode(words("description")))
        .join(history.join(lifts, PROJECT_KEY), [*WORKER_KEY, "word"])
        .groupBy(*_TEXT_KEY, "project", "entries")
        .agg((-log("entries") - total_log_lift).alias("rank"))
        .withColumn("weight", exp(min_rank - col("rank")))
    )
    return aggregate_for_join(
        matches,
        _TEXT_KEY,
        F.min(struct("rank", "project")).alias("best"),
        F.sum("weight").alias("matched_weight"),
        F.sum("entries").alias("matched_entries"),
    )


def _most_frequent(history: DataFrame, keys: list[str], output_col: str) -> DataFrame:
    counts = history.groupBy(*keys, "project").agg(F.sum("entries").alias("entries"))
    summary = struct(
        min_by("project", struct(-col("entries"), "project")).alias("project"),
        F.max("entries").alias("entries"),
        F.sum("entries").alias("total"),
    )
    return aggregate_for_join(counts, keys, summary.alias(output_col))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and the baseline on held-out entries."""

    def compute_accuracy(column: str) -> Column:
        return avg((col(column) == col("actual_project")).cast("int"))

    return predictions.dropna(subset=["actual_project", "predicted_project"]).agg(
        count("*").alias("entries"),
        compute_accuracy("predicted_project").alias("accuracy"),
        compute_accuracy("usual_project").alias("baseline_accuracy"),
    )
