"""Find entries that look like remote work but lack the no-travel tag, and so inflate mileage."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, concat, lit, zeroifnull

from daybook.models.features import words
from daybook.workspace import stage, stage_and_measure, temporary_folder

_NUM_HASH_FEATURES = 1 << 14


def score_no_travel(presence: DataFrame, train_before: date) -> DataFrame:
    """Train on entries before ``train_before`` and predict the no-travel probability of the rest.

    The model is a logistic regression on the description tokens and the outside-hours tag.
    Identical training rows are aggregated into one weighted row to reduce training cost.
    """
    input_cols = ["description", "is_outside"]
    entries = stage(
        presence.select("entry_id", "work_date", "is_no_travel", *input_cols)
    )
    is_training = col("work_date") < lit(train_before)
    label = col("is_no_travel").cast("double").alias("label")
    training, positive_rate = stage_and_measure(
        entries.filter(is_training).groupBy(*input_cols, label).count(),
        zeroifnull(F.sum(col("label") * col("count")) / F.sum("count")),
    )
    recent = entries.filter(~is_training)
    if positive_rate in (0, 1):
        scored = recent.withColumn("score", lit(float(positive_rate)))
    else:
        probability = vector_to_array(col("probability"))[1]
        scored = (
            _fit(training)
            .transform(_with_features(recent))
            .withColumn("score", probability)
        )
    is_suspect = (col("score") >= 0.5) & ~col("is_no_travel")
    return scored.select(
        "entry_id", "is_no_travel", "score", is_suspect.alias("is_suspect")
    )


def _fit(training: DataFrame) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=25, tol=1e-4
    )
    model_path = temporary_folder(training.sparkSession, "model") + "/fitted"
    # Save and reload to drop the training summary, which would serialize the session into every task.
    estimator.fit(_with_features(training)).save(model_path)
    return LogisticRegressionModel.load(model_path)


def _with_features(entries: DataFrame) -> DataFrame:
    terms = array_append(words("description"), concat(lit("outside="), "is_outside"))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hashing_tf.transform(entries.withColumn("terms", terms))
