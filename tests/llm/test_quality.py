import math
import random
import re
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length

from daybook.llm import quality, queries
from daybook.llm.frames import uniform
from daybook.llm.quality import (
    CoTrainingConfig,
    LinearModel,
    QualityModel,
    fit_quality,
    extract_quality_features,
)
from daybook.llm.texts import hashed_words
from tests.llm.corpus import generate_text, table, with_conflicting_columns

DOCUMENTS = "doc_id long, text string, source string"
LABELS = "doc_id long, quality int"


def compute_features(spark, rows):
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS))
    return extract_quality_features(docs, [col("source")], [length("text") * 0])


def compute_expected_features(text: str) -> list[int]:
    data = text.encode()
    words = [
        int(hashed_words(pa.array([w])).hashes[0]) for w in re.findall(r"[^\W_]+", text)
    ]
    bigrams = list(pairwise(words))
    punct_counts = [text.count(char) for char in punctuation]
    class_counts = [
        sum(map(text.count, chars)) for chars in (punctuation, digits, ascii_uppercase)
    ]
    repeats = [max(Counter(words).values(), default=0)]
    repeats += [len(x) - len(set(x)) for x in (words, bigrams)] + [
        sum(a == b for a, b in bigrams)
    ]
    buckets = Counter(word % 1024 for word in words)
    codes = (int.from_bytes(data[i : i + 3]) for i in range(len(data) - 2))
    trigrams = Counter(code * 0x9E3779B1 % 2**32 // 2**21 for code in codes)
    ratios = [
        n / max(len(data), 1)
        for n in (*punct_counts, *class_counts, sum(b > 127 for b in data))
    ]
    ratios += [
        n / max(len(words), 1) for n in (*repeats, *(buckets[i] for i in range(1024)))
    ]
    ratios += [trigrams[i] / max(len(data), 1) for i in range(2048)]
    return [int(math.sqrt(ratio) * 255 + 0.5) for ratio in ratios]


def test_scores_match_reference_implementation(spark):
    texts = [
        None,
        "",
        "a",
        "No, no; NO 12!",
        "é é é",
        *(generate_text(i, 10 * i) for i in range(1, 20)),
    ]
    features = compute_features(
        spark, [(i, text, f"s{i % 3}") for i, text in enumerate(texts)]
    )
    rng = np.random.default_rng(1)
    content = LinearModel(rng.normal(0, 0.002, len(compute_expected_features(""))), 0.3)
    metadata = LinearModel(rng.normal(0, 1, 512), -0.2)
    views = {"content": content, "metadata": metadata}
    scores = (
        QualityModel(views, LinearModel(np.array([0.7, 0.4]), 0.1), [])
        .score(features)
        .collect()
    )
    for row, (_, text, indices) in zip(
        sorted(scores), sorted(features.collect()), strict=True
    ):
        content_logit = (
            sum(a * b for a, b in zip(content.weights, compute_expected_features(text)))
            + 0.3
        )
        metadata_logit = sum(metadata.weights[i] for i in indices) - 0.2
        logits = (
            0.7 * content_logit + 0.4 * metadata_logit + 0.1,
            content_logit,
            metadata_logit,
        )
        assert row[1:] == pytest.approx(
            [1 / (1 + math.exp(-logit)) for logit in logits]
        )


@pytest.mark.parametrize("wanted", [[3, 10], [60, 5], [500, 0]])
def test_pseudo_labels_match_exhaustive_scoring(spark, wanted):
    docs = spark.range(5000).toDF("doc_id")
    logit = (col("doc_id") % 50 - 3).cast("double")
    shuffled = sorted(docs.select(uniform("doc_id"), "doc_id", logit).collect())
    negatives = [
        (doc_id, 0) for _, doc_id, x in shuffled if 1 / (1 + math.exp(x)) >= 0.9
    ]
    positives = [
        (doc_id, 1) for _, doc_id, x in shuffled if 1 / (1 + math.exp(-x)) >= 0.9
    ]
    actual = quality._select_pseudo_labels(docs, 5000, logit, wanted, 0.9).collect()
    assert sorted(actual) == sorted(negatives[: wanted[0]] + positives[: wanted[1]])


def test_co_training_generalizes_to_unlabeled_variants(spark):
    # Deliberately degraded test documents. Only the first two variants have labels.
    variants = [
        (str, "journal"),
        (str.upper, "farm"),
        (str.upper, "new farm"),
        (lambda text: text.replace(" ", " $$ "), "farm"),
    ]
    rows = [
        (i, variants[i % 4][0](generate_text(i, 80)), variants[i % 4][1])
        for i in range(800)
    ]
    labels = table(spark, [(i, 1 - i % 4) for i in range(400) if i % 4 < 2], LABELS)
    features = compute_features(spark, rows)

    def compute_mean_scores(model):
        grouped = model.score(features).groupBy(col("doc_id") % 4)
        return {
            variant: means
            for variant, *means in grouped.avg(
                "content_score", "metadata_score"
            ).collect()
        }

    baseline = compute_mean_scores(
        fit_quality(features, labels, CoTrainingConfig(exchanges=0))
    )
    model = fit_quality(features, labels, CoTrainingConfig(exchanges=2, growth=150))
    co_trained = compute_mean_scores(model)
    assert baseline[2][1] > 0.3 and co_trained[2][1] < 0.1
    assert baseline[3][0] > 0.7 and co_trained[3][0] < 0.1
    assert min(co_trained[0]) > 0.9 and model.taught[0] == {
        "content": 150,
        "metadata": 150,
    }


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (1, 0), (2, 0), (3, None), (None, 1), (9, 1)]]
)
def test_scores_all_edge_case_rows(spark, labels):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (2, None, None), (3, "", "s")]
    features = compute_features(spark, [*rows, (None, generate_text(1, 300_000), "s")])
    model = fit_quality(
        features, table(spark, labels, LABELS), CoTrainingConfig(exchanges=1)
    )
    scores = [row.score for row in model.score(features).collect()]
    assert len(scores) == 5 and all(
        0 < score < 1 if labels else score == 0.5 for score in scores
    )
    assert model.score(compute_features(spark, [])).count() == 0


def test_held_out_accuracy_and_calibration(spark, medium_tables):
    labels = queries.read_table(spark, medium_tables, "labels").filter(
        queries.is_held_out()
    )
    rows = queries.quality_scores(spark, medium_tables).join(labels, "doc_id").collect()
    assert sum(row.keep == row.quality for row in rows) > 0.97 * len(rows)
    assert sum((row.score - row.quality) ** 2 for row in rows) < 0.02 * len(rows)


def test_random_letters_are_rejected(spark, medium_tables):
    docs, labels = (
        queries.read_table(spark, medium_tables, name)
        for name in ("documents", "labels")
    )
    train_labels = queries.training_labels(spark, medium_tables)
    model = fit_quality(
        queries.quality_views(docs), train_labels, CoTrainingConfig(exchanges=1)
    )
    positives = docs.join(
        labels.filter(queries.is_held_out()).filter("quality = 1"), "doc_id", "semi"
    )
    rng = random.Random(1)
    # Deliberately corrupt high-quality documents by randomizing their lowercase letters.
    rows = [
        (doc_id, re.sub("[a-z]", lambda _: rng.choice(ascii_lowercase), text), *rest)
        for doc_id, text, *rest in positives.collect()
    ]
    scores = model.score(
        queries.quality_views(table(spark, rows, docs.schema.toDDL()))
    ).collect()
    assert sum(row.score >= 0.5 for row in scores) < 0.1 * len(rows)
