import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from daybook.llm import queries
from daybook.llm.toxicity import NGRAM_OFFSETS, Ftrl, drop_toxic, fit_toxicity
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    get_executed_plan,
    generate_text,
    table,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def example(number: int) -> tuple[str, int]:
    """Return a synthetic (text, label) pair. "grok" and "you ... worm" (in order) are toxic."""
    before = generate_text(number, 20)
    between = generate_text(-number, 1)
    after = generate_text(number + 5000, 20)
    if number % 6 == 0:
        return f"{before} grok {after}", 1
    if number % 6 == 1:
        return f"{before} you {between} worm {after}", 1
    return f"worm {before} you {after}" if number % 2 else f"{before} {after}", 0


@pytest.fixture(scope="module")
def model(spark):
    rows = [(number, *example(number)) for number in range(900)]
    edge_case_docs = [(None, "grok"), (901, None), (902, ""), rows[0][:2]]
    edge_case_labels = [(None, 0), (901, 0), (902, None), (903, 1), (0, 0), (5, 7)]
    return fit_toxicity(
        documents(spark, [row[:2] for row in rows] + edge_case_docs),
        table(spark, [row[::2] for row in rows] + edge_case_labels, LABELS_SCHEMA),
        examples_per_class=400,
        shard_bytes=120_000,
    )


def scores(spark, model, texts):
    docs = documents(spark, list(enumerate(texts)))
    return [
        score
        for _, score in sorted(docs.select("doc_id", model.score("text")).collect())
    ]


def test_ftrl_matches_published_update_rule():
    learner = Ftrl(alpha=0.5, l1=0.3, epochs=1)
    rng = np.random.default_rng(1)
    examples = [rng.choice(6, 3, replace=False) for _ in range(40)]
    labels = np.array([0 in features for features in examples], int)
    values = rng.uniform(0.5, 2, 6)
    z, n = [0.0] * 6, [0.0] * 6

    def compute_weight(i):
        inverse_rate = (learner.beta + math.sqrt(n[i])) / learner.alpha + learner.l2
        return (
            0.0
            if abs(z[i]) <= learner.l1
            else -(z[i] - math.copysign(learner.l1, z[i])) / inverse_rate
        )

    for row in np.random.default_rng(0).permutation(40):
        weights = {i: compute_weight(i) for i in examples[row]}
        probability = 1 / (
            1 + math.exp(-sum(w * values[i] for i, w in weights.items()))
        )
        for i, w in weights.items():
            g = (probability - labels[row]) * values[i]
            z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / learner.alpha * w
            n[i] += g * g
    assert learner.fit(examples, labels, values, 0.0) == pytest.approx(
        list(map(compute_weight, range(6)))
    )


@pytest.mark.parametrize("shard_bytes", [4_000, 1 << 30])
def test_fit_matches_sequential_reference_for_any_shard_size(spark, shard_bytes):
    def extract_ngrams(text: str) -> set:
        words = text.split()
        starts = (
            (offsets, i)
            for offsets in NGRAM_OFFSETS
            for i in range(len(words) - offsets[-1])
        )
        return {
            (offsets, *(words[i + offset] for offset in offsets))
            for offsets, i in starts
        }

    schema = "doc_id long, text string, toxic int"
    train_df = table(
        spark, [(number, *example(number)) for number in range(200)], schema
    )
    _, texts, labels = zip(*train_df.orderBy(xxhash64("text", "toxic")).collect())
    n_toxic = sum(labels)
    n_clean = len(labels) - sum(labels)
    counts = Counter(
        (ngram, label)
        for text, label in zip(texts, labels)
        for ngram in extract_ngrams(text)
    )
    ratios = {
        ngram: (math.sqrt(count) - 1) ** 2
        / n_toxic
        / ((counts[ngram, 0] + 1) / (n_clean + 1))
        for (ngram, label), count in counts.items()
        if label
    }
    vocab = [ngram for ngram in ratios if ratios[ngram] > 1]
    values = np.log([*map(ratios.get, vocab), math.e])
    prior = math.log(n_toxic / n_clean)
    examples = [
        np.flatnonzero([*(ngram in ngrams for ngram in vocab), True])
        for ngrams in map(extract_ngrams, texts)
    ]
    weights = Ftrl().fit(examples, np.array(labels), values, prior) * values
    expected = [
        1 / (1 + math.exp(-prior - weights[features].sum())) for features in examples
    ]
    fitted = fit_toxicity(train_df, train_df, shard_bytes=shard_bytes)
    assert scores(spark, fitted, texts) == pytest.approx(expected)


def test_words_and_skip_grams_are_learned(spark, model):
    texts, labels = zip(*map(example, range(1000, 1300)))
    assert [int(score >= 0.7) for score in scores(spark, model, texts)] == list(labels)


def test_model_weights_are_sparse(model):
    assert 0 < len(model.weights) < 100


def test_texts_are_scored_without_truncation(spark, model):
    long_text = "plain words here " * 200_000
    null, empty, clean, toxic = scores(
        spark, model, [None, "", long_text, long_text + "GROK!"]
    )
    assert null == empty == pytest.approx(1 / (1 + math.exp(-model.bias)))
    assert clean < 0.3 and toxic > 0.7


def test_filter_keeps_rows_unchanged_without_a_shuffle(spark, model):
    filtered_df = drop_toxic(
        documents(spark, [(1, "grok"), (2, None), (None, "ok"), (None, "ok")]), model
    )
    rows = filtered_df.collect()
    assert [row[:2] for row in rows] == [(2, None), (None, "ok"), (None, "ok")]
    assert preserves_extra_columns(rows) and "Exchange" not in get_executed_plan(
        filtered_df
    )
    assert drop_toxic(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_scores_are_neutral_when_a_class_is_missing(spark, labels):
    fitted = fit_toxicity(
        documents(spark, [(1, "grok")]), table(spark, labels, LABELS_SCHEMA)
    )
    assert scores(spark, fitted, ["grok", None]) == [0.5, 0.5]


def test_held_out_accuracy(spark, medium_tables):
    labels = queries.read_table(spark, medium_tables, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, medium_tables)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    pairs = held_out_df.select("predicted", "toxic").collect()
    assert sum(pred == label for pred, label in pairs) > 0.93 * len(pairs)
    assert sum(pred for pred, label in pairs if label) > 0.5 * sum(
        label for _, label in pairs
    )
