"""Document quality classification with co-training (Blum and Mitchell, 1998).

One classifier uses only the text and the other only the page metadata. In each round, each
classifier's high-confidence predictions on unlabelled documents become pseudo-labels for the
other. Both are calibrated on out-of-fold predictions for the ground-truth labels, then ensembled.

The content view has thousands of hashed word and character trigram features. They are computed
map-side and never persisted, so no text is shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count_if,
    exp,
    floor,
    from_json,
    get,
    lit,
    log2,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from daybook.llm.frames import sample_documents, resolve_labels, uniform
from daybook.llm.texts import hashed_words, map_texts, utf8_bytes, sanitize_text
from daybook.tasks import register_module_by_value
from daybook.workspace import scratch, stage

register_module_by_value(__name__)

_WORD_BUCKETS, _TRIGRAM_BITS = 1024, 11
_PUNCTUATION = np.frombuffer(string.punctuation.encode(), np.uint8)
_FEATURE_DIMS = {
    "content": len(_PUNCTUATION) + 8 + _WORD_BUCKETS + (1 << _TRIGRAM_BITS),
    "metadata": 512,
}
_CONTENT_SCALE = np.float32(1 / 32)
_STEPS = 800
_STEP_ROWS = 128
_STEP_SIZE = 0.05
_MOMENTUM = 0.9
_NUM_FOLDS = 3


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    The classifiers are fitted on a random sample of at most ``max_labelled`` ground-truth labels.

    Round ``n`` of ``exchanges`` adds up to ``n * growth`` pseudo-labels to each view. They are
    resampled each round from all documents that the other view predicts with a probability of at
    least ``confidence``, so early errors do not persist. Their total weight is capped at
    ``pseudo_weight`` times that of the ground-truth labels.

    Gibberish is rare in labelled data, so the content view also gets synthetic negatives: a
    ``noise_share`` fraction of the positive texts with their letters randomized.
    """

    max_labelled: int = 10_000
    exchanges: int = 3
    growth: int = 1_000
    confidence: float = 0.9
    pseudo_weight: float = 0.25
    noise_share: float = 0.25


class LinearModel(NamedTuple):
    """A linear model that predicts log odds."""

    weights: np.ndarray
    bias: float

    def of(self, matrix: np.ndarray) -> np.ndarray:
        return matrix @ self.weights + self.bias


class QualityModel(NamedTuple):
    """Calibrated per-view models, their ensemble, and each view's pseudo-label count per round."""

    views: Mapping[str, LinearModel]
    combination: LinearModel
    taught: Sequence[Mapping[str, int]]

    def score(self, features: DataFrame) -> DataFrame:
        """Return each row's doc_id with its ensemble and per-view probabilities of good quality."""
        logits = {view: _log_odds(view, model) for view, model in self.views.items()}
        weighted = (
            col(view) * float(w) for view, w in zip(logits, self.combination.weights)
        )
        return features.withColumns(logits).select(
            "doc_id",
            _sigmoid(sum(weighted, lit(self.combination.bias))).alias("score"),
            *(_sigmoid(col(view)).alias(f"{view}_score") for view in logits),
        )


def extract_quality_features(
    docs: DataFrame, categorical_cols: Sequence[Column], numeric_cols: Sequence[Column]
) -> DataFrame:
    """Build the content and metadata views for every row of ``docs``, including duplicates.

    ``content`` is the full ``text``, with nulls replaced by empty strings. ``metadata`` holds the
    hashed values of ``categorical_cols`` (e.g. source or host) and of log-binned ``numeric_cols``
    (e.g. length). Null is hashed as its own value. Other columns are dropped, and empty input
    returns no rows.
    """
    log_bins = (
        floor(3 * log2(column.try_cast("double") + 1)) for column in numeric_cols
    )
    feature_indices = (
        pmod(
            F.hash(lit(position), value.cast("string")), lit(_FEATURE_DIMS["metadata"])
        )
        for position, value in enumerate([*categorical_cols, *log_bins])
    )
    metadata = array(*feature_indices).cast("array<int>").alias("metadata")
    return docs.select("doc_id", sanitize_text("text").alias("content"), metadata)


@scratch()
def fit_quality(
    features: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Co-train a quality model on the output of ``extract_quality_features``.

    ``labels`` (doc_id, quality) assigns 0 or 1 to a subset of the documents. Null and unmatched
    labels are ignored. With no usable labels, every score is 0.5.
    """
    valid_labels = stage(resolve_labels(labels, "quality", features))
    sample = broadcast(
        stage(sample_documents(valid_labels, valid_labels.count(), config.max_labelled))
    )
    labelled_df = features.join(sample, "doc_id")
    should_corrupt = (col("label") == 1) & (
        uniform("doc_id", "label") < config.noise_share
    )
    noise_df = labelled_df.filter(should_corrupt).withColumns(
        {"content": map_texts("content", _randomize_letters, "string"), "label": lit(0)}
    )
    labelled = _collect_examples(labelled_df, *_FEATURE_DIMS)
    noise = _collect_examples(noise_df, "content")
    unlabelled_df = features.join(sample, "doc_id", "anti")
    total_rows = features.count()
    y_true = labelled["label"].to_numpy()
    pseudo_label_counts = []
    synthetic = {"content": noise, "metadata": labelled[:0]}
    fits = {
        view: _fit_view(view, labelled, labelled[:0], synthetic[view], config)
        for view in _FEATURE_DIMS
    }
    for round_num in range(1, config.exchanges + 1 if len(set(y_true)) > 1 else 0):
        quotas = [
            round(round_num * config.growth * np.mean(y_true == label))
            for label in (0, 1)
        ]
        pseudo_labelled = {}
        for teacher, student in zip(fits, reversed(fits)):
            logit = _log_odds(teacher, fits[teacher][0])
            pseudo_labels = _select_pseudo_labels(
                unlabelled_df, total_rows, logit, quotas, config.confidence
            )
            pseudo_labelled[student] = _collect_examples(
                features.join(broadcast(pseudo_labels), "doc_id"), student
            )
        fits = {
            view: _fit_view(
                view, labelled, pseudo_labelled[view], synthetic[view], config
            )
            for view in _FEATURE_DIMS
        }
        pseudo_label_counts.append(
            {view: len(examples) for view, examples in pseudo_labelled.items()}
        )
    oof_logits = np.column_stack([logits for _, logits in fits.values()])
    # Fit a correction to the mean of the views, shifting weight toward the more accurate one.
    correction = _fit_logistic_newton(
        oof_logits, y_true, offset=oof_logits.mean(axis=1)
    )
    ensemble = LinearModel(correction.weights + 1 / len(fits), correction.bias)
    return QualityModel(
        {view: model for view, (model, _) in fits.items()},
        ensemble,
        pseudo_label_counts,
    )


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    total_rows: int,
    logit: Column,
    quotas: list[int],
    confidence: float,
) -> DataFrame:
    """Randomly sample up to ``quotas[label]`` high-confidence predictions for each class.

    The documents with the lowest sampling keys are selected. Scoring a growing key range until
    both quotas are met therefore gives the same sample as scoring every document.
    """
    threshold = float(np.log(confidence / (1 - confidence)))
    prediction = (
        when(col("odds") >= threshold, 1)
        .when(col("odds") <= -threshold, 0)
        .alias("label")
    )
    fraction = 4 * (sum(quotas) + 1) / total_rows
    sample_key = uniform("doc_id")
    while True:
        scored = unlabelled_df.filter(sample_key < fraction).select(
            "doc_id", logit.alias("odds")
        )
        scored = stage(scored.select("doc_id", prediction))
        counts = scored.agg(
            *(count_if(col("label") == label) for label in (0, 1))
        ).first()
        if fraction >= 1 or all(count >= quota for count, quota in zip(counts, quotas)):
            negatives, positives = (
                scored.filter(col("label") == label).orderBy(sample_key)
                for label in (0, 1)
            )
            return negatives.limit(quotas[0]).union(positives.limit(quotas[1]))
        fraction *= 32


def _collect_examples(df: DataFrame, *views: str) -> pa.Table:
    """Collect one example per doc_id in deterministic order. The number of ids must be bounded."""
    packed = map_texts(
        "content",
        lambda texts: list(map(bytes, _extract_content_features(texts))),
        "binary",
    )
    example = F.min(struct("label", *views)).alias("it")
    grouped = df.withColumn("content", packed).groupBy(xxhash64("doc_id").alias("lot"))
    return grouped.agg(example).select("lot", "it.*").toArrow().sort_by("lot")


def _fit_view(
    view: str,
    labelled: pa.Table,
    pseudo_labelled: pa.Table,
    synthetic: pa.Table,
    config: CoTrainingConfig,
) -> tuple[LinearModel, np.ndarray]:
    """Return a view's Platt-calibrated classifier and its out-of-fold log odds for ``labelled``."""
    tables = (labelled, pseudo_labelled, synthetic)
    labelled_rows = slice(len(labelled))
    matrix = np.concatenate([_build_feature_matrix(view, table) for table in tables])
    labels = np.concatenate([table["label"].to_numpy() for table in tables])
    pseudo_weight = config.pseudo_weight * min(
        len(labelled) / max(len(pseudo_labelled), 1), 1
    )
    sample_weights = np.tile(
        np.repeat([1.0, pseudo_weight, 1.0], list(map(len, tables))),
        (_NUM_FOLDS + 1, 1),
    )
    folds = [slice(fold, len(labelled), _NUM_FOLDS) for fold in range(_NUM_FOLDS)]
    for fold_weights, held_out in zip(sample_weights, folds):
        fold_weights[held_out] = 0
    if view == "content":
        *fold_models, full_model = _fit_logistic_sgd(matrix, labels, sample_weights)
    else:
        *fold_models, full_model = (
            _fit_logistic_newton(matrix, labels, w) for w in sample_weights
        )
    margins = np.zeros(len(labelled))
    for model, held_out in zip(fold_models, folds):
        margins[held_out] = model.of(matrix[held_out])
    correction = _fit_logistic_newton(
        margins[:, None], labels[labelled_rows], offset=margins
    )
    slope = 1 + correction.weights[0]
    calibrated = LinearModel(
        full_model.weights * slope, float(full_model.bias * slope + correction.bias)
    )
    return calibrated, margins * slope + correction.bias


def _fit_logistic_newton(
    matrix: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray | float = 1.0,
    offset: np.ndarray | float = 0.0,
) -> LinearModel:
    """Fit logistic regression with a unit L2 penalty, using Newton's method with step halving."""
    nonzero_cols = np.flatnonzero(matrix.any(axis=0))
    inputs = np.column_stack([matrix[:, nonzero_cols], np.ones(len(matrix))])

    def loss(coef: np.ndarray) -> float:
        margins = inputs @ coef + offset
        return (
            np.sum(sample_weights * (np.logaddexp(0, margins) - labels * margins))
            + coef @ coef / 2
        )

    coef = np.zeros(inputs.shape[1])
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -(inputs @ coef + offset)))
        scaled = inputs * np.sqrt(sample_weights * probs * (1 - probs))[:, None]
        gradient = inputs.T @ (sample_weights * (probs - labels)) + coef
        step = np.linalg.solve(scaled.T @ scaled + np.eye(len(coef)), gradient)
        prev_loss = loss(coef)
        if gradient @ step < 1e-4:
            break
        while loss(coef - step) > prev_loss:
            step /= 2
        coef -= step
    return LinearModel(
        np.bincount(nonzero_cols, coef[:-1], matrix.shape[1]).astype(float),
        float(coef[-1]),
    )


def _fit_logistic_sgd(
    matrix: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> list[LinearModel]:
    """Fit one model on content features per row of ``sample_weights``, using mini-batch SGD.

    This is the stochastic counterpart of ``_fit_logistic_newton``.
    """
    coefs, biases = np.zeros(
        (len(sample_weights), matrix.shape[1]), np.float32
    ), np.zeros(len(sample_weights))
    means = (matrix.sum(axis=0) / max(len(matrix), 1)).astype(np.float32)
    velocity = np.zeros_like(coefs)
    rng = np.random.default_rng(0)
    for step in range(_STEPS if len(matrix) else 0):
        batch_rows = rng.integers(len(matrix), size=_STEP_ROWS)
        lr_decay = 1 - step / _STEPS
        inputs = (matrix[batch_rows] - means) * _CONTENT_SCALE
        probs = np.exp(-np.logaddexp(0, -(coefs @ inputs.T + biases[:, None])))
        errors = (
            sample_weights[:, batch_rows] * (probs - labels[batch_rows]) / _STEP_ROWS
        ).astype(np.float32)
        velocity = _MOMENTUM * velocity + errors @ inputs + coefs / len(matrix)
        coefs -= lr_decay * _STEP_SIZE * velocity
        biases -= lr_decay * (errors.sum(axis=1) + biases / len(matrix))
    return [
        LinearModel(coef, float(bias - coef @ means))
        for coef, bias in zip(coefs * _CONTENT_SCALE, biases)
    ]


def _build_feature_matrix(view: str, examples: pa.Table) -> np.ndarray:
    column = examples[view].combine_chunks()
    if view == "content":
        return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
            -1, _FEATURE_DIMS[view]
        )
    feature_indices = column.flatten().to_numpy()
    matrix = np.zeros((len(column), _FEATURE_DIMS[view]), np.float32)
    np.add.at(matrix, (column.value_parent_indices().to_numpy(), feature_indices), 1)
    return matrix


def _log_odds(view: str, model: LinearModel) -> Column:
    if view == "content":
        return map_texts(
            view,
            lambda texts: list(map(model.of, _extract_content_features(texts))),
            "double",
        )
    weights = from_json(lit(str(model.weights.tolist())), "array<double>")
    terms = transform(view, lambda index: get(weights, index))
    return aggregate(terms, lit(model.bias), lambda acc, term: acc + term)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _randomize_letters(texts: pa.Array) -> list[str]:
    """Replace every lowercase ASCII letter in each text with a random one."""
    results = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        codes = np.frombuffer(text, np.uint8)
        rng = np.random.default_rng(len(text))
        letters = rng.integers(ord("a"), ord("z") + 1, len(codes), np.uint8)
        is_letter = (codes >= ord("a")) & (codes <= ord("z"))
        results.append(np.where(is_letter, letters, codes).tobytes().decode())
    return results


def _extract_content_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield character class, hashed word and byte trigram frequencies, plus repetition ratios."""
    data, offsets = utf8_bytes(texts)
    codes = data.astype(np.uint32)
    trigrams = (
        codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    ) * 0x9E3779B1 >> 32 - _TRIGRAM_BITS
    words = hashed_words(texts)
    hashes_per_text = np.split(words.hashes, words.bounds(len(texts))[1:-1])
    for (start, end), hashes in zip(pairwise(offsets.tolist()), hashes_per_text):
        num_bytes = max(end - start, 1)
        num_words = max(len(hashes), 1)
        byte_freqs = np.bincount(data[start:end], minlength=256) / num_bytes
        punct_freqs = byte_freqs[_PUNCTUATION]
        class_freqs = (
            punct_freqs.sum(),
            byte_freqs[48:58].sum(),
            byte_freqs[65:91].sum(),
            byte_freqs[128:].sum(),
        )
        bucket_counts = np.bincount(
            (hashes % _WORD_BUCKETS).astype(int), minlength=_WORD_BUCKETS
        )
        trigram_counts = np.bincount(
            trigrams[start : max(end - 2, 0)], minlength=1 << _TRIGRAM_BITS
        )
        word_counts = np.unique(hashes, return_counts=True)[1]
        bigram_counts = np.unique(
            hashes[1:] * np.uint64(3) + hashes[:-1], return_counts=True
        )[1]
        adjacent_repeats = np.count_nonzero(hashes[1:] == hashes[:-1])
        repeats = np.array(
            [
                word_counts.max(initial=0),
                (word_counts - 1).sum(),
                (bigram_counts - 1).sum(),
                adjacent_repeats,
            ]
        )
        freqs = np.concatenate(
            [
                punct_freqs,
                class_freqs,
                repeats / num_words,
                bucket_counts / num_words,
                trigram_counts / num_bytes,
            ]
        )
        # The square root balances rare and common features; uint8 keeps the sample small.
        yield (np.sqrt(freqs) * 255 + 0.5).astype(np.uint8)
