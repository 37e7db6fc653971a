"""Toxicity scores from FTRL-proximal logistic regression over hashed n-grams and skip-grams.

The optimizer follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Features record whether an n-gram is present anywhere in the text, so a few abusive words count as
much in a long text as in a short one. Features are counted over the whole training sample, and
those associated with toxic texts are used to train a single model. L1 regularization keeps the
weights sparse, and scoring is one pass over the corpus with the nonzero weights broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, octet_length, xxhash64

from daybook.llm.frames import sample_documents, resolve_labels
from daybook.llm.texts import (
    HashLookup,
    hashed_words,
    map_texts,
    iter_text_slices,
    sanitize_text,
)
from daybook.tasks import register_module_by_value
from daybook.workspace import scratch, stage, stage_and_measure

register_module_by_value(__name__)

THRESHOLD = 0.7

# Word offsets of the features: unigrams, bigrams, trigrams, and pairs that skip one or two words.
NGRAM_OFFSETS = (0,), (0, 1), (0, 1, 2), (0, 2), (0, 3)


class ToxicityModel:
    """Sparse linear model: sorted feature hashes, their nonzero weights, and the bias."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features = features
        self.weights = weights
        self.bias = bias
        self._lookup = HashLookup(features)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Null or empty text uses only the bias."""
        return map_texts(text, self._score_texts, "double")

    def _score_texts(self, texts: pa.Array) -> np.ndarray:
        words = hashed_words(texts)
        margins = np.full(len(texts), self.bias)
        for offsets in NGRAM_OFFSETS:
            ngrams = words.groups(offsets)
            matches, indices = self._lookup.find(ngrams.hashes)
            pairs = np.unique(ngrams.owners[matches].astype(np.int64) << 32 | indices)
            margins += np.bincount(
                pairs >> 32, self.weights[pairs & 0xFFFFFFFF], len(texts)
            )
        return _sigmoid(margins)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with per-feature learning rate ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1
    epochs: int = 4

    def fit(
        self,
        examples: list[np.ndarray],
        labels: np.ndarray,
        values: np.ndarray,
        offset: float,
    ) -> np.ndarray:
        """Fit one weight per feature. Each example holds indices into the fixed feature ``values``.

        ``offset`` is added to every margin.
        """
        z = np.zeros(len(values))
        sqrt_n = np.zeros(len(values))
        for epoch in range(self.epochs):
            for row in np.random.default_rng(epoch).permutation(len(examples)):
                indices = examples[row]
                x = values[indices]
                old_z = z[indices]
                old_sqrt_n = sqrt_n[indices]
                weights = self._weights(old_z, old_sqrt_n)
                gradient = (_sigmoid(offset + (weights * x).sum()) - labels[row]) * x
                sqrt_n[indices] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
                z[indices] = (
                    old_z + gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * weights
                )
        return self._weights(z, sqrt_n)

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Apply the closed-form proximal step. A weight is exactly zero when ``|z| <= l1``."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )


@scratch()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    examples_per_class: int = 8_000,
    max_features: int = 1 << 17,
    shard_bytes: int = 4 << 20,
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model on ``docs`` (doc_id, text) and their 0/1 ``labels`` (doc_id, toxic).

    Training uses the full texts of at most ``examples_per_class`` ids per label. Candidate features
    are the ``max_features`` with the highest document frequency in toxic examples, and the bias is
    corrected to the class prior of all labelled documents. Each task counts features for about
    ``shard_bytes`` of text; this setting does not affect the model.

    Labels that are null or match no document are ignored, and the sample is deduplicated.
    If either class has no examples, the model is empty and every score is 0.5.
    Other columns are not read.
    """
    labelled = stage(resolve_labels(labels, "toxic", docs))
    label_counts = dict(labelled.groupBy("label").count().collect())
    clean, toxic = (
        sample_documents(
            labelled.filter(col("label") == label),
            label_counts.get(label, 0),
            examples_per_class,
        )
        for label in (0, 1)
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    sample = texts.join(broadcast(clean.union(toxic)), "doc_id").select("text", "label")
    examples, total_bytes = stage_and_measure(
        sample.distinct(), F.sum(octet_length("text"))
    )
    sample_sizes = dict(examples.groupBy("label").count().collect())
    if len(sample_sizes) < 2:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0)
    clean, toxic = (examples.filter(col("label") == label) for label in (0, 1))
    features, toxic_counts = _select_frequent_features(
        toxic, total_bytes // shard_bytes + 1, max_features
    )
    values = _log_count_ratios(
        toxic_counts,
        sample_sizes[1],
        _count_feature_occurrences(clean, features),
        sample_sizes[0],
    )
    features = features[values > 0]
    values = values[values > 0]
    weights, relative_bias = _fit_weights(examples, features, values, learner)
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        features[nonzero],
        weights[nonzero],
        relative_bias + math.log(label_counts[1] / label_counts[0]),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows whose ``text`` scores below ``threshold``, unchanged and without a shuffle."""
    return docs.filter(model.score("text") < threshold)


def _log_count_ratios(
    toxic_counts: np.ndarray, num_toxic: int, clean_counts: np.ndarray, num_clean: int
) -> np.ndarray:
    """Compute log-count ratios as in Wang and Manning, "Baselines and Bigrams" (2012).

    Toxic counts are reduced by two standard errors so that common words get no positive value.
    Their accumulated noise would otherwise outweigh the informative features.
    """
    return np.log(
        (np.sqrt(toxic_counts) - 1) ** 2
        / num_toxic
        * (num_clean + 1)
        / (clean_counts + 1)
    )


def _select_frequent_features(
    examples: DataFrame, num_shards: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent features, sorted by hash, and their document counts (minimum 2)."""

    def shard_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            texts for batch in batches for texts in iter_text_slices(batch["text"])
        ):
            hashes = np.sort(np.concatenate(list(_hash_features(texts))))
            lower_bounds = np.arange(num_shards, dtype=np.uint64) * np.uint64(
                ((1 << 64) - 1) // num_shards
            )
            offsets = np.append(hashes.searchsorted(lower_bounds), len(hashes))
            shard_hashes = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            yield pa.record_batch(
                {"shard": np.arange(num_shards), "features": shard_hashes}
            )

    def count_features(shard: pa.Table) -> pa.Table:
        features, counts = np.unique(
            pc.list_flatten(shard["features"]), return_counts=True
        )
        return pa.table({"feature": features[counts > 1], "count": counts[counts > 1]})

    sharded = examples.mapInArrow(shard_features, "shard long, features array<long>")
    feature_counts = sharded.groupBy("shard").applyInArrow(
        count_features, "feature long, count long"
    )
    top_features = (
        feature_counts.orderBy(desc("count"), "feature").limit(max_features).toArrow()
    )
    features = top_features["feature"].to_numpy().view(np.uint64)
    return np.sort(features), top_features["count"].to_numpy()[features.argsort()]


def _feature_indices(features: np.ndarray) -> Column:
    """Return the indices of the sorted ``features`` that occur in the ``text`` column."""
    lookup = HashLookup(features)

    def find_indices(texts: pa.Array) -> list[np.ndarray]:
        return [lookup.find(hashes)[1] for hashes in _hash_features(texts)]

    return map_texts("text", find_indices, "array<int>")


def _count_feature_occurrences(examples: DataFrame, features: np.ndarray) -> np.ndarray:
    feature_counts = (
        examples.select(explode(_feature_indices(features)).alias("at"))
        .groupBy("at")
        .count()
    )
    indices, counts = (column.to_numpy() for column in feature_counts.toArrow().columns)
    return np.bincount(indices, counts, len(features))


def _fit_weights(
    examples: DataFrame, features: np.ndarray, values: np.ndarray, learner: Ftrl
) -> tuple[np.ndarray, float]:
    """Return the fitted weights and the bias relative to the sample's prior.

    Training is sequential, so it runs in one task that receives feature indices instead of texts.
    """

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("lot")
        labels = sample["label"].to_numpy()
        rows = [
            np.append(indices.values.to_numpy(), len(values))
            for indices in sample["features"]
        ]
        scale = np.append(values, 1.0)
        prior = math.log(labels.mean() / (1 - labels.mean()))
        return pa.table({"weights": [learner.fit(rows, labels, scale, prior) * scale]})

    sort_key = xxhash64("text", "label").alias("lot")
    vectorized = examples.select(
        sort_key, "label", _feature_indices(features).alias("features")
    )
    ((weights,),) = (
        vectorized.groupBy().applyInArrow(fit, "weights array<double>").collect()
    )
    return np.array(weights[:-1]), weights[-1]


def _hash_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the distinct feature hashes of each text."""
    words = hashed_words(texts)
    ngrams_by_pattern = (words.groups(offsets) for offsets in NGRAM_OFFSETS)
    for text_hashes in zip(
        *(
            np.split(ngrams.hashes, ngrams.bounds(len(texts))[1:-1])
            for ngrams in ngrams_by_pattern
        )
    ):
        yield np.unique(np.concatenate(text_hashes))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margins))
