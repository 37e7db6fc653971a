"""Detect exact and near-duplicate copies of benchmark items in documents.

For each item length, a sliding window over each text is fingerprinted with SimHash. A multi-index
of item fingerprints returns the candidates within a Hamming radius, which are verified by the
exact weighted fraction of the item covered by shared shingles. Windows with no benchmark shingle
have zero similarity to every item and are not fingerprinted.

Texts are compared as lowercased words, ignoring punctuation and whitespace. In scripts without
spaces, each character counts as a word. The corpus text is scanned once. A benchmark within the
size limit is broadcast. For larger ones, only a bounded-size Bloom filter is broadcast, and each
text that passes it is joined to the benchmark partitions it shares a shingle with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    flatten,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.llm.hamming import HammingIndex
from daybook.llm.texts import (
    HashLookup,
    Terms,
    expand_ranges,
    hashed_words,
    map_texts,
    iter_text_slices,
    utf8_bytes,
    sanitize_text,
)
from daybook.operators.skew import aggregate_for_join
from daybook.operators.tuning import computed_once
from daybook.tasks import register_module_by_value
from daybook.workspace import scratch, stage

register_module_by_value(__name__)

_MATCHES_SCHEMA = (
    "array<struct<item_id long, first_word long, distance int, similarity double>>"
)
_FULL_WEIGHT = 1000
_TILE_BYTES = 64 << 20
_INDEX_BYTES_PER_ITEM = 4096
_INDEX_BYTES_PER_SHINGLE = 48
_WINDOWS_PER_BATCH = 1 << 15
_FILTER_PROBES, _FILTER_BYTES_PER_SHINGLE = 8, 8
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a text window to a benchmark item.

    Shingles shared by many items are down-weighted so that benchmark boilerplate does not trigger
    a match. Each word of an item takes the maximum weight of the shingles covering it, and
    similarity is the fraction of that total covered by the window's shingles. An edit therefore
    costs about one word rather than five shingles. On average, it flips 17 fingerprint bits for a
    20-word item and 11 for a 40-word item.
    ``part_bytes`` limits the broadcast size and sets the approximate size of each partition's
    index. It never affects the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 20
    part_bytes: int = 128 << 20

    def shingles(self, texts: pa.Array) -> Terms:
        return _tokenize(texts).groups(range(self.shingle_words))


def _tokenize(texts: pa.Array) -> Terms:
    may_need_spaces = utf8_bytes(texts)[0].max(initial=0) >= 0xE0
    spaced = (
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        if may_need_spaces
        else texts
    )
    return hashed_words(spaced)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return a ``contaminated`` flag per doc_id, with the best window for each matched item.

    ``benchmark`` must have item_id and text columns. A text shorter than an item is compared in
    full. Items shorter than a shingle require an exact word match, and items with no words never
    match. Results are grouped by doc_id, including null, and benchmark rows are deduplicated.
    Similarity ties are broken by lowest Hamming distance, then earliest position. Empty input
    returns no rows, and other columns are not read.
    """
    with scratch() as persist:
        shingles, num_partitions = _in_parts(benchmark, rule)
        if num_partitions == 1:
            results = docs.select(
                "doc_id", _broadcast_search(shingles, rule).alias("matches")
            )
        else:
            results = persist(
                _partitioned_search(docs, shingles, rule).select("doc_id", "matches")
            )
            results = results.union(
                docs.select("doc_id", array().cast(_MATCHES_SCHEMA))
            )
    matches = sort_array(array_distinct(flatten(collect_set("matches"))))
    per_doc = results.groupBy("doc_id").agg(matches.alias("matches"))
    return per_doc.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows whose ``text`` contains a benchmark item, preserving all input columns.

    Uses a filter if the benchmark fits in one partition, and a single anti-join otherwise.
    """
    join_key = struct(xxhash64("doc_id"), xxhash64("text"))
    with scratch() as persist:
        shingles, num_partitions = _in_parts(benchmark, rule)
        if num_partitions == 1:
            return docs.filter(F.size(_broadcast_search(shingles, rule)) == 0)
        matched = persist(
            _partitioned_search(docs, shingles, rule).select(join_key.alias("identity"))
        )
    return docs.join(matched, join_key == matched["identity"], "anti")


def _in_parts(benchmark: DataFrame, rule: MatchRule) -> tuple[DataFrame, int]:
    """Return the staged shingles, assigned to a ``part`` by item, and the partition count."""
    shingles = stage(_build_weighted_shingles(benchmark, rule))
    num_items, num_shingles = shingles.agg(
        count_if(col("pos") == 0), count("*")
    ).first()
    index_bytes = (
        num_items * _INDEX_BYTES_PER_ITEM + num_shingles * _INDEX_BYTES_PER_SHINGLE
    )
    num_partitions = index_bytes // rule.part_bytes + 1
    return (
        shingles.withColumn("part", pmod("item", lit(num_partitions))),
        num_partitions,
    )


def _broadcast_search(shingles: DataFrame, rule: MatchRule) -> Column:
    """Match the ``text`` column against a broadcast, single-partition benchmark."""
    return map_texts(
        "text", _BenchmarkPartition(shingles.toArrow(), rule).search, _MATCHES_SCHEMA
    )


def _partitioned_search(
    docs: DataFrame, shingles: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return doc_id, text and ``matches`` for each matching document and benchmark partition.

    Each partition's candidate texts are hashed into tiles of about ``_TILE_BYTES``, which avoids
    skew when the same passage appears in many documents.
    """
    schema = StructType.fromDDL(f"suspect long, matches {_MATCHES_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)
    tile_keys = ["part", "tile"]

    def search_tile(items: pa.Table, texts: pa.Table) -> pa.Table:
        index = _BenchmarkPartition(items, rule)
        values = texts["text"].combine_chunks()
        matches = [
            m
            for batch in iter_text_slices(values)
            if len(batch)
            for m in index.search(batch)
        ]
        return pa.table([texts["suspect"], matches], schema=arrow_schema)

    hits = map_texts(
        "text", _ShingleBloomFilter(shingles, rule.part_bytes).passing, "array<long>"
    )
    with_hits = computed_once(docs.select("doc_id", "text"), {"passing": hits})
    with_ids = with_hits.withColumn("suspect", monotonically_increasing_id())
    candidates = stage(with_ids.filter(F.size("passing") > 0))
    routes = stage(
        candidates.selectExpr(
            "suspect", "octet_length(text) AS bytes", "explode(passing) AS shingle"
        )
        .join(shingles.select("shingle", "part").distinct(), "shingle")
        .drop("shingle")
        .distinct()
    )
    tiling = stage(
        routes.groupBy("part").agg(ceil(F.sum("bytes") / _TILE_BYTES).alias("tiles"))
    )
    items = shingles.join(tiling, "part").selectExpr(
        "*", "explode(sequence(0, tiles - 1)) AS tile"
    )
    tiled = routes.join(tiling, "part").withColumn(
        "tile", pmod(xxhash64("suspect"), "tiles")
    )
    texts = candidates.select("suspect", sanitize_text("text").alias("text")).join(
        tiled, "suspect"
    )
    tiles = (
        items.drop("tiles")
        .groupBy(tile_keys)
        .cogroup(texts.drop("tiles").groupBy(tile_keys))
    )
    matched = tiles.applyInArrow(search_tile, schema).filter(F.size("matches") > 0)
    return candidates.drop("passing").join(matched, "suspect")


def _build_weighted_shingles(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Return one row per item and shingle position, with the shingle's benchmark-wide weight."""

    def extract_shingles(texts: pa.Array) -> list[tuple]:
        words, results = _tokenize(texts), []
        for start, end in pairwise(words.bounds(len(texts)).tolist()):
            width = max(min(end - start, rule.shingle_words), 1)
            ngrams = Terms(words.hashes[start:end], words.owners[start:end]).groups(
                range(width)
            )
            results.append((width, ngrams.hashes.view(np.int64)))
        return results

    shingles_col = map_texts(
        "text", extract_shingles, "struct<width int, hashes array<long>>"
    )
    items = benchmark.select(col("item_id").cast("long"), "text").distinct()
    shingles = stage(
        items.withColumn("it", shingles_col).select(
            "item_id",
            xxhash64("item_id", "text").alias("item"),
            xxhash64("text").alias("wording"),
            "it.width",
            posexplode("it.hashes").alias("pos", "shingle"),
        )
    )
    weight = ceil(_FULL_WEIGHT / (1 + ln(count_distinct("wording")))).alias("weight")
    weighted = shingles.join(
        aggregate_for_join(shingles, ["shingle"], weight), "shingle"
    )
    return weighted.drop("wording")


class _ShingleBloomFilter:
    """Bloom filter of all shingles, built in Spark so the driver only collects the bitmap."""

    def __init__(self, shingles: DataFrame, max_bytes: int):
        num_shingles, self._widths = shingles.agg(
            count("*"), collect_set("width")
        ).first()
        num_cells = min(num_shingles * _FILTER_BYTES_PER_SHINGLE, max_bytes) // 8 + 1
        hash_expr = "(shingle & 4294967295) + shiftrightunsigned(shingle, 32) * probe"
        bitmap = (
            shingles.selectExpr(
                "shingle", f"explode(sequence(0, {_FILTER_PROBES - 1})) AS probe"
            )
            .selectExpr(f"({hash_expr}) % {64 * num_cells} AS bit")
            .groupBy(expr("int(bit DIV 64) AS cell"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
            .toArrow()
        )
        self._cells = np.zeros(num_cells, np.uint64)
        self._cells[bitmap["cell"].to_numpy()] = (
            bitmap["bits"].to_numpy().view(np.uint64)
        )

    def passing(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles that may be in the benchmark (no false negatives)."""
        words = _tokenize(texts)
        hits = []
        hit_text_idx = []
        for width in self._widths:
            hashes, text_idx = words.groups(range(width))
            for probe in range(_FILTER_PROBES):
                bits = ((hashes & 0xFFFFFFFF) + (hashes >> 32) * probe) % (
                    64 * len(self._cells)
                )
                is_set = self._cells[bits >> 6] >> (bits & 63) & 1 == 1
                hashes = hashes[is_set]
                text_idx = text_idx[is_set]
            hits.append(hashes.view(np.int64))
            hit_text_idx.append(text_idx)
        text_idx = np.concatenate(hit_text_idx)
        ends = np.bincount(text_idx, minlength=len(texts)).cumsum()
        hits_by_text = np.split(np.concatenate(hits)[text_idx.argsort()], ends[:-1])
        return [np.unique(group) if len(group) else group for group in hits_by_text]


class _BenchmarkPartition:
    """A benchmark partition, with separate per-width indexes for items shorter than a shingle."""

    def __init__(self, shingles: pa.Table, rule: MatchRule):
        self._indexes = [
            _ItemIndex(
                shingles.filter(pc.field("width") == n), replace(rule, shingle_words=n)
            )
            for n in shingles["width"].unique().to_pylist()
        ]

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        words = _tokenize(texts)
        results = [[] for _ in range(len(texts))]
        for index in self._indexes:
            for text_idx, matches in index.search(words, len(texts)):
                results[text_idx] += matches
        return results


class _ItemIndex:
    """Index of items with the same shingle width, with fingerprints grouped by item length."""

    def __init__(self, shingles: pa.Table, rule: MatchRule):
        shingles = shingles.sort_by([("item", "ascending"), ("pos", "ascending")])
        self._rule = rule
        self._hashes = shingles["shingle"].to_numpy().view(np.uint64)
        self._weights = shingles["weight"].to_numpy()
        self._starts = np.flatnonzero(shingles["pos"].to_numpy() == 0)
        self._ends = np.append(self._starts[1:], len(self._hashes))
        self._item_ids = shingles["item_id"].take(self._starts).to_pylist()
        self._known = HashLookup(np.unique(self._hashes))
        self._lengths, length_idx = np.unique(
            self._ends - self._starts, return_inverse=True
        )
        fingerprints = [
            window_fingerprints(
                item_hashes, np.array([0]), np.array([len(item_hashes)])
            )
            for item_hashes in np.split(self._hashes, self._starts[1:])
        ]
        self._index = HammingIndex(
            np.concatenate(fingerprints), length_idx, rule.radius
        )

    def search(self, words: Terms, num_texts: int) -> Iterator[tuple[int, list[tuple]]]:
        shingles = words.groups(range(self._rule.shingle_words))
        bounds = shingles.bounds(num_texts)
        for i in np.unique(shingles.owners[self._known.find(shingles.hashes)[0]]):
            yield i, self._best_windows(shingles.hashes[bounds[i] : bounds[i + 1]])

    def _best_windows(self, hashes: np.ndarray) -> list[tuple]:
        shared = self._known.find(hashes)[0]
        best: dict[int, tuple[float, int, int]] = {}
        for starts, length_idx in self._windows(len(hashes), shared):
            ends = np.minimum(starts + self._lengths[length_idx], len(hashes))
            fingerprints = window_fingerprints(hashes, starts, ends)
            for distance, window, item in self._index.search(fingerprints, length_idx):
                if item in best and best[item][:2] <= (-1, distance):
                    continue
                similarity = self._similarity(
                    hashes[starts[window] : ends[window]], item
                )
                if similarity >= self._rule.similarity:
                    sort_key = -similarity, distance, int(starts[window])
                    best[item] = min(sort_key, best.get(item, sort_key))
        return [
            (self._item_ids[item], start, distance, -neg_similarity)
            for item, (neg_similarity, distance, start) in best.items()
        ]

    def _windows(
        self, size: int, shared: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (start offsets, length indices) for windows with a shared shingle."""
        positions = np.arange(shared[-1] + 1)
        to_next_shared = shared[np.searchsorted(shared, positions)] - positions
        lower = np.searchsorted(self._lengths, to_next_shared, "right")
        upper = np.searchsorted(self._lengths, size - positions, "right")
        upper[0] = len(self._lengths)
        starts = np.flatnonzero(lower < upper)
        batch_size = max(_WINDOWS_PER_BATCH // len(self._lengths), 1)
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
            for batch in (
                run[i : i + batch_size] for i in range(0, len(run), batch_size)
            ):
                start_idx, length_idx = expand_ranges(
                    lower[batch], upper[batch] - lower[batch]
                )
                yield batch[start_idx], length_idx

    def _similarity(self, window: np.ndarray, item: int) -> float:
        span = slice(self._starts[item], self._ends[item])
        width = self._rule.shingle_words
        sorted_window = np.sort(window)
        hashes = self._hashes[span]
        is_shared = (
            sorted_window.take(sorted_window.searchsorted(hashes), mode="clip")
            == hashes
        )
        if not is_shared.any():
            return 0.0
        weights = np.stack([self._weights[span] * is_shared, self._weights[span]])
        word_weights = np.zeros((2, len(hashes) + width - 1), np.int64)
        for offset in range(width):
            covered = word_weights[:, offset : offset + len(hashes)]
            np.maximum(covered, weights, out=covered)
        return float(word_weights[0].sum() / word_weights[1].sum())


def window_fingerprints(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each ``hashes[start:end]`` window using per-bit prefix sums."""
    min_start = starts.min()
    bits = np.unpackbits(hashes[min_start : ends.max()].view(np.uint8)).reshape(-1, 64)
    prefix_sums = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=prefix_sums[1:])
    counts = prefix_sums[ends - min_start] - prefix_sums[starts - min_start]
    return np.packbits(counts > ((ends - starts) // 2).astype(np.int32)[:, None]).view(
        np.uint64
    )
