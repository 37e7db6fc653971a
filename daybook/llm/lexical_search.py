"""Exact BM25 ranking of all documents for each item in a query set, using K2-treaps.

Terms are runs of ASCII letters, digits and any non-ASCII characters; only A to Z are lowercased.
Scores are integers, so they never depend on summation order:

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    length = 100 - b + (b * n * N) div L                          b in hundredths
    impact = (1000000000 * tf) div (1000 * tf + k1 * length)      k1 in tenths

N is the number of documents with at least one term and L is their total length in terms. n is the
document length, tf the term frequency in that document, and df the term's document frequency.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    ln,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    translate,
    xxhash64,
    zeroifnull,
)

from daybook.llm import k2_treap
from daybook.llm.texts import map_texts, utf8_bytes, sanitize_text
from daybook.llm.tokens import slice_bytes, rebatch_by_bytes
from daybook.operators.skew import top_per_group
from daybook.operators.tuning import spread
from daybook.tasks import register_module_by_value
from daybook.workspace import stage

register_module_by_value(__name__)

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_TERMS_PER_DESCENT = 4096
_SEGMENTS_PER_TILE = 8
_SEGMENT_SCHEMA = (
    "doc_ids array<long>, terms array<string>, documents array<int>, treap binary"
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (k1) and document length normalization (b)."""

    k1_tenths: int = 8
    b_hundredths: int = 90


def build_index(
    docs: DataFrame,
    scoring: Bm25 = Bm25(),
    segment_bytes: int = 8 << 20,
    segment_docs: int = 4096,
) -> DataFrame:
    """Build an index with one row per corpus segment, each holding a treap of its term impacts.

    Documents are split into segments as they are read, so there is no shuffle and frequent terms
    cause no skew. A segment holds at most ``segment_docs`` documents and ``segment_bytes`` of text,
    not counting its first document. Materialize the result before searching it.

    Rows with a null doc_id, null text or no terms are skipped. Duplicate rows are indexed as
    separate documents. Empty input produces an empty index. Only doc_id and text are read.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    doc_lengths = texts.select(map_texts("text", _count_terms, "long").alias("size"))
    num_docs, total_terms = doc_lengths.agg(
        count_if(col("size") > 0), F.sum("size")
    ).first()

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, segment_bytes):
            for start in range(0, len(batch), segment_docs):
                chunk = batch[start : start + segment_docs].sort_by("doc_id")
                yield from _build_segment(chunk, scoring, num_docs, total_terms)

    return texts.withColumn("text", sanitize_text("text")).mapInArrow(
        index_partition, _SEGMENT_SCHEMA
    )


def search(
    index: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = 16 << 20
) -> DataFrame:
    """Return each item's top ``k`` documents in a materialized index: item_id, rank, doc_id, score.

    The score is the sum of weight times impact over the item's distinct terms. Only positive scores
    are returned, and ties go to the smaller doc_id. Rows with the same item_id, including null, are
    merged into one item with the union of their terms. No items or no documents yields no rows.

    If the query terms fit in ``block_bytes``, they are broadcast and the index is not shuffled.
    Otherwise items are hash-partitioned into blocks of about that size and cogrouped with segments.
    """
    queries = stage(_compute_term_weights(index, items))
    num_blocks = queries.agg(zeroifnull(F.sum("bytes"))).first()[0] // block_bytes + 1
    segments = index.select("doc_ids", "terms", "treap")
    schema = queries.selectExpr(
        "item_id", "0L AS doc_id", "0L AS score"
    ).schema.toNullable()
    if num_blocks == 1:
        queries_bc = index.sparkSession.sparkContext.broadcast(queries.toArrow())
        hits = segments.mapInArrow(
            lambda batches: _search_top_k(batches, queries_bc.value, k).to_batches(),
            schema,
        )
    else:
        num_strips = index.count() // _SEGMENTS_PER_TILE + 1
        tile_key = ["strip", "block"]
        tiled_segments = segments.withColumns(
            {
                "strip": _hash_partition_id("doc_ids", num_strips),
                "block": _explode_partition_ids(num_blocks),
            }
        )
        tiled_queries = queries.withColumns(
            {
                "strip": _explode_partition_ids(num_strips),
                "block": _hash_partition_id("item_id", num_blocks),
            }
        )
        tiles = (
            spread(tiled_segments, *tile_key)
            .groupBy(tile_key)
            .cogroup(spread(tiled_queries, *tile_key).groupBy(tile_key))
        )
        hits = tiles.applyInArrow(
            lambda strip, block: _search_top_k(strip.to_batches(), block, k), schema
        )
    top_hits = top_per_group(hits, ["item_id"], [desc("score"), "doc_id"], k, "rank")
    return top_hits.select("item_id", "rank", "doc_id", "score")


def _hash_partition_id(column: str, num_partitions: int) -> Column:
    return pmod(xxhash64(column), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _compute_term_weights(index: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per item with its indexed, positive-IDF ``terms`` and their ``weights``."""
    lowercased = translate(
        sanitize_text("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    term = explode(array_distinct(regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)))
    query_terms = stage(items.select("item_id", term.alias("term")).distinct())
    num_docs = index.agg(zeroifnull(F.sum(size("doc_ids")))).first()[0]
    weight = floor(1000 * ln((2 * num_docs + 2) / (2 * F.sum("documents") + 1)))
    weights = (
        index.select(
            inline(arrays_zip("terms", "documents")).alias("term", "documents")
        )
        .join(query_terms.select("term").distinct(), "term", "left_semi")
        .groupBy("term")
        .agg(weight.alias("weight"))
        .filter("weight > 0")
    )
    return (
        query_terms.join(stage(weights), "term")
        .groupBy("item_id")
        .agg(
            collect_list(struct("term", "weight")).alias("own"),
            F.sum(octet_length("term") + 32).alias("bytes"),
        )
        .selectExpr("item_id", "own.term AS terms", "own.weight AS weights", "bytes")
    )


def _find_term_starts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased bytes with separators zeroed, a term start mask, and text offsets."""
    data, offsets = utf8_bytes(texts)
    normalized = np.frombuffer(
        data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    after_boundary = np.append(True, normalized == 0)
    after_boundary[offsets] = True
    return normalized, after_boundary[:-1] & (normalized != 0), offsets


def _count_terms(texts: pa.Array) -> np.ndarray:
    _, is_start, offsets = _find_term_starts(texts)
    return np.diff(np.flatnonzero(is_start).searchsorted(offsets))


def _build_segment(
    docs: pa.RecordBatch, scoring: Bm25, num_docs: int, total_terms: int
) -> Iterator[pa.RecordBatch]:
    normalized, is_start, offsets = _find_term_starts(docs["text"])
    doc_lengths = np.diff(np.flatnonzero(is_start).searchsorted(offsets))
    doc_ids, doc_lengths = (
        docs["doc_id"].filter(doc_lengths > 0),
        doc_lengths[doc_lengths > 0],
    )
    if not len(doc_lengths):
        return
    in_term = normalized != 0
    token_offsets = np.flatnonzero(np.append(is_start[in_term], True))
    tokens = slice_bytes(normalized[in_term], token_offsets).dictionary_encode()

    # Terms of similar frequency get adjacent rows, so cells covering rare terms are mostly empty.
    by_frequency = np.argsort(-np.bincount(tokens.indices), kind="stable")
    rows = np.argsort(by_frequency)[tokens.indices]
    cells = rows * len(doc_lengths) + np.repeat(
        np.arange(len(doc_lengths)), doc_lengths
    )
    cells, tf = np.unique(cells, return_counts=True)
    rows, columns = np.divmod(cells, len(doc_lengths))

    b = scoring.b_hundredths
    norms = np.array(
        [100 - b + b * n * num_docs // total_terms for n in doc_lengths.tolist()]
    )
    impacts = 1_000_000_000 * tf // (1000 * tf + scoring.k1_tenths * norms[columns])
    arrays = {
        "doc_ids": doc_ids,
        "terms": tokens.dictionary.take(by_frequency).cast(pa.string()),
        "documents": np.bincount(rows).astype(np.int32),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    yield pa.record_batch(
        row | {"treap": [k2_treap.build_treap(rows, columns, impacts)]}
    )


def _search_top_k(
    segments: Iterable[pa.RecordBatch], queries: pa.Table, k: int
) -> pa.Table:
    """Return each item's top ``k`` documents, using earlier segments' hits to prune later ones."""
    terms, weights = (
        queries[name].combine_chunks().flatten() for name in ("terms", "weights")
    )
    term_counts = pc.list_value_length(queries["terms"]).to_numpy()
    offsets = np.append(0, term_counts.cumsum())
    split_points = np.flatnonzero(np.diff(offsets[:-1] // _TERMS_PER_DESCENT)) + 1
    rankings = []
    for start, end in pairwise([0, *split_points, len(term_counts)]):
        term_slice = slice(offsets[start], offsets[end])
        term_items = np.repeat(np.arange(end - start), term_counts[start:end])
        rankings.append(
            (
                term_slice,
                k2_treap.TopKRanking(
                    term_items, weights.to_numpy()[term_slice], end - start, k
                ),
            )
        )

    for batch in segments:
        for doc_ids, vocab, serialized in zip(
            batch["doc_ids"], batch["terms"], batch["treap"]
        ):
            treap = k2_treap.Treap(memoryview(serialized.as_buffer()))
            rows = pc.index_in(terms, vocab.values).fill_null(-1).to_numpy()
            for term_slice, ranking in rankings:
                ranking.search(treap, rows[term_slice], doc_ids.values.to_numpy())

    scores = np.concatenate([ranking.scores for _, ranking in rankings])
    doc_ids = np.concatenate([ranking.doc_ids for _, ranking in rankings])
    hits = np.nonzero(scores)
    hit_columns = {"doc_id": doc_ids[hits], "score": scores[hits]}
    return pa.table({"item_id": queries["item_id"].take(hits[0]), **hit_columns})
