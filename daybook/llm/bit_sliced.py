"""Exact top-k inner-product search on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

The index stores one row bitmap for each bit of each quantised component. A query sums those slices
with bitmap arithmetic, 64 rows per word, and selects the top rows by scanning the sum from its most
significant slice down. Each pair of query block and index segment is processed in a task of bounded
size, which emits only that segment's top rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from daybook.llm.texts import expand_ranges
from daybook.operators.skew import top_per_group
from daybook.operators.tuning import spread, task_count
from daybook.tasks import register_module_by_value
from daybook.workspace import stage

register_module_by_value(__name__)

_LONGS = np.iinfo(np.int64)
_WORDS_PER_BATCH = 1 << 16
_SEGMENT_BITS = 1 << 27
_SMALL_BLOCK, _TILES_PER_TASK = 256, 4
# Wide enough to hold any inner product of two arrays of doubles.
_SCORE_BYTES = 264
_HITS_SCHEMA = (
    "query_id long, vec_id long, score long, is_exact boolean, wide_score binary"
)
_HITS_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "vec_id", "score"], pa.int64())
    | {"is_exact": pa.bool_(), "wide_score": pa.binary()}
)


class BitSlicedIndex(NamedTuple):
    """An index table with one row per segment, and its segment count."""

    table: DataFrame
    segments: int


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each ``embedding`` value as ``floor(scale * x)``; return ``vec_id`` and ``vector``.

    Components are integers of any magnitude, stored as doubles. Rows are dropped if the ID or
    vector is null, or if any scaled component is null or non-finite. Duplicate IDs keep the
    lexicographically smallest vector. Other columns are not read.
    """
    scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
    is_valid = (
        forall(scaled, lambda x: F.abs(x) < float("inf")) & col("vec_id").isNotNull()
    )
    vector = transform(
        scaled, lambda x: when(F.abs(x) < 2.0**53, floor(x)).otherwise(x)
    )
    valid_vectors = embeddings.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("it")
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("it").alias("vector"))


def build_index(vectors: DataFrame, segment_rows: int = 16_384) -> BitSlicedIndex:
    """Index the quantised ``vectors`` in segments of about ``segment_rows`` rows.

    Vectors are bucketed by length and magnitude, and segments of large vectors hold fewer rows, so
    an outlier does not increase memory use or search time for the other vectors.
    """
    classified = vectors.withColumns(_size_class())
    num_segments, segment_id = 0, lit(0)
    for length, bits, count in sorted(
        classified.groupBy("length", "bits").count().collect()
    ):
        num_partitions = (
            count // max(min(segment_rows, _SEGMENT_BITS // (length * bits)), 1) + 1
        )
        in_size_class = (col("length") == length) & (col("bits") == bits)
        segment_id = when(
            in_size_class, num_segments + _hash_partition_id("vec_id", num_partitions)
        ).otherwise(segment_id)
        num_segments += num_partitions
    grouped = classified.select(
        "vec_id", "vector", segment_id.alias("segment")
    ).groupBy("segment")
    schema = (
        "segment int, ids array<long>, lows array<double>, depth int, slices binary"
    )
    return BitSlicedIndex(
        stage(grouped.applyInArrow(_build_segment, schema)), max(num_segments, 1)
    )


def search(
    index: BitSlicedIndex,
    queries: DataFrame,
    k: int = 10,
    queries_per_block: int = 4_096,
) -> DataFrame:
    """Return the top ``k`` rows by inner product for each quantised query, ranked from 1.

    A query never matches the row with its own vec_id. Ties are broken by ascending vec_id, and all
    rows are returned if there are fewer than ``k``. Shorter vectors are treated as zero-padded.
    Ranks are always exact; scores that overflow 64 bits are clamped to the long range, with
    ``is_exact`` set to false. The result is empty if there are no rows or no queries.

    The index is shuffled once per query block, so blocks hold about ``queries_per_block`` queries.
    Smaller blocks are used only to avoid leaving tasks idle.
    """
    num_queries = queries.count()
    tile_key = ["segment", "block"]
    target_blocks = _TILES_PER_TASK * task_count(queries) // index.segments
    num_blocks = (
        max(
            num_queries // queries_per_block,
            min(num_queries // _SMALL_BLOCK, target_blocks),
        )
        + 1
    )
    segments = index.table.withColumn("block", _explode_partition_ids(num_blocks))
    query_blocks = queries.withColumn("block", _hash_partition_id("vec_id", num_blocks))
    query_blocks = query_blocks.withColumn(
        "segment", _explode_partition_ids(index.segments)
    )
    tiles = (
        spread(segments, *tile_key)
        .groupBy(tile_key)
        .cogroup(spread(query_blocks, *tile_key).groupBy(tile_key))
    )
    hits = tiles.applyInArrow(
        lambda segment, block: _search_segment(segment, block, k), _HITS_SCHEMA
    )
    sort_order = [desc("score"), desc("wide_score"), "vec_id"]
    top_hits = top_per_group(hits, ["query_id"], sort_order, k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score", "is_exact")


def _size_class() -> dict[str, Column]:
    """Round vector ``length`` and component ``bits`` up to powers of two (at most 224 classes)."""
    max_abs = greatest(array_max("vector"), -array_min("vector"), lit(2.0**15))
    sizes = {"length": greatest(F.size("vector"), lit(1)), "bits": floor(log2(max_abs))}
    return {
        name: F.pow(2, ceil(log2(size))).cast("long") for name, size in sizes.items()
    }


def _hash_partition_id(column: str, num_partitions: int) -> Column:
    return pmod(xxhash64(column), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to rows of an integer matrix, truncated or zero-padded to ``width``."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy().clip(max=width)
    rows, columns = expand_ranges(np.zeros_like(lengths), lengths)
    matrix = np.zeros((len(lists), width))
    matrix[rows, columns] = lists.values.to_numpy()[
        lists.offsets.to_numpy()[rows] + columns
    ]
    return _to_integer_array(matrix)


def _to_integer_array(values: np.ndarray) -> np.ndarray:
    """Cast integral floats to int64, or to Python ints if their differences could overflow."""
    fits_int64 = np.abs(values).max() < 2.0**62
    return values.astype(np.int64) if fits_int64 else np.frompyfunc(int, 1, 1)(values)


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into bitmaps of 64-bit words."""
    padded = np.pad(flags, [(0, 0), (0, -flags.shape[1] % 64)])
    return np.packbits(np.ascontiguousarray(padded), axis=1, bitorder="little").view(
        "<u8"
    )


def _unpack(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)


def _build_segment(rows: pa.Table) -> pa.Table:
    """Sort rows by ID and bit-slice each component's offset from its minimum value."""
    rows = rows.sort_by("vec_id")
    matrix = _to_matrix(
        rows["vector"], pc.max(pc.list_value_length(rows["vector"])).as_py() or 1
    )
    mins = matrix.min(axis=0)
    offsets = (matrix - mins).T
    bit_depth = max(int(offsets.max()).bit_length(), 1)
    slices = np.stack(
        [_pack_bitmaps(offsets >> bit & 1 == 1) for bit in range(bit_depth)]
    )
    return pa.table(
        {
            "segment": rows["segment"][:1],
            "ids": [rows["vec_id"].to_numpy()],
            "lows": [mins.astype(float)],
            "depth": pa.array([bit_depth], pa.int32()),
            "slices": [slices.tobytes()],
        }
    )


def _search_segment(segment: pa.Table, block: pa.Table, k: int) -> pa.Table:
    if not segment.num_rows or not block.num_rows:
        return _HITS_ARROW_SCHEMA.empty_table()
    ids, mins = (segment[name][0].values.to_numpy() for name in ("ids", "lows"))
    bit_depth = segment["depth"][0].as_py()
    slices = np.frombuffer(segment["slices"][0].as_py(), "<u8").reshape(
        bit_depth, len(mins), -1
    )
    mins = _to_integer_array(mins).astype(object)
    hits = []
    batch_size = max(_WORDS_PER_BATCH // slices[0].size, 1)
    for start in range(0, block.num_rows, batch_size):
        batch = block.slice(start, batch_size)
        query_ids = batch["vec_id"].to_numpy()
        weights = _to_matrix(batch["vector"], len(mins))
        sums = _weighted_sums(slices, weights)
        queries, rows = _top_k_rows(sums, _pack_bitmaps(ids != query_ids[:, None]), k)
        bits = sums[:, queries, rows // 64] >> (rows % 64).astype(
            np.uint64
        ) & np.uint64(1)
        # Sums are relative to the top of the slices' range for negative weights, else the bottom.
        origins = mins + (weights < 0).astype(object) * ((1 << bit_depth) - 1)
        scores = (weights.astype(object) * origins).sum(axis=1)[queries]
        scores += sum(bit.astype(object) << shift for shift, bit in enumerate(bits))
        hits.append(
            pa.table(
                [query_ids[queries], ids[rows], *_encode_scores(scores)],
                schema=_HITS_ARROW_SCHEMA,
            )
        )
    return pa.concat_tables(hits).combine_chunks()


def _encode_scores(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return int64-clamped scores, exactness flags and binary sort keys for those at either limit."""
    clamped = scores.clip(_LONGS.min, _LONGS.max).astype(np.int64)
    wide_scores = [None] * len(scores)
    for i in np.flatnonzero((clamped == _LONGS.min) | (clamped == _LONGS.max)):
        wide_scores[i] = (scores[i] + (1 << 8 * _SCORE_BYTES - 1)).to_bytes(
            _SCORE_BYTES
        )
    return clamped, scores == clamped, pa.array(wide_scores, pa.binary())


def _weighted_sums(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute weighted component sums by shift-and-add, as slices of shape (bit, query, word).

    Components with negative weights are complemented so that all terms are non-negative.
    """
    width = slices.shape[1]
    operands = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
    operand_idx = np.arange(width) + width * (weights < 0)
    zero_idx = 2 * width
    abs_weights = np.abs(weights)
    total = np.zeros((1, len(weights), slices.shape[2]), np.uint64)
    for shift in range(int(abs_weights.max()).bit_length()):
        selected = np.sort(
            np.where(abs_weights >> shift & 1, operand_idx, zero_idx), axis=1
        )
        terms = operands[
            :, selected[:, : max((selected < zero_idx).sum(axis=1).max(), 1)].T
        ]
        while terms.shape[1] > 1:
            if terms.shape[1] % 2:
                terms = np.concatenate([terms, np.zeros_like(terms[:, :1])], axis=1)
            terms = _ripple_carry_add(*np.split(terms, 2, axis=1))
        total = np.concatenate(
            [total[:shift], _ripple_carry_add(total[shift:], terms[:, 0])]
        )
    return total


def _ripple_carry_add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add two bit-sliced arrays, each ordered from least to most significant slice."""
    shorter, longer = sorted((a, b), key=len)
    result = np.zeros((len(longer) + 1, *longer.shape[1:]), np.uint64)
    carry = result[-1]
    for bit, left in enumerate(longer):
        right = shorter[bit] if bit < len(shorter) else np.uint64(0)
        partial_sum = left ^ right
        np.bitwise_xor(partial_sum, carry, out=result[bit])
        carry &= partial_sum
        carry |= left & right
    return result


def _top_k_rows(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of each query's ``k`` highest sums.

    Each slice either selects or eliminates some undecided rows. Rows still undecided at the end
    are tied, and the remaining slots are filled in row order, which favours the smallest IDs.
    """
    selected = np.zeros_like(candidates)
    undecided = candidates
    for bit_slice in sums[::-1]:
        tentative = selected | undecided & bit_slice
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, tentative)
        undecided = undecided & np.where(exceeds_k, bit_slice, ~bit_slice)
    selected = _unpack(selected)
    tied = _unpack(undecided)
    remaining_slots = k - selected.sum(axis=1, keepdims=True)
    return np.nonzero(selected | tied & (np.cumsum(tied, axis=1) <= remaining_slots))
