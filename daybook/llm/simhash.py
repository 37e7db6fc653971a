"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Manku et al., 2007).

Only distinct fingerprints are compared, so exact duplicates add no comparisons. Groups are the
connected components of fingerprints within the Hamming distance threshold. Blocking never misses
a matching pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lower,
    lpad,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    xxhash64,
)

from daybook.llm.components import connected_components, merge_roots
from daybook.llm.frames import (
    join_salted,
    pack_rows,
    salt_groups,
    with_group_aggregates,
)
from daybook.llm.hamming import pigeonhole_masks
from daybook.llm.texts import map_texts
from daybook.operators.tuning import spread
from daybook.tasks import register_module_by_value
from daybook.workspace import scratch, stage

register_module_by_value(__name__)

_SEED = 42
_CHUNK_BYTES = 1 << 18
_WHITESPACE_PATTERN = re.compile(rb"\s")


@dataclass(frozen=True)
class SimHash:
    """Near-duplicate matching criteria and search tuning parameters.

    ``shared_blocks`` and ``tile_size`` only affect performance. At distance 3, three shared
    blocks give 20 keys of about 32 bits, which keeps buckets small up to billions of texts.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shared_blocks: int = 3
    tile_size: int = 512

    def fingerprint(self, text: Column | str) -> Column:
        """Return a long whose bits are those set in over half of the shingles' XXH64 hashes.

        Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle
        is treated as a single shingle. Null texts and texts without words have fingerprint 0.
        """
        return map_texts(text, self._fingerprint_texts, "long")

    def _fingerprint_texts(self, texts: pa.Array) -> np.ndarray:
        bit_votes = np.zeros((len(texts), 64), np.int64)
        for votes, text in zip(bit_votes, texts.cast(pa.large_binary()).to_pylist()):
            for shingles in self._shingles(text):
                hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED)))
                bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
                votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
        return np.packbits(bit_votes > 0).view(">i8").astype(np.int64)

    def _shingles(self, text: bytes) -> Iterator[Iterator[bytes]]:
        """Yield shingles chunk by chunk to avoid materializing a long text's full word list."""
        words, start, is_short = [], 0, True
        while start < len(text):
            boundary = _WHITESPACE_PATTERN.search(text, start + _CHUNK_BYTES)
            end = boundary.end() if boundary else len(text)
            overlap = words[max(len(words) - self.shingle_words + 1, 0) :]
            words, start = overlap + text[start:end].lower().split(), end
            is_short = is_short and len(words) < self.shingle_words
            yield map(
                b" ".join, zip(*(words[shift:] for shift in range(self.shingle_words)))
            )
        if words and is_short:
            yield iter([b" ".join(words)])


def find_near_duplicate_groups(
    docs: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return each row's doc_id, hex ``fingerprint`` and the minimum doc_id of its group.

    Null and empty texts are grouped like any others. Duplicate rows are preserved. Rows with a
    null doc_id are included, and ``component_id`` is null only if every id in the group is null.
    Empty input returns no rows, and other columns are not read.
    """
    with scratch() as keep:
        fingerprints = keep(_compute_fingerprints(docs, col("doc_id"), simhash))
        clusters = with_group_aggregates(
            stage(_cluster_fingerprints(fingerprints, simhash)),
            "root",
            "fingerprint",
            F.min("member").alias("least"),
            F.sum("copies").alias("documents"),
            having=col("documents") > 1,
        )
        component_ids = clusters.filter("least IS NOT NULL").select(
            "fingerprint", "least", "copies"
        )
        groups = keep(salt_groups(component_ids, "copies", fingerprints.count()))
    return join_salted(fingerprints, groups, ["fingerprint"], "member").select(
        col("member").alias("doc_id"),
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        coalesce("least", "member").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep the row with the minimum doc_id (nulls last) from each near-duplicate group.

    Ties on doc_id are broken deterministically by the remaining values. All columns are returned
    unchanged, regardless of their names, and empty input returns no rows.
    """
    member_key = struct(isnull("doc_id"), col("doc_id"), xxhash64("text"))
    with scratch() as keep:
        fingerprints = stage(_compute_fingerprints(docs, member_key, simhash))
        groups = _cluster_fingerprints(fingerprints, simhash).groupBy("root")
        canonical_keys = keep(
            groups.agg(F.min("member").alias("member")).select("member")
        )
    tiebreaker = to_json(col("row").dropFields("text"))
    row_num = row_number().over(Window.partitionBy("member").orderBy(tiebreaker))
    # This join order lets the window reuse the join's partitioning, so texts are shuffled once.
    canonical_rows = canonical_keys.join(pack_rows(docs, member=member_key), "member")
    return (
        canonical_rows.withColumn("repeat_no", row_num)
        .filter("repeat_no = 1")
        .select("row.*")
    )


def _compute_fingerprints(
    docs: DataFrame, member_key: Column, simhash: SimHash
) -> DataFrame:
    return docs.select(
        member_key.alias("member"), simhash.fingerprint("text").alias("fingerprint")
    )


def _cluster_fingerprints(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each distinct fingerprint's minimum ``member``, row count (``copies``) and ``root``.

    ``root`` is the minimum fingerprint in the connected component. Exact duplicates are combined
    map-side before any shuffle, so even a very common text does not create a hot key.
    """
    aggregates = F.min("member").alias("member"), count("*").alias("copies")
    distinct = stage(fingerprints.groupBy("fingerprint").agg(*aggregates))
    roots = connected_components(find_near_duplicate_edges(distinct, simhash))
    joined = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def find_near_duplicate_edges(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as the full near-duplicate graph.

    Fingerprints are bucketed by blocking key, and Hamming distances are verified within each
    bucket. Buckets larger than ``tile_size`` are split into tiles, and every pair of tiles is
    compared in a task. Each task emits only a spanning forest of its matching pairs.
    """
    max_distance = simhash.max_distance
    masks = pigeonhole_masks(max_distance, simhash.shared_blocks)
    keyed = (
        spread(fingerprints.select("fingerprint"), "fingerprint")
        .distinct()
        .withColumn("mask", explode(lit(np.array(masks, np.int64))))
        .selectExpr("fingerprint", "fingerprint & mask AS key")
    )
    tile_counts = keyed.groupBy("key").agg(
        ceil(count("*") / simhash.tile_size).alias("tiles")
    )
    tiled = keyed.join(stage(tile_counts.filter("tiles > 1")), "key", "left").fillna(
        {"tiles": 1}
    )
    tile = pmod(xxhash64("fingerprint"), col("tiles"))
    partner_tile = col("partner")
    return (
        tiled.withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
        .filter((col("tiles") == 1) | (tile != partner_tile))
        .groupBy("key", least(tile, partner_tile), greatest(tile, partner_tile))
        .agg(collect_list("fingerprint").alias("bucket"))
        .filter(size("bucket") > 1)
        .select("bucket")
        .mapInArrow(
            lambda batches: (
                _verify_candidates(batch, max_distance) for batch in batches
            ),
            "a long, b long",
        )
    )


def _verify_candidates(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the same-bucket pairs within Hamming distance ``max_distance``.

    Comparisons are vectorized by offset: each member against the one 1 ahead, then 2, and so on.
    """
    members = batch["bucket"].flatten().to_numpy()
    sizes = batch["bucket"].value_lengths()
    bits = members.view(np.uint64)
    remaining_in_bucket = (
        np.repeat(np.cumsum(sizes), sizes) - np.arange(len(members)) - 1
    )
    nodes, node_indices = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    active = np.arange(len(members))
    for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
        active = active[remaining_in_bucket[active] >= offset]
        matches = active[
            np.bitwise_count(bits[active] ^ bits[active + offset]) <= max_distance
        ]
        merge_roots(roots, node_indices[matches], node_indices[matches + offset])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})
