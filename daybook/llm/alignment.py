"""Align two tokenizations of the same texts, as distillation and vocabulary transfer need.

Tokens of tokenizer A and B are *linked* where their bytes overlap, and offsets at which both end
a token cut a text into *groups*. A task merges a whole batch of documents in lockstep: one state
array holds the A and B pointers of all of them, each step emits a link and perhaps a cut for
every one, and those that are finished are compacted away.

Both tokenizers read a space followed by the text. A text has no tokens at all if it is null or
empty, or if either side's tokens do not spell it exactly. Every input row gives one result row,
repeats and null ids included, so an empty table gives none. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sized
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    shiftleft,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.llm.texts import expand_ranges, utf8_bytes, sanitize_text
from daybook.llm.tokens import (
    Encoder,
    Tokenizer,
    TokenBatch,
    slice_bytes,
    rebatch_by_bytes,
)
from daybook.tasks import register_module_by_value
from daybook.workspace import stage, temporary_folder

register_module_by_value(__name__)

LANE_TOKENS = 250

_TEXT_BATCH_BYTES = 4 << 20
_ID_BATCH_BYTES = 1 << 20


class Alignment(NamedTuple):
    """A batch of documents with their tokens, and their links in the order of the text.

    Attributes:
        link_a, link_b: the positions of each link's tokens in ``a.ids`` and ``b.ids``.
        is_cut: whether both of them end at the same byte, which closes a group.
        link_bounds: each document's first link, followed by the number of links.
    """

    doc_ids: pa.Array
    a: TokenBatch
    b: TokenBatch
    link_a: np.ndarray
    link_b: np.ndarray
    is_cut: np.ndarray
    link_bounds: np.ndarray

    def id_pairs(self) -> np.ndarray:
        """Each link's A id and B id, as the high and low half of one number."""
        return self.a.ids[self.link_a].astype(np.int64) << 32 | self.b.ids[self.link_b]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Each document's sum of a value per link."""
        sums = np.zeros(len(self.doc_ids), np.int64)
        filled = np.flatnonzero(np.diff(self.link_bounds))
        sums[filled] = np.add.reduceat(values, self.link_bounds[filled], dtype=np.int64)
        return sums


class Aligner:
    """Alignments under the tokenizers ``a`` and ``b``. All start from ``tokenize``."""

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self._tokenizers = a, b
        self._lengths = [
            pc.binary_length(load().spellings).to_numpy() for load in (a, b)
        ]

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Store each document's packed ids, since finding them costs far more than aligning."""
        tokenizers = self._tokenizers
        schema = "doc_id long, a binary, b binary"

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoders = [load() for load in tokenizers]
            for batch in rebatch_by_bytes(batches, _TEXT_BATCH_BYTES):
                columns = [
                    batch["doc_id"],
                    *_encode_packed_ids(batch["text"], encoders),
                ]
                yield pa.record_batch(columns, ["doc_id", "a", "b"])

        spaced = concat(lit(" "), sanitize_text("text")).alias("text")
        packed = docs.select(col("doc_id").cast("long"), spaced).mapInArrow(run, schema)
        folder = temporary_folder(docs.sparkSession, "token-pairs")
        packed.write.parquet(folder, mode="append", compression="zstd")
        return docs.sparkSession.read.schema(schema).parquet(folder)

    def align(self, tokenized: DataFrame) -> DataFrame:
        """Each document's ``a_ids``, ``b_ids`` and ``links``, which hold 0-based positions."""

        def listed(batch: Alignment) -> list:
            sizes = np.diff(batch.link_bounds)
            links = pa.StructArray.from_arrays(
                [
                    batch.link_a - np.repeat(batch.a.bounds[:-1], sizes),
                    batch.link_b - np.repeat(batch.b.bounds[:-1], sizes),
                    batch.is_cut,
                ],
                ["a", "b", "is_cut"],
            )
            per_document = pa.LargeListArray.from_arrays(batch.link_bounds, links)
            return [batch.doc_ids, batch.a.lists(), batch.b.lists(), per_document]

        return self.map(
            tokenized,
            listed,
            "doc_id long, a_ids array<int>, b_ids array<int>, "
            "links array<struct<a: int, b: int, is_cut: boolean>>",
        )

    def count_links(self, tokenized: DataFrame) -> DataFrame:
        """How many ``links`` join each ``a_id`` and ``b_id`` in the whole corpus.

        ``is_best`` marks the pairs with their B id's highest count, ties included.
        """

        def counted(batch: Alignment) -> list:
            pairs, links = np.unique(batch.id_pairs(), return_counts=True)
            return [*np.divmod(pairs, 1 << 32), links]

        # A B id has at most one row per entry of A's vocabulary, however frequent it is.
        highest = F.max("links").over(Window.partitionBy("b_id"))
        return (
            self.map(tokenized, counted, "a_id int, b_id int, links long")
            .groupBy("a_id", "b_id")
            .agg(F.sum("links").alias("links"))
            .withColumn("is_best", col("links") == highest)
        )

    def summarize(
        self, tokenized: DataFrame, counts: DataFrame, broadcast_pairs: int = 2_000_000
    ) -> DataFrame:
        """How each document aligns, and how usual its links are by a result of ``count_links``.

        Returns the numbers of tokens, groups and links; ``n_best``, the links of best pairs;
        ``count_sum``, the sum of the links' counts, an unknown pair's being 0; and
        ``groups_sha256`` (see ``group_digests``).

        The ``broadcast_pairs`` most frequent pairs, 17 bytes each, are looked up in the tasks.
        Any others are joined, and being the rare ones they cannot skew that join.
        """
        pair = shiftleft(col("a_id").cast("long"), 32) + col("b_id")
        counts = stage(counts.select(pair.alias("pair"), "links", "is_best"))
        has_rare = counts.count() > broadcast_pairs
        frequent = (
            counts.orderBy(desc("links")).limit(broadcast_pairs) if has_rare else counts
        )
        shared = counts.sparkSession.sparkContext.broadcast(
            _build_pair_lookup(frequent.toArrow())
        )
        summaries = self.map(
            tokenized,
            lambda batch: _summarize_batch(batch, *shared.value),
            "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
            "count_sum long, groups_sha256 string, rare array<long>",
        )
        return (
            _with_rare_pairs(summaries, counts) if has_rare else summaries.drop("rare")
        )

    def map(
        self, tokenized: DataFrame, step: Callable[[Alignment], list], schema: str
    ) -> DataFrame:
        """The columns that ``step`` makes of each aligned batch. No token is ever shuffled."""
        lengths = self._lengths
        result_type = StructType.fromDDL(schema)
        arrow_schema = to_arrow_schema(result_type)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, _ID_BATCH_BYTES, "a"):
                columns = step(_align_batch(batch, *lengths))
                yield pa.record_batch(columns, arrow_schema.names).cast(arrow_schema)

        return tokenized.mapInArrow(run, result_type)


def _token_id_dtype(vocabulary: Sized) -> np.dtype:
    return np.min_scalar_type(len(vocabulary) - 1)


def _encode_packed_ids(spaced: pa.Array, encoders: list[Encoder]) -> Iterator[pa.Array]:
    """Each side's ids of texts that have been given their leading space."""
    texts = spaced.cast(pa.large_binary())
    sides = [it.encode(spaced) for it in encoders]
    is_usable = pc.greater(pc.binary_length(texts), 1)
    for encoder, tokens in zip(encoders, sides):
        data, offsets = utf8_bytes(encoder.spellings.take(tokens.ids))
        is_usable = pc.and_(
            is_usable, pc.equal(slice_bytes(data, offsets[tokens.bounds]), texts)
        )
    for encoder, tokens in zip(encoders, sides):
        ids = tokens.ids.astype(_token_id_dtype(encoder.spellings))
        packed = slice_bytes(ids, tokens.bounds * ids.itemsize).cast("binary")
        yield pc.if_else(is_usable, packed, b"")


def _unpack_tokens(
    packed: pa.Array, lengths: np.ndarray
) -> tuple[TokenBatch, np.ndarray]:
    """One side's tokens, and the byte of the batch at which each ends."""
    data, offsets = utf8_bytes(packed)
    ids = data.view(_token_id_dtype(lengths))
    return (
        TokenBatch(ids.astype(np.int32), offsets // ids.itemsize),
        lengths.take(ids).cumsum(),
    )


def _align_batch(
    batch: pa.RecordBatch, a_lengths: np.ndarray, b_lengths: np.ndarray
) -> Alignment:
    (a, a_ends), (b, b_ends) = _unpack_tokens(batch["a"], a_lengths), _unpack_tokens(
        batch["b"], b_lengths
    )
    link_a, link_b, is_cut = merge_in_lockstep(a_ends, b_ends, a.bounds)
    return Alignment(
        batch["doc_id"], a, b, link_a, link_b, is_cut, link_a.searchsorted(a.bounds)
    )


def merge_in_lockstep(
    a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The links and cuts of documents whose tokens end at the given bytes of the batch.

    Each document is a lane of the state. One of over ``LANE_TOKENS`` gets several lanes, so that
    it does not go on alone, a link per step, when all others are finished.
    """
    lanes = -(-np.diff(a_bounds) // LANE_TOKENS)
    document, lane = expand_ranges(np.zeros_like(lanes), lanes)
    first = a_bounds[document] + lane * LANE_TOKENS
    first_byte = np.where(first > 0, a_ends[first - 1], 0)
    beyond = np.minimum(first + LANE_TOKENS, a_bounds[document + 1])
    state = np.stack([first, b_ends.searchsorted(first_byte, "right"), beyond])

    # The sum of the two pointers grows with every link, and so gives it its place in text order.
    linked = np.full(len(a_ends) + len(b_ends), -1)
    is_cut = np.zeros(len(linked), bool)
    while state.size:
        a, b, beyond = state
        lead, place = a_ends[a] - b_ends[b], a + b
        linked[place], is_cut[place] = a, lead == 0
        a += lead <= 0
        b += lead >= 0
        state = state.compress(a < beyond, axis=1)
    places = np.flatnonzero(linked >= 0)
    link_a = linked[places]
    return link_a, places - link_a, is_cut[places]


def hash_alignment_groups(batch: Alignment) -> list[str]:
    """The SHA-256 of each document's groups, written like ``a1,a2|b1;a3|b2,b3``, or else ''."""
    a, b = batch.a, batch.b
    last_a = batch.link_a[batch.is_cut]
    last_b = batch.link_b[batch.is_cut]
    runs = np.column_stack(
        [np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)]
    ).ravel()
    is_b = np.repeat(np.tile([False, True], len(last_a)), runs)
    ids = np.empty(len(is_b), np.int32)
    ids[np.flatnonzero(~is_b)], ids[np.flatnonzero(is_b)] = a.ids, b.ids

    # A row of bytes per token: its digits after any zero bytes, and then its separator.
    fields = _build_digit_table(ids.max(initial=0)).take(ids, axis=0)
    run_ends = runs.cumsum() - 1
    bounds = a.bounds + b.bounds
    fields[run_ends[0::2], -1] = ord("|")
    fields[run_ends[1::2], -1] = ord(";")
    written = (
        fields[slice(*own)].tobytes().translate(None, b"\0") for own in pairwise(bounds)
    )
    return [hashlib.sha256(text[:-1]).hexdigest() if text else "" for text in written]


def _build_digit_table(highest: int) -> np.ndarray:
    powers = 10 ** np.arange(len(str(highest)), dtype=np.int32)[::-1]
    leading = np.arange(highest + 1, dtype=np.int32)[:, None] // powers
    digits = np.where((leading > 0) | (powers == 1), leading % 10 + ord("0"), 0)
    return np.pad(digits.astype(np.uint8), [(0, 0), (0, 1)], constant_values=ord(","))


def _build_pair_lookup(table: pa.Table) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Pairs and their columns. A last row of zeros answers for the pairs that are not there."""
    pairs, links, is_best = (column.to_numpy() for column in table.columns)
    return pd.Index(pairs), np.append(links, 0), np.append(is_best, False)


def _summarize_batch(
    batch: Alignment, known: pd.Index, links: np.ndarray, is_best: np.ndarray
) -> list:
    pairs = batch.id_pairs()
    rows = known.get_indexer(pairs)
    rare = np.flatnonzero(rows < 0)
    return [
        batch.doc_ids,
        np.diff(batch.a.bounds),
        np.diff(batch.b.bounds),
        batch.totals(batch.is_cut),
        np.diff(batch.link_bounds),
        batch.totals(is_best[rows]),
        batch.totals(links[rows]),
        hash_alignment_groups(batch),
        pa.LargeListArray.from_arrays(
            rare.searchsorted(batch.link_bounds), pairs[rare]
        ),
    ]


def _with_rare_pairs(summaries: DataFrame, counts: DataFrame) -> DataFrame:
    numbered = stage(summaries.withColumn("row", monotonically_increasing_id()))
    more = (
        numbered.select("row", explode("rare").alias("pair"))
        .join(counts, "pair")
        .groupBy("row")
        .agg(
            count_if("is_best").alias("more_n_best"),
            F.sum("links").alias("more_count_sum"),
        )
    )
    sums = {it: col(it) + zeroifnull(f"more_{it}") for it in ("n_best", "count_sum")}
    completed = numbered.join(more, "row", "left").withColumns(sums)
    return completed.select(summaries.drop("rare").columns)
