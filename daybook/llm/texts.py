"""Executor-side text processing: Arrow UDF helpers for text columns and vectorized word hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from daybook.tasks import register_module_by_value

register_module_by_value(__name__)

SLICE_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"
_WORD_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 0 for code in range(256)
)

TextTransform = Callable[[pa.Array], Sequence | np.ndarray | pa.Array]


def sanitize_text(text: Column | str) -> Column:
    """Sanitize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def map_texts(text: Column | str, transform: TextTransform, result_ddl: str) -> Column:
    """Apply ``transform`` to ``sanitize_text(text)`` and return a column of type ``result_ddl``.

    The transform is broadcast with any state it captures, such as a model. To bound memory usage,
    it receives about ``SLICE_BYTES`` of text per call, or one longer text.
    """
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)
    broadcast_transform = SparkSession.active().sparkContext.broadcast(
        cloudpickle.dumps(transform)
    )

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = cloudpickle.loads(broadcast_transform.value)
        for batch in batches:
            yield pa.concat_arrays(
                [pa.array(func(texts), arrow_type) for texts in iter_text_slices(batch)]
            )

    return arrow_udf(transform_batches, result_type)(sanitize_text(text))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole texts, each at most ``SLICE_BYTES`` excluding its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1),
        len(texts),
    ]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their offsets: each text's start, then the end."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Terms(NamedTuple):
    """Ordered word or n-gram hashes for a batch of texts, with each hash's source text index."""

    hashes: np.ndarray
    owners: np.ndarray

    def groups(self, offsets: Sequence[int]) -> Terms:
        """Hash the n-gram at ``offsets`` from each position, without crossing text boundaries.

        ``(0, 1, 2)`` gives trigrams, and ``(0, 2)`` gives skip-grams with a one-word gap.
        """
        count = max(len(self.hashes) - offsets[-1], 0)
        combined = np.zeros(count, np.uint64)
        for offset in offsets:
            factor = np.uint64(pow(_HASH_BASE, offset + 1, 1 << 64))
            combined += self.hashes[offset : offset + count] * factor
        in_same_text = self.owners[:count] == self.owners[offsets[-1] :]
        return Terms(
            _splitmix64_finalize(combined[in_same_text]),
            self.owners[:count][in_same_text],
        )

    def bounds(self, num_texts: int) -> np.ndarray:
        """Return the start offset of each text, followed by the end offset of the last."""
        return np.searchsorted(self.owners, np.arange(num_texts + 1))


def hashed_words(texts: pa.Array) -> Terms:
    """Split texts into lowercase alphanumeric words and return their 64-bit hashes."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    empty, space = (pa.scalar(value, normalized.type) for value in ("", " "))
    data, offsets = utf8_bytes(pc.binary_join_element_wise(normalized, empty, space))
    word_bytes = data.tobytes().translate(_WORD_TRANSLATION_TABLE)
    powers, inverse_powers = (
        np.full(min(len(word_bytes), _CHUNK_BYTES), factor, np.uint64).cumprod()
        for factor in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    hashes = [np.empty(0, np.uint64)]
    word_starts = [np.empty(0, np.int64)]
    start = 0
    while start < len(word_bytes):
        end = (
            word_bytes.rfind(0, start, start + _CHUNK_BYTES) + 1 or start + _CHUNK_BYTES
        )
        chunk = np.frombuffer(word_bytes, np.uint8, end - start, start)
        local_starts = np.flatnonzero(np.diff(chunk > 0, prepend=False))[::2]
        # Polynomial hash, divided by the power at the word's start offset. Separators add zero.
        sums = np.add.reduceat(chunk * powers[: len(chunk)], local_starts)
        sums *= inverse_powers[local_starts]
        if start and word_bytes[start - 1] and word_bytes[start]:
            # Merge the partial hash of a word that started in an earlier chunk.
            power = pow(_HASH_BASE, start - int(word_starts[-1][-1]), 1 << 64)
            hashes[-1][-1:] += sums[:1] * np.uint64(power)
            sums, local_starts = sums[1:], local_starts[1:]
        if len(local_starts):
            hashes.append(sums)
            word_starts.append(local_starts + start)
        start = end
    word_counts = np.diff(np.searchsorted(np.concatenate(word_starts), offsets))
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), word_counts)
    return Terms(_splitmix64_finalize(np.concatenate(hashes)), text_indices)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place, so each output bit depends on all input bits."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


class HashLookup:
    """Binary search over sorted, distinct hashes, with a prefix filter that rejects most misses."""

    def __init__(self, known_hashes: np.ndarray):
        prefix_bits = min(max(len(known_hashes).bit_length() + 7, 16), 26)
        self._known = known_hashes
        self._shift = np.uint64(64 - prefix_bits)
        self._possible = np.zeros(1 << prefix_bits, bool)
        self._possible[known_hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matches in ``hashes`` and their indices in the known hashes."""
        candidates = np.flatnonzero(
            self._possible[(hashes >> self._shift).view(np.int64)]
        )
        known_indices = np.searchsorted(self._known, hashes[candidates]).clip(
            max=len(self._known) - 1
        )
        is_match = self._known[known_indices] == hashes[candidates]
        return candidates[is_match], known_indices[is_match]


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges given by ``starts`` and ``counts`` into range indices and values."""
    range_ids = np.repeat(np.arange(len(starts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(counts) + counts)[range_ids],
    )
