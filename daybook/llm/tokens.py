"""Executor-side tokenization with Hugging Face and SentencePiece vocabularies.

Most words in a corpus are repeats, so texts are split into pieces at guaranteed token boundaries
and the tokenizer is called only for pieces missing from the task's cache. The resulting ids are
identical to those from tokenizing the whole text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from daybook.llm.texts import utf8_bytes
from daybook.tasks import register_module_by_value

register_module_by_value(__name__)

REMEMBERED_BYTES = 48 << 20

# Possible final bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_END_BYTES = sorted(
    {char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()}
)
_ALPHANUMERIC_BYTES = [code for code in range(128) if chr(code).isalnum()]
_PUNCTUATION = ".,;:!?\n"
# Multi-letter contraction suffixes that the byte-level pre-tokenizer keeps with an apostrophe.
_LONG_CONTRACTIONS = b"re", b"ve", b"ll"
_PIECES_PER_CALL = 256

# Serialized protobuf for ``normalizer_spec { add_dummy_prefix: false }``, appended to a model.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"
_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class TokenBatch(NamedTuple):
    """Concatenated token ids of several texts. ``bounds`` holds each start offset, then the end."""

    ids: np.ndarray
    bounds: np.ndarray

    def lists(self) -> pa.LargeListArray:
        return pa.LargeListArray.from_arrays(self.bounds, self.ids)


def _concat_token_ids(id_lists: list[list[int]]) -> TokenBatch:
    bounds = np.cumsum([0, *map(len, id_lists)])
    return TokenBatch(
        np.fromiter(chain.from_iterable(id_lists), np.int32, bounds[-1]), bounds
    )


def slice_bytes(
    data: np.ndarray | pa.Buffer, bounds: np.ndarray
) -> pa.LargeBinaryArray:
    """Return zero-copy slices of ``data`` between consecutive ``bounds``."""
    offsets = pa.py_buffer(np.ascontiguousarray(bounds, np.int64))
    buffers = [None, offsets, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], size: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most ``size`` bytes of ``column``, excluding its first row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        boundaries = [
            *np.flatnonzero(np.diff(end_offsets // size, prepend=-1)),
            len(batch),
        ]
        yield from (batch[start:end] for start, end in pairwise(boundaries))


class Encoder:
    """A loaded tokenizer that caches up to ``REMEMBERED_BYTES`` of pieces and their token ids.

    Attributes:
        spellings: the byte sequence of each token, indexed by token id.
    """

    def __init__(self, token_bytes: list[bytes]):
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self._may_cut = np.zeros((256, 256), bool)
        self._pieces = pa.array([], pa.large_binary())
        self._piece_ids = _concat_token_ids([]).lists()

    def encode(self, texts: pa.Array) -> TokenBatch:
        """Encode texts as token ids. The texts must not be null."""
        data, offsets = utf8_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._may_cut.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        pieces = slice_bytes(data, splits).dictionary_encode()
        ids = self._recall(pieces.dictionary).take(pieces.indices)
        return TokenBatch(
            ids.values.to_numpy(), ids.offsets.to_numpy()[splits.searchsorted(offsets)]
        )

    def _recall(self, pieces: pa.Array) -> pa.LargeListArray:
        while self._pieces.nbytes + self._piece_ids.nbytes > REMEMBERED_BYTES:
            # Evict the newer half of the cache: pieces seen first tend to be the most frequent.
            half = len(self._pieces) // 2
            self._pieces, self._piece_ids = self._pieces[:half], self._piece_ids[:half]
        matches = pc.index_in(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        self._pieces = pa.concat_arrays([self._pieces, cache_misses])
        self._piece_ids = pa.concat_arrays(
            [self._piece_ids, self._ask(cache_misses).lists()]
        )
        return self._piece_ids.take(cache_indices)

    def _never_joined(self) -> np.ndarray:
        """Return a mask of byte pairs that span a character boundary and occur in no token."""
        data, offsets = utf8_bytes(self.spellings)
        inner_offsets = np.delete(np.arange(len(data) + 1), offsets)
        can_split = np.ones((256, 256), bool)
        can_split[data[inner_offsets - 1], data[inner_offsets]] = can_split[
            :, 0x80:0xC0
        ] = False
        return can_split

    def _ask(self, pieces: pa.Array) -> TokenBatch:
        raise NotImplementedError


class _HuggingFaceEncoder(Encoder):
    def __init__(self, tokenizer_json: str, specials_as_text: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        super().__init__(self._byte_level_spellings())
        self._lengths = pc.binary_length(self.spellings).to_numpy()
        if _is_plain_byte_level(json.loads(tokenizer_json)):
            self._may_cut = self._never_joined()
            self._may_cut[:, ord(" ")] = True
            self._may_cut[[*_WHITESPACE_END_BYTES, ord("'")]] = self._may_cut[
                :, ord("'")
            ] = False
            self._may_cut[tuple(zip(*_LONG_CONTRACTIONS))] = False
            self._may_cut[np.ix_(_ALPHANUMERIC_BYTES, list(_PUNCTUATION.encode()))] = (
                True
            )

    def _byte_level_spellings(self) -> list[bytes]:
        """Decode each vocabulary entry to raw bytes.

        Byte-level vocabularies map non-printable bytes, in order, to characters from U+0100.
        """
        non_printable = [
            code for code in range(256) if code == 32 or not chr(code).isprintable()
        ]
        byte_decoder = dict(enumerate(non_printable, 256))
        vocabulary = self._tokenizer.get_vocab()
        token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = token.translate(byte_decoder).encode(
                "latin-1", "replace"
            )
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            token_bytes[token_id] = added_token.content.encode()
        return token_bytes

    def _ask(self, pieces: pa.Array) -> TokenBatch:
        """Tokenize pieces, concatenating them at safe boundaries to halve the time per piece."""
        data, offsets = utf8_bytes(pieces)
        is_split = np.ones(len(offsets), bool)
        is_split[1:-1] = ~self._may_cut[data[offsets[1:-1] - 1], data[offsets[1:-1]]]
        is_split[::_PIECES_PER_CALL] = True
        texts = slice_bytes(data, offsets[is_split]).cast(pa.large_string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        tokens = _concat_token_ids([encoding.ids for encoding in encodings])
        if is_split.all():
            return tokens
        return TokenBatch(
            tokens.ids,
            self._lengths[tokens.ids].cumsum().searchsorted(offsets, "right"),
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether text goes unchanged to the byte-level pre-tokenizer, which splits on words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(" " + _PUNCTUATION)
            for token in config["added_tokens"]
        )
    )


class _SentencePieceEncoder(Encoder):
    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=model + _NO_DUMMY_PREFIX_PROTO
        )
        super().__init__(
            [self._spelling(token_id) for token_id in range(self._model.vocab_size())]
        )
        probe = " A  \N{LATIN SMALL LIGATURE FI}\t "
        preserves_text = self._model.normalize(probe) == probe.replace(
            " ", _WORD_BOUNDARY_MARKER
        )
        if preserves_text and self._model.is_byte(self._model.piece_to_id("<0x00>")):
            self._may_cut = self._never_joined()
            # A literal word boundary marker is read as a space, so it merges wherever a space does.
            first_byte, *_, last_byte = _WORD_BOUNDARY_MARKER.encode()
            self._may_cut[:, first_byte] &= self._may_cut[:, ord(" ")]
            self._may_cut[last_byte] &= self._may_cut[ord(" ")]

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_WORD_BOUNDARY_MARKER, " ").encode()

    def _ask(self, pieces: pa.Array) -> TokenBatch:
        texts = pieces.cast(pa.large_string()).to_pylist()
        return _concat_token_ids(
            self._model.encode(texts, num_threads=1) if texts else []
        )


Tokenizer = Callable[[], Encoder]


def hugging_face_tokenizer(file: str, *, specials_as_text: bool = False) -> Tokenizer:
    """Return an encoder factory for use in tasks, from a Hugging Face ``tokenizers`` JSON file.

    No special tokens are added. Special token strings in the input are encoded as their ids,
    unless ``specials_as_text`` is set.
    """
    return partial(
        _HuggingFaceEncoder,
        _resolve_tokenizer_path(file).read_text("utf-8"),
        specials_as_text,
    )


def sentence_piece_tokenizer(file: str) -> Tokenizer:
    """Return an encoder factory for use in tasks, from a SentencePiece model file.

    The dummy prefix (a leading space on non-empty text) is disabled and left for the caller to add.
    """
    return partial(_SentencePieceEncoder, _resolve_tokenizer_path(file).read_bytes())


def _resolve_tokenizer_path(file: str) -> Path:
    """Resolve a relative path against the ``TOKENIZER_DIR`` environment variable, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), file)
