"""Encode conversations as token ids with a loss mask, and decode them back into turns.

Roles and texts are tokenized separately, and control tokens are inserted as reserved ids, so no
token can span a mask boundary and no text can produce a control token. Control strings inside
texts are also escaped, which keeps the rendered text unambiguous.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain, groupby, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from daybook.llm.byte_pairs import BytePairEncoder
from daybook.llm.texts import utf8_bytes, sanitize_text
from daybook.tasks import register_module_by_value

register_module_by_value(__name__)

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

_PIECES_PER_BATCH = 256
_KEYS = ["conv_id", "piece", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Render each turn as ``turn_start role_start`` role ``role_end`` text ``turn_end``.

    The four control strings are assigned the first ids after the vocabulary. The loss mask covers
    the texts of ``trained_roles`` and, if ``train_turn_end`` is set, their end-of-turn tokens.
    """

    turn_start: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} is too short, or holds a backslash or an opener"
                )

    @property
    def controls(self) -> tuple[str, str, str, str]:
        return self.turn_start, self.role_start, self.role_end, self.turn_end

    def escape(self, text: str) -> str:
        r"""Escape ``</s>`` as ``<\/s>`` and ``<\/s>`` as ``<\\/s>``, ignoring other backslashes."""
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return (
            self._escaped.sub(lambda match: match[0][0], text) if "\\" in text else text
        )

    @cached_property
    def _to_escape(self) -> re.Pattern:
        return self._openers(r"(?=\\*{})")

    @cached_property
    def _escaped(self) -> re.Pattern:
        return self._openers(r"\\(?=\\*{})")

    def _openers(self, suffix: str) -> re.Pattern:
        patterns = (
            re.escape(s[0]) + suffix.format(re.escape(s[1:])) for s in self.controls
        )
        return re.compile("|".join(patterns))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    vocab_path: str | None = None,
    turns_per_piece: int = 512,
) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as ``text``, ``input_ids`` and ``loss_mask``.

    Each conversation is split into one ``piece`` per ``turns_per_piece`` turn numbers, which
    distributes very long conversations across tasks. A piece produces one row, or one row per
    ``part`` if null or duplicate turn numbers push it over that limit. Concatenating the rows by
    piece (nulls last) and part gives the full conversation. ``vocab_path`` points to a tiktoken
    rank file and defaults to one in ``TOKENIZER_DIR``.

    Null roles and texts are treated as empty strings, and a null conv_id as a regular key. Null
    turn numbers sort last, ties are broken by role and then text, and duplicate rows are kept.
    Each text is tokenized as a whole, regardless of length. Empty input returns no rows, and
    other columns are not read.
    """

    def encode_pieces(
        codec: _ChatCodec, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for keys, group in groupby(rows, lambda row: row[:2]):
            for part, chunk in enumerate(
                _iter_batches((row[2:] for row in group), turns_per_piece)
            ):
                yield *keys, part, *codec.assemble(chunk)

    piece = floor(col("turn") / turns_per_piece).alias("piece")
    text_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
    df = turns.select("conv_id", piece, "turn", *text_cols)
    return _map_pieces(
        df.repartition("conv_id", "piece")
        .sortWithinPartitions(df.columns)
        .drop("turn"),
        encode_pieces,
        "text string, input_ids array<int>, loss_mask array<boolean>",
        template,
        vocab_path,
    )


def decode_conversations(
    formatted: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    vocab_path: str | None = None,
) -> DataFrame:
    """Decode each piece into ``turns`` with role, text and the text selected by the loss mask."""

    def decode_pieces(
        codec: _ChatCodec, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        for *keys, ids, mask in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            turns = codec.read(
                ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
            )
            yield *(key.as_py() for key in keys), turns

    return _map_pieces(
        formatted.select(*_KEYS, "input_ids", "loss_mask"),
        decode_pieces,
        "turns array<struct<role string, text string, trained string, formatted_chars long>>",
        template,
        vocab_path,
    )


class _ChatCodec:
    """Executor-side encoder and decoder for a chat template and vocabulary."""

    def __init__(self, template: ChatTemplate, rank_file: bytes):
        self._template = template
        self._vocabulary = BytePairEncoder(rank_file)
        ranks = self._vocabulary.ranks
        self._reserved = [max(ranks.values()) + 1 + offset for offset in range(4)]
        self._encode_role = lru_cache(64)(self._encode)
        id_to_token = {rank: token for token, rank in ranks.items()}
        id_to_token.update(zip(self._reserved, map(str.encode, template.controls)))
        self._tokens = pa.array(
            [id_to_token.get(i, b"") for i in range(self._reserved[-1] + 1)]
        )

    def assemble(
        self, turns: list[tuple[str, str]]
    ) -> tuple[str, np.ndarray, np.ndarray]:
        turn_start, role_start, role_end, turn_end = self._reserved
        segments, loss_segments = [], []
        for role, content in turns:
            segments += [[turn_start, role_start], self._encode_role(role), [role_end]]
            if role in self._template.trained_roles:
                loss_segments.append(len(segments))
            segments += [self._encode(content), [turn_end]]
        ids = np.concatenate(segments, dtype=np.int32)
        offsets = np.cumsum([0, *map(len, segments)])
        loss_idx = np.array(loss_segments, np.int64)
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[offsets[loss_idx]] += 1
        mask_deltas[offsets[loss_idx + 1 + self._template.train_turn_end]] -= 1
        text = utf8_bytes(self._tokens.take(ids))[0].tobytes().decode()
        return text, ids, np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0

    def read(self, ids: np.ndarray, mask: np.ndarray) -> list[tuple]:
        data, offsets = utf8_bytes(self._tokens.take(ids))
        byte_mask = np.repeat(mask, np.diff(offsets))
        turns = []
        control_positions = np.flatnonzero(ids >= self._reserved[0]).reshape(-1, 4)
        for _, role_start, role_end, turn_end in control_positions.tolist():
            role_span = slice(offsets[role_start + 1], offsets[role_end])
            text_span = slice(offsets[role_end + 1], offsets[turn_end])
            parts = (
                data[role_span],
                data[text_span],
                data[text_span][byte_mask[text_span]],
            )
            role, text, loss_text = (part.tobytes().decode() for part in parts)
            num_chars = sum(map(len, (role, text, *self._template.controls)))
            turns.append(
                (*map(self._template.unescape, (role, text, loss_text)), num_chars)
            )
        return turns

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._vocabulary.encode(self._template.escape(text)), np.int32)


def _iter_batches(items: Iterator, batch_size: int) -> Iterator[list]:
    while batch := list(islice(items, batch_size)):
        yield batch


def _map_pieces(
    df: DataFrame,
    transform: Callable[[_ChatCodec, Iterator[pa.RecordBatch]], Iterator[tuple]],
    value_ddl: str,
    template: ChatTemplate,
    vocab_path: str | None,
) -> DataFrame:
    """Apply ``transform`` per partition. It must yield the keys, then the ``value_ddl`` fields."""
    path = Path(vocab_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    rank_file = df.sparkSession.sparkContext.broadcast(path.read_bytes())
    added_fields = StructType.fromDDL(f"part long, {value_ddl}")
    schema = StructType([*df.select("conv_id", "piece").schema, *added_fields])
    row_type = to_arrow_type(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        results = transform(
            _ChatCodec(template, rank_file.value), chain([first_batch], batches)
        )
        for rows in _iter_batches(results, _PIECES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return df.mapInArrow(process_partition, schema)
