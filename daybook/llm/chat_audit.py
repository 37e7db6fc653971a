"""Compute digests of formatted conversations to validate their token ids and loss masks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.tasks import register_module_by_value

register_module_by_value(__name__)

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 256


def compute_conversation_digests(decoded: DataFrame) -> DataFrame:
    """Aggregate the output of ``decode_conversations`` into one row per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes all text selected by the loss mask. Hashing is order-dependent, so a conversation's
    pieces are streamed through a single task without loading them all into memory.
    """
    schema = StructType(
        [decoded.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            piece
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
            for piece in batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
        )
        digests = (
            _digest_conversation(*group)
            for group in groupby(pieces, lambda p: p["conv_id"])
        )
        while rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    sorted_df = decoded.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("piece"), "part"
    )
    return sorted_df.mapInArrow(digest_partition, schema)


def _digest_conversation(conv_id: int | None, pieces: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for turn in (turn for piece in pieces for turn in piece["turns"]):
        turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_hash.update(turn["trained"].encode())
        row["n_turns"] += 1
        row["loss_chars"] += len(turn["trained"])
        row["formatted_chars"] += turn["formatted_chars"]
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
