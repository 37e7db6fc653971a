"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A directory holds shards in ascending order of ``doc_id``. All numbers are little-endian.

``<shard>.tfrecord``
    One TFRecord frame per document: the payload length (uint64), the masked CRC-32C of those
    eight bytes, the payload, and its masked CRC-32C. The payload is the doc_id (int64), the bytes
    per token id (uint32: 2 or 4), and the unsigned token ids.
``<shard>.index``
    One ``INDEX_ENTRY_DTYPE`` entry per record. ``start`` is its token offset within the shard.
``shards``
    A Parquet manifest of the shards, with each shard's global token offset as ``start``. It is
    written last, so a directory without it is incomplete.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import attrgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, spark_partition_id, xxhash64

from daybook.files import HadoopPath
from daybook.llm.crc32c import masked_crc32c
from daybook.llm.texts import sanitize_text
from daybook.llm.tokens import Encoder, Tokenizer, rebatch_by_bytes
from daybook.operators.tuning import spread
from daybook.tasks import (
    SharedFiles,
    chunk_by_weight,
    map_partitions,
    register_module_by_value,
)
from daybook.workspace import stage

register_module_by_value(__name__)

INDEX_ENTRY_DTYPE = np.dtype(
    [(name, "<i8") for name in ("doc_id", "offset", "length", "start")]
)

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_FRAME_HEADER_BYTES = _LENGTH_BYTES + _CHECKSUM_BYTES
_PAYLOAD_HEADER_FORMAT = "<qI"
_BATCH_BYTES = 4 << 20
_TASKS_PER_BAND = 1024
_SHARDS_SCHEMA = "shard string, records long, tokens long, bytes long"


class CorruptRecord(OSError):
    """Raised when a shard's contents do not match its lengths, checksums or index."""


def write_records(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int = 0,
    shard_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and write the records to a new directory.

    Returns the shard manifest, which is empty for empty input. Null text is treated as empty, so
    its record holds only ``end_id``. Rows with a null doc_id are dropped. Rows with a duplicate
    doc_id are all written, ordered by text hash. Other columns are not read.

    The texts are range-partitioned by doc_id in a single shuffle. A shard is closed once it reaches
    ``shard_bytes``. Its range determines its name and content, so task retries are idempotent.
    """
    target = HadoopPath(docs.sparkSession, path)
    if target.children():
        raise FileExistsError(f"{path} is not empty")
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = rebatch_by_bytes(batches, _BATCH_BYTES)
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = first_batch["task"][0].as_py()
        files = SharedFiles(uri)
        records = _encode_records(chain([first_batch], batches), tokenizer(), end_id)
        for shard_number, first_record in enumerate(records):
            name = f"part-{partition_id:07}-{shard_number:05}"
            shard_stats = _write_shard(
                files, name, chain([first_record], records), shard_bytes
            )
            yield pa.RecordBatch.from_pylist(
                [{"shard": name, **shard_stats, "task": partition_id}]
            )

    sorted_docs = (
        docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
        .filter(col("doc_id").isNotNull())
        .orderBy("doc_id", xxhash64("text"))
        .withColumn("task", spark_partition_id())
    )
    shards = stage(
        sorted_docs.mapInArrow(write_partition, f"{_SHARDS_SCHEMA}, task long")
    )
    _with_start_offsets(shards).write.parquet(f"{uri}/shards")
    return read_shards(docs.sparkSession, path)


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Add each shard's global token offset using a two-level prefix sum.

    Only one row per band of tasks goes through the single-partition window.
    """
    banded = shards.withColumn("band", expr(f"task DIV {_TASKS_PER_BAND}"))
    offset_in_band = F.sum("tokens").over(
        Window.partitionBy("band").orderBy("shard")
    ) - col("tokens")
    band_offset = F.sum("size").over(Window.orderBy("band")) - col("size")
    bands = (
        banded.groupBy("band")
        .agg(F.sum("tokens").alias("size"))
        .withColumn("before", band_offset)
    )
    start = (col("before") + offset_in_band).alias("start")
    return banded.join(bands, "band").select(
        "shard", "records", "tokens", "bytes", start
    )


def _encode_records(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the doc_id, token count and encoded frame of each document."""
    id_width = 2 if max(len(encoder.spellings) - 1, end_id) < 1 << 16 else 4
    end_id_bytes = end_id.to_bytes(id_width, "little")
    for batch in batches:
        doc_ids, tokens = batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ids = tokens.ids.astype(f"<u{id_width}")
        payloads = [
            b"".join(
                [
                    struct.pack(_PAYLOAD_HEADER_FORMAT, doc_id, id_width),
                    ids[start:end].data,
                    end_id_bytes,
                ]
            )
            for doc_id, (start, end) in zip(doc_ids, pairwise(tokens.bounds))
        ]
        yield from zip(
            doc_ids, (np.diff(tokens.bounds) + 1).tolist(), encode_frames(payloads)
        )


def _write_shard(
    files: SharedFiles, name: str, records: Iterator[tuple], target_bytes: int
) -> dict:
    index, offset, total_tokens = bytearray(), 0, 0
    with files.create(f"{name}.tfrecord") as shard:
        for doc_id, num_tokens, frame in records:
            index += struct.pack("<4q", doc_id, offset, len(frame), total_tokens)
            offset, total_tokens = (
                offset + shard.write(frame),
                total_tokens + num_tokens,
            )
            if offset >= target_bytes:
                break
    files.save(f"{name}.index", index)
    return {
        "records": len(index) // INDEX_ENTRY_DTYPE.itemsize,
        "tokens": total_tokens,
        "bytes": offset,
    }


def encode_frames(payloads: list[bytes]) -> list[bytes]:
    """Wrap each payload in a TFRecord frame with a length prefix and two checksums."""

    def append_checksums(parts: list[bytes]) -> Iterator[bytes]:
        for part, checksum in zip(parts, masked_crc32c(parts)):
            yield part + checksum.to_bytes(_CHECKSUM_BYTES, "little")

    lengths = [len(payload).to_bytes(_LENGTH_BYTES, "little") for payload in payloads]
    return [
        header + body
        for header, body in zip(append_checksums(lengths), append_checksums(payloads))
    ]


def decode_frames(frames: list[bytes], source: str) -> list[bytes]:
    """Return the frames' payloads, raising ``CorruptRecord`` on a length or checksum mismatch."""
    payloads = [frame[_FRAME_HEADER_BYTES:-_CHECKSUM_BYTES] for frame in frames]
    if encode_frames(payloads) != frames:
        raise CorruptRecord(f"a record of {source} fails its checksum")
    return payloads


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest: each shard's name, ``records``, ``tokens``, ``bytes`` and token offset."""
    return spark.read.schema(f"{_SHARDS_SCHEMA}, start long").parquet(f"{path}/shards")


def read_records(spark: SparkSession, path: str, *, packed: bool = False) -> DataFrame:
    """Scan all records without the index, returning doc_id, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the record's global token offset. With ``packed``, ``ids`` is a binary column of
    uint32 values instead of an array. A corrupt shard fails the read with ``CorruptRecord``.
    """
    uri = HadoopPath(spark, path).uri

    def scan_shards(shards: Iterator[tuple]) -> Iterator[dict]:
        for shard in shards:
            start = shard.start
            with SharedFiles(uri).stream(f"{shard.shard}.tfrecord") as stream:
                for frames in chunk_by_weight(
                    _read_frames(stream, shard), len, _BATCH_BYTES
                ):
                    for record in map(
                        _parse_payload, decode_frames(frames, shard.shard)
                    ):
                        yield record | {"start": start}
                        start += record["n_tokens"]
            if start != shard.start + shard.tokens:
                raise CorruptRecord(f"{shard.shard} does not hold {shard.tokens} ids")

    return _to_records_df(spread(read_shards(spark, path)), scan_shards, packed)


def _read_frames(stream: BinaryIO, shard: tuple) -> Iterator[bytes]:
    remaining_bytes = shard.bytes
    while remaining_bytes:
        header = stream.read(_FRAME_HEADER_BYTES)
        body_length = int.from_bytes(header[:_LENGTH_BYTES], "little") + _CHECKSUM_BYTES
        remaining_bytes -= _FRAME_HEADER_BYTES + body_length
        if remaining_bytes < 0 or len(header) < _FRAME_HEADER_BYTES:
            raise CorruptRecord(f"a record runs past the end of {shard.shard}")
        yield header + stream.read(body_length)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the record index: doc_id, byte ``offset`` and ``length``, ``start`` and ``shard``."""
    uri = HadoopPath(spark, path).uri

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            index = np.frombuffer(
                SharedFiles(uri).load(f"{shard['shard']}.index"), INDEX_ENTRY_DTYPE
            )
            if len(index) != shard["records"]:
                raise CorruptRecord(f"the index of {shard['shard']} is incomplete")
            columns = {name: index[name] for name in INDEX_ENTRY_DTYPE.names}
            columns["start"] = index["start"] + shard["start"]
            yield pa.record_batch(
                columns | {"shard": pa.repeat(shard["shard"], len(index))}
            )

    schema = "doc_id long, offset long, length long, start long, shard string"
    return spread(read_shards(spark, path)).mapInArrow(read_entries, schema)


def fetch_records(entries: DataFrame, path: str, *, packed: bool = False) -> DataFrame:
    """Fetch the records for the given ``read_index`` rows in order, reading only their bytes."""
    uri = HadoopPath(entries.sparkSession, path).uri

    def fetch_partition(rows: Iterator[tuple]) -> Iterator[dict]:
        files = SharedFiles(uri)
        for batch in chunk_by_weight(
            rows, lambda entry: entry.length + 256, 4 * _BATCH_BYTES
        ):
            frames = {}
            for shard, shard_entries in groupby(
                sorted(set(batch)), attrgetter("shard")
            ):
                with files.open(f"{shard}.tfrecord") as file:
                    frames |= {
                        entry: file.read_at(entry.length, entry.offset)
                        for entry in shard_entries
                    }
            for entry, payload in zip(
                batch, decode_frames([frames[row] for row in batch], uri)
            ):
                record = _parse_payload(payload)
                if record["doc_id"] != entry.doc_id:
                    raise CorruptRecord(
                        f"the index of {entry.shard} points to another record"
                    )
                yield record | {"start": entry.start}

    locations = entries.select("shard", "offset", "length", "doc_id", "start")
    return _to_records_df(locations, fetch_partition, packed)


def read_shuffled(
    spark: SparkSession,
    path: str,
    seed: int,
    *,
    reader: int = 0,
    readers: int = 1,
    after: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read the records in a random order determined only by ``seed``. Only the index is shuffled.

    Multiple ``readers``, numbered from 0, get disjoint, roughly equal subsets that cover every
    record. To resume, pass the ``start`` of the last record consumed as ``after``. Records up to
    and including that one, and those assigned to other readers, are not fetched.
    """
    if not 0 <= reader < readers:
        raise ValueError(f"There is no reader {reader} among {readers}")

    def build_sort_key(start: Column) -> Column:
        return F.struct(xxhash64(start, lit(seed)).alias("lot"), start.alias("start"))

    sort_key = build_sort_key(col("start"))
    entries = read_index(spark, path).filter(pmod(sort_key.lot, lit(readers)) == reader)
    if after is not None:
        entries = entries.filter(sort_key > build_sort_key(lit(after).cast("long")))
    return fetch_records(entries.orderBy(sort_key.lot, "start"), path, packed=packed)


def _parse_payload(payload: bytes) -> dict:
    doc_id, id_width = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{id_width}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    )
    return {"doc_id": doc_id, "n_tokens": len(ids), "ids": ids.astype("<i4")}


def _to_records_df(df: DataFrame, read_partition: Callable, packed: bool) -> DataFrame:
    def iter_records(rows: Iterator[tuple]) -> Iterator[dict]:
        for record in read_partition(rows):
            yield record | {"ids": record["ids"].tobytes()} if packed else record

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_partitions(
        df, iter_records, schema, lambda record: 1 + record["n_tokens"] // 256
    )
