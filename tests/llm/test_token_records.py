"""Tests for binary token records: byte layout, round trips, shuffled reads and corrupt files."""

import random
import struct
import zlib
from functools import partial
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from daybook.llm import queries, token_records, tokens
from daybook.llm.crc32c import crc32c
from tests.llm.corpus import documents, generate_text, read_stored_rows
from tests.llm.vocabularies import EDGE_CASE_TEXTS, byte_level

TEXTS = [
    *EDGE_CASE_TEXTS,
    None,
    generate_text(0, 20_000),
    *(generate_text(seed, 40) for seed in range(60)),
]
ROWS = [(n * 7919 % 101 - 50, text) for n, text in enumerate(TEXTS)] + [
    (1 << 62, "twice")
] * 2


def bit_by_bit(message: bytes) -> int:
    register = 0xFFFFFFFF
    for byte in message:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ (register & 1) * 0x82F63B78
    return register ^ 0xFFFFFFFF


def compute_masked_crc(message: bytes) -> bytes:
    crc = bit_by_bit(message)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def build_expected_sequences(rows: list[tuple], end_id: int = 0) -> list[tuple]:
    ordered = sorted(rows, key=lambda row: row[0])
    sequences = [
        [*byte_level(False).encode(text or "").ids, end_id] for _, text in ordered
    ]
    starts = accumulate(map(len, sequences), initial=0)
    return [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(ordered, starts, sequences)
    ]


def write(spark, rows, output_dir, **options):
    tokenizer = tokens.hugging_face_tokenizer(queries.BYTE_VOCABULARY)
    return token_records.write_records(
        documents(spark, rows), str(output_dir), tokenizer, **options
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("ids")
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    try:
        write(spark, [*ROWS, (None, "no id")], output_dir, shard_bytes=2000)
    finally:
        spark.conf.unset(config_key)
    return str(output_dir)


def test_checksums():
    rng = random.Random(1)
    messages = [rng.randbytes(size) for size in [*range(140), 4096, 70_001]]
    assert crc32c(messages).tolist() == list(map(bit_by_bit, messages))
    # Published CRC-32C test vectors.
    assert crc32c([b"123456789", bytes(32)]).tolist() == [0xE3069283, 0x8A9136AA]


def test_shards_contain_expected_frames_in_order(written):
    expected = b""
    for doc_id, _, count, ids in build_expected_sequences(ROWS):
        payload = struct.pack(f"<qI{count}H", doc_id, 2, *ids)
        length = struct.pack("<Q", len(payload))
        expected += (
            length + compute_masked_crc(length) + payload + compute_masked_crc(payload)
        )
    shards = sorted(Path(written).glob("*.tfrecord"))
    assert len({shard.name.split("-")[1] for shard in shards}) > 1 and len(shards) > 6
    assert b"".join(shard.read_bytes() for shard in shards) == expected


def test_round_trip(spark, written):
    assert sorted(
        token_records.read_records(spark, written).collect()
    ) == build_expected_sequences(ROWS)


def test_seeded_shuffle_and_index_lookup(spark, written):
    first, same_seed, other_seed = (
        token_records.read_shuffled(spark, written, seed) for seed in (1, 1, 2)
    )
    shuffled = first.collect()
    assert shuffled == same_seed.collect() != other_seed.collect()
    assert shuffled != sorted(shuffled) == build_expected_sequences(ROWS)
    filtered_index = token_records.read_index(spark, written).filter("doc_id > 100")
    assert (
        token_records.fetch_records(filtered_index, written).collect()
        == build_expected_sequences(ROWS)[-2:]
    )


def test_readers_partition_epoch_and_resume_after_last_record(spark, written):
    read = partial(token_records.read_shuffled, spark, written, 1)
    epoch = read().collect()
    splits = [read(reader=reader, readers=2).collect() for reader in range(2)]
    assert sorted(splits[0] + splits[1]) == build_expected_sequences(ROWS)
    for split in splits:
        assert len(split) > len(epoch) / 4 and split == [
            row for row in epoch if row in split
        ]
    assert (
        read(reader=1, readers=2, after=splits[1][4].start).collect() == splits[1][5:]
    )
    assert read(after=epoch[-1].start).collect() == []
    with pytest.raises(ValueError):
        read(reader=2, readers=2)


def test_round_trip_with_token_ids_exceeding_uint16(spark, out):
    write(spark, ROWS[:5], out, end_id=70_000)
    assert sorted(
        token_records.read_records(spark, out).collect()
    ) == build_expected_sequences(ROWS[:5], 70_000)


def test_detects_corrupt_records(spark, out):
    write(spark, [(1, "some words"), (2, "more words")], out)
    (shard,) = Path(out).glob("*.tfrecord")
    original = shard.read_bytes()
    # Inject faults: a corrupt length, length checksum or ID, and a truncated file.
    flipped = [
        original[:i] + bytes([original[i] ^ 1]) + original[i + 1 :] for i in (5, 9, 25)
    ]
    for corrupted in [*flipped, original[: len(original) // 2]]:
        shard.write_bytes(corrupted)
        for read in (
            token_records.read_records,
            partial(token_records.read_shuffled, seed=1),
        ):
            with pytest.raises(PythonException, match="CorruptRecord"):
                read(spark, out).collect()


def test_writes_empty_table_and_rejects_overwrite(spark, out):
    assert write(spark, [], out).isEmpty()
    assert token_records.read_records(spark, out).isEmpty()
    with pytest.raises(FileExistsError):
        write(spark, ROWS, out)


def test_stored_tokens_match_reference_on_full_table(spark, small_tables):
    expected = [
        (doc_id, start, count, zlib.crc32(struct.pack(f"<{count}I", *ids)))
        for doc_id, start, count, ids in build_expected_sequences(
            read_stored_rows(small_tables, "documents", "doc_id", "text")
        )
    ]
    assert sorted(queries.stored_tokens(spark, small_tables).collect()) == expected
