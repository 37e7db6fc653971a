import base64
import gzip
import hashlib
import random

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from daybook.llm import queries
from daybook.llm.warc import read_warc, write_pages
from daybook.llm.warc_records import pack_record
from daybook.llm.warc_source import WarcReader
from tests.llm.corpus import (
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
RANDOM_BYTES = random.Random(1).randbytes(200_000)


def make_warc_record(
    record_type: str, page_id: int | None, http_head: str, body: bytes, level: int = 0
) -> bytes:
    headers = [
        ("WARC-Type", record_type),
        ("Page-ID", page_id),
        ("Content-Type", "application/http"),
    ]
    return pack_record(headers, f"HTTP/1.1 {http_head}\r\n\r\n".encode() + body, level)


def read_locally(path, schema: str, filters=(), **options) -> list[tuple]:
    reader = WarcReader(StructType.fromDDL(schema), {"path": str(path), **options})
    assert not reader.pushFilters(list(filters))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def test_round_trip_with_revisits(spark, tmp_path):
    # A synthetic page and URL that mimic WARC headers and record delimiters.
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (5, "http://a.test/\r\nWARC-Type: revisit", warc_like_html, None),
        (5, "http://a.test/", warc_like_html, None),
        (9, None, warc_like_html, 5),
        (None, "http://a.test/é", warc_like_html, 5),
        (-1, "", None, None),
        (2, "u", "", -1),
        (3, "u", generate_text(1, 400_000), None),
    ]
    pages = with_conflicting_columns(
        table(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html, refers_to in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if refers_to else "response",
                refers_to,
            )
        )
    actual = queries.archived_pages(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)

    records = read_warc(spark, f"{tmp_path}/out").collect()
    pages_by_record = {row.record_id: row.page_id for row in records}
    revisits = [row for row in records if row.record_type == "revisit"]
    assert all(
        pages_by_record[row.refers_to_record] == row.refers_to_page for row in revisits
    )
    assert not any(row.payload for row in revisits)
    for archive in (tmp_path / "out").iterdir():
        assert gzip.decompress(archive.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_small_payloads_are_not_deduplicated_and_files_roll_over(spark, tmp_path):
    pages = table(
        spark, [(i, "u", "ab" if i < 2 else "abc") for i in range(4)], PAGES_SCHEMA
    )
    write_pages(pages, str(tmp_path), min_revisit_bytes=3, fileBytes=1, level=0)
    actual = read_warc(spark, str(tmp_path), ["page_id", "refers_to_page"]).collect()
    assert dict(actual) == {0: None, 1: None, 2: None, 3: 2}
    assert [path.suffix for path in tmp_path.iterdir()] == [".warc"] * 4


def test_empty_table(spark, tmp_path):
    write_pages(table(spark, [], PAGES_SCHEMA), f"{tmp_path}/new")
    assert read_warc(spark, f"{tmp_path}/new").count() == 0


def test_predicate_pushdown_matches_spark_and_does_not_leak_across_queries(
    spark, tmp_path
):
    record_types = ["response", "request", "revisit"]
    statuses = ["200 OK", "404 Gone", "?"]
    records = [
        make_warc_record(record_types[i % 3], i or None, statuses[i // 4], b"x")
        for i in range(12)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    columns = ["record_type", "page_id", "http_status"]
    unfiltered_df = read_warc(spark, str(tmp_path), columns)
    reference_df = spark.createDataFrame(unfiltered_df.toArrow())
    for predicate in (
        "record_type LIKE 're%t' AND page_id NOT IN (1, 2)",
        "NOT page_id <=> 3 AND http_status != 404",
    ):
        pushdown_df = read_warc(spark, str(tmp_path), columns, predicate)
        assert pushdown_df.collect() == reference_df.filter(predicate).collect() != []
        assert "PushedFilters: []" not in get_executed_plan(pushdown_df)
    assert unfiltered_df.filter("page_id > 9").count() == 2
    assert unfiltered_df.count() == 12


@pytest.mark.parametrize("packing", ["plain", "sized members", "members", "one member"])
def test_reads_same_records_for_all_compression_layouts(spark, tmp_path, packing):
    level = int(packing == "sized members")
    chunked = "200 OK\r\nTransfer-Encoding:\r\n chunked"
    records = [
        pack_record([("WARC-Type", "warcinfo")], b"a: b\r\n\r\nc", level),
        make_warc_record("request", 1, "", RANDOM_BYTES, level),
        make_warc_record(
            "response", 2, chunked, b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n", level
        ),
        make_warc_record("response", 3, "404 Gone", RANDOM_BYTES, level),
    ]
    data = b"".join(map(gzip.compress, records) if packing == "members" else records)
    archive = tmp_path / "archive"
    archive.write_bytes(gzip.compress(data) if packing == "one member" else data)
    schema = "record_type string, http_status long, payload binary"
    assert read_locally(
        archive, schema, [ds.Not(ds.EqualTo(("record_type",), "request"))]
    ) == [
        ("warcinfo", None, b"a: b\r\n\r\nc"),
        ("response", 200, b"abc"),
        ("response", 404, RANDOM_BYTES),
    ]
    assert read_locally(archive, "page_id long") == [(None,), (1,), (2,), (3,)]


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    # Corrupt this payload so that any attempt to decompress it raises an error.
    corrupted = bytearray(make_warc_record("request", 1, "", RANDOM_BYTES, level=1))
    corrupted[100_000:100_100] = bytes(100)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupted + make_warc_record("response", 2, "200 OK", b"ok", level=1)
    )
    schema = "page_id long, payload binary"
    assert read_locally(tmp_path, schema, [ds.GreaterThan(("page_id",), 1)]) == [
        (2, b"ok")
    ]
    assert read_locally(tmp_path, "page_id long") == [(1,), (2,)]
    with pytest.raises(ValueError, match="damaged"):
        read_locally(tmp_path, schema)


@pytest.mark.parametrize("level", [0, 1])
def test_truncated_archive(spark, tmp_path, level):
    data = b"".join(
        make_warc_record("response", i, "200 OK", RANDOM_BYTES, level) for i in range(2)
    )
    (tmp_path / "a.warc").write_bytes(data[:-1000])
    with pytest.raises(ValueError, match="damaged"):
        read_locally(tmp_path, "page_id long")
    assert read_locally(tmp_path, "page_id long", skipDamaged="true") == [(0,)]


def test_partition_planning_packs_files_and_skips_temp_files(spark, tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc": 30,
        "c.warc.gz": 20,
        "d.warc.draft": 5,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    options = {"path": str(tmp_path), "partitionBytes": "60"}
    partitions = WarcReader(StructType.fromDDL("url string"), options).partitions()
    names = [
        [path.rpartition("/")[2] for path in partition.value]
        for partition in partitions
    ]
    assert names == [["a.warc"], ["b.warc", "c.warc.gz"]]
