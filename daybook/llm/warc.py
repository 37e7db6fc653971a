"""Write web pages to WARC archives with payload deduplication, and read archives as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count_if,
    expr,
    format_string,
    inline,
    isnull,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from daybook.files import HadoopPath
from daybook.llm.frames import with_group_aggregates
from daybook.llm.warc_source import COLUMNS, WarcDataSource

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str | None = None,
    **options: str | int | bool,
) -> DataFrame:
    """Read records from the archives at or below ``path``; see ``WarcDataSource`` for options.

    Predicates in ``where`` on header columns are evaluated before a payload is decompressed, and
    payloads are skipped unless the ``payload`` column is selected. Missing headers are null.
    Revisit records have no payload.
    """
    _register_data_source(spark)
    records = (
        spark.read.format("warc")
        .schema(", ".join(f"{name} {COLUMNS[name]}" for name in columns))
        .options(**options)
        .load(HadoopPath(spark, path).uri)
    )
    filtered = records if where is None else records.filter(where)
    # Spark 4.1 retains pushed predicates on a Python source, so they would leak into later queries
    # on the same DataFrame. A generator blocks further pushdown, so only ``where`` is pushed.
    return filtered.select(inline(array(struct("*"))))


def write_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    **options: str | int,
) -> None:
    """Append one record per row of ``pages`` (page_id, url, html) to archives in ``output_dir``.

    The payload is the UTF-8 encoded html, or empty if it is null. Duplicate payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the lowest page_id become response records
    and the rest become revisit records that refer to them. A null page_id sorts last, and a null
    url is written as ``about:blank``. Empty input writes no records. Other columns are not read.
    """
    spark = pages.sparkSession
    _register_data_source(spark)
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    page = struct(
        isnull("page_id").alias("has_no_id"), "page_id", _sanitize_url().alias("url")
    )
    annotated_pages = with_group_aggregates(
        pages.select(page.alias("page"), payload.alias("payload")).withColumn(
            "content", sha2("payload", 256)
        ),
        "content",
        "page",
        F.min("page").alias("first"),
        count_if(length("payload") >= min_revisit_bytes).alias("copies"),
        having=col("copies") > 1,
    )
    is_revisit = col("first").isNotNull() & ~expr("first.page_id <=> page.page_id")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page", date),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("page.url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1_base32(col("payload"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first", date)),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first.url")),
        "Page-ID": col("page.page_id").cast("string"),
        "Refers-To-Page-ID": when(is_revisit, col("first.page_id").cast("string")),
        "Content-Type": lit("application/http;msgtype=response"),
    }
    http_header = format_string(_HTTP_HEAD, length("payload")).cast("binary")
    records = annotated_pages.select(
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        when(is_revisit, http_header)
        .otherwise(concat(http_header, "payload"))
        .alias("block"),
    )
    records.write.format("warc").mode("append").options(**options).save(
        HadoopPath(spark, output_dir).uri
    )


def sha1_base32(data: Column) -> Column:
    """Return the SHA-1 digest in WARC header format: 32 characters of upper-case base32."""
    chunks = (
        conv(substring(sha1(data), start, 10), 16, 32) for start in (1, 11, 21, 31)
    )
    digits = concat(*(lpad(chunk, 8, "0") for chunk in chunks))
    return translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def _sanitize_url() -> Column:
    """Percent-encode whitespace in the url that would terminate or fold its header line."""
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return url


def _record_id(page_col: str, date: str) -> Column:
    """Build a name-based UUID, so a revisit record can derive the id of the record it refers to."""
    digest = md5(concat(to_json(col(page_col)), col("content"), lit(date)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
