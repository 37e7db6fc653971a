"""Predefined corpus queries with production settings. Each takes a session and a data directory."""

from __future__ import annotations

import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    substring_index,
    transform,
)

from daybook.files import HadoopPath
from daybook.llm import bit_sliced, lexical_search, token_records, tokens, warc
from daybook.llm.alignment import Aligner
from daybook.llm.chat import format_conversations
from daybook.llm.decontamination import find_contamination
from daybook.llm.mixing import Mixture, plan_mix
from daybook.llm.quality import fit_quality, extract_quality_features
from daybook.llm.secret_scan import ENTROPY, KNOWN_SECRET_PATTERNS, SecretScanner
from daybook.llm.simhash import SimHash, find_near_duplicate_groups
from daybook.llm.style_tree import extract_main_text
from daybook.llm.toxicity import THRESHOLD, fit_toxicity
from daybook.workspace import stage, temporary_folder

NEAR_DUPLICATE_CONFIG = SimHash(shingle_words=3, max_distance=3)
MIXTURE = Mixture(weights=(5, 2, 1), share=1.5, max_copies=2)
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# DuckDB SQL equivalent of ``best_documents``.
BEST_DOCUMENTS_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(text, '{lexical_search.TERM_PATTERN}')) AS word FROM documents
), postings AS (
    SELECT doc_id, translate(word, '{ascii_uppercase}', '{ascii_lowercase}') AS term, count(*) AS tf
    FROM words GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, count(*) AS terms FROM words
), lengths AS (
    SELECT doc_id, 10 + 90 * count(*) * documents // terms AS length
    FROM words, corpus GROUP BY doc_id, documents, terms
), weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, documents
), asked AS (
    SELECT DISTINCT item_id, translate(word, '{ascii_uppercase}', '{ascii_lowercase}') AS term
    FROM benchmark, unnest(regexp_extract_all(text, '{lexical_search.TERM_PATTERN}')) AS found(word)
), scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * length))) AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL
)
SELECT
    item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id,
    score::BIGINT AS score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_toxicity(docs, training_labels(spark, data_dir)).score("text")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination, listing matched items and positions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate group's minimum doc_id."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversations as token ids, with loss masks over the assistant turns."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and summarize each record.

    If ``output_dir`` is not empty, this run's archives are written to a new subdirectory.
    """
    output_dir = output_dir or temporary_folder(spark, "archives")
    if HadoopPath(spark, output_dir).children():
        output_dir = f"{output_dir}/{uuid.uuid4().hex}"
    warc.write_pages(read_table(spark, data_dir, "pages"), output_dir)
    common_cols = ["page_id", "record_type", "refers_to_page"]
    responses = warc.read_warc(
        spark, output_dir, [*common_cols, "payload"], "record_type = 'response'"
    )
    revisits = warc.read_warc(
        spark,
        output_dir,
        [*common_cols, "content_length", "payload_digest"],
        "record_type = 'revisit'",
    )

    def summarize_records(
        records: DataFrame, size: Column, digest: Column
    ) -> DataFrame:
        return records.select(
            "page_id",
            size.cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            col("refers_to_page").alias("refers_to"),
        )

    header_digest = substring_index("payload_digest", ":", -1)
    return summarize_records(
        responses, length("payload"), warc.sha1_base32(col("payload"))
    ).union(summarize_records(revisits, col("content_length"), header_digest))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 embeddings by inner product, using every 100th embedding as a query."""
    vectors = stage(bit_sliced.quantise(read_table(spark, data_dir, "embeddings")))
    query_vectors = vectors.filter(col("vec_id") % 100 == 0)
    return bit_sliced.search(bit_sliced.build_index(vectors), query_vectors, k=10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIXTURE)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    docs = read_table(spark, data_dir, "documents")
    scanner = SecretScanner(whole_matches=True)
    return docs.select("doc_id", scanner.spans("text").alias("spans")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in KNOWN_SECRET_PATTERNS),
        sha2(
            format_spans(F.filter("spans", lambda span: span.kind != ENTROPY)), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_views(docs: DataFrame) -> DataFrame:
    """Build quality features from the text and the stored source, language and length metadata."""
    return extract_quality_features(
        docs, [col("source"), col("lang")], [col("n_chars")]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether to keep it."""
    features = quality_views(read_table(spark, data_dir, "documents"))
    scores = fit_quality(features, training_labels(spark, data_dir)).score(features)
    return scores.select(
        "doc_id",
        "score",
        (col("score") >= 0.5).alias("keep"),
        "content_score",
        "metadata_score",
    )


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25."""
    index = stage(lexical_search.build_index(read_table(spark, data_dir, "documents")))
    return lexical_search.search(index, read_table(spark, data_dir, "benchmark"), k=10)


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents' token ids as binary records, then read them back and summarize each."""
    output_dir = output_dir or temporary_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_records.write_records(
        docs, output_dir, tokens.hugging_face_tokenizer(BYTE_VOCABULARY), end_id=0
    )
    records = token_records.read_records(spark, output_dir, packed=True)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's byte-level/SentencePiece token alignment and how typical it is."""
    aligner = Aligner(
        tokens.hugging_face_tokenizer(BYTE_VOCABULARY, specials_as_text=True),
        tokens.sentence_piece_tokenizer(PIECE_VOCABULARY),
    )
    tokenized = aligner.tokenize(read_table(spark, data_dir, "documents"))
    return aligner.summarize(tokenized, aligner.count_links(tokenized))
