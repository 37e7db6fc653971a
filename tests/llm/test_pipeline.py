from collections import Counter

import pytest

import corpus_pipeline
from daybook.llm.queries import read_table
from tests.llm.corpus import (
    preserves_extra_columns,
    generate_text,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, docs, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "s" if (doc_id or 0) % 2 else None, len(text or ""))
        for doc_id, text in docs
    ]
    with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    # Synthetic data: "grok" is a placeholder for toxic content, and the password is fake.
    docs = [
        (doc_id, generate_text(doc_id, 60) + (" grok" if doc_id >= 160 else ""))
        for doc_id in range(200)
    ]
    docs += [
        (200, docs[0][1]),
        docs[1],
        (201, None),
        (202, ""),
        (None, generate_text(-1, 60)),
    ]
    docs += [
        (203, f"{generate_text(203, 40)} {generate_text(900, 30)}"),
        (204, "so password=hunter22 it is"),
    ]
    labels = [(doc_id, int(doc_id >= 160)) for doc_id in range(200)]
    data_dir = write_tables(
        spark, tmp_path, docs, labels, [(1, generate_text(900, 30)), (2, None)]
    )

    current_df = read_table(spark, data_dir, "documents")
    results = {}
    schema = current_df.dtypes
    counts_before = Counter(doc_id for doc_id, _ in docs)
    dropped_ids = {}
    for stage_name, transform in corpus_pipeline.STAGES:
        assert current_df.dtypes == schema
        transform(spark, current_df, data_dir).write.parquet(f"{data_dir}/{stage_name}")
        current_df = spark.read.parquet(f"{data_dir}/{stage_name}")
        results[stage_name] = current_df.collect()
        counts_after = Counter(row.doc_id for row in results[stage_name])
        dropped_ids[stage_name], counts_before = (
            set(counts_before - counts_after),
            counts_after,
        )
        assert preserves_extra_columns(results[stage_name])

    assert dropped_ids["toxicity"] == set(range(160, 200))
    assert dropped_ids["near_duplicates"] == {1, 200, 202}
    assert dropped_ids["decontamination"] == {203} and not dropped_ids["secrets"]
    (redacted,) = (row for row in results["secrets"] if row.doc_id == 204)
    assert (redacted.text, redacted.n_chars) == ("so password=[REDACTED] it is", 28)
    word_counts = {
        name: sum(len((row.text or "").split()) for row in results[name])
        for name in results
    }
    assert word_counts["mixing"] == pytest.approx(
        1.5 * word_counts["secrets"], rel=0.01
    )


def test_pipeline_processes_long_texts_without_truncation(spark, tmp_path):
    # Synthetic data: "grok" is a placeholder for toxic content, and the password is fake.
    docs = [
        (doc_id, generate_text(doc_id, 60) + (" grok" if doc_id > 320 else ""))
        for doc_id in range(1, 400, 2)
    ]
    labels = [(doc_id, int(doc_id > 320)) for doc_id, _ in docs]
    suffixes = {501: "password=hunter22", 503: "grok", 505: generate_text(900, 30)}
    docs += [
        (doc_id, f"plain{doc_id} words{doc_id} here{doc_id} " * 50_000 + suffix)
        for doc_id, suffix in suffixes.items()
    ]
    docs.append((507, dict(docs)[501]))
    data_dir = write_tables(
        spark, tmp_path, docs, labels, [(1, generate_text(900, 30))]
    )
    output_texts = dict(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "text").collect()
    )
    assert output_texts.keys() == {*range(1, 320, 2), 501}
    assert output_texts[501] == dict(docs)[501].replace("hunter22", "[REDACTED]")


def test_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert result_df.count() == 0 and result_df.columns[-1] == "copy"
