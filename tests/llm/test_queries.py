"""Test the built-in queries on full tables against pure-Python reference implementations."""

import re
from collections import Counter
from hashlib import sha256

import pytest

from daybook.llm import queries
from daybook.llm.chat import decode_conversations
from daybook.llm.chat_audit import compute_conversation_digests
from tests.llm.corpus import read_stored_rows

# Secret type -> (regex, capture group containing the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def test_loss_masks_cover_assistant_turns(spark, small_tables):
    responses = {}
    turns = read_stored_rows(
        small_tables, "conversations", "conv_id", "turn", "role", "text"
    )
    for conv_id, _, role, text in sorted(turns):
        responses[conv_id] = responses.get(conv_id, "") + (
            text if role == "assistant" else ""
        )
    actual = compute_conversation_digests(
        decode_conversations(queries.formatted_chats(spark, small_tables))
    )
    expected = {
        conv_id: sha256(text.encode()).hexdigest()
        for conv_id, text in responses.items()
    }
    assert dict(actual.select("conv_id", "loss_sha256").collect()) == expected


def test_rerun_does_not_read_stale_archives(spark, small_tables, out):
    expected = sorted(read_stored_rows(small_tables, "pages", "page_id"))
    for _ in range(2):
        actual = queries.archived_pages(spark, small_tables, out).select("page_id")
        assert sorted(actual.collect()) == expected


def test_source_mix_approximates_target_sizes(spark, medium_tables):
    docs = read_stored_rows(medium_tables, "documents", "doc_id", "source", "text")
    sizes = {
        doc_id: (source, len(text.encode().split())) for doc_id, source, text in docs
    }
    totals, sampled = Counter(), Counter()
    for source, size in sizes.values():
        totals[source] += size
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(totals))}
    targets = {}
    remaining_budget = 1.5 * totals.total()
    for source in sorted(totals, key=lambda name: totals[name] / weights[name]):
        weighted_share = remaining_budget / sum(weights.values()) * weights.pop(source)
        targets[source] = min(2 * totals[source], weighted_share)
        remaining_budget -= targets[source]
    rows = queries.source_mix(spark, medium_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sizes)
    for row in rows:
        source, size = sizes[row.doc_id]
        assert (row.size, row.source_size) == (size, totals[source])
        assert row.target == pytest.approx(targets[source]) and row.taken in (
            0,
            size,
            2 * size,
        )
        sampled[source] += row.taken
    assert sampled == pytest.approx(targets, rel=0.1)


def test_secret_spans_match_reference_patterns(spark, medium_tables):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, medium_tables).collect()
    }
    for doc_id, text in read_stored_rows(medium_tables, "documents", "doc_id", "text"):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        expected = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        row, counts = rows_by_id.pop(doc_id), Counter(kind for kind, *_ in spans)
        assert [row[f"n_{kind}"] for kind in SECRET_PATTERNS] == [
            counts[kind] for kind in SECRET_PATTERNS
        ]
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(row.spans.split(","))
    assert not rows_by_id
