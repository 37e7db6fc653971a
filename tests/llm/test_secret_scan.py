"""Tests for secret scanning. All keys and passwords in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from daybook.llm import queries
from daybook.llm.secret_scan import Alphabet, SecretScanner, find_high_entropy_windows
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    get_executed_plan,
    generate_text,
    read_stored_rows,
)

HEX = "3fa94c07d1e85b26a0f7c93e4d18b562"
ACCESS = "AKIA" + "0000TEST0000TEST"
HIGH_ENTROPY_TOKEN = "q7Zk2PwX9mLb4RtY8vNc3HsJ6dGf"


def scan_secrets(
    text: str, scanner: SecretScanner = SecretScanner()
) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in scanner.scan(text)]


@given(
    st.text("abcAB012-", max_size=60),
    st.integers(2, 12),
    st.sampled_from([0.3, 1.4, 2.45]),
)
def test_incremental_windows_match_brute_force(text, size, min_entropy):
    def is_high_entropy(window):
        entropy = -sum(n / size * math.log2(n / size) for n in Counter(window).values())
        char_classes = window.translate(str.maketrans("abcAB012", "aaaAA000"))
        transitions = sum(
            a != b and "-" not in a + b for a, b in zip(char_classes, char_classes[1:])
        )
        return entropy >= min_entropy and transitions >= size // 3

    starts = [
        i for i in range(len(text) - size + 1) if is_high_entropy(text[i : i + size])
    ]
    windows = find_high_entropy_windows(
        text, Alphabet("", size, min_entropy, size // 3)
    )
    assert list(windows) == [(start, start + size) for start in starts]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('😀 "API_Key" : "abc.def" x', [("assign", "abc.def")]),
        ("token=short passwd:\tsixsix ſecret=abcdef", []),
        ("token=token=abcdef", [("assign", "token=abcdef")]),
        ("token=token:abcdef", []),
        (f"{ACCESS[:-1]} x{ACCESS}y", [("access", ACCESS)]),
        ("a" * 23 + " " + "a" * 24, [("hex", "a" * 24)]),
        (f"secret={HEX}", [("assign", HEX), ("hex", HEX), ("entropy", HEX)]),
        (
            f"use {HIGH_ENTROPY_TOKEN} or {HEX.upper()}.",
            [("entropy", HIGH_ENTROPY_TOKEN), ("entropy", HEX.upper())],
        ),
        ("AbstractSingletonProxyFactoryBean donaudampfschifffahrtsgesellschaft", []),
        ("https://host.test/docs/getting-started/2024/01/install_guide_v2", []),
    ],
)
def test_detects_expected_spans(text, expected):
    assert scan_secrets(text) == expected


def test_whole_matches_include_keyword_and_enforce_min_value_length():
    scanner = SecretScanner(whole_matches=True)
    assert scan_secrets('😀 "API_Key" : "abc.def" x', scanner) == [
        ("assign", 'API_Key" : "abc.def')
    ]
    assert scan_secrets("password = short", scanner) == []
    assert scan_secrets(f"x{ACCESS}y {'a' * 24}", scanner) == [
        ("access", ACCESS),
        ("hex", "a" * 24),
    ]


def test_allowlists_suppress_entropy_matches_but_not_known_patterns():
    strict = SecretScanner(allowed=(), allowed_after=())
    for text in (
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE",
        f"data:image/png;base64,{HIGH_ENTROPY_TOKEN}",
    ):
        assert scan_secrets(text, strict) and not scan_secrets(text)
    assert scan_secrets(f"commit {HEX}") == [("hex", HEX)]


def test_detects_full_span_of_random_keys_with_high_recall():
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(300)]
    assert sum(scan_secrets(f"is {key}!") == [("entropy", key)] for key in keys) >= 294


def find_high_entropy_positions(text: str, alphabet: Alphabet) -> set[int]:
    """Find high-entropy positions by brute force, extending windows over adjacent alphanumerics."""
    positions, size = set(), alphabet.window
    for run in re.finditer(f"[{alphabet.characters}]{{{size},}}", text):
        for start in range(run.start(), run.end() - size + 1):
            window, end = text[start : start + size], start + size
            entropy = -sum(
                n / size * math.log2(n / size) for n in Counter(window).values()
            )
            char_classes = [
                (c.isdigit(), c.isupper()) if c.isalnum() else None for c in window
            ]
            transitions = sum(
                a != b and None not in (a, b) for a, b in pairwise(char_classes)
            )
            if entropy >= alphabet.bits and transitions >= alphabet.switches:
                start -= len(re.search(r"[^\W_]*\Z", text[run.start() : start])[0])
                end += len(re.match(r"[^\W_]*", text[end : run.end()])[0])
                positions.update(range(start, end))
    return positions


def test_entropy_spans_match_brute_force_on_full_table(spark, medium_tables):
    scanner = SecretScanner(allowed=(), allowed_after=())
    rows = read_stored_rows(medium_tables, "documents", "doc_id", "text")
    low_entropy = "/".join(["z" * 60] * 3)
    rows.append(
        (
            -1,
            f"é a/b/{HIGH_ENTROPY_TOKEN}/{low_entropy}-{HEX.upper()}xyz {HIGH_ENTROPY_TOKEN[:19]}",
        )
    )
    spans = dict(
        documents(spark, rows).select("doc_id", scanner.spans("text")).collect()
    )
    for doc_id, text in rows:
        actual = (
            range(start, end) for kind, start, end in spans[doc_id] if kind == "entropy"
        )
        expected = (
            find_high_entropy_positions(text, alphabet)
            for alphabet in scanner.alphabets
        )
        assert set().union(*actual) == set().union(*expected)
    assert [span.kind for span in spans[-1]] == ["entropy"] * 2


def test_redaction_changes_only_the_secrets(spark):
    long_text = generate_text(1, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "é ok"),
        *[(3, f"é token={HEX} {HIGH_ENTROPY_TOKEN}")] * 2,
    ]
    docs = documents(spark, [*rows, (4, f"{long_text} {ACCESS}")]).withColumn(
        "n_chars", lit(-1)
    )
    redacted = SecretScanner().redact(docs, "#")
    result = redacted.collect()
    expected = [None, "", "é ok", "é token=# #", "é token=# #", f"{long_text} #"]
    assert [row.text for row in result] == expected and preserves_extra_columns(result)
    assert [row.n_chars for row in result] == [-1, -1, -1, 11, 11, len(long_text) + 2]
    assert (
        redacted.columns == docs.columns
        and get_executed_plan(redacted).count("over_texts") == 1
    )
    assert SecretScanner().redact(documents(spark, [])).count() == 0


def test_report_contains_counts_digest_and_spans(spark, tmp_path):
    rows = [(1, f"😀 token={HEX} {ACCESS}"), (2, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    base_spans = b"assign:2:40,hex:8:40,access:41:61"
    spans = "assign:2:40,hex:8:40,entropy:8:40,access:41:61"
    assert sorted(queries.secret_spans(spark, str(tmp_path)).collect()) == [
        (1, 1, 1, 1, hashlib.sha256(base_spans).hexdigest(), spans),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
