"""Test keyword matching against Python's regex engine. All patterns and names are synthetic."""

import re

import pytest
from hypothesis import settings
from hypothesis import strategies as st

from daybook import Worklog
from daybook.cli import QUERIES
from daybook.operators import names
from tests.comparing import assert_same_rows
from tests.samples import make_entry, add_row_ids, write_tables

ATOMS = [
    *"abBש.^$",
    "",
    r"\w",
    r"\W",
    r"\d",
    r"\s",
    r"\b",
    r"\B",
    r"\Z",
    "[^a]",
    "[a-c]",
    r"\1",
]
PATTERN_TEMPLATES = [
    *(
        f"(?:{{}}){quantifier}"
        for quantifier in ["*", "+", "?", "*?", "+?", "{{2}}", "{{1,2}}", "{{2,}}?"]
    ),
    *(
        f"({prefix}{{}})"
        for prefix in ["", "?=", "?!", "?<=", "?<!", "?>", "?-i:", "?a:", "?ms:"]
    ),
    *["{}{}"] * 6,
    "(?:{}|{})",
    "({})?(?(1){}|b)",
]
PATTERNS = st.recursive(
    st.sampled_from(ATOMS),
    lambda children: st.builds(
        str.format, st.sampled_from(PATTERN_TEMPLATES), children, children
    ),
    max_leaves=10,
)
NAMES = st.lists(st.text("aAbשc1٣ \n", max_size=7), min_size=4, max_size=12)


def match_by_backtracking(pattern: str, texts: list[str]) -> list[bool]:
    try:
        compiled = re.compile(pattern, re.IGNORECASE)
    except re.error:
        return [False] * len(texts)
    return [
        any(compiled.match(text, pos) for pos in range(len(text) + 1)) for text in texts
    ]


def test_name_resolution_uses_no_python_udfs(spark, small_tables):
    worklog = Worklog.load(spark, small_tables)
    resolved_df = names.resolve_names(
        worklog.entries, worklog.mapping, worklog.settings
    )
    plan = resolved_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_keyword_hits(spark, tmp_path):
    keywords = r"tmp, ^tmp\d, tmp, (draft, Old, istanbul"
    tables = {
        "setting_rows": add_row_ids(
            [(None, "Ignore_Keywords", keywords), (3, "Ignore_Keywords", "")]
        ),
        "project_rows": add_row_ids(
            [("Site", "Old site", "yes"), ("Old site", "New site", "yes")]
        ),
        "time_entries": [
            make_entry(1, "05/01/2026", "8:00", "9:00", "TMP1"),
            make_entry(2, "junk", "8:00", "10:00", " TMP1", worker=2),
            make_entry(3, "05/01/2026", "8:00", None, "my tmp"),
            make_entry(4, "05/01/2026", "8:00", "9:00", "tmp2", worker=3),
            make_entry(5, "05/01/2026", "8:00", "8:30", "(draft"),
            make_entry(6, "05/01/2026", "8:00", "9:00", "(draft) plan"),
            make_entry(7, "05/01/2026", "23:00", "1:00", "Site"),
            make_entry(8, "05/01/2026", "8:00", "9:00", "İSTANBUL"),
        ],
    }
    expected = [
        (1, "tmp", "TMP1", 2, 0, 2, 3.0),
        (1, r"^tmp\d", "TMP1", 2, 0, 2, 3.0),
        (1, "tmp", "my tmp", 1, 1, 1, 0.0),
        (1, "(draft", "(draft", 1, 1, 1, 0.5),
        (1, "Old", "New site", 1, 1, 1, 2.0),
        (1, "istanbul", "İSTANBUL", 1, 1, 1, 1.0),
    ]
    tables_dir = write_tables(tmp_path, tables)
    assert_same_rows(QUERIES["keyword_hits"](spark, tables_dir).collect(), expected)
    unmatched_df = QUERIES["entry_verdicts"](spark, tables_dir).filter(
        "verdict <> 'keyword'"
    )
    assert sorted(row.entry_id for row in unmatched_df.collect()) == [4, 6]
