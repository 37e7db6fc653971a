"""Safely match user-supplied ignore keywords, which may be arbitrary regular expressions.

Literal keywords are matched natively in Spark. Regex patterns are evaluated with automata because
the JVM's engine backtracks: it can take exponential time or overflow the stack on a long name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from daybook.functions.automata import occurs_in, parse
from daybook.functions.text import normalize_case_sql, quoted
from daybook.tasks import register_module_by_value

register_module_by_value(__name__)

_REGEX_METACHARACTERS = quoted(r"[\\.^$*+?{}\[\]|()]")

# Lowercase variants that a case-insensitive regex treats as the same letter.
_CASE_FOLD_REPLACEMENTS = (
    ("İ".lower(), "i"),
    ("ı", "i"),
    ("ſ", "s"),
    ("\N{MICRO SIGN}", "μ"),
)


def _case_fold_sql(text: str) -> str:
    folded = normalize_case_sql(text)
    for variant, canonical in _CASE_FOLD_REPLACEMENTS:
        folded = f"replace({folded}, '{variant}', '{canonical}')"
    return folded


def prepare_keyword_sql(keyword: str) -> str:
    """Build SQL for a struct of ``keyword`` and its case-folded ``word`` (null for a regex)."""
    word = (
        f"if({keyword} RLIKE {_REGEX_METACHARACTERS}, NULL, {_case_fold_sql(keyword)})"
    )
    return f"named_struct('keyword', {keyword}, 'word', {word})"


def case_fold_names_sql(first: str, second: str) -> str:
    """Build SQL to combine and case-fold two names. No literal keyword contains the separator."""
    return _case_fold_sql(
        f"if({first} = {second}, {first}, concat({first}, '|', {second}))"
    )


def find_matching_patterns(names: Column, patterns: Column) -> Column:
    """Return the patterns found in any of the names, ignoring case.

    Each pattern is evaluated once per batch, over the distinct names it is paired with.
    """

    def match_batch(name_lists: pa.Array, pattern_lists: pa.Array) -> pa.Array:
        flat_patterns = pattern_lists.flatten()
        names_per_pattern = name_lists.take(pattern_lists.value_parent_indices())
        pairs = pa.table(
            {
                "slot": names_per_pattern.value_parent_indices(),
                "name": names_per_pattern.flatten(),
            }
        )
        by_pattern = pairs.append_column(
            "pattern", flat_patterns.take(pairs["slot"])
        ).group_by("pattern")
        groups = by_pattern.aggregate([("slot", "list"), ("name", "list")])
        is_match = np.zeros(len(flat_patterns), bool)
        for pattern, slots, candidate_names in zip(
            groups["pattern"], groups["slot_list"], groups["name_list"]
        ):
            encoded_names = candidate_names.values.dictionary_encode()
            name_matches = occurs_in(
                pattern.as_py(), encoded_names.dictionary.to_pylist()
            )
            is_match[slots.values.filter(name_matches[encoded_names.indices])] = True
        offsets = np.append(0, np.cumsum(pattern_lists.value_lengths()))
        return pa.ListArray.from_arrays(
            np.append(0, is_match.cumsum())[offsets], flat_patterns.filter(is_match)
        )

    return arrow_udf(match_batch, "array<string>")(names, patterns)


def is_invalid_regex(pattern: str) -> Column:
    """Return whether the keyword fails to parse as a regular expression."""

    def flag_invalid(patterns: pa.Array) -> pa.Array:
        return pa.array(
            [parse(regex) is None for regex in patterns.to_pylist()], pa.bool_()
        )

    return arrow_udf(flag_invalid, "boolean")(pattern)
