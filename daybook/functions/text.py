"""Normalization and matching of user-entered text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    replace,
    substring,
    translate,
    when,
)

from daybook.vocabulary import TRUE_VALUES

# Unicode White_Space characters. Spark's built-in trim removes only the ASCII space.
WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    char
    for char in map(chr, range(0x3001))
    if unicodedata.category(char).startswith("Z")
)

# Replacements that normalize a name, applied in order.
_CHAR_REPLACEMENTS = (
    ("\N{HEBREW PUNCTUATION GERSHAYIM}", '"'),
    ("''", '"'),
    ("`", "'"),
    ("\N{ZERO WIDTH SPACE}", ""),
    ("\N{BYTE ORDER MARK}", ""),
)

# Characters stripped from sheet names, and a maximum length that stays within Excel's limit.
_FORBIDDEN_LABEL_CHARS = "[]():*?/\\'"
_MAX_LABEL_LENGTH = 30

IGNORE_CASE = "(?iU)"


def quoted(text: str) -> str:
    """Escape and quote the text as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def string_array_sql(values: Iterable[str]) -> str:
    """Build SQL for a possibly empty array of strings."""
    return f"CAST(array({', '.join(map(quoted, values))}) AS array<string>)"


def normalize_case_sql(text: str) -> str:
    """Build SQL to normalize case. Lowercasing alone leaves two forms of sigma."""
    return f"replace(lower({text}), 'ς', 'σ')"


def null_to_empty(text: str) -> Column:
    """Replace null with the empty string."""
    return expr(f"coalesce({text}, '')")


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def clean_name(text: str) -> Column:
    """Normalize a name's surrounding whitespace, quotes and invisible characters."""
    return expr(_clean_name_sql(text))


def _clean_name_sql(text: str) -> str:
    name = f"btrim(coalesce({text}, ''), {quoted(WHITE_SPACE)})"
    for variant, canonical in _CHAR_REPLACEMENTS:
        name = f"replace({name}, {quoted(variant)}, {quoted(canonical)})"
    return name


def to_raw_name(name: str) -> Column:
    """Return a raw value that ``clean_name`` maps to the given, already cleaned name.

    This is usually the name itself. However, cleaning can expose surrounding spaces or adjacent
    apostrophes, which must be escaped with zero-width spaces to survive a second pass.
    """
    zero_width_space = lit("\N{ZERO WIDTH SPACE}")
    escaped = concat(
        zero_width_space,
        replace(name, lit("'"), concat(lit("'"), zero_width_space)),
        zero_width_space,
    )
    return when(clean_name(name) == col(name), col(name)).otherwise(escaped)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the substrings (case-sensitive); false for null."""
    return coalesce(reduce(or_, map(text.contains, substrings), lit(False)), lit(False))


def build_any_word_pattern(words: Iterable[str]) -> str:
    """Build a case-insensitive regex for any of the words. With no words, it never matches."""
    return IGNORE_CASE + ("|".join(map(re.escape, words)) or "(?!)")


def contains_any_ignore_case(text: Column, words: Iterable[str]) -> Column:
    """Return whether the text contains any of the words, ignoring case."""
    return text.rlike(build_any_word_pattern(words))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a literal column holding a possibly empty array of strings."""
    return expr(string_array_sql(values))


def parse_active(cell: str, true_values: Iterable[str] = TRUE_VALUES) -> Column:
    """Return whether the untrimmed cell equals one of ``true_values``, ignoring case."""
    pattern = rf"(?i)\A(?:{'|'.join(map(re.escape, true_values))})\z"
    return expr(f"({cell} RLIKE {quoted(pattern)}) IS TRUE")


def has_tag(tags: str, tag: str) -> Column:
    """Return whether the free-text tags contain the tag as a case-sensitive substring."""
    return expr(f"contains({tags}, {quoted(tag)}) IS TRUE")


def split_keywords(setting: str) -> Column:
    """Split and clean comma-separated keywords. Drop empty ones, which would match every name."""
    keywords = f"transform(split({setting}, ','), piece -> {_clean_name_sql('piece')})"
    return expr(f"array_remove({keywords}, '')")


def merge_notes(description: Column | str, notes: Column | str) -> Column:
    """Concatenate the description and notes, and trim the result."""
    return trim_whitespace(concat_ws(" ", description, notes))


def safe_label(name: Column | str) -> Column:
    """Sanitize and truncate the name for use as a sheet name."""
    return substring(translate(name, _FORBIDDEN_LABEL_CHARS, ""), 1, _MAX_LABEL_LENGTH)
