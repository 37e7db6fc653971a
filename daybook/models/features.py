"""Feature extraction shared by the entry models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
)


def words(text: Column | str) -> Column:
    """Tokenize text in any script into distinct lower-case words. Null gives an empty array."""
    tokens = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0)
    return coalesce(array_distinct(tokens), array())
