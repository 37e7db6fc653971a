"""Road distances, stored as integer metres so that sums and comparisons are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, regexp_replace, try_divide, when

from daybook.functions.text import quoted
from daybook.vocabulary import KM_UNIT

METRES_PER_KM = 1000

# Digits beyond the fourth decimal cannot change the rounding to metres.
_KM_PATTERN = r"(?U)\A\s*+([+-]?[0-9]{1,9}(?:\.[0-9]{1,4}|(?![0-9])))[0-9]*+\s*+\z"


def parse_metres(km_text: str) -> Column:
    """Parse kilometres with an optional unit into metres: null if blank, 0 if not numeric."""
    text = f"replace({km_text}, {quoted(KM_UNIT)})"
    number = f"regexp_extract({text}, r'{_KM_PATTERN}')"
    return expr(rf"""CASE
            WHEN {number} <> '' THEN bigint(CAST({number} AS decimal(13, 3)) * {METRES_PER_KM})
            WHEN {text} RLIKE r'(?U)\S' THEN 0
        END""")


def metres_to_km(metres: Column | str) -> Column:
    """Convert metres to kilometres."""
    return try_divide(metres, lit(METRES_PER_KM))


def format_km(km: Column) -> Column:
    """Format kilometres with at least three decimals, avoiding exponents that break parsers."""
    fixed_point = regexp_replace(
        km.try_cast("decimal(38,12)").cast("string"), r"0{1,9}\z", ""
    )
    return when(F.abs(km) < 1e-6, "0.000").otherwise(
        coalesce(fixed_point, km.cast("string"))
    )
