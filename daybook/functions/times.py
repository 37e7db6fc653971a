"""Dates, clock times and durations. Times are integer seconds, so their sums are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    try_divide,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Matches the years 1678 to 2261. Any other year is treated as a typo.
_YEAR_PATTERN = r"(2[01]\d\d|1[7-9]\d\d|16[89]\d|167[89]|22[0-5]\d|226[01])"

# Parsing is the main cost of a scan, so one pattern per cell trims, validates and extracts.
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
_DAY_FIRST_DATE_PATTERN = rf"(\d\d?)[/.-](\d\d?)[/.-]{_YEAR_PATTERN}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-(\d\d)-(\d\d)"
_DATE_OR_ANY_PATTERN = rf"(?s)\A(?:{_WHITESPACE_PATTERN}(?:{_DAY_FIRST_DATE_PATTERN}|{_ISO_DATE_PATTERN})(?: .*|{_WHITESPACE_PATTERN})|.*)\z"
_TIME_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}(?:\d{{4}}-\d\d-\d\d )?"
    rf"((?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d(?!:))?)(?::|{_WHITESPACE_PATTERN}\z)"
)
_SIMPLE_TIME_PATTERN = r"\A(?:[01]?\d|2[0-3]):[0-5]\d(?:\z|:[0-5]\d\z)"
_DAY_FRACTION_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}(0*\d{{1,6}}(?:\.\d+)?){_WHITESPACE_PATTERN}\z"
)
_INTEGER_PATTERN = rf"{_WHITESPACE_PATTERN}([+-]?\d{{1,6}}){_WHITESPACE_PATTERN}"
_BREAK_OR_ANY_PATTERN = (
    rf"(?s)\A(?:{_INTEGER_PATTERN}:{_INTEGER_PATTERN}(?:(:){_INTEGER_PATTERN})?|.*)\z"
)


def parse_date(cell: str) -> Column:
    """Parse a day-first or ISO date, ignoring anything after a space. Return null if invalid."""
    # Capture groups of the unmatched format are empty, so one replacement handles both formats.
    iso_date = f"regexp_replace({cell}, r'{_DATE_OR_ANY_PATTERN}', '$3$4-$2$5-$1$6')"
    return expr(f"try_cast({iso_date} AS date)")


def parse_clock(cell: str) -> Column:
    """Parse a time of day into seconds since midnight. Return null if invalid.

    Accepts ``H:M`` and ``H:M:S`` with an optional ISO date prefix, and the day fractions that
    spreadsheets use to store times. Unparseable seconds are treated as zero.
    """
    # Fast path: most cells are exactly H:MM or H:MM:SS, a single integer once colons are removed.
    is_simple = f"{cell} RLIKE r'{_SIMPLE_TIME_PATTERN}'"
    digits = f"int(replace(if({is_simple}, {cell}, NULL), ':'))"
    hmmss = f"({digits} * if(octet_length({cell}) > 5, 1, 100))"
    fallback = f"if({is_simple}, NULL, {cell})"
    time_text = _null_if_sql(f"regexp_extract({fallback}, r'{_TIME_PATTERN}')", "")
    fraction = _null_if_sql(
        f"regexp_extract({fallback}, r'{_DAY_FRACTION_PATTERN}')", ""
    )
    # At most one result is non-null. Unlike coalesce, greatest allows subexpression elimination.
    return expr(f"""int(greatest(
            {hmmss} DIV 10000 * {SECONDS_PER_HOUR} + {hmmss} DIV 100 % 100 * 60 + {hmmss} % 100,
            {_to_seconds_sql(time_text)},
            floor(double({fraction}) * 24 * {SECONDS_PER_HOUR}) % {SECONDS_PER_DAY}
        ))""")


def usual_date(cell: str) -> Column:
    """Expand ``3/11/25`` to ``3/11/2025`` and replace the ``T`` after an ISO date with a space."""
    with_full_year = regexp_replace(
        cell, rf"\A({_WHITESPACE_PATTERN}\d\d?[/.-]\d\d?[/.-])(?=\d\d(?!\d))", r"$1\20"
    )
    return regexp_replace(
        with_full_year, rf"\A({_WHITESPACE_PATTERN}{_ISO_DATE_PATTERN})T", "$1 "
    )


def usual_clock(cell: str) -> Column:
    """Convert ``9:00 PM`` to ``21:00`` and extract the time of day from an ISO timestamp."""
    iso_pattern = rf"\A{_WHITESPACE_PATTERN}\d{{4}}-\d\d-\d\dT([\d:]+)(?:\.\d+)?(?:Z|[+-][\d:]+)?{_WHITESPACE_PATTERN}\z"
    am_pm_pattern = rf"(?i)\A{_WHITESPACE_PATTERN}(0?[1-9]|1[0-2])((?::\d\d){{1,2}}){_WHITESPACE_PATTERN}([ap])\.?m\.?{_WHITESPACE_PATTERN}\z"
    hour, minutes_seconds, am_pm = (
        regexp_extract(cell, am_pm_pattern, group) for group in (1, 2, 3)
    )
    hour_24 = hour.try_cast("int") % 12 + when(lower(am_pm) == "p", 12).otherwise(0)
    return coalesce(
        concat(hour_24, minutes_seconds), regexp_replace(cell, iso_pattern, "$1")
    )


def parse_break(cell: str) -> Column:
    """Parse ``H:M`` or ``H:M:S`` into seconds, or 0 if invalid. Each field has its own sign.

    Some exporters write the word ``null`` into the cell, which is ignored.
    """
    fields = f"regexp_replace(replace({cell}, 'null'), r'{_BREAK_OR_ANY_PATTERN}', '$1:$2$3$4')"
    return expr(f"coalesce({_to_seconds_sql(_null_if_sql(fields, ':'))}, 0)")


def _null_if_sql(text: str, sentinel: str) -> str:
    """Emulate ``nullif``, whose expansion prevents Spark from reusing the regex match."""
    return f"CASE WHEN {text} <> '{sentinel}' THEN {text} END"


def _to_seconds_sql(fields: str) -> str:
    """Build SQL to convert colon-separated hours, minutes and optional seconds to seconds."""
    return " + ".join(
        f"bigint(substring_index(substring_index({fields} || ':0', ':', {n}), ':', -1)) * {unit}"
        for n, unit in enumerate([SECONDS_PER_HOUR, 60, 1], 1)
    )


def entry_duration(start_s: str, end_s: str) -> Column:
    """Return the duration in seconds. An end before the start is treated as the next day."""
    return expr(f"pmod({end_s} - {start_s}, {SECONDS_PER_DAY})")


def month_key(date: str) -> Column:
    """Return the month as ``yyyy-MM``, sliced from the date string to avoid time zone effects."""
    return expr(f"substring(string({date}), 1, 7)")


def decimal_hours(seconds: Column | str) -> Column:
    """Convert seconds to unrounded decimal hours, so that 9:30 becomes 9.5."""
    return try_divide(seconds, lit(SECONDS_PER_HOUR))
