"""Tests for the cell parsers: explicit cases, and fuzzing against Python reference implementations."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from daybook.functions import lengths, text, times
from tests.samples import BOM, NO_BREAK, ZERO_WIDTH, make_df

CASES = {
    text.clean_name: {
        None: "",
        f"\t a b{NO_BREAK}\n": "a b",
        "a'''b": "a\"'b",
        "a``b": "a''b",
        "סה״כ": 'סה"כ',
        f"{ZERO_WIDTH} a{BOM}": " a",
    },
    text.parse_active: {
        **dict.fromkeys(["YES", "1.0", "כן"], True),
        **dict.fromkeys([" yes", "1\n", "no", None], False),
    },
    text.split_keywords: {"a, b ,,a": ["a", "b", "a"], "": [], None: None},
    text.safe_label: {"R&D (a/b)": "R&D ab", "[\\?]": "", "😀" * 31: "😀" * 30},
    times.parse_date: {
        "03/11/2025": date(2025, 11, 3),
        " 3.1.2025 junk\nmore": date(2025, 1, 3),
        "2024-02-29 08:00:00": date(2024, 2, 29),
        "1-1-1678": date(1678, 1, 1),
        **dict.fromkeys(
            ["31/02/2025", "1/1/2262", "1/1/25", "2025-1-1", "1/1/20250", "n/a", None]
        ),
    },
    times.parse_clock: {
        "08:00": 28800,
        "8:0:30": 28830,
        "08:00:75": 28800,
        "08:00:30:1": 28800,
        "2025-11-03 08:15:00": 29700,
        "0.3333333": 28799,
        "1.25": 21600,
        "8": 0,
        **dict.fromkeys(
            ["25:00", "08:60", "08:00 pm", "-0.5", ".5", "1000000", "", None]
        ),
    },
    times.parse_break: {
        "0:30": 1800,
        "00:05:30": 330,
        "1:75": 8100,
        "-1:30": -1800,
        f" null0 :{NO_BREAK}+25": 1500,
        **dict.fromkeys(["30", "null", "a:b", "0:10:00:00", "1234567:0", None], 0),
    },
    times.usual_date: {
        " 3/11/25": " 3/11/2025",
        "2025-11-03T08:00": "2025-11-03 08:00",
        **{value: value for value in ["3/11/2025", "2025-11-03", "junk", None]},
    },
    times.usual_clock: {
        "9:00 PM": "21:00",
        "12:05:09am": "0:05:09",
        "12:00 p.m.": "12:00",
        "2025-11-03T08:00:30.5+02:00": "08:00:30",
        **{value: value for value in ["13:00 PM", "08:00", "0.375", None]},
    },
    lengths.parse_metres: {
        '15 ק"מ': 15000,
        "-0.00050": -1,
        "0.00049999": 0,
        "999999999.9999": 10**12,
        **dict.fromkeys(["far", "1,5", "1e3", "5.", "1234567890"], 0),
        **dict.fromkeys(["", NO_BREAK, 'ק"מ', None]),
    },
}


def apply_parser(spark, parser, cells):
    df = make_df(spark, [(cell,) for cell in cells], "cell string")
    return dict(df.select("cell", parser("cell")).collect())


@pytest.mark.parametrize("parser", CASES, ids=lambda parser: parser.__name__)
def test_parser_returns_expected_values(spark, parser):
    assert apply_parser(spark, parser, CASES[parser]) == CASES[parser]


def test_parse_date_accepts_only_supported_years(spark):
    parsed = apply_parser(
        spark, times.parse_date, [f"1/1/{year:04}" for year in range(3000)]
    )
    assert sorted(day.year for day in parsed.values() if day) == list(range(1678, 2262))


def test_duration_wraps_at_midnight(spark):
    df = make_df(spark, [(79200, 7200), (32400, 32400)], "a long, b long")
    assert [row[0] for row in df.select(times.entry_duration("a", "b")).collect()] == [
        14400,
        0,
    ]


def test_format_km_round_trip(spark):
    kms = [0.0, 100.0, 12.5, -3.25, 1e7, 1e-9, 0.1 + 0.2]
    df = make_df(spark, [(km,) for km in kms], "km double")
    formatted_df = df.select(lengths.format_km(col("km")).alias("cell"))
    metres = [
        row[0] for row in formatted_df.select(lengths.parse_metres("cell")).collect()
    ]
    assert metres == [round(km * 1000) for km in kms]


def test_string_array_sql_escapes_special_characters(spark):
    values = ["it's", "a\\b\\", "\\n", "${env:HOME}", "%_", "\n", ""]
    assert spark.sql(f"SELECT {text.string_array_sql(values)}").first()[0] == values


def clock_by_hand(cell):
    cell = cell.strip()
    if re.fullmatch(r"[0-9]+(\.[0-9]+)?", cell) and float(cell) < 1e6:
        return int(float(cell) * 24 * 3600) % 86400
    fields = re.sub(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ", "", cell).split(":", 2) + ["", ""]
    hours, minutes, seconds = (
        int(field) if field.isdigit() and len(field) < 3 else 99 for field in fields[:3]
    )
    if hours > 23 or minutes > 59:
        return None
    return hours * 3600 + minutes * 60 + (seconds if seconds < 60 else 0)


def break_by_hand(cell):
    fields = [field.strip() for field in cell.replace("null", "").split(":")]
    if len(fields) in (2, 3) and all(
        re.fullmatch("[+-]?[0-9]{1,6}", field) for field in fields
    ):
        return sum(int(field) * unit for field, unit in zip(fields, [3600, 60, 1]))
    return 0


def metres_by_hand(cell):
    cell = cell.replace('ק"מ', "").strip()
    if re.fullmatch(r"[+-]?[0-9]{1,9}(\.[0-9]+)?", cell):
        return int((Decimal(cell) * 1000).to_integral_value(ROUND_HALF_UP))
    return 0 if cell else None


REFERENCE_PARSERS = {
    times.parse_clock: clock_by_hand,
    times.parse_break: break_by_hand,
    lengths.parse_metres: metres_by_hand,
}
FRAGMENTS = [
    *"0159:::.-+ \n",
    "23",
    "59",
    "60",
    "007",
    "null",
    NO_BREAK,
    "2025-11-03 ",
    'ק"מ',
    "x",
]


@pytest.mark.parametrize(
    "parser", REFERENCE_PARSERS, ids=lambda parser: parser.__name__
)
@settings(
    max_examples=3,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(chance=st.randoms(use_true_random=True))
def test_parser_matches_reference_on_random_input(spark, parser, chance):
    cells = {
        "".join(chance.choices(FRAGMENTS, k=chance.randint(1, 7)))
        for _ in range(20_000)
    }
    assert apply_parser(spark, parser, cells) == {
        cell: REFERENCE_PARSERS[parser](cell) for cell in cells
    }
