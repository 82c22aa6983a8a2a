"""Tests for exact decimal arithmetic, date helpers and strict string parsers."""

from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanlens.functions.dates import month_end, month_range, month_start
from loanlens.functions.money import PERCENT, percent
from loanlens.functions.parsing import parse_date, parse_decimal, parse_json_object

HIGH_PRECISION = Context(prec=80)
amounts = st.integers(-(10**24), 10**24).map(lambda cents: Decimal(cents).scaleb(-2))


def expected_percent(numerator, denominator):
    if denominator == 0:
        return None
    pct = HIGH_PRECISION.divide(numerator * 100, denominator).quantize(
        Decimal("0.01"), ROUND_HALF_UP, HIGH_PRECISION
    )
    return pct if abs(pct) < 1000 else None


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(amounts, amounts), min_size=20, max_size=60))
@example([(Decimal("499999999.99"), Decimal(10**13)), (Decimal(-201), Decimal(20000))])
@example([(Decimal("999.99"), Decimal(100)), (Decimal("9999.95"), Decimal(1000))])
def test_percent_rounds_half_up_without_double_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "part decimal(38,2), whole decimal(38,2)")
    actual = [row[0] for row in df.select(percent(df.part, df.whole)).collect()]
    assert actual == [expected_percent(*pair) for pair in pairs]


def test_month_helpers_handle_year_boundaries_and_leap_days():
    assert month_start(date(2024, 1, 31), -1) == date(2023, 12, 1)
    assert month_end(date(2023, 12, 31), 2) == date(2024, 2, 29)
    assert month_range(date(2023, 12, 9), date(2024, 1, 2)) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
    with pytest.raises(ValueError, match="precedes"):
        month_range(date(2024, 2, 1), date(2024, 1, 31))


def assert_parses(spark, parse, expected):
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(input_df.select("text", parse(F.col("text"))).collect()) == expected


def test_parse_decimal_accepts_only_plain_numbers_in_range(spark):
    invalid = [None, "", "1e2", "1,5", "+1", ".5", "5.", " 5", "5\n", "٣", "NaN"]
    invalid += ["999.995", "9" * 60]
    valid = {
        "007": "7",
        "-0.005": "-0.01",
        "999.994": "999.99",
        "0.004" + "9" * 60: "0",
    }
    expected = dict.fromkeys(invalid) | {
        text: Decimal(value) for text, value in valid.items()
    }
    assert_parses(spark, lambda text: parse_decimal(text, PERCENT), expected)


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        " 2024-02-09",
        "2024-02-09\n",
        "0000-01-01",
    ]
    assert_parses(
        spark, parse_date, dict.fromkeys(invalid) | {"2024-02-29": date(2024, 2, 29)}
    )


def test_parse_json_object_preserves_value_text(spark):
    # The malformed payloads are synthetic test data.
    invalid = [
        None,
        "",
        "null",
        "7",
        "[{}]",
        "{} x",
        "{},{}",
        "{'a': 1}",
        "{1: 2}",
        '{"a": 01}',
    ]
    long_escaped_text = 'say \\"1\\" ' * 20_000
    valid = {
        " {} ": {},
        '{"a": null, "b": " 1 "}': {"a": None, "b": " 1 "},
        '{"a": 1234567890123456.78, "b":-1e3}': {
            "a": "1234567890123456.78",
            "b": "-1e3",
        },
        '{"a": "\\\\", "b": 1.50}': {"a": "\\", "b": "1.50"},
        f'{{"a": "{long_escaped_text}", "b": 2.0}}': {
            "a": long_escaped_text.replace("\\", ""),
            "b": "2.0",
        },
    }
    assert_parses(spark, parse_json_object, dict.fromkeys(invalid) | valid)
