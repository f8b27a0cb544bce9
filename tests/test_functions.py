"""Tests for the path, timestamp and decimal column functions."""

import math
import random
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.support import jan, collect_rows
from tillhouse.functions import numbers, paths, times
from tillhouse.sources.inline import create_inline_df


def evaluate(spark, column, data_type, values, input_name="x"):
    return collect_rows(
        create_inline_df(
            spark, [(value,) for value in values], f"{input_name} {data_type}"
        ).select(column)
    )


def test_path_date_uses_only_first_date_in_path(spark):
    expected = {
        "a/2026-01-05/b 2026-01-09.csv": jan(5),
        "a/x12026-01-050.csv": jan(5),
        "a/2026-02-30/2026-01-09.csv": None,
        "a/20260105.csv": None,
    }
    assert evaluate(spark, paths.path_date("x"), "string", expected) == list(
        expected.values()
    )


def test_is_data_file_matches_csv_at_any_depth_under_exact_feed_folder(spark):
    expected = {
        "e/ecommerce/product/a.csv": True,
        "e/ecommerce/product/x/y/a.csv": True,
        "e/ecommerce/product/a.CSV": False,
        "e/ecommerce/product/a.csv.tmp": False,
        "e/ecommerce/product_old/a.csv": False,
        "/ecommerce/product/a.csv": False,
        "d/e/ecommerce/product/a.csv": False,
    }
    assert evaluate(spark, paths.is_data_file("x"), "string", expected) == list(
        expected.values()
    )


def test_utc_conversions_ignore_session_daylight_saving(spark):
    # In the session time zone, the first timestamp falls in a DST gap and the second in a DST overlap.
    naive_timestamps = [
        datetime(2026, 10, 4, 2, 30, 0, 1),
        datetime(2026, 4, 5, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    utc_timestamps = [ts.replace(tzinfo=UTC) for ts in naive_timestamps]
    assert (
        evaluate(spark, times.from_utc_ntz(col("x")), "timestamp_ntz", naive_timestamps)
        == utc_timestamps
    )
    assert (
        evaluate(spark, times.to_utc_ntz(col("x")), "timestamp_ltz", utc_timestamps)
        == naive_timestamps
    )
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in naive_timestamps]
    assert (
        evaluate(spark, times.hour_start(col("x")), "timestamp_ntz", naive_timestamps)
        == hours
    )


@pytest.mark.parametrize("half_even", [False, True])
def test_percentage_rounding_matches_exact_fractions(spark, half_even):
    rng = random.Random(3)
    cents = [
        (rng.randint(-999, 999), rng.choice([-400, -3, 0, 7, 16, 80, 2000]))
        for _ in range(2000)
    ]
    # Values just below and above a rounding tie, by less than the precision of decimal division.
    cents += [
        (5 * 10**17 - 1, 10**21),
        (5 * 10**17 + 1, 10**21),
        (5 * 10**17, -(10**21)),
    ]

    def compute_expected(numerator: int, denominator: int) -> Decimal | None:
        if not denominator:
            return None
        tenths = Fraction(numerator * 1000, denominator)
        rounded_half_up = int(
            math.copysign(math.floor(abs(tenths) + Fraction(1, 2)), tenths)
        )
        return Decimal(round(tenths) if half_even else rounded_half_up) / 10

    pairs = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in cents
    ]
    amounts_df = create_inline_df(
        spark, pairs, "part decimal(22,2), whole decimal(22,2)"
    )
    assert collect_rows(
        amounts_df.select(numbers.percentage("part", "whole", half_even))
    ) == [compute_expected(*pair) for pair in cents]


def test_format_thousands_inserts_separators(spark):
    expected = ["0.50", "999.00", "-1,000.00", "12,345,678,901,234,567,890.12"]
    amounts = [Decimal(text.replace(",", "")) for text in expected]
    assert (
        evaluate(spark, numbers.format_thousands(col("x")), "decimal(22,2)", amounts)
        == expected
    )


def test_magnitude_text_normalizes_number_formats(spark):
    expected = {
        "1,000": "1000",
        "-01000.00": "1000",
        "0.0": "0",
        "00.50": "0.5",
        "100": "100",
    }
    assert evaluate(
        spark, numbers.magnitude_text(col("x")), "string", expected
    ) == list(expected.values())
