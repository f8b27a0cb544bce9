"""Tests for feed record parsing, using edge cases and a character-by-character reference parser."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import collect_rows
from tillhouse.feeds import Feed
from tillhouse.functions.records import (
    describe_parse_error,
    parse_records,
    split_fields,
)
from tillhouse.sources.inline import create_inline_df

# For each data type: (valid inputs mapped to their parsed values, invalid inputs).
PARSE_CASES = {
    "bigint": (
        {"+7": 7, "-007": -7, '"5"': 5, "9223372036854775807": 2**63 - 1, "N/A": None},
        ["9223372036854775808", "1.0", "1e3", '" 5"', "\t5", "\u0663", "--1"],
    ),
    "decimal(4,2)": (
        {
            "1": Decimal("1.00"),
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "0." + "4" * 60: Decimal("0.44"),
        },
        ["99.995", "100", "1.", ".5", "1e1", "NaN", "9" * 60],
    ),
    "date": (
        {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min},
        ["2026-02-29", "2026", "2026-1-1", "2026-01-01 00:00:00", "0000-01-01"],
    ),
    "timestamp_ntz": (
        {
            "2026-10-04 02:30:00": datetime(2026, 10, 4, 2, 30),
            "2026-01-01T23:59:59.000001": datetime(2026, 1, 1, 23, 59, 59, 1),
        },
        [
            "2026-01-01",
            "2026-01-01 24:00:00",
            "2026-01-01 00:00:60",
            "2026-01-01 00:00:00Z",
            "2026-01-01 00:00",
        ],
    ),
    "boolean": ({"True": True, "FALSE": False, '""': None}, ["yes", "1", "t"]),
}


def make_lines_df(spark, lines):
    return create_inline_df(spark, [(line,) for line in lines], "line_text string")


def reference_split_fields(line: str) -> list[str | None] | None:
    remaining = line.removesuffix("\r") + ","
    fields = []
    while remaining:
        remaining = remaining.lstrip(" ")
        if remaining.startswith('"'):
            field, index = "", 1
            while not remaining.startswith('"', index) or remaining.startswith(
                '""', index
            ):
                if index >= len(remaining):
                    return None
                field += remaining[index]
                index += 2 if remaining[index] == '"' else 1
            after_quote, _, remaining = remaining[index + 1 :].partition(",")
            if after_quote.strip(" "):
                return None
        else:
            field, _, remaining = remaining.partition(",")
            field = field.rstrip(" ")
        fields.append(None if field in ("", "NULL", "null", "N/A") else field)
    return fields


def test_split_fields_trims_unquotes_and_parses_nulls(spark):
    expected = {
        ' a , " b, ""c"" " ,0800\r': ["a", ' b, "c" ', "0800"],
        ',NULL, null ,"N/A",Null," NULL"': [None, None, None, None, "Null", " NULL"],
        '5" nail,back\\,\ttab': ['5" nail', "back\\", "\ttab"],
        'a,"never closed': None,
        '"closed" early,b': None,
    }
    assert collect_rows(make_lines_df(spark, expected).select(split_fields())) == list(
        expected.values()
    )


def test_split_fields_matches_reference_parser_on_random_lines(spark):
    rng = random.Random(7)
    tokens = ['"', '"', '""', ",", ",", " ", "a", "NULL", "\\", "\r", " ", "\U0001f600"]
    lines = ["".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(5000)]
    assert collect_rows(make_lines_df(spark, lines).select(split_fields())) == [
        reference_split_fields(line) for line in lines
    ]


def test_large_quoted_field_is_not_truncated(spark):
    line = '1,"' + 'x"",' * 200_000 + '"'
    assert collect_rows(make_lines_df(spark, [line]).select(split_fields())) == [
        ["1", 'x",' * 200_000]
    ]


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_values_are_validated_against_column_type(spark, kind):
    valid_cases, invalid_inputs = PARSE_CASES[kind]
    parsed_df = parse_records(
        make_lines_df(spark, [*valid_cases, *invalid_inputs]),
        Feed("one", (("value", kind),)),
    )
    expected = [(value, None) for value in valid_cases.values()] + [(None, 1)] * len(
        invalid_inputs
    )
    assert collect_rows(parsed_df, "value", "fault") == expected


def test_layout_error_takes_precedence_over_first_invalid_value(spark):
    feed = Feed("pair", (("id", "bigint"), ("day", "date")))
    parsed_df = parse_records(make_lines_df(spark, ['"x,1', "x", "x,y", "1,y"]), feed)
    assert collect_rows(
        parsed_df.select(describe_parse_error([feed]).alias("error")).select("error.*")
    ) == [
        ("layout", None, "a quote is not closed at the end of its field"),
        ("layout", None, "expected 2 fields, found 1"),
        ("value", "id", "id is not a valid bigint"),
        ("value", "day", "day is not a valid date"),
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("a/b", (("x", "date"),)),
        ("ok", (("x'", "date"),)),
        ("ok", (("x", "double"),)),
        ("ok", (("x", "date"),) * 2),
    ],
)
def test_rejects_invalid_feed_definition(name, columns):
    with pytest.raises(ValueError):
        Feed(name, columns)
