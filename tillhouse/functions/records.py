"""Parsing and validation of CSV feed records.

Fields are comma-separated and mapped to columns by position. Surrounding spaces are trimmed. A field may be
enclosed in double quotes to preserve commas and spaces, with ``""`` as an escaped quote; any other quote or
backslash is literal. Parsing uses Spark SQL expressions because the loader must reject malformed files, whereas
Spark's CSV reader silently repairs malformed quoting, supports only one null token and casts leniently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, when

from tillhouse.feeds import Feed
from tillhouse.functions.paths import DATE_PATTERN, extract_feed_name

# Field values parsed as null, whether quoted or not.
NULL_TOKENS = ("", "NULL", "null", "N/A")

_DATE_PATTERN = f"(?!0000){DATE_PATTERN}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.][0-9]{1,6})?"

# Required format for each type. The subsequent cast checks range, precision and date validity.
TYPE_PATTERNS = {
    "bigint": "[+-]?[0-9]++",
    "decimal": "[+-]?[0-9]++(?:[.][0-9]++)?",
    "boolean": "(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN}[ T]{_TIME_PATTERN}",
}

# Possessive quantifiers keep matching linear and prevent a stack overflow on very long fields.
_FIELD_PATTERN = ' *+(?:"[^"]*+(?:""[^"]*+)*+" *+|(?!")[^,]*+)'


def is_blank(line: str = "line_text") -> Column:
    """Check whether a line is empty or contains only spaces. Blank lines are not records."""
    return expr(f"ltrim({line}) IN ('', chr(13))")


def split_fields(line: str = "line_text") -> Column:
    """Split a line into trimmed, unquoted strings, mapping null tokens to null. Return null for malformed quoting."""
    line_sql = (
        f"if(endswith({line}, chr(13)), left({line}, length({line}) - 1), {line})"
    )
    raw_fields_sql = rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line_sql}, ',')
        WHEN {line_sql} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z' THEN regexp_extract_all({line_sql} || ',', r'({_FIELD_PATTERN}),')
    END"""
    null_tokens = NULL_TOKENS + tuple(f'"{token}"' for token in NULL_TOKENS)
    return expr(
        f"""transform(transform({raw_fields_sql}, field -> trim(field)), field -> CASE
            WHEN field IN {null_tokens} THEN NULL
            WHEN startswith(field, '"') THEN replace(substr(field, 2, length(field) - 2), '""', '"')
            ELSE field
        END)"""
    )


def parse_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``line_text`` into the feed's typed columns and add a ``fault`` error code to each row.

    The code is null for a valid record, 0 for malformed quoting, the negated field count if that count is wrong,
    and otherwise the 1-based position of the first invalid field. A numeric code is cheap to aggregate.
    """
    cast_exprs = [
        f"{_cast_field_sql(index, dtype)} AS `{name}`"
        for index, (name, dtype) in enumerate(feed.columns)
    ]
    error_sql = _parse_error_sql(feed, [f"`{name}`" for name in feed.column_names])
    typed_df = lines.withColumn("_fields", split_fields()).selectExpr("*", *cast_exprs)
    return typed_df.selectExpr("* EXCEPT (_fields)", f"{error_sql} AS fault")


def validate_records(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Validate each line against the feed identified by its ``object_path``, adding only the ``fault`` column."""
    feed_cases = " ".join(
        f"WHEN '{feed.name}' THEN "
        + _parse_error_sql(
            feed,
            [
                _cast_field_sql(index, dtype)
                for index, (_, dtype) in enumerate(feed.columns)
            ],
        )
        for feed in feeds
    )
    fields_df = lines.withColumns(
        {"_fields": split_fields(), "_feed": extract_feed_name(feeds=feeds)}
    )
    # Without the lambda, codegen would put the checks for all feeds in one method too large for the JIT compiler.
    error_sql = f"transform(array(_fields), _fields -> CASE _feed {feed_cases} END)[0]"
    return fields_df.selectExpr("* EXCEPT (_fields, _feed)", f"{error_sql} AS fault")


def describe_parse_error(feeds: Sequence[Feed], error_code: str = "fault") -> Column:
    """Convert an error code to a struct of ``kind`` (layout or value), the failing ``column_name`` and ``message``.

    With multiple ``feeds``, each row's feed is determined from its ``object_path``.
    """

    def build_error_struct(feed: Feed) -> Column:
        invalid_value_cases = " ".join(
            f"WHEN {error_code} = {position} THEN ('value', '{name}', '{name} is not a valid {dtype}')"
            for position, (name, dtype) in enumerate(feed.columns, 1)
        )
        return expr(f"""CAST(CASE
                WHEN {error_code} = 0 THEN ('layout', NULL, 'a quote is not closed at the end of its field')
                WHEN {error_code} < 0 THEN ('layout', NULL, 'expected {len(feed.columns)} fields, found ' || -{error_code})
                {invalid_value_cases}
            END AS struct<kind: string, column_name: string, message: string>)""")

    if len(feeds) == 1:
        return build_error_struct(feeds[0])
    return coalesce(
        *[
            when(extract_feed_name(feeds=[feed]).isNotNull(), build_error_struct(feed))
            for feed in feeds
        ]
    )


def _cast_field_sql(index: int, dtype: str) -> str:
    """Build SQL that casts ``_fields[index]`` to the Spark SQL type ``dtype``, yielding null for an invalid value."""
    field_sql = f"get(_fields, {index})"
    if dtype == "string":
        return field_sql
    pattern = TYPE_PATTERNS[dtype.partition("(")[0]]
    return rf"if({field_sql} RLIKE r'\A{pattern}\z', try_cast({field_sql} AS {dtype}), NULL)"


def _parse_error_sql(feed: Feed, value_exprs: Sequence[str]) -> str:
    invalid_value_cases = " ".join(
        f"WHEN get(_fields, {index}) IS NOT NULL AND {value_exprs[index]} IS NULL THEN {index + 1}"
        for index, (_, dtype) in enumerate(feed.columns)
        if dtype != "string"
    )
    return f"""CASE
        WHEN _fields IS NULL THEN 0
        WHEN array_size(_fields) != {len(feed.columns)} THEN -array_size(_fields)
        {invalid_value_cases}
    END"""
