"""Exact decimal arithmetic and helpers for formatting and parsing numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    translate,
    when,
)

MONEY_TYPE = "decimal(22,2)"

# Matches an unsigned number in free text: digits, optional thousands groups and an optional fractional part.
NUMBER_PATTERN = "[0-9]++(?:,[0-9]{3})*+(?:[.][0-9]+)?"


def money_sum(amount: Column | str) -> Column:
    """Sum amounts as ``MONEY_TYPE``, so the result type is the same for raw amounts and partial sums."""
    return F.sum(amount).cast(MONEY_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def rounded_ratio(
    dividend: str, divisor: str, places: int, half_even: bool = False
) -> Column:
    """Divide two SQL expressions and round exactly to ``places`` decimals, returning null for a zero divisor.

    Both operands must be counts or amounts with at most two decimals. Ties round away from zero unless
    ``half_even`` is set. Spark already rounds a decimal quotient to its own scale, so rounding is based on the
    exact remainder to avoid double-rounding errors near a tie.
    """
    scaled_dividend = f"CAST(({dividend}) * {10**places} AS decimal(30,2))"
    safe_divisor = f"nullif(CAST({divisor} AS {MONEY_TYPE}), 0)"
    remainder = f"({scaled_dividend} % {safe_divisor})"
    truncated = (
        f"CAST(({scaled_dividend} - {remainder}) / {safe_divisor} AS decimal(28,0))"
    )
    # Proxy for the exact fractional part: 0.25, 0.5 or 0.75 when it is below, equal to or above one half.
    fraction = f"CAST(sign({remainder}) * sign({safe_divisor}) * (2 + sign(2 * abs({remainder}) - abs({safe_divisor}))) / 4 AS decimal(2,2))"
    rounded = f"{'bround' if half_even else 'round'}({truncated} + {fraction})"
    return expr(f"CAST({rounded} / {10**places} AS decimal(22,{places}))")


def percentage(part: str, total: str, half_even: bool = False) -> Column:
    """Return ``part`` as a percentage of ``total`` to one decimal place, or null if ``total`` is zero."""
    return rounded_ratio(f"({part}) * 100", total, 1, half_even)


def format_thousands(number: Column) -> Column:
    """Format a count or an amount with at most two decimals using thousands separators, e.g. ``1,234.50``."""
    return regexp_replace(
        number.cast("string"), "([0-9])(?=(?:[0-9]{3})+(?![0-9]))", "$1,"
    )


def extract_numbers(text: Column | str) -> Column:
    """Extract all numbers from a text in order of appearance, preserving their formatting."""
    return regexp_extract_all(text, lit(NUMBER_PATTERN), 0)


def magnitude_text(number: Column) -> Column:
    """Return the absolute value as a canonical string, so ``1,000``, ``01000.0`` and ``-1000`` compare equal.

    Comparing strings instead of decimals avoids precision loss for numbers of any length.
    """
    digits = regexp_replace(
        translate(number.cast("string"), ",-", ""), r"\A0+(?=[0-9])", ""
    )
    return when(
        digits.contains("."), rtrim(rtrim(digits, lit("0")), lit("."))
    ).otherwise(digits)
