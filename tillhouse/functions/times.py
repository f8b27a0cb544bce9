"""Conversions between instants (``timestamp``) and UTC wall-clock times (``timestamp_ntz``).

A plain cast between the two types uses the session time zone. These helpers convert via the Unix epoch
instead, so results do not depend on where a job is submitted from.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    datediff,
    expr,
    lit,
    make_dt_interval,
    sequence,
    timestamp_seconds,
    transform,
    unix_micros,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return expr(f"timestamp_micros({epoch_micros(dt)})")


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to a ``timestamp``."""
    return timestamp_seconds((timestamp_ntz - expr(_EPOCH)).cast("decimal(19,6)"))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)


def at_hour(day: Column, hour: Column) -> Column:
    """Return the ``timestamp_ntz`` that is ``hour`` hours after the start of ``day``."""
    return day.cast("timestamp_ntz") + make_dt_interval(lit(0), hour)


def hour_start(timestamp_ntz: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return at_hour(timestamp_ntz.cast("date"), F.hour(timestamp_ntz))


def dates_between(start: Column, end: Column) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    return transform(
        sequence(lit(0), datediff(end, start)), lambda offset: date_add(start, offset)
    )
