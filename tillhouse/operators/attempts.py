"""Select the object-created notifications that trigger an automatic load attempt.

Notifications may be delivered more than once, and overwriting a file sends another for the same path. The loader
therefore tracks each path it attempted, successfully or not, and ignores it until ``DEDUP_WINDOW`` has elapsed.
"""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    sort_array,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from tillhouse.feeds import Feed
from tillhouse.functions.paths import extract_feed_name
from tillhouse.functions.times import from_utc_ntz
from tillhouse.operators.frames import union_all
from tillhouse.sources.bronze import HISTORY_COLUMNS
from tillhouse.sources.landing import VERSION_COLUMNS, LandingStore
from tillhouse.sources.scratch import materialize

DEDUP_WINDOW = timedelta(days=14)

# Sort key that puts a path's notifications in processing order.
_NOTIFICATION_COLUMNS = ("attempted_at", "modified_at", "size_bytes")


def get_candidate_attempts(
    notifications: DataFrame, landing: LandingStore
) -> DataFrame:
    """Return distinct notifications for objects still in the landing store, as candidate attempts.

    An archive matches the exact version in the notification. A folder matches the file currently at the path.
    """
    deduped = notifications.select(
        *landing.key, from_utc_ntz(col("received_at")).alias("attempted_at")
    ).distinct()
    return deduped.join(landing.versions_of(notifications), list(landing.key))


def select_load_attempts(
    candidates: DataFrame,
    history: DataFrame | None = None,
    dedup_window: timedelta = DEDUP_WINDOW,
    max_notices_per_row: int = 10_000,
) -> DataFrame:
    """Return the rows of ``get_candidate_attempts`` that trigger an attempt, given earlier attempts in ``history``.

    Each decision depends on the previous attempt, so a path's notifications are processed in order. A skewed
    path with more than ``max_notices_per_row`` is never collected into one row. Instead, its attempts are found
    iteratively by aggregation, each removing a full ``dedup_window`` of notifications, until it is within the limit.
    """
    pending = materialize(
        candidates
        if history is None
        else _filter_unblocked_notifications(candidates, history, dedup_window)
    )
    attempts = []
    while True:
        skewed_attempts = materialize(
            pending.groupBy("object_path")
            .agg(
                count("*").alias("notices"),
                F.min(struct(*_NOTIFICATION_COLUMNS)).alias("first"),
            )
            .where(col("notices") > max_notices_per_row)
            .select("object_path", "first.*")
        )
        if skewed_attempts.isEmpty():
            return union_all([*attempts, _walk(pending, dedup_window)])
        attempts.append(skewed_attempts)
        pending = materialize(
            _filter_unblocked_notifications(pending, skewed_attempts, dedup_window)
        )


def build_history_rows(
    results: DataFrame, attempts: DataFrame, feeds: Iterable[Feed], loaded_by: str
) -> DataFrame:
    """Join attempts to the results for their file versions and return them in the load history schema."""
    labelled = attempts.withColumns(
        {"feed": extract_feed_name(feeds=feeds), "loaded_by": lit(loaded_by)}
    )
    return labelled.join(results, list(VERSION_COLUMNS)).select(*HISTORY_COLUMNS)


def _filter_unblocked_notifications(
    notifications: DataFrame, attempts: DataFrame, dedup_window: timedelta
) -> DataFrame:
    """Keep notifications whose path was never attempted, or was last attempted at least ``dedup_window`` earlier."""
    last_attempts = attempts.groupBy("object_path").agg(
        F.max("attempted_at").alias("last_attempt")
    )
    is_unblocked = _is_outside_dedup_window(
        col("attempted_at"), col("last_attempt"), dedup_window
    )
    return (
        notifications.join(last_attempts, "object_path", "left")
        .where(is_unblocked)
        .drop("last_attempt")
    )


def _walk(notifications: DataFrame, dedup_window: timedelta) -> DataFrame:
    def append_if_unblocked(acc: Column, notification: Column) -> Column:
        last_attempt = try_element_at(acc, lit(-1))["attempted_at"]
        is_unblocked = _is_outside_dedup_window(
            notification["attempted_at"], last_attempt, dedup_window
        )
        return when(is_unblocked, concat(acc, array(notification))).otherwise(acc)

    queues = notifications.groupBy("object_path").agg(
        sort_array(collect_list(struct(*_NOTIFICATION_COLUMNS))).alias("queue")
    )
    return queues.select(
        "object_path",
        inline(aggregate("queue", F.slice("queue", 1, 0), append_if_unblocked)),
    )


def _is_outside_dedup_window(
    received_at: Column, last_attempt: Column, dedup_window: timedelta
) -> Column:
    elapsed = unix_micros(received_at) - unix_micros(last_attempt)
    return last_attempt.isNull() | (
        elapsed >= dedup_window // timedelta(microseconds=1)
    )
