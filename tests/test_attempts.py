"""Tests for the loader's two-week notification deduplication window against a sequential reference."""

import random
from datetime import UTC, timedelta

import pytest

from tests.support import at, collect_sorted_rows
from tillhouse.operators.attempts import DEDUP_WINDOW, select_load_attempts
from tillhouse.sources.inline import create_inline_df

NOTIFICATION_SCHEMA = "object_path string, attempted_at timestamp_ltz, modified_at timestamp_ntz, size_bytes bigint"
START = at(1).replace(tzinfo=UTC)


def reference_load_attempts(notifications):
    attempts, last_attempt_by_path = [], {}
    for notification in sorted(notifications):
        path, received_at, *_ = notification
        if (
            path not in last_attempt_by_path
            or received_at - last_attempt_by_path[path] >= DEDUP_WINDOW
        ):
            attempts.append(notification)
            last_attempt_by_path[path] = received_at
    return attempts


@pytest.fixture
def notices():
    rng = random.Random(5)
    return {
        (
            rng.choice(["hot"] * 8 + list("abcdefgh")),
            START
            + timedelta(days=7 * rng.randrange(9), microseconds=rng.choice([-1, 0, 1])),
            at(rng.randint(1, 3)),
            1,
        )
        for _ in range(120)
    }


@pytest.mark.parametrize("max_notices_per_row", [10_000, 12, 0])
def test_attempts_match_reference_regardless_of_skew_threshold(
    spark, notices, max_notices_per_row
):
    attempts_df = select_load_attempts(
        create_inline_df(spark, notices, NOTIFICATION_SCHEMA),
        max_notices_per_row=max_notices_per_row,
    )
    assert collect_sorted_rows(attempts_df) == reference_load_attempts(notices)


def test_history_deduplicates_notifications_across_batches(spark, notices):
    prior_attempts = reference_load_attempts(
        notification
        for notification in notices
        if notification[1] < START + timedelta(days=21)
    )
    # Include the earlier notifications again to simulate a replayed batch.
    new_attempts_df = select_load_attempts(
        create_inline_df(spark, notices, NOTIFICATION_SCHEMA),
        history=create_inline_df(spark, prior_attempts, NOTIFICATION_SCHEMA),
    )
    assert sorted(
        prior_attempts + collect_sorted_rows(new_attempts_df)
    ) == reference_load_attempts(notices)
