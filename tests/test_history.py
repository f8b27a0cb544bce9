"""Tests for the load, correction and snapshot reports derived from bronze history."""

from datetime import UTC, timedelta

from tests.support import at, make_bronze_df, customer, jan, collect_sorted_rows, sale
from tillhouse.feeds import CUSTOMER, FEEDS, TRANSACTION
from tillhouse.operators import provenance, restatements
from tillhouse.operators.build_replay import replay_builds
from tillhouse.operators.snapshots import (
    SnapshotHistory,
    revenue_by_historical_and_current_tier,
)
from tillhouse.sources.inline import create_inline_df

# Customer 1 changes tier and reverts, customer 2 is removed and re-added, and January 3 has no snapshot.
SNAPSHOTS = [
    customer(1, day=1, tier="gold"),
    customer(1, day=1, tier="a later row of the same snapshot"),
    customer(2, day=1),
    customer(1, day=2, tier="silver"),
    customer(None, day=2),
    customer(1, day=4, tier="silver"),
    customer(2, day=4),
    customer(1, day=5, tier="gold", city="Perth"),
    customer(2, day=5, snapshot_date=jan(5)),
]


def utc(day, hour=0, **offset):
    return at(day, hour).replace(tzinfo=UTC) + timedelta(**offset)


def test_detects_changes_between_consecutive_snapshots(spark):
    changes_df = SnapshotHistory(
        make_bronze_df(spark, CUSTOMER, SNAPSHOTS), CUSTOMER
    ).changes()
    assert collect_sorted_rows(changes_df.drop("feed")) == [
        (jan(2), 1, jan(1), "changed", "tier"),
        (jan(2), 2, jan(1), "removed", None),
        (jan(4), 2, jan(2), "added", None),
        (jan(5), 1, jan(4), "changed", "tier,city"),
    ]


def test_validity_period_spans_missing_snapshot_but_ends_when_key_is_absent(spark):
    assert collect_sorted_rows(
        SnapshotHistory(make_bronze_df(spark, CUSTOMER, SNAPSHOTS), CUSTOMER).periods(
            ["tier"]
        )
    ) == [
        (1, jan(1), jan(2), "gold"),
        (1, jan(2), jan(5), "silver"),
        (1, jan(5), None, "gold"),
        (2, jan(1), jan(2), None),
        (2, jan(4), None, None),
    ]


def test_sale_uses_tier_as_of_event_time(spark):
    event_times = [at(1) - timedelta(seconds=1), None, at(3), at(4, 23), at(20)]
    sales_df = make_bronze_df(
        spark, TRANSACTION, [sale(customer_id=1, event_ts=ts) for ts in event_times]
    )
    assert collect_sorted_rows(
        revenue_by_historical_and_current_tier(
            sales_df, make_bronze_df(spark, CUSTOMER, SNAPSHOTS)
        )
    ) == [
        (None, "gold", 2, 20),
        ("gold", "gold", 1, 10),
        ("silver", "gold", 2, 20),
    ]


def test_correction_is_diffed_by_id_and_missing_ids_are_reported(spark):
    before = [
        sale("same"),
        sale("doubled"),
        sale("dearer"),
        sale("dropped"),
        sale("moved"),
    ]
    after = [
        sale(transaction_id, loaded=3)
        for transaction_id in ("doubled", "doubled", "same", None)
    ] + [sale("dearer", "11", loaded=3)]
    bronze_df = make_bronze_df(
        spark,
        TRANSACTION,
        [*before, *after, sale("beaten", file="0.csv"), sale("moved", day=2)],
    )
    assert collect_sorted_rows(
        restatements.diff_corrected_transactions(bronze_df).drop("_file_date")
    ) == [
        (None, "added", 0, 1, None, 10),
        ("dearer", "changed", 1, 1, 10, 11),
        ("doubled", "changed", 1, 2, 10, 20),
        ("dropped", "removed", 1, 0, 10, None),
        ("moved", "removed", 1, 0, 10, None),
    ]
    missing_ids = collect_sorted_rows(
        restatements.find_ids_missing_from_silver(bronze_df), "transaction_id", "reason"
    )
    assert missing_ids == [("beaten", "file_lost"), ("dropped", "withdrawn")]

    summary_rows = [(jan(1), utc(2, 20)), (jan(2), utc(3, 20))]
    summaries_df = create_inline_df(
        spark, summary_rows, "order_date date, generated_at timestamp"
    )
    assert collect_sorted_rows(
        restatements.find_stale_summaries(summaries_df, bronze_df)
    ) == [(jan(1), utc(2, 20), 3, 3)]


def test_summary_is_stale_after_changed_sale_but_not_identical_reload(spark):
    initial_rows = [
        sale(transaction_id, day=day)
        for day in (1, 2)
        for transaction_id in ("a", "b", None)
    ]
    reloaded_rows = [
        sale(transaction_id, day=day, loaded=9)
        for day in (1, 2)
        for transaction_id in (None, "a")
    ]
    reloaded_rows += [sale("b", loaded=9), sale("b", "11.00", day=2, loaded=9)]
    summaries_df = create_inline_df(
        spark,
        [(jan(1), utc(5)), (jan(2), utc(5))],
        "order_date date, generated_at timestamp",
    )
    stale_df = restatements.find_stale_summaries(
        summaries_df, make_bronze_df(spark, TRANSACTION, initial_rows + reloaded_rows)
    )
    assert collect_sorted_rows(stale_df) == [(jan(2), utc(5), 1, 1)]


def test_arrival_calendar_build_cutoff_is_inclusive(spark):
    rows = {
        "transaction": [
            sale(day=1, _loaded_at=utc(2, 20)),
            sale(day=3, _loaded_at=utc(4, 20, microseconds=1)),
        ],
        "customer": [],
    }
    bronze_dfs = {
        feed.name: make_bronze_df(spark, feed, rows[feed.name])
        for feed in (TRANSACTION, CUSTOMER)
    }
    calendar = collect_sorted_rows(
        provenance.build_arrival_calendar(bronze_dfs),
        "feed",
        "business_date",
        "arrival",
    )
    assert [arrival for *_, arrival in calendar] == ["missing"] * 3 + [
        "on_time",
        "missing",
        "late",
    ]


def test_replay_uses_snapshot_and_deliveries_as_of_each_build(spark):
    rows = {
        "transaction": [
            sale(customer_id=1),
            sale(day=4),
            sale(net="1", customer_id=1, loaded=7, event_ts=at(2)),
        ],
        "customer": [customer(1, day=2), customer(1, day=2), customer(1, day=4)],
    }
    bronze_dfs = {
        feed.name: make_bronze_df(spark, feed, rows.get(feed.name, []))
        for feed in FEEDS
    }
    assert collect_sorted_rows(
        replay_builds(bronze_dfs),
        "build_date",
        "fact_rows",
        "net_revenue",
        "summarised_days",
    ) == [
        (jan(2), 1, 10, 1),
        (jan(3), 2, 20, 1),
        (jan(5), 2, 20, 2),
        (jan(7), 2, 11, 3),
    ]


def test_latency_counts_loads_not_rows_and_rounds_down(spark):
    delays = {"a.csv": -0.5, "b.csv": 120.9, "c.csv": 500, "d.csv": 500}
    rows = [
        sale(file=name, _loaded_at=utc(2, seconds=delay))
        for name, delay in delays.items()
    ]
    bronze_dfs = {
        "transaction": make_bronze_df(spark, TRANSACTION, rows + rows[:1] * 9)
    }
    ((_, *stats, slowest_file),) = collect_sorted_rows(
        provenance.compute_load_latency(bronze_dfs)
    )
    assert (stats, slowest_file[-5:]) == ([4, 2, 120, 500], "c.csv")


def test_truncated_snapshot_is_flagged_as_low_volume(spark):
    rows = [
        customer(customer_id, day=day)
        for day, row_count in enumerate([10, 11, 4, 10], 1)
        for customer_id in range(row_count)
    ]
    volumes_df = provenance.compare_delivery_volumes(
        {"customer": make_bronze_df(spark, CUSTOMER, rows)}
    )
    assert [
        volume
        for _, volume in collect_sorted_rows(volumes_df, "business_date", "volume")
    ] == ["first", "usual", "low", "usual"]
