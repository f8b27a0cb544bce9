"""Tests for streaming jobs across multiple micro-batches, including recovery from injected failures."""

import os
import random
from datetime import UTC

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.odd_export import EdgeCaseExportGenerator
from tests.support import (
    make_landing_archive,
    assert_same_rows,
    at,
    make_bronze_df,
    jan,
    make_landing_path,
    collect_sorted_rows,
    sale,
    make_transaction_line,
    make_silver,
    run_reference_sql,
    stop_at_commit,
)
from tillhouse.feeds import TRANSACTION
from tillhouse.queries import streams
from tillhouse.queries.common import read_snapshots
from tillhouse.sources.bronze import BronzeTable
from tillhouse.sources.export import SCHEMAS, Export
from tillhouse.sources.inline import create_inline_df
from tillhouse.streaming.auto_ingest import (
    auto_ingest,
    load_notified_files,
    poll_landing_folder,
    replay_notices,
    watch_folder,
)
from tillhouse.streaming.notices import count_notices, pair_manifests
from tillhouse.streaming.replay import replay_in_order
from tillhouse.streaming.summaries import SummaryStream


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return EdgeCaseExportGenerator(seed=2).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def feed_batches(spark, tmp_path):
    """Run a streaming job once per batch. The second run fails after committing to ``stop_after`` and is retried."""

    def run_batches(table_name, batches, start_query, stop_after):
        source_dir = tmp_path / f"{table_name}.parquet"
        source_dir.mkdir()
        for batch_id, batch in enumerate(batches):
            pq.write_table(batch, source_dir / f"{batch_id}.parquet")
            if batch_id == 1:
                with pytest.raises(
                    StreamingQueryException, match="Stopped"
                ), stop_at_commit(stop_after, after=True):
                    start_query(
                        Export(spark, tmp_path).stream(table_name)
                    ).awaitTermination()
            start_query(Export(spark, tmp_path).stream(table_name)).awaitTermination()

    return run_batches


def split_into_random_batches(data_dir, table_name):
    """Shuffle a table into three batches so that loads span batches and arrive out of order."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    indices = random.Random(0).sample(range(arrow_table.num_rows), arrow_table.num_rows)
    return [
        arrow_table.take(batch_indices)
        for batch_indices in (indices[:9], indices[9:-20], indices[-20:])
    ]


@pytest.mark.parametrize("stop_after", ["table", "sightings"])
def test_notices_are_counted_exactly_once(feed_batches, odd_dir, table, stop_after):
    name = "landing_notices"
    feed_batches(
        name,
        split_into_random_batches(odd_dir, name),
        lambda df: count_notices(df, table),
        stop_after,
    )
    assert_same_rows(
        table.latest().read().toArrow(),
        run_reference_sql(streams.stream_notice_routing, odd_dir),
    )


def test_manifest_pairing_state_survives_restart(feed_batches, odd_dir, table):
    name = "landing_notices"
    feed_batches(
        name,
        split_into_random_batches(odd_dir, name),
        lambda df: pair_manifests(df, table),
        "table",
    )
    assert_same_rows(
        table.latest().read().toArrow(),
        run_reference_sql(streams.stream_manifest_pairing, odd_dir),
    )


def test_late_arriving_day_is_added_without_updating_finalized_days(
    spark, feed_batches, table
):
    summaries = SummaryStream(
        table,
        make_silver(spark),
        [at(4).replace(tzinfo=UTC), at(6).replace(tzinfo=UTC)],
    )
    rows_by_batch = [
        [sale(day=1), sale(day=3)],
        [sale(day=3), sale(day=2, loaded=5), sale(net="99.00", day=1, loaded=5)],
        [sale(day=6)],
    ]
    batches = [
        make_bronze_df(spark, TRANSACTION, rows).toArrow() for rows in rows_by_batch
    ]
    feed_batches("bronze_transaction", batches, summaries.start, "table")
    assert collect_sorted_rows(
        summaries.finish().read(), "order_date", "build_no", "net_revenue"
    ) == [
        (jan(1), 1, 10),
        (jan(2), 2, 10),
        (jan(3), 1, 20),
        (jan(6), 3, 10),
    ]


def test_auto_ingest_deduplicates_paths_for_two_weeks_and_resumes_partial_batch(
    spark, feed_batches, warehouse
):
    sales_path = make_landing_path("transaction", 1)
    campaign_path = make_landing_path("campaign", 1)
    archive = make_landing_archive(
        spark,
        {
            (sales_path, at(2)): ["header", make_transaction_line("first")],
            (sales_path, at(5)): ["header", make_transaction_line("second")],
            (campaign_path, at(2)): ["header", "1,,,,,,,,"],
            (make_landing_path("transaction", 2), at(3)): [
                "header",
                make_transaction_line("never announced"),
            ],
        },
    )
    rows_by_batch = [
        [
            (1, sales_path, at(1), at(1)),
            (2, sales_path, at(2), at(2)),
            (2, sales_path, at(2), at(2)),
            (3, sales_path, at(5), at(5)),
        ],
        [
            (4, sales_path, at(5), at(15, 23)),
            (5, sales_path, at(5), at(16)),
            (6, campaign_path, at(2), at(16)),
        ],
    ]
    batches = [
        create_inline_df(spark, rows, SCHEMAS["landing_notices"]).toArrow()
        for rows in rows_by_batch
    ]
    feed_batches(
        "landing_notices",
        batches,
        lambda df: auto_ingest(df, archive, warehouse),
        "transaction",
    )

    loaded_rows = collect_sorted_rows(
        warehouse.bronze("transaction").rows(), "transaction_id", "_loaded_at"
    )
    assert loaded_rows == [
        ("first", at(2).replace(tzinfo=UTC)),
        ("second", at(16).replace(tzinfo=UTC)),
    ]
    assert collect_sorted_rows(warehouse.history(), "feed") == [
        "campaign",
        "transaction",
        "transaction",
    ]


def test_notices_load_current_file_version_and_skip_missing_files(
    spark, shop, warehouse
):
    path = shop.deliver("transaction", 1, make_transaction_line("overwritten since"))
    notices = [
        (1, path, at(2), at(2)),
        (2, make_landing_path("transaction", 2, "gone.csv"), at(3), at(3)),
    ]
    attempts_df = load_notified_files(
        create_inline_df(spark, notices, SCHEMAS["landing_notices"]),
        shop.landing,
        warehouse,
    )
    assert collect_sorted_rows(attempts_df, "object_path", "row_count") == [(path, 1)]


def test_watch_folder_recovers_from_concurrent_commit(
    spark, shop, warehouse, monkeypatch
):
    shop.deliver("transaction", 1, make_transaction_line("streamed"))
    original_add = BronzeTable.add

    def add_after_concurrent_commit(bronze, *args):
        monkeypatch.undo()
        warehouse.bronze("transaction").add(
            make_bronze_df(spark, TRANSACTION, [sale("by hand", day=2)])
        )
        return original_add(bronze, *args)

    monkeypatch.setattr(BronzeTable, "add", add_after_concurrent_commit)
    query = watch_folder(shop.landing, warehouse, "1 hour")
    while not query.lastProgress and not query.awaitTermination(1):
        pass
    query.stop()
    assert collect_sorted_rows(
        warehouse.bronze("transaction").rows(), "transaction_id"
    ) == ["by hand", "streamed"]


def test_polling_loads_hidden_and_old_files_and_reloads_overwrites_after_two_weeks(
    shop, warehouse
):
    def poll_on_day(day):
        attempts_df = poll_landing_folder(shop.landing, warehouse, at(day))
        return [
            path.rpartition("/")[2]
            for path in collect_sorted_rows(attempts_df, "object_path")
        ]

    for name in (".dot.csv", "_late.csv", "a b+c.csv"):
        shop.deliver("transaction", 1, make_transaction_line("first"), name=name)
    assert poll_on_day(2) == [".dot.csv", "_late.csv", "a b+c.csv"]
    shop.deliver(
        "transaction", 1, make_transaction_line("overwritten"), name="a b+c.csv"
    )
    os.utime(
        shop.root
        / shop.deliver("transaction", 2, make_transaction_line("old"), name="old.csv"),
        (86_400, 86_400),
    )
    assert [poll_on_day(day) for day in (15, 16, 31)] == [
        ["old.csv"],
        ["a b+c.csv"],
        [],
    ]


def test_unordered_notices_are_replayed_in_order_across_restart(
    spark, odd_dir, warehouse
):
    export = Export(spark, odd_dir)
    notices_df = export.table("landing_notices").repartition(5)
    with pytest.raises(StreamingQueryException, match="Stopped"), stop_at_commit(
        "product", after=True
    ):
        replay_notices(notices_df, export.archive(), warehouse, per_batch=40)
    replay_notices(notices_df, export.archive(), warehouse, per_batch=40)
    assert warehouse.bronze("transaction").table.version > 1
    reference_rows = collect_sorted_rows(
        run_reference_sql(streams.stream_auto_ingest, odd_dir),
        "object_path",
        "attempted_at",
        "bronze_rows",
    )
    expected = [
        (path, attempted_at.replace(tzinfo=UTC), row_count)
        for path, attempted_at, row_count in reference_rows
    ]
    assert (
        collect_sorted_rows(
            warehouse.history(), "object_path", "attempted_at", "row_count"
        )
        == expected
    )


def test_unordered_loads_are_summarized_in_order_across_restart(
    spark, odd_dir, table, tmp_path
):
    summaries = SummaryStream(
        table, read_snapshots(spark, odd_dir), streams.TEN_DAY_BUILD_SCHEDULE
    )
    transactions_df = Export(spark, odd_dir).table("bronze_transaction").repartition(5)

    def replay():
        replay_in_order(
            transactions_df,
            col("_loaded_at"),
            summaries.start,
            str(tmp_path / "staging"),
            150,
        )

    with pytest.raises(StreamingQueryException, match="Stopped"), stop_at_commit(
        "table", after=True
    ):
        replay()
    replay()
    assert table.companion("tallies").notes["batch"] > 1
    expected = run_reference_sql(
        streams.stream_late_day_catch_up, odd_dir
    ).drop_columns("sales")
    assert_same_rows(summaries.finish().read().toArrow(), expected)
