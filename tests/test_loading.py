"""Tests for bulk loads, backfills and feed schema evolution."""

import os
from datetime import date

import pytest

from tests.support import (
    Stopped,
    collect_sorted_rows,
    make_transaction_line,
    stop_at_commit,
)
from tillhouse.feeds import Feed
from tillhouse.plans.corrections import reload_files
from tillhouse.plans.loading import (
    load_file_versions,
    with_attempted_at,
    backfill,
    load_new_files,
)
from tillhouse.sources.inline import create_inline_df
from tillhouse.sources.warehouse import Warehouse

DEPOT_FEED = Feed("depot", (("id", "bigint"),), member_id="id")


def ids(warehouse):
    return collect_sorted_rows(warehouse.bronze("transaction").rows(), "transaction_id")


def test_load_skips_malformed_file_until_fixed_and_loads_each_file_once(
    shop, warehouse
):
    shop.deliver("transaction", 1, make_transaction_line("a"))
    malformed_path = shop.deliver(
        "transaction",
        2,
        make_transaction_line("b"),
        make_transaction_line("c", net="1O.00"),
    )
    assert collect_sorted_rows(
        load_new_files(warehouse, shop.landing), "status", "row_count"
    ) == [("loaded", 1), ("skipped", 0)]
    assert load_new_files(warehouse, shop.landing).isEmpty()
    assert ids(warehouse) == ["a"]

    shop.deliver("transaction", 1, make_transaction_line("overwritten"))
    shop.deliver(
        "transaction", 2, make_transaction_line("b"), make_transaction_line("c")
    )
    assert collect_sorted_rows(
        load_new_files(warehouse, shop.landing), "object_path"
    ) == [malformed_path]
    assert ids(warehouse) == ["a", "b", "c"]


def test_interrupted_load_commits_no_rows_or_history(shop, warehouse):
    shop.deliver("transaction", 1, make_transaction_line("a"))
    with pytest.raises(Stopped), stop_at_commit():
        load_new_files(warehouse, shop.landing, "transaction")
    assert (ids(warehouse), warehouse.history().count()) == ([], 0)
    load_new_files(warehouse, shop.landing, "transaction")
    assert (ids(warehouse), warehouse.history().count()) == (["a"], 1)


def test_large_load_commits_all_files_in_batches(shop, warehouse):
    for day in range(1, 8):
        shop.deliver("transaction", day, make_transaction_line(str(day)))
    bronze = warehouse.bronze("transaction")
    attempts_df = load_file_versions(
        [bronze],
        shop.landing,
        with_attempted_at(shop.landing.objects()),
        "bulk",
        files_per_commit=3,
    )
    assert warehouse.bronze("transaction").table.version == bronze.table.version + 3
    assert (ids(warehouse), attempts_df.count(), warehouse.history().count()) == (
        list("1234567"),
        7,
        7,
    )


def test_backfill_loads_only_files_without_prior_attempt_or_notification(
    spark, shop, warehouse
):
    shop.deliver("transaction", 1, "bad")
    load_new_files(warehouse, shop.landing, "transaction")
    shop.deliver("transaction", 1, make_transaction_line("mended"))
    notifications_df = create_inline_df(
        spark,
        [(shop.deliver("transaction", 2, make_transaction_line("announced")),)],
        "object_path string",
    )
    os.utime(
        shop.root / shop.deliver("transaction", 3, make_transaction_line("missed")),
        (0, 0),
    )

    backfill(warehouse, shop.landing, notifications_df)
    assert backfill(warehouse, shop.landing, notifications_df).isEmpty()
    assert ids(warehouse) == ["missed"]


def test_declaring_feed_creates_table_and_enables_load_and_reload(shop, warehouse):
    product_version = warehouse.bronze("product").table.version
    shop.deliver("depot", 1, "1")
    assert (
        warehouse.declare(DEPOT_FEED).table.version
        == warehouse.declare(DEPOT_FEED).table.version
    )
    load_new_files(warehouse, shop.landing)
    shop.deliver("depot", 1, "2")
    reload_files(warehouse, shop.landing, "depot", ".*[.]csv")
    assert collect_sorted_rows(
        warehouse.bronze("depot").rows(), "id", "_src_row_number"
    ) == [(2, 1)]
    assert warehouse.bronze("product").table.version == product_version


def test_adding_feed_column_does_not_rewrite_data_files(spark, shop, warehouse):
    shop.deliver("depot", 1, "1")
    shop.deliver("depot", 2, "2,north")
    warehouse.declare(DEPOT_FEED)
    load_new_files(warehouse, shop.landing, "depot")
    original_files = set(warehouse.bronze("depot").rows().inputFiles())

    warehouse.declare(DEPOT_FEED.with_column("region", "string"))
    load_new_files(warehouse, shop.landing, "depot", retry_skipped=True)
    assert original_files < set(warehouse.bronze("depot").rows().inputFiles())

    # A writer using the previous feed schema must remain compatible.
    shop.deliver("depot", 3, "3")
    load_new_files(Warehouse(spark, warehouse.root, [DEPOT_FEED]), shop.landing)
    assert collect_sorted_rows(warehouse.bronze("depot").rows(), "id", "region") == [
        (1, None),
        (2, "north"),
        (3, None),
    ]


def test_history_compaction_preserves_all_load_attempts(shop, warehouse, monkeypatch):
    monkeypatch.setattr("tillhouse.sources.bronze.MAX_HISTORY_FOLDERS", 2)
    for name in "abc":
        shop.deliver("transaction", 1, make_transaction_line(name), name=f"{name}.csv")
        load_new_files(warehouse, shop.landing)
    bronze = warehouse.bronze("transaction")
    assert ids(warehouse) == ["a", "b", "c"]
    assert (bronze.history().count(), len(bronze.history().inputFiles())) == (3, 1)
    assert bronze.history(since=date.max).inputFiles() == []


def test_load_ignores_unrelated_landing_files_without_creating_warehouse(
    shop, warehouse
):
    shop.write("README.txt", b"not an environment")
    shop.write("shop/ecommerce/product", b"not a folder")
    assert load_new_files(warehouse, shop.landing).isEmpty()
    assert not os.path.exists(warehouse.root)
