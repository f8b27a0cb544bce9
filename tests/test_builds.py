"""Tests for the daily build, multi-environment builds and incremental merges."""

from decimal import Decimal

import pytest

from tests.support import (
    Stopped,
    at,
    make_bronze_df,
    jan,
    collect_sorted_rows,
    sale,
    make_transaction_line,
    make_silver,
    stop_at_commit,
)
from tillhouse.errors import Refused
from tillhouse.feeds import TRANSACTION
from tillhouse.plans.daily_build import (
    MODEL_DEPENDENCIES,
    UnknownModelError,
    build_gold,
    select_models,
)
from tillhouse.plans.environments import (
    BuildRequest,
    build_environments,
    run_environments,
)
from tillhouse.plans.incremental import refresh_fact, upsert_daily_sales
from tillhouse.plans.serving import WarehouseReader
from tillhouse.sources.warehouse import (
    DAILY_SALES,
    FACT,
    NARRATIVE,
    MultipleEnvironmentsError,
)


def add_sales(warehouse, *sales):
    warehouse.bronze("transaction").add(
        make_bronze_df(warehouse.spark, TRANSACTION, sales)
    )


def test_failed_data_test_keeps_new_fact_and_skips_downstream_models(warehouse):
    add_sales(warehouse, sale("a"), sale("b", status="cancelled"))
    report = build_gold(warehouse)
    assert not report.failed
    assert [tuple(step) for step in report.steps[4:]] == [
        (FACT, "success", 2),
        ("not_null_transaction_id", "pass", 0),
        ("unique_transaction_id", "pass", 0),
        (DAILY_SALES, "success", 1),
        (NARRATIVE, "success", 1),
    ]

    add_sales(
        warehouse,
        sale("a", day=2),
        sale("a", day=2),
        sale(None, day=2),
        sale(None, day=2),
    )
    report = build_gold(warehouse)
    assert report.failed
    outcomes = [(step.status, step.row_count) for step in report.steps[4:]]
    assert outcomes == [
        ("success", 6),
        ("fail", 2),
        ("fail", 1),
        ("skipped", None),
        ("skipped", None),
    ]
    for model in (DAILY_SALES, NARRATIVE):
        assert collect_sorted_rows(warehouse.gold(model).read(), "order_date") == [
            jan(1)
        ]


def test_build_recovers_from_crash_and_rebuilds_only_selected_models(warehouse):
    add_sales(warehouse, sale("a"))
    with pytest.raises(Stopped), stop_at_commit(NARRATIVE, after=True):
        build_gold(warehouse)
    initial_timestamps = collect_sorted_rows(
        warehouse.gold(NARRATIVE).read(), "generated_at"
    )
    build_gold(warehouse)
    assert (
        collect_sorted_rows(warehouse.gold(NARRATIVE).read(), "generated_at")
        == initial_timestamps
    )

    fact_version = warehouse.gold(FACT).version
    build_gold(warehouse, [NARRATIVE], full_refresh=True)
    (refreshed_at,) = collect_sorted_rows(
        warehouse.gold(NARRATIVE).read(), "generated_at"
    )
    assert refreshed_at > initial_timestamps[0]
    assert warehouse.gold(FACT).version == fact_version


def test_selectors_include_upstream_and_downstream_models():
    assert select_models([]) == set(MODEL_DEPENDENCIES)
    assert select_models([f"+{FACT}"]) == set(MODEL_DEPENDENCIES) - {
        DAILY_SALES,
        NARRATIVE,
    }
    assert select_models(["silver_product+"]) == {
        "silver_product",
        FACT,
        DAILY_SALES,
        NARRATIVE,
    }
    with pytest.raises(UnknownModelError):
        select_models(["sales"])


def test_ids_and_failures_are_isolated_per_environment(shop, warehouse):
    for env in ("east", "west"):
        shop.deliver("transaction", 1, make_transaction_line("a"), env=env)
        shop.deliver("product", 1, f"1,sku,brand,{env} range,,name,1,1,1,,,", env=env)
    assert run_environments(warehouse, shop.landing).isEmpty()

    shop.deliver("transaction", 2, make_transaction_line("b", day=2), env="east")
    shop.deliver("transaction", 2, make_transaction_line("a", day=2), env="west")
    failures_df = run_environments(warehouse, shop.landing)
    assert collect_sorted_rows(failures_df, "env", "repeated_keys") == [("west", 1)]
    assert collect_sorted_rows(
        warehouse.gold(DAILY_SALES).read(), "env", "order_date", "category", "orders"
    ) == [
        ("east", jan(1), "east range", 1),
        ("east", jan(2), "east range", 1),
        ("west", jan(1), "west range", 1),
    ]
    assert collect_sorted_rows(
        WarehouseReader(warehouse, "east").summaries(), "order_date"
    ) == [jan(1), jan(2)]
    assert collect_sorted_rows(
        WarehouseReader(warehouse, "west").summaries(), "order_date"
    ) == [jan(1)]
    with pytest.raises(Refused):
        WarehouseReader(warehouse).read()
    with pytest.raises(MultipleEnvironmentsError):
        build_gold(warehouse)


def test_full_refresh_skips_failed_and_unselected_environments(shop, warehouse):
    def deliver_transactions(net, west_id):
        for env, transaction_id in (("east", "a"), ("north", "a"), ("west", west_id)):
            shop.deliver(
                "transaction",
                1,
                make_transaction_line(transaction_id, net),
                name=f"{net}.csv",
                env=env,
            )

    def get_refreshed_envs():
        return [
            env
            for env, summary in collect_sorted_rows(
                warehouse.gold(NARRATIVE).read(), "env", "summary"
            )
            if "77.00" in summary
        ]

    deliver_transactions("10.00", "a")
    run_environments(warehouse, shop.landing)
    deliver_transactions("77.00", "")
    failures_df = run_environments(
        warehouse, shop.landing, BuildRequest(["east", "west"], full_refresh=True)
    )
    assert (collect_sorted_rows(failures_df, "env"), get_refreshed_envs()) == (
        ["west"],
        ["east"],
    )
    assert collect_sorted_rows(warehouse.gold(FACT).read(), "env", "net_amount") == [
        ("east", 77),
        ("north", 10),
        ("west", 77),
    ]
    assert collect_sorted_rows(warehouse.gold(DAILY_SALES).read(), "net_revenue") == [
        10,
        10,
        77,
    ]
    assert collect_sorted_rows(
        WarehouseReader(warehouse, "north").read("silver_transaction"), "net_amount"
    ) == [77]

    versions = [warehouse.gold(model).version for model in (FACT, DAILY_SALES)]
    assert build_environments(
        warehouse, BuildRequest(select=[NARRATIVE], full_refresh=True)
    ).isEmpty()
    assert (
        get_refreshed_envs() == ["east", "west"]
        and warehouse.gold(NARRATIVE).read().count() == 3
    )
    assert [warehouse.gold(model).version for model in (FACT, DAILY_SALES)] == versions


def test_daily_build_fact_table_supports_incremental_refresh(spark, warehouse):
    add_sales(
        warehouse,
        sale("a"),
        sale("b", day=2),
        sale("late", day=3, event_ts=at(2)),
        sale("undated", day=None),
    )
    build_gold(warehouse, [FACT])
    before = warehouse.gold(FACT)
    add_sales(warehouse, sale("mended", day=3, loaded=9), sale("new", day=4))
    after = refresh_fact(
        before, warehouse.bronze("transaction").rows(), make_silver(spark)
    ).table
    assert collect_sorted_rows(after.read(), "transaction_id") == [
        "a",
        "b",
        "mended",
        "new",
        "undated",
    ]
    assert (
        after.read({"2026-01-01"}).inputFiles()
        == before.read({"2026-01-01"}).inputFiles()
    )


def test_refresh_fact_rewrites_only_partitions_with_changed_deliveries(spark, table):
    snapshots = make_silver(spark)
    first_batch = [
        sale("kept", file="b.csv"),
        sale("wrong", day=2),
        sale("undated", day=None),
    ]
    second_batch = [
        sale("loses", loaded=9),
        sale("right", day=2, loaded=9),
        sale("new", day=3),
        sale("x", day=None, loaded=9),
    ]
    before = refresh_fact(
        table, make_bronze_df(spark, TRANSACTION, first_batch), snapshots
    ).table
    merge = refresh_fact(
        before, make_bronze_df(spark, TRANSACTION, second_batch), snapshots
    )

    assert merge.actions == {
        None: "replaced",
        "2026-01-01": "kept",
        "2026-01-02": "replaced",
        "2026-01-03": "added",
    }
    assert collect_sorted_rows(merge.table.read(), "transaction_id") == [
        "kept",
        "new",
        "right",
        "x",
    ]
    assert (
        merge.table.read({"2026-01-01"}).inputFiles()
        == before.read({"2026-01-01"}).inputFiles()
    )
    replay = refresh_fact(
        merge.table,
        make_bronze_df(spark, TRANSACTION, first_batch + second_batch),
        snapshots,
    )
    assert (replay.table.version, set(replay.actions.values())) == (
        merge.table.version,
        {"kept"},
    )


def test_upsert_inserts_updates_and_deletes_groups_after_crash(spark, table):
    snapshots = make_silver(spark)
    first_batch = [
        sale(day=1),
        sale(day=2),
        sale(day=3),
        sale(day=3, event_ts=at(2)),
        sale(day=3, event_ts=None),
    ]
    second_batch = [sale(day=3, loaded=9, status="cancelled"), sale(net="5.00", day=4)]
    before = upsert_daily_sales(
        table, make_bronze_df(spark, TRANSACTION, first_batch), snapshots
    )
    with pytest.raises(Stopped), stop_at_commit("contributions", after=True):
        upsert_daily_sales(
            before, make_bronze_df(spark, TRANSACTION, second_batch), snapshots
        )
    after = upsert_daily_sales(
        before, make_bronze_df(spark, TRANSACTION, second_batch), snapshots
    )

    assert collect_sorted_rows(after.read(), "order_date", "orders", "net_revenue") == [
        (jan(1), 1, Decimal("10.00")),
        (jan(2), 1, Decimal("10.00")),
        (jan(4), 1, Decimal("5.00")),
    ]
    assert (
        after.read({"2026-01-01"}).inputFiles()
        == before.read({"2026-01-01"}).inputFiles()
    )
    assert (
        upsert_daily_sales(
            after, make_bronze_df(spark, TRANSACTION, second_batch), snapshots
        ).version
        == after.version
    )
