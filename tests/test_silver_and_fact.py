"""Tests for selecting the current loads in silver and building the sales fact table from them."""

import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    at,
    make_bronze_df,
    customer,
    make_fact_df,
    jan,
    product,
    collect_sorted_rows,
    sale,
    make_transaction_line,
    settings,
    make_silver,
)
from tillhouse.feeds import CUSTOMER, TRANSACTION
from tillhouse.operators.deliveries import current_rows
from tillhouse.operators.lookups import LookupLimits, find_skewed_keys, salted_left_join
from tillhouse.operators.sales import aggregate_daily_sales, sales_fact
from tillhouse.plans.daily_build import build_gold
from tillhouse.plans.gold import publish_silver
from tillhouse.plans.loading import load_new_files
from tillhouse.plans.serving import open_warehouse
from tillhouse.sales_model import SALES
from tillhouse.sources.export import Export
from tillhouse.sources.warehouse import Warehouse

NEVER_BROADCAST = LookupLimits(few_rows=0, broadcast_bytes=0)


def as_view(bronze, feed):
    bronze.createOrReplaceTempView("bronze_under_test")
    return publish_silver(bronze.sparkSession, feed, "bronze_under_test")


@pytest.mark.parametrize("choose", [current_rows, as_view])
def test_keeps_latest_load_of_max_file_path_per_day(spark, choose):
    rows = [
        sale("lesser path, loaded last", file="a.csv", loaded=9),
        sale("earlier load", file="b.csv", loaded=2),
        sale("twice", file="b.csv", loaded=3),
        sale("twice", file="b.csv", loaded=3),
        sale("twice", day=2, event_ts=at(1)),
        sale("undated loser", day=None, file="\uff5e.csv"),
        sale("undated winner", day=None, file="\U0001f600.csv"),
    ]
    assert collect_sorted_rows(
        choose(make_bronze_df(spark, TRANSACTION, rows), TRANSACTION),
        "_file_date",
        "transaction_id",
    ) == [
        (None, "undated winner"),
        (jan(1), "twice"),
        (jan(1), "twice"),
        (jan(2), "twice"),
    ]


@pytest.mark.parametrize("choose", [current_rows, as_view])
def test_latest_dated_snapshot_supersedes_all_others(spark, choose):
    undated_row = customer(4, day=None, loaded=20)
    rows = [
        customer(1, day=1, loaded=30),
        customer(2, day=2),
        customer(3, day=2, loaded=4),
        undated_row,
    ]
    assert collect_sorted_rows(
        choose(make_bronze_df(spark, CUSTOMER, rows), CUSTOMER), "customer_id"
    ) == [3]
    assert collect_sorted_rows(
        choose(make_bronze_df(spark, CUSTOMER, [undated_row]), CUSTOMER), "customer_id"
    ) == [4]


def test_view_over_directory_includes_appended_files(spark, tmp_path):
    export = Export(spark, tmp_path)
    make_bronze_df(spark, CUSTOMER, [customer(1)]).write.parquet(
        export.path("bronze_customer")
    )
    publish_silver(spark, CUSTOMER, export.relation("bronze_customer"))
    assert collect_sorted_rows(spark.table("silver_customer"), "customer_id") == [1]
    make_bronze_df(spark, CUSTOMER, [customer(2, day=2)]).write.parquet(
        export.path("bronze_customer"), mode="append"
    )
    assert collect_sorted_rows(spark.table("silver_customer"), "customer_id") == [2]


def test_reader_in_another_session_sees_new_loads_in_silver_but_not_gold(
    spark, shop, warehouse
):
    reader = open_warehouse(spark.newSession(), warehouse.root)
    assert reader.read("silver_transaction").isEmpty()
    row_counts_sql = "SELECT count(*) AS silver, (SELECT count(*) FROM fct_sales) AS gold FROM silver_transaction"
    shop.deliver("transaction", 1, make_transaction_line("first", net="1234.50"))
    load_new_files(warehouse, shop.landing, "transaction")
    build_gold(warehouse)
    assert collect_sorted_rows(reader.sql(row_counts_sql)) == [(1, 1)]

    shop.deliver("transaction", 2, make_transaction_line("later"))
    load_new_files(Warehouse(spark, warehouse.root), shop.landing, "transaction")
    assert collect_sorted_rows(reader.sql(row_counts_sql)) == [(2, 1)]
    assert reader.metrics().model == SALES
    text_columns = [
        "orders_text",
        "net_revenue_text",
        "margin_pct_text",
        "avg_order_value_text",
    ]
    assert collect_sorted_rows(reader.kpis(), *text_columns) == [
        ("1", "1,234", "0.3%", "1,234.50")
    ]


@pytest.mark.parametrize(
    "limits", [LookupLimits(), LookupLimits(few_rows=0), NEVER_BROADCAST]
)
def test_fact_keeps_unmatched_sales_and_fans_out_on_duplicate_keys(spark, limits):
    silver = make_silver(
        spark,
        sales=[
            sale("both", customer_id=1, product_id=7),
            sale("one", customer_id=2),
            sale("none", customer_id=9),
        ],
        customers=[
            customer(1, tier="gold"),
            customer(1, tier="silver"),
            customer(2, tier="gold"),
            customer(None),
        ],
        products=[product(7), product(7), product(None), product(None)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        enriched_rows = collect_sorted_rows(
            sales_fact(silver, limits=limits), "transaction_id", "customer_tier"
        )
        projected_ids = collect_sorted_rows(
            sales_fact(silver, ["transaction_id"], limits)
        )
    assert enriched_rows == [("both", "gold")] * 2 + [("both", "silver")] * 2 + [
        ("none", None),
        ("one", "gold"),
    ]
    assert projected_ids == [transaction_id for transaction_id, _ in enriched_rows]


def test_salting_distributes_skewed_and_null_keys_without_changing_join_result(spark):
    fact_df = spark.range(9000).selectExpr(
        "id AS row", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS member"
    )
    dimension_df = spark.range(5000).selectExpr(
        "greatest(id, 1) AS member", "id AS attribute"
    )
    skewed_keys_df = find_skewed_keys(fact_df, ["member"], rows_per_task=50)
    assert collect_sorted_rows(skewed_keys_df) == [
        (1, math.ceil(fact_df.where("member = 1").count() / 50))
    ]

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_left_join(
            fact_df, dimension_df, ["member"], skewed_keys_df, spread_by=["row"]
        )
        rows_per_partition = collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(dimension_df, "member", "left")
    )
    assert max(rows_per_partition) < sum(rows_per_partition) / 4


def test_daily_sales_aggregates_completed_orders_by_event_date(spark):
    sales = [
        sale(net="1.50"),
        sale(net="2.00", day=3, event_ts=at(1, 23)),
        sale(net=None, channel=None),
        *[sale(status=status) for status in ("Completed", "refunded", None)],
    ]
    assert collect_sorted_rows(
        aggregate_daily_sales(make_fact_df(spark, sales)),
        "order_date",
        "channel",
        "orders",
        "net_revenue",
    ) == [
        (jan(1), None, 1, None),
        (jan(1), "web", 2, Decimal("3.50")),
    ]
