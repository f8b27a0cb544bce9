"""Full and incremental builds of the silver views and gold tables."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, struct

from tillhouse.feeds import CAMPAIGN, CUSTOMER, FEEDS, PRODUCT, TRANSACTION, Feed
from tillhouse.functions.numbers import MONEY_TYPE, money_sum
from tillhouse.operators.deliveries import loaded_after, loaded_by, build_silver_layer
from tillhouse.operators.frames import union_all
from tillhouse.plans.daily_build import build_gold
from tillhouse.plans.environments import rebuild_sales
from tillhouse.plans.gold import (
    publish_silver,
    write_daily_sales,
    write_sales_fact,
    write_semantic_model,
)
from tillhouse.plans.incremental import label_changes, refresh_fact, upsert_daily_sales
from tillhouse.plans.serving import WarehouseReader, open_warehouse
from tillhouse.queries.common import (
    EARLIER_BUILD,
    create_scratch_table,
    create_scratch_warehouse,
    read_fact,
    read_silver,
    read_snapshots,
)
from tillhouse.sales_model import SALES
from tillhouse.session import run_concurrently
from tillhouse.sources.export import Export
from tillhouse.sources.inline import create_inline_df
from tillhouse.sources.warehouse import DAILY_SALES, FACT, NARRATIVE, SEMANTIC_MODEL


def silver_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of current transactions: per business day, the latest load of the path that sorts last."""
    return _publish_silver_view(spark, data_dir, TRANSACTION)


def silver_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of current customers: the latest load of the latest snapshot."""
    return _publish_silver_view(spark, data_dir, CUSTOMER)


def silver_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of current products: the latest load of the latest snapshot."""
    return _publish_silver_view(spark, data_dir, PRODUCT)


def silver_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of current campaigns: the latest load of the latest snapshot."""
    return _publish_silver_view(spark, data_dir, CAMPAIGN)


def _publish_silver_view(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return publish_silver(
        spark, feed, Export(spark, data_dir).relation(f"bronze_{feed.name}")
    )


def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the denormalized sales fact table."""
    return write_sales_fact(
        create_scratch_table(spark, FACT), read_silver(spark, data_dir)
    ).read()


def agg_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write completed sales by day, channel and category, and return them."""
    return write_daily_sales(
        create_scratch_table(spark, DAILY_SALES), read_fact(spark, data_dir, "category")
    ).read()


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily build on top of the stored summaries and report the result of each model and test."""
    export = Export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.gold(NARRATIVE).overwrite(export.table("stored_summaries"))
    bronze = {feed.name: export.relation(f"bronze_{feed.name}") for feed in FEEDS}
    return build_gold(warehouse, bronze=bronze).to_frame(spark)


def fct_sales_incremental(
    spark: SparkSession, data_dir: str, since: datetime = EARLIER_BUILD
) -> DataFrame:
    """Build the fact table as of ``since``, merge later loads, and report the merge action for each day."""
    transactions = Export(spark, data_dir).table("bronze_transaction")
    snapshots = read_snapshots(spark, data_dir)
    table = refresh_fact(
        create_scratch_table(spark, FACT), loaded_by(transactions, since), snapshots
    ).table
    merge_result = refresh_fact(table, loaded_after(transactions, since), snapshots)

    by_day_and_file = merge_result.table.read().groupBy("_file_date", "_src_file")
    totals = by_day_and_file.agg(
        count("*").alias("fact_rows"), money_sum("net_amount").alias("net_amount")
    )
    actions = create_inline_df(
        spark, merge_result.actions.items(), "day string, action string"
    )
    return totals.join(actions, expr("string(_file_date) <=> day")).select(
        "_file_date", "action", "_src_file", "fact_rows", "net_amount"
    )


def agg_daily_sales_upsert(
    spark: SparkSession, data_dir: str, since: datetime = EARLIER_BUILD
) -> DataFrame:
    """Build the aggregate as of ``since``, upsert later loads, and label each group with its change type."""
    transactions = Export(spark, data_dir).table("bronze_transaction")
    snapshots = read_snapshots(spark, data_dir)
    before = upsert_daily_sales(
        create_scratch_table(spark, DAILY_SALES),
        loaded_by(transactions, since),
        snapshots,
    )
    after = upsert_daily_sales(before, loaded_after(transactions, since), snapshots)
    return label_changes(before.read(), after.read())


def warehouse_second_session(
    spark: SparkSession, data_dir: str, first_build: datetime = EARLIER_BUILD
) -> DataFrame:
    """Read a warehouse from another session after a build, after further loads, and after the next build.

    The reader opens the warehouse once. Silver reflects each new load, while gold changes only after a build.
    """
    bronze = Export(spark, data_dir).bronze()
    warehouse = create_scratch_warehouse(spark)

    def append_bronze(load_filter: Callable[[DataFrame, datetime], DataFrame]) -> None:
        run_concurrently(
            spark,
            lambda name: warehouse.bronze(name).add(
                load_filter(bronze[name], first_build)
            ),
            bronze,
        )

    append_bronze(loaded_by)
    write_semantic_model(warehouse.gold(SEMANTIC_MODEL), SALES)
    rebuild_sales(warehouse, build_silver_layer(warehouse.bronze_layer()))
    reader = open_warehouse(spark.newSession(), warehouse.root)
    stage_metrics = [_read_stage_metrics(reader, "built")]
    append_bronze(loaded_after)
    stage_metrics.append(_read_stage_metrics(reader, "loaded"))
    rebuild_sales(warehouse, build_silver_layer(warehouse.bronze_layer()))
    return union_all([*stage_metrics, _read_stage_metrics(reader, "rebuilt")])


def _read_stage_metrics(reader: WarehouseReader, stage: str) -> DataFrame:
    counts_sql = ", ".join(
        f"(SELECT count(*) FROM silver_{feed.name}) AS silver_{feed.name}s"
        for feed in FEEDS
    )
    layer_totals = reader.sql(
        f"SELECT :stage AS stage, {counts_sql}, (SELECT count(*) FROM {FACT}) AS fact_rows, "
        f"(SELECT CAST(sum(net_revenue) AS {MONEY_TYPE}) FROM {DAILY_SALES}) AS aggregate_revenue",
        {"stage": stage},
    )
    revenue = reader.metrics().query(["net_revenue"]).scalar().cast(MONEY_TYPE)
    formatted_kpis = (
        reader.kpis().select(struct("orders_text", "net_revenue_text")).scalar()
    )
    return layer_totals.withColumns(
        {"metric_revenue": revenue, "texts": formatted_kpis}
    ).selectExpr("* EXCEPT (texts)", "texts.*")
