"""Jobs that compute the sales dashboard's panels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import dashboard
from tillhouse.operators.dashboard import Selection
from tillhouse.plans.gold import write_sales_fact
from tillhouse.plans.serving import WarehouseReader
from tillhouse.queries.common import create_scratch_warehouse, read_fact, read_silver
from tillhouse.sources.export import Export
from tillhouse.sources.warehouse import FACT

OWN_CHANNELS_IN_MID_JANUARY = Selection(
    first_day=date(2026, 1, 5),
    last_day=date(2026, 1, 25),
    channels=("web", "mobile_app", "in_store"),
    statuses=("completed", "refunded"),
)


def dashboard_page(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = OWN_CHANNELS_IN_MID_JANUARY,
) -> DataFrame:
    """Write the gold fact table, then query it for the KPIs and five charts filtered by ``selection``."""
    warehouse = create_scratch_warehouse(spark)
    write_sales_fact(warehouse.gold(FACT), read_silver(spark, data_dir))
    return WarehouseReader(warehouse).page(selection)


def dashboard_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return orders, revenue, margin and average order value as numbers and as formatted strings."""
    return dashboard.kpis(selection.of(read_fact(spark, data_dir)))


def dashboard_top_products(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the top ten products by net revenue."""
    return dashboard.top_products(
        selection.of(read_fact(spark, data_dir, "product_name", "brand", "category"))
    )


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates, channels and statuses available as filter values."""
    return dashboard.filter_options(read_fact(spark, data_dir))


def gold_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row count and latest event time."""
    return dashboard.freshness(read_fact(spark, data_dir))


def narrative_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily summaries, newest first, or an empty DataFrame if the table does not exist."""
    return dashboard.build_summary_feed(
        Export(spark, data_dir).table("stored_summaries", missing_ok=True)
    )
