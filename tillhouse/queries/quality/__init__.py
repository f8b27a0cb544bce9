"""Data quality checks and reconciliations for the silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import TRANSACTION
from tillhouse.operators import quality
from tillhouse.operators.figures import compute_daily_metrics
from tillhouse.operators.narrative import validate_quoted_numbers
from tillhouse.operators.semantic import SemanticView
from tillhouse.plans.gold import write_daily_sales, write_sales_fact
from tillhouse.queries.common import (
    create_scratch_warehouse,
    read_fact,
    read_silver,
    read_snapshots,
    read_transactions,
)
from tillhouse.sales_model import ACCEPTED_VALUES, SALES
from tillhouse.sources.export import Export
from tillhouse.sources.warehouse import DAILY_SALES, FACT


def check_transaction_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs in the fact table."""
    return quality.find_duplicate_transaction_ids(read_fact(spark, data_dir))


def check_transaction_id_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with a null transaction ID, along with their source file."""
    null_id_rows = quality.find_null_rows(read_fact(spark, data_dir), "transaction_id")
    return null_id_rows.select(
        "_src_file", "event_ts", "customer_id", "product_id", "status", "net_amount"
    )


def check_snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the current snapshots."""
    return quality.find_snapshot_key_violations(read_snapshots(spark, data_dir))


def check_missing_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, product and campaign foreign keys in sales that have no match in the current snapshots."""
    return quality.find_orphaned_foreign_keys(read_silver(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact table values outside ``ACCEPTED_VALUES``, which filters and metrics would miss."""
    return quality.find_unaccepted_values(
        read_fact(spark, data_dir, *ACCEPTED_VALUES), ACCEPTED_VALUES
    )


def check_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source amounts that are inconsistent with their row's quantity, price, discount or cost."""
    return quality.find_amount_violations(read_transactions(spark, data_dir))


def check_narrative_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every number in the stored summaries against the current fact table."""
    summaries = Export(spark, data_dir).table("stored_summaries")
    return validate_quoted_numbers(
        summaries, compute_daily_metrics(read_fact(spark, data_dir, "category"))
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold tables and reconcile row counts and revenue across all layers from silver to the dashboard."""
    warehouse = create_scratch_warehouse(spark)
    silver = read_silver(spark, data_dir)
    fact = write_sales_fact(warehouse.gold(FACT), silver).read()
    daily_sales = write_daily_sales(warehouse.gold(DAILY_SALES), fact).read()
    return quality.reconcile_totals(
        silver[TRANSACTION.name], fact, daily_sales, SemanticView(SALES, fact)
    )
