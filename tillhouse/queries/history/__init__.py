"""Reports on history retained in bronze but not in gold: loads, corrections, late events and earlier snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import CUSTOMER, SNAPSHOT_FEEDS
from tillhouse.operators import provenance, restatements
from tillhouse.operators.build_replay import replay_builds
from tillhouse.operators.deliveries import loaded_by, build_silver_layer
from tillhouse.operators.frames import union_all
from tillhouse.operators.sales import fact_columns, sales_fact
from tillhouse.operators.snapshots import (
    SnapshotHistory,
    revenue_by_historical_and_current_tier,
)
from tillhouse.queries.common import EARLIER_BUILD, read_fact, read_transactions
from tillhouse.sources.export import Export


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows per file, checksum and load, and flag the loads that silver uses."""
    return provenance.classify_loads(Export(spark, data_dir).bronze())


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's landing-to-bronze latency against the two-minute target."""
    return provenance.compute_load_latency(Export(spark, data_dir).bronze())


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per feed and business day, whether the file was on time for the daily build, late or missing."""
    return provenance.build_arrival_calendar(Export(spark, data_dir).bronze())


def check_delivery_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery's row count with the previous week's to detect truncated or duplicated files."""
    return provenance.compare_delivery_volumes(Export(spark, data_dir).bronze())


def outdated_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale summaries: those whose day has had transactions added or removed since they were generated."""
    reader = Export(spark, data_dir)
    return restatements.find_stale_summaries(
        reader.table("stored_summaries"), reader.table("bronze_transaction")
    )


def daily_build_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the state of gold after each daily build, with the number of newly summarised days."""
    return replay_builds(Export(spark, data_dir).bronze())


def gold_restatement(
    spark: SparkSession, data_dir: str, build_time: datetime = EARLIER_BUILD
) -> DataFrame:
    """Report, by category, how the completed days reported at ``build_time`` have since been restated."""
    bronze_as_of = {
        name: loaded_by(df, build_time)
        for name, df in Export(spark, data_dir).bronze().items()
    }
    baseline_df = sales_fact(build_silver_layer(bronze_as_of), fact_columns("category"))
    return restatements.find_restated_sales(
        baseline_df, read_fact(spark, data_dir, "category"), before=build_time.date()
    )


def correction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that each corrected or resent delivery added, removed or changed."""
    return restatements.diff_corrected_transactions(
        Export(spark, data_dir).table("bronze_transaction")
    )


def shadowed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions present in bronze but missing from silver, with the reason."""
    return restatements.find_ids_missing_from_silver(
        Export(spark, data_dir).table("bronze_transaction")
    )


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each reporting day's sales by source delivery and report how late they arrived."""
    return restatements.compute_event_lateness(read_transactions(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers, products and campaigns added, removed or changed between consecutive snapshots."""
    reader = Export(spark, data_dir)
    return union_all(
        SnapshotHistory(reader.table(f"bronze_{feed.name}"), feed).changes()
        for feed in SNAPSHOT_FEEDS
    )


def customer_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods (SCD Type 2) of each customer's tier, state and city."""
    customer_history = SnapshotHistory(
        Export(spark, data_dir).table("bronze_customer"), CUSTOMER
    )
    return customer_history.periods(["tier", "state", "city"])


def revenue_by_tier_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the revenue that gold reattributes by using the current loyalty tier instead of the tier at sale time."""
    customers_df = Export(spark, data_dir).table("bronze_customer")
    return revenue_by_historical_and_current_tier(
        read_transactions(spark, data_dir), customers_df
    )
