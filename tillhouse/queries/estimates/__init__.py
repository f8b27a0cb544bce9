"""Jobs that compute approximate aggregates and model predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import estimates
from tillhouse.operators.forecast import forecast_hourly_orders
from tillhouse.operators.risk import score_risk_since
from tillhouse.queries.common import read_fact, read_transactions
from tillhouse.sources.export import Export

# Columns whose profile reveals a corrupt or duplicated delivery.
PROFILED_COLUMNS = (
    "transaction_id",
    "event_ts",
    "customer_id",
    "product_id",
    "campaign_id",
    "net_amount",
    "channel",
    "status",
)

# Default start of the holdout period. Models are trained on the days before it.
FIRST_HOLDOUT_DAY = date(2026, 1, 25)


def approx_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for each transaction load."""
    return estimates.profile_loads(
        Export(spark, data_dir).table("bronze_transaction"), PROFILED_COLUMNS
    )


def approx_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and approximate distinct buyers by day and channel, including rollups."""
    return estimates.buyers(read_transactions(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The approximate median and tail of order values by channel and category."""
    return estimates.order_value_quantiles(read_fact(spark, data_dir, "category"))


def refund_cancel_risk(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_HOLDOUT_DAY
) -> DataFrame:
    """Predict the probability of a refund or cancellation for each sale on or after ``first_day``."""
    scored_df = score_risk_since(read_transactions(spark, data_dir), first_day)
    return scored_df.select("_src_file", "_src_row_number", "transaction_id", "risk")


def hourly_orders_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_HOLDOUT_DAY
) -> DataFrame:
    """Return one week of forecast and actual completed orders per channel and hour."""
    return forecast_hourly_orders(read_transactions(spark, data_dir), first_day)
