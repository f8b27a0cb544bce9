"""Gold layer: the denormalized sales fact table and its daily aggregate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillhouse.feeds import SNAPSHOT_FEEDS, TRANSACTION
from tillhouse.functions.numbers import money_sum
from tillhouse.operators.deliveries import Silver
from tillhouse.operators.lookups import (
    LookupLimits,
    estimate_fixed_row_bytes,
    left_join_all,
    find_duplicate_key_rows,
)

COMPLETED = "completed"
REFUNDED_OR_CANCELLED = ("refunded", "cancelled")

# Fact table columns, in output order.
FACT_COLUMNS = (
    "transaction_id",
    "event_ts",
    "order_date",
    "order_hour",
    "status",
    "is_completed",
    "channel",
    "payment_method",
    "currency",
    "customer_id",
    "customer_tier",
    "customer_state",
    "customer_city",
    "product_id",
    "sku",
    "brand",
    "category",
    "subcategory",
    "product_name",
    "campaign_id",
    "campaign_name",
    "quantity",
    "unit_price",
    "unit_cost",
    "discount_pct",
    "gross_amount",
    "net_amount",
    "margin_amount",
    "_file_date",
    "_src_file",
)

# Dimension attributes supplied by each snapshot feed, as fact column -> source column.
ATTRIBUTES = {
    "customer": {
        "customer_tier": "tier",
        "customer_state": "state",
        "customer_city": "city",
    },
    "product": {
        name: name
        for name in ("sku", "brand", "category", "subcategory", "product_name")
    },
    "campaign": {"campaign_name": "campaign_name"},
}

# Columns that distinguish bronze rows sharing a hot key, used for salting.
ROW_KEY_COLUMNS = ("_loaded_at", "_src_row_number")

DAILY_GRAIN = ("order_date", "channel", "category")
DAILY_MEASURES = ("orders", "units", "gross_revenue", "net_revenue", "margin")


def fact_columns(*attributes: str) -> list[str]:
    """Return the fact table columns, excluding snapshot attributes not listed in ``attributes``."""
    excluded = {
        name for feed_attributes in ATTRIBUTES.values() for name in feed_attributes
    } - set(attributes)
    return [name for name in FACT_COLUMNS if name not in excluded]


def with_order_columns(transactions: DataFrame) -> DataFrame:
    """Add the ``order_date`` and ``order_hour`` reporting columns and the ``is_completed`` flag."""
    return transactions.selectExpr(
        "*",
        "date(event_ts) AS order_date",
        "hour(event_ts) AS order_hour",
        f"status = '{COMPLETED}' AS is_completed",
    )


def if_completed(amount_col: str) -> Column:
    """Return ``amount_col`` for completed rows and null otherwise."""
    return expr(f"if(is_completed, {amount_col}, NULL)")


def sales_fact(
    silver: Silver,
    columns: Sequence[str] = FACT_COLUMNS,
    limits: LookupLimits = LookupLimits(),
) -> DataFrame:
    """Enrich all current transactions, of any status, with the current customer, product and campaign attributes.

    Rows with a null or unmatched key are kept with null attributes, and duplicate snapshot keys fan out rows.
    Amounts are passed through unchanged. Selecting fewer ``columns`` returns the same rows at lower cost.

    Snapshots within ``limits`` are broadcast. Larger ones use a shuffle join, salting hot keys such as a guest
    account.
    """
    dimensions, size_estimates = {}, {}
    for feed in SNAPSHOT_FEEDS:
        join_key = [*silver.scope, feed.member_id]
        row_count = silver.row_counts[feed.name]
        attribute_exprs = [
            f"{source} AS {name}"
            for name, source in ATTRIBUTES[feed.name].items()
            if name in columns
        ]
        dimensions[feed.member_id] = silver[feed.name].selectExpr(
            *join_key, *attribute_exprs
        )
        if not attribute_exprs and row_count > limits.few_rows:
            # With no attributes selected, only duplicate keys affect the result, and there are normally none.
            dimensions[feed.member_id] = find_duplicate_key_rows(
                dimensions[feed.member_id], join_key
            )
        elif not attribute_exprs and not silver.scope:
            size_estimates[feed.member_id] = row_count * estimate_fixed_row_bytes(
                len(join_key)
            )
    transactions = with_order_columns(silver[TRANSACTION.name])
    fact = left_join_all(
        transactions, dimensions, ROW_KEY_COLUMNS, silver.scope, limits, size_estimates
    )
    return fact.selectExpr(*silver.scope, *columns)


def aggregate_daily_sales(
    fact: DataFrame, extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate completed sales by day, channel, product category and any ``extra_group_cols``."""
    return (
        fact.where("is_completed")
        .groupBy(*extra_group_cols, *DAILY_GRAIN)
        .agg(
            count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            money_sum("gross_amount").alias("gross_revenue"),
            money_sum("net_amount").alias("net_revenue"),
            money_sum("margin_amount").alias("margin"),
        )
    )


def combine_daily_sales(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial daily aggregates computed from disjoint sets of transactions."""
    return partial_aggregates.groupBy(*DAILY_GRAIN).agg(
        *[F.sum(count_col).alias(count_col) for count_col in ("orders", "units")],
        *[
            money_sum(amount_col).alias(amount_col)
            for amount_col in ("gross_revenue", "net_revenue", "margin")
        ],
    )
