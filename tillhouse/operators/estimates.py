"""Approximate distinct counts and quantiles using fixed-size sketches that are merged before any shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)

from tillhouse.feeds import LOAD_KEY_COLUMNS
from tillhouse.operators.sales import with_order_columns
from tillhouse.sources.inline import create_inline_df

# 2 ** 14 HyperLogLog registers give a standard error of 0.8 percent, in at most 8 KiB.
REGISTER_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
RANK_ACCURACY = 1_000

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def profile_loads(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each load and column."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            expr("count(*) AS row_count"),
            expr(f"count(*) - count(`{name}`) AS null_count"),
            hll_sketch_estimate(_hll_sketch(name)).alias("distinct_values"),
        )
        for name in columns
    ]
    return (
        bronze.groupBy(*LOAD_KEY_COLUMNS)
        .agg(array(*profiles).alias("profiles"))
        .select(*LOAD_KEY_COLUMNS, inline("profiles"))
    )


def buyers(transactions: DataFrame) -> DataFrame:
    """Count completed orders and approximate distinct buyers by day and channel, by each alone, and overall.

    Distinct counts are not additive, so the rollups merge the sketches from the finest ``grain``.
    """
    order_date = col("order_date")
    channel = col("channel")
    base_aggregates = (
        with_order_columns(transactions)
        .where("is_completed")
        .groupBy(order_date, channel)
        .agg(count("*").alias("orders"), _hll_sketch("customer_id").alias("sketch"))
    )
    grains = base_aggregates.selectExpr(
        """stack(4,
            'day_channel', order_date, channel, 'day', order_date, NULL, 'channel', NULL, channel, 'all', NULL, NULL
        ) AS (grain, order_date, channel)""",
        "orders",
        "sketch",
    )
    default_row = create_inline_df(
        transactions.sparkSession, [("all", 0)], "grain string, orders bigint"
    )
    return (
        grains.unionByName(default_row, allowMissingColumns=True)
        .groupBy("grain", order_date, channel)
        .agg(
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias("buyers"),
        )
    )


def order_value_quantiles(
    fact: DataFrame, quantiles: Mapping[str, float] = ORDER_VALUE_QUANTILES
) -> DataFrame:
    """Approximate quantiles of completed order values by channel and category. Each is a value that occurs."""
    estimates = percentile_approx("net_amount", list(quantiles.values()), RANK_ACCURACY)
    return (
        fact.where("is_completed AND net_amount IS NOT NULL")
        .groupBy("channel", "category")
        .agg(
            count("*").alias("orders"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def _hll_sketch(column: str) -> Column:
    # Hash first to support any column type and to keep the sketch from ignoring empty strings.
    return expr(
        f"hll_sketch_agg(if(`{column}` IS NULL, NULL, xxhash64(`{column}`)), {REGISTER_BITS})"
    )
