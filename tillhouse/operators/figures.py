"""Daily sales metrics. These are the only numbers that summaries may quote.

Every public function takes ``group_cols``, extra grouping columns that identify each daily time series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.functions.numbers import money_sum, percentage, rounded_ratio
from tillhouse.operators.sales import REFUNDED_OR_CANCELLED, if_completed

# Dimensions whose top value is reported in a summary.
RANKED_DIMENSIONS = ("channel", "category")

# Numeric columns returned by ``compute_daily_metrics``.
METRIC_COLUMNS = (
    "orders",
    "net_revenue",
    "margin_pct",
    "refund_cancel_pct",
    *[f"top_{dim}_{metric}" for dim in RANKED_DIMENSIONS for metric in ("net", "aov")],
)

# Sort key whose minimum is the top row: net descending, then value ascending, with nulls last in both.
_RANK_KEY_SQL = "struct(net IS NULL, -net, val IS NULL, val, net, orders)"


def day_totals(fact_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute completed ``orders``, ``net_revenue``, ``margin_pct`` and ``refund_cancel_pct`` per non-null date.

    A day with no completed sales still gets a row, with zero revenue and a null margin.
    """
    daily_df = _tally(
        fact_df.where("order_date IS NOT NULL"), [*group_cols, "order_date"]
    )
    return daily_df.select(*group_cols, "order_date", *_total_metrics())


def dimension_totals(
    daily_sales_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Roll up daily sales by channel and by category, in long format: ``dim``, ``val``, ``net``, ``orders``."""
    return (
        _unpivot_dimensions(daily_sales_df)
        .groupBy(*group_cols, "order_date", "dim", "val")
        .agg(money_sum("net_revenue").alias("net"), F.sum("orders").alias("orders"))
    )


def top_per_day(totals_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the top ``dimension_totals`` row per non-null date and dimension, with its average order value ``aov``."""
    group_keys = [*group_cols, "order_date", "dim"]
    top_df = (
        totals_df.where("order_date IS NOT NULL")
        .groupBy(*group_keys)
        .agg(expr(f"min({_RANK_KEY_SQL}) AS best"))
    )
    return top_df.select(
        *group_keys, "best.val", "best.net", _average_order_value("best").alias("aov")
    )


def compute_daily_metrics(
    fact_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``day_totals`` and ``top_per_day`` metrics in one fact table scan, one row per non-null date.

    Adds ``top_<dim>``, ``top_<dim>_net`` and ``top_<dim>_aov`` for each ranked dimension.
    """
    return compute_metrics_from_aggregates(
        compute_daily_aggregates(fact_df, group_cols), group_cols
    )


def compute_daily_aggregates(
    fact_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """The counts and sums per day, channel and category from which all of a day's figures follow."""
    return _tally(fact_df, [*group_cols, "order_date", *RANKED_DIMENSIONS])


def compute_metrics_from_aggregates(
    aggregates_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute daily metrics from the union of any number of ``compute_daily_aggregates`` results."""
    group_keys = [*group_cols, "order_date"]
    dated_df = aggregates_df.where("order_date IS NOT NULL")
    dim_totals_df = (
        _unpivot_dimensions(dated_df)
        .groupBy(*group_keys, "dim", "val")
        .agg(*_rollup_aggregates("true"))
    )
    daily_df = dim_totals_df.groupBy(*group_keys).agg(
        # Every dimension sums to the daily total, so use only one to avoid double counting.
        *_rollup_aggregates(f"dim = '{RANKED_DIMENSIONS[0]}'"),
        *[
            expr(
                f"min({_RANK_KEY_SQL}) FILTER (WHERE dim = '{dim}' AND orders > 0) AS {dim}"
            )
            for dim in RANKED_DIMENSIONS
        ],
    )
    top_cols = [
        column
        for dim in RANKED_DIMENSIONS
        for column in (
            expr(f"{dim}.val AS top_{dim}"),
            expr(f"{dim}.net AS top_{dim}_net"),
            _average_order_value(dim).alias(f"top_{dim}_aov"),
        )
    ]
    return daily_df.select(*group_keys, *_total_metrics(), *top_cols)


def _tally(fact_df: DataFrame, grain: Sequence[str]) -> DataFrame:
    return fact_df.groupBy(*grain).agg(
        expr("count(*) AS transactions"),
        expr("count_if(is_completed) AS orders"),
        expr(f"count_if(status IN {REFUNDED_OR_CANCELLED}) AS fell_through"),
        money_sum(if_completed("net_amount")).alias("net"),
        money_sum(if_completed("margin_amount")).alias("margin"),
    )


def _rollup_aggregates(condition: str) -> list[Column]:
    count_cols = ("transactions", "orders", "fell_through")
    amount_cols = ("net", "margin")
    return [
        *[expr(f"sum(if({condition}, {name}, NULL)) AS {name}") for name in count_cols],
        *[
            money_sum(expr(f"if({condition}, {name}, NULL)")).alias(name)
            for name in amount_cols
        ],
    ]


def _total_metrics() -> list[Column]:
    # Non-completed rows count as 0, so a sum is null only if every row is completed and has a null amount.
    net, margin = (
        f"coalesce({name}, if(transactions > orders, 0, NULL))"
        for name in ("net", "margin")
    )
    return [
        col("orders"),
        expr(f"{net} AS net_revenue"),
        percentage(margin, net).alias("margin_pct"),
        percentage("fell_through", "transactions")
        .cast("decimal(4,1)")
        .alias("refund_cancel_pct"),
    ]


def _unpivot_dimensions(df: DataFrame) -> DataFrame:
    return df.unpivot(
        [name for name in df.columns if name not in RANKED_DIMENSIONS],
        list(RANKED_DIMENSIONS),
        "dim",
        "val",
    )


def _average_order_value(struct_col: str) -> Column:
    return rounded_ratio(f"{struct_col}.net", f"{struct_col}.orders", 2)
