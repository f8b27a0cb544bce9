"""Hourly order forecasts: a typical total for each weekday, allocated across channels and hours."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    log1p,
    percentile,
)

from tillhouse.functions.times import dates_between
from tillhouse.operators.sales import with_order_columns
from tillhouse.sources.scratch import materialize

# Weight of a past day for a target weekday: full if they match, reduced if both are workdays or both weekend days.
_WEEKDAY_SIMILARITY_SQL = """CASE
    WHEN weekday(order_date) = weekday THEN 1
    WHEN (weekday(order_date) >= 5) = (weekday >= 5) THEN 0.2
    ELSE 0.005
END"""


def forecast_hourly_orders(
    transactions_df: DataFrame,
    start_date: date,
    horizon_days: int = 7,
    decay_days: int = 28,
) -> DataFrame:
    """Forecast completed orders per channel and hour for ``horizon_days`` from ``start_date``, alongside actuals.

    All history before ``start_date`` is used, with a recency weight that falls to half at ``decay_days`` and never
    reaches zero. Weekday totals are weighted medians, so a single promotion or outage does not skew the next week.
    """
    order_date = col("order_date")
    start = lit(start_date)
    hourly_df = materialize(
        with_order_columns(transactions_df)
        .where("is_completed AND event_ts IS NOT NULL AND channel IS NOT NULL")
        .groupBy("channel", "order_date", "order_hour")
        .agg(count("*").alias("orders"))
    )
    history_df = hourly_df.where(order_date < start)
    recency_weight = 1 / (1 + F.pow(datediff(start, order_date) / decay_days, 2))
    weighted_orders = F.sum(recency_weight * col("orders"))
    shares_df = history_df.groupBy("channel", "order_hour").agg(
        (weighted_orders / history_df.agg(weighted_orders).scalar()).alias("share")
    )
    grid_df = (
        history_df.select("channel")
        .distinct()
        .withColumn(
            "order_date",
            explode(dates_between(start, date_add(start, horizon_days - 1))),
        )
        .selectExpr(
            "*",
            "weekday(order_date) AS weekday",
            "explode(sequence(0, 23)) AS order_hour",
        )
    )
    return (
        grid_df.join(
            _estimate_weekday_totals(history_df, recency_weight), "weekday", "left"
        )
        .join(shares_df, ["channel", "order_hour"], "left")
        .join(hourly_df, ["channel", "order_date", "order_hour"], "left")
        .selectExpr(
            "channel",
            "order_date",
            "order_hour",
            "coalesce(orders, 0) AS actual_orders",
            "coalesce(typical * share, 0) AS forecast_orders",
        )
    )


def _estimate_weekday_totals(hourly_df: DataFrame, recency_weight: Column) -> DataFrame:
    """Estimate ``typical`` orders per weekday as a weighted median. Days with very few orders are down-weighted."""
    daily_totals_df = hourly_df.groupBy("order_date").agg(
        F.sum("orders").alias("total")
    )
    weight = ceil(
        1_000_000 * recency_weight * expr(_WEEKDAY_SIMILARITY_SQL) * log1p("total")
    )
    by_weekday = daily_totals_df.selectExpr(
        "*", "explode(sequence(0, 6)) AS weekday"
    ).groupBy("weekday")
    return by_weekday.agg(percentile("total", 0.5, weight).alias("typical"))
