"""Reconstruct history from a snapshot feed's daily deliveries. Silver exposes only the latest snapshot.

Each dated delivery is that day's snapshot. Within it, rows with null ids are dropped and duplicate ids keep only
their first row. Each member then has at most one row per calendar day, so per-member window partitions are small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from tillhouse.feeds import CUSTOMER, Feed
from tillhouse.functions.numbers import money_sum
from tillhouse.functions.times import dates_between
from tillhouse.operators.deliveries import (
    Load,
    select_current_loads,
    collect_deliveries,
    rows_of,
)
from tillhouse.operators.sales import with_order_columns
from tillhouse.sources.inline import create_inline_df


class SnapshotHistory:
    """The daily snapshots in one feed's bronze table."""

    def __init__(self, bronze: DataFrame, feed: Feed):
        self._bronze = bronze
        self._feed = feed
        self._deliveries = list(collect_deliveries({feed.name: bronze})[feed.name])
        self._dated = sorted(load for load in self._deliveries if load.day)
        dates = [load.day for load in self._dated]
        date_rows = zip(dates, [None, *dates], [*dates[1:], None])
        self._calendar = create_inline_df(
            bronze.sparkSession, date_rows, "day string, before string, after string"
        )
        self._calendar = self._calendar.selectExpr(
            "date(day) AS _file_date",
            "date(before) AS previous_date",
            "date(after) AS next_date",
        )

    def current(self, columns: Sequence[str]) -> DataFrame:
        """Return ``columns`` for each member in the current snapshot."""
        return self._members(
            select_current_loads(self._deliveries, self._feed), columns
        ).drop("_file_date")

    def daily(self, columns: Sequence[str]) -> DataFrame:
        """Return ``columns`` for each member and snapshot date (``_file_date``)."""
        return self._members(self._dated, columns)

    def in_force(self, df: DataFrame, date_col: str) -> DataFrame:
        """Add ``_file_date``, the latest snapshot date on or before each row's ``date_col``, or null if there is none.

        Each snapshot date is exploded into the days it covers, which turns the as-of join into an equi-join
        against a lookup table with one row per calendar day.
        """
        latest_date = lit(self._dated[-1].day if self._dated else None).cast("date")
        end_date = coalesce(date_sub("next_date", 1), "_file_date")
        covered_dates = dates_between(col("_file_date"), end_date)
        date_lookup_df = self._calendar.select(
            "_file_date", explode(covered_dates).alias("_day")
        )
        capped_date = when(col(date_col) > latest_date, latest_date).otherwise(
            col(date_col)
        )
        return (
            df.withColumn("_day", capped_date)
            .join(broadcast(date_lookup_df), "_day", "left")
            .drop("_day")
        )

    def changes(self) -> DataFrame:
        """Return the members ``added``, ``removed`` or ``changed`` between consecutive snapshots."""
        tracked_cols = [
            name
            for name in self._feed.column_names
            if name not in (self._feed.member_id, "snapshot_date")
        ]
        diff_sql = ", ".join(
            f"if(before.{name} <=> {name}, NULL, '{name}')" for name in tracked_cols
        )
        events_sql = f"""stack(2,
            _file_date, previous_date, if(stayed, 'changed', 'added'), if(stayed, concat_ws(',', {diff_sql}), NULL),
            if(stays, NULL, next_date), _file_date, 'removed', NULL
        ) AS (day, previous_day, change_kind, changed_columns)"""
        return (
            self._with_neighbours(tracked_cols)
            .selectExpr(self._feed.member_id, events_sql)
            .where(
                "day IS NOT NULL AND previous_day IS NOT NULL AND changed_columns IS DISTINCT FROM ''"
            )
            .selectExpr(
                f"'{self._feed.name}' AS feed",
                "day AS _file_date",
                f"{self._feed.member_id} AS member_id",
                "previous_day AS previous_date",
                "change_kind",
                "changed_columns",
            )
        )

    def periods(self, columns: Sequence[str]) -> DataFrame:
        """Build SCD Type 2 history: one row per member and run of consecutive snapshots with unchanged ``columns``.

        ``valid_to`` is exclusive, and null for the current period. A day without a snapshot does not close a
        period, but a member's absence from a snapshot does.
        """
        running_window = Window.partitionBy(self._feed.member_id).orderBy("_file_date")
        period_start = expr("if(stayed AND before = now, NULL, _file_date)")
        return (
            self._with_neighbours(columns)
            .withColumn("valid_from", F.max(period_start).over(running_window))
            .where("NOT (stays AND after = now)")
            .selectExpr(
                self._feed.member_id, "valid_from", "next_date AS valid_to", *columns
            )
        )

    def _members(self, loads: Sequence[Load], columns: Sequence[str]) -> DataFrame:
        key_cols = [self._feed.member_id, "_file_date"]
        first_row = min_by(struct(*columns), "_src_row_number").alias("first_row")
        snapshots_df = rows_of(self._bronze, loads).dropna(
            subset=[self._feed.member_id]
        )
        return (
            snapshots_df.groupBy(*key_cols)
            .agg(first_row)
            .select(*key_cols, "first_row.*")
        )

    def _with_neighbours(self, columns: Sequence[str]) -> DataFrame:
        """Return daily member rows with their lag (``before``), current (``now``) and lead (``after``) values.

        ``stayed`` and ``stays`` flag whether the member is in the previous and next snapshot, respectively.
        """
        window_sql = f"OVER (PARTITION BY {self._feed.member_id} ORDER BY _file_date)"
        struct_sql = f"struct({', '.join(columns)})"
        return (
            self.daily(columns)
            .join(broadcast(self._calendar), "_file_date")
            .selectExpr(
                "*",
                f"{struct_sql} AS now",
                f"lag({struct_sql}) {window_sql} AS before",
                f"lead({struct_sql}) {window_sql} AS after",
                f"coalesce(lag(_file_date) {window_sql} = previous_date, false) AS stayed",
                f"coalesce(lead(_file_date) {window_sql} = next_date, false) AS stays",
            )
        )


def revenue_by_historical_and_current_tier(
    transactions_df: DataFrame, bronze_customers_df: DataFrame
) -> DataFrame:
    """Aggregate completed sales by the customer's loyalty tier on the sale date and the current tier used in gold.

    Sales are pre-aggregated per customer and snapshot before the customer joins, so a guest account contributes
    at most one row per day.
    """
    customer_history = SnapshotHistory(bronze_customers_df, CUSTOMER)
    historical_tiers_df = customer_history.daily(["tier"]).withColumnRenamed(
        "tier", "tier_at_sale"
    )
    current_tiers_df = customer_history.current(["tier"]).withColumnRenamed(
        "tier", "tier_now"
    )
    sales_df = (
        with_order_columns(transactions_df)
        .where("is_completed")
        .select("customer_id", "order_date", "net_amount")
    )
    return (
        customer_history.in_force(sales_df, "order_date")
        .groupBy("customer_id", "_file_date")
        .agg(count("*").alias("orders"), money_sum("net_amount").alias("net_revenue"))
        .join(historical_tiers_df, ["customer_id", "_file_date"], "left")
        .join(current_tiers_df, "customer_id", "left")
        .groupBy("tier_at_sale", "tier_now")
        .agg(
            F.sum("orders").alias("orders"),
            money_sum("net_revenue").alias("net_revenue"),
        )
    )
