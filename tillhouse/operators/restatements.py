"""Measure how corrections, redelivered files and late-arriving events change previously reported figures."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    desc,
    expr,
    lit,
    row_number,
)

from tillhouse.feeds import LOAD_KEY_COLUMNS, TRANSACTION
from tillhouse.functions.numbers import MONEY_TYPE, money_sum, zero_if_null
from tillhouse.operators.deliveries import count_loads, filter_by_load_times
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookups import left_join_all
from tillhouse.operators.sales import if_completed, with_order_columns
from tillhouse.sources.scratch import materialize


def find_restated_sales(
    previous_fact: DataFrame, current_fact: DataFrame, before: date
) -> DataFrame:
    """Return the (day, category) groups earlier than ``before`` whose completed orders or revenue have changed."""
    sales = union_all(
        fact.where(col("is_completed") & (col("order_date") < lit(before))).selectExpr(
            "order_date", "category", "net_amount", f"{is_current} AS is_now"
        )
        for is_current, fact in ((False, previous_fact), (True, current_fact))
    )
    return (
        sales.groupBy("order_date", "category")
        .agg(
            expr("count_if(NOT is_now) AS orders_then"),
            expr("count_if(is_now) AS orders_now"),
            zero_if_null(money_sum(expr("if(is_now, NULL, net_amount)"))).alias(
                "net_then"
            ),
            zero_if_null(money_sum(expr("if(is_now, net_amount, NULL)"))).alias(
                "net_now"
            ),
        )
        .where("orders_then != orders_now OR net_then != net_now")
        .selectExpr("*", f"CAST(net_now - net_then AS {MONEY_TYPE}) AS net_change")
    )


def compare_daily_sales(
    before: DataFrame, after: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compare two versions of the daily aggregate side by side, rolled up to ``group_cols``."""
    sides = {"before": before, "after": after}
    sales = union_all(df.withColumn("side", lit(side)) for side, df in sides.items())
    return sales.groupBy(*group_cols).agg(
        *[
            expr(f"sum(if(side = '{side}', orders, 0)) AS orders_{side}")
            for side in sides
        ],
        *[
            money_sum(expr(f"if(side = '{side}', net_revenue, NULL)")).alias(
                f"net_{side}"
            )
            for side in sides
        ],
    )


def diff_corrected_transactions(bronze: DataFrame) -> DataFrame:
    """Return the transaction ids that each day's current load ``added``, ``removed`` or ``changed``.

    The current load is compared with the one it superseded. Each id's rows are compared as a multiset, by
    counting each distinct row on both sides, so the rows of a heavily skewed id are never collected in one task.
    """
    loads = _rank_loads(bronze).where("rivals > 1 AND place <= 2")
    compared_loads = materialize(
        loads.selectExpr(*LOAD_KEY_COLUMNS, "_file_date", "place = 1 AS is_after")
    )
    # Safe to collect: there are at most two of these loads per calendar day.
    load_times = [
        micros
        for (micros,) in compared_loads.selectExpr("unix_micros(_loaded_at)").collect()
    ]
    row_counts = (
        filter_by_load_times(bronze, load_times)
        .join(broadcast(compared_loads), list(LOAD_KEY_COLUMNS))
        .groupBy("_file_date", *TRANSACTION.column_names)
        .agg(
            expr("count_if(NOT is_after) AS before"),
            expr("count_if(is_after) AS after"),
        )
    )
    diffs = row_counts.groupBy("_file_date", "transaction_id").agg(
        expr("any(before != after) AS differs"),
        *[expr(f"sum({side}) AS rows_{side}") for side in ("before", "after")],
        *[
            money_sum(expr(f"net_amount * nullif({side}, 0)")).alias(f"net_{side}")
            for side in ("before", "after")
        ],
    )
    return diffs.where("differs").selectExpr(
        "_file_date",
        "transaction_id",
        "CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'changed' END AS change_kind",
        "rows_before",
        "rows_after",
        "net_before",
        "net_after",
    )


def find_ids_missing_from_silver(bronze: DataFrame) -> DataFrame:
    """Return the latest record for each transaction id that is in bronze but not in silver.

    ``reason`` is ``withdrawn`` if a later load of the same file dropped the id, or ``file_lost`` if its file
    was superseded by another file.
    """
    loads = materialize(
        _rank_loads(bronze).select(*LOAD_KEY_COLUMNS, "place", "is_best_file")
    )
    records = _join_load_metadata(bronze.where("transaction_id IS NOT NULL"), loads)
    current_ids = records.where("place = 1").select("transaction_id")
    latest_record = "max(struct(_loaded_at, _src_file, _src_row_number, is_best_file, status, net_amount)) AS last"
    return (
        records.where("place > 1")
        .groupBy("transaction_id")
        .agg(expr(latest_record))
        .join(current_ids.distinct(), "transaction_id", "left_anti")
        .selectExpr(
            "transaction_id",
            "if(last.is_best_file, 'withdrawn', 'file_lost') AS reason",
            *[f"last.{name}" for name in (*LOAD_KEY_COLUMNS, "status", "net_amount")],
        )
    )


def compute_event_lateness(transactions: DataFrame) -> DataFrame:
    """Aggregate current transactions by file date, order date and source file, with their lateness in days."""
    return (
        with_order_columns(transactions)
        .groupBy(
            "_file_date",
            "order_date",
            "_src_file",
            datediff("_file_date", "order_date").alias("days_late"),
        )
        .agg(
            count("*").alias("transactions"),
            money_sum(if_completed("net_amount")).alias("net_revenue"),
        )
    )


def find_stale_summaries(summaries: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the days that have gained or lost transactions since their summary was generated.

    Each day is summarized only once, so these are the summaries a refresh could change. The rows current at generation
    time and now are compared as multisets: ``rows_added`` and ``rows_withdrawn`` count the difference in each
    direction. An updated sale counts once in each, and reloading identical rows counts in neither.
    """
    loads = materialize(_rank_loads(bronze))
    # A load is current from its load time until the first higher-ranked load for the same day arrives.
    higher_ranked = (
        Window.partitionBy("_file_date")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    validity_periods = loads.select(
        *LOAD_KEY_COLUMNS, F.min("_loaded_at").over(higher_ranked).alias("displaced_at")
    )
    was_current = "_loaded_at <= generated_at AND generated_at < displaced_at"
    is_new = "generated_at < _loaded_at AND displaced_at IS NULL"
    # There is one summary per calendar day, so the dates and timestamps are small enough to broadcast.
    return (
        with_order_columns(_join_load_metadata(bronze, materialize(validity_periods)))
        .join(broadcast(summaries.select("order_date", "generated_at")), "order_date")
        .withColumn(
            "change", expr(f"CASE WHEN {is_new} THEN 1 WHEN {was_current} THEN -1 END")
        )
        .where("change IS NOT NULL")
        .groupBy("order_date", "generated_at", *TRANSACTION.column_names)
        .agg(F.sum("change").alias("change"))
        .groupBy("order_date", "generated_at")
        .agg(
            expr("sum(greatest(change, 0)) AS rows_added"),
            expr("sum(greatest(-change, 0)) AS rows_withdrawn"),
        )
        .where("rows_added + rows_withdrawn > 0")
    )


def _join_load_metadata(bronze: DataFrame, loads: DataFrame) -> DataFrame:
    """Join load metadata onto each bronze row, without shuffling a whole load to a single task."""
    path_col, loaded_at_col = LOAD_KEY_COLUMNS
    return left_join_all(
        bronze, {loaded_at_col: loads}, spread_by=["_src_row_number"], scope=[path_col]
    )


def _rank_loads(bronze: DataFrame) -> DataFrame:
    day_window = Window.partitionBy("_file_date")
    return count_loads({TRANSACTION.name: bronze}).withColumns(
        {
            "place": row_number().over(
                day_window.orderBy(*map(desc, LOAD_KEY_COLUMNS))
            ),
            "rivals": count("*").over(day_window),
            "is_best_file": col("_src_file") == F.max("_src_file").over(day_window),
        }
    )
