"""Data quality checks for the silver and gold layers. Most return the failing rows, so an empty result is a pass."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, size, struct, when

from tillhouse.feeds import SNAPSHOT_FEEDS, TRANSACTION
from tillhouse.functions.numbers import MONEY_TYPE, money_sum
from tillhouse.operators import dashboard
from tillhouse.operators.deliveries import Silver
from tillhouse.operators.frames import union_all
from tillhouse.operators.semantic import SemanticView

# SQL expression for the expected value of each amount column, derived from other columns in the same row.
AMOUNT_RULES = {
    "gross_amount": "quantity * unit_price",
    "net_amount": "round(gross_amount * (1 - discount_pct), 2)",
    "margin_amount": "net_amount - quantity * unit_cost",
}
AMOUNT_TOLERANCE = "0.01"

# Reconciliation check name -> (expected total, actual total).
RECONCILIATIONS = {
    "fact_rows": ("silver_rows", "fact_rows"),
    "aggregate_revenue": ("fact_revenue", "aggregate_revenue"),
    "aggregate_orders": ("fact_orders", "aggregate_orders"),
    "semantic_revenue": ("fact_revenue", "semantic_revenue"),
    "dashboard_revenue": ("fact_revenue", "dashboard_revenue"),
    "dashboard_orders": ("fact_orders", "dashboard_orders"),
}


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.where(col(column).isNull())


def count_key_violations(
    df: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``row_count``), null-key rows (``null_keys``) and duplicated keys (``repeated_keys``) in one pass.

    Returns one row per ``group_cols`` group, or a single row if no grouping is given.
    """
    key_counts = df.groupBy(*group_cols, key).agg(count("*").alias("copies"))
    return key_counts.groupBy(*group_cols).agg(
        expr("coalesce(sum(copies), 0) AS row_count"),
        expr(f"coalesce(sum(copies) FILTER (WHERE {key} IS NULL), 0) AS null_keys"),
        expr(f"count({key}) FILTER (WHERE copies > 1) AS repeated_keys"),
    )


def find_duplicate_transaction_ids(fact: DataFrame) -> DataFrame:
    """Return the duplicate transaction ids in the fact table, with their row and source file counts."""
    # Each file date has one current file, so counting dates counts files without shuffling long paths.
    # The set of dates per id is bounded, so collect_set is safe and avoids the second shuffle of a distinct count.
    file_count = size(collect_set(struct("_file_date"))).cast("bigint")
    grouped_by_id = fact.dropna(subset=["transaction_id"]).groupBy("transaction_id")
    return grouped_by_id.agg(
        count("*").alias("fact_rows"), file_count.alias("files")
    ).where("fact_rows > 1")


def find_snapshot_key_violations(silver: Silver) -> DataFrame:
    """Return null and duplicate ids in the current snapshots. A duplicate id fans out its sales in the fact table."""
    snapshot_keys = union_all(
        silver[feed.name].selectExpr(
            f"'{feed.name}' AS feed",
            f"{feed.member_id} AS member_id",
            "_src_row_number",
        )
        for feed in SNAPSHOT_FEEDS
    )
    return (
        snapshot_keys.groupBy("feed", "member_id")
        .agg(
            count("*").alias("copies"),
            F.min("_src_row_number").alias("first_row_number"),
        )
        .where("copies > 1 OR member_id IS NULL")
    )


def find_orphaned_foreign_keys(silver: Silver) -> DataFrame:
    """Return the transaction foreign keys that are missing from the current snapshots. Null keys are allowed."""
    stack_args = ", ".join(
        f"'{feed.name}', {feed.member_id}" for feed in SNAPSHOT_FEEDS
    )
    foreign_keys = (
        silver[TRANSACTION.name]
        .selectExpr(
            f"stack({len(SNAPSHOT_FEEDS)}, {stack_args}) AS (dimension, missing_id)",
            "net_amount",
        )
        .where("missing_id IS NOT NULL")
        .groupBy("dimension", "missing_id")
        .agg(
            count("*").alias("transactions"),
            money_sum("net_amount").alias("net_amount"),
        )
    )
    snapshot_keys = union_all(
        silver[feed.name].selectExpr(
            f"'{feed.name}' AS dimension", f"{feed.member_id} AS missing_id"
        )
        for feed in SNAPSHOT_FEEDS
    )
    return foreign_keys.join(
        snapshot_keys.distinct(), ["dimension", "missing_id"], "left_anti"
    )


def find_unaccepted_values(
    fact: DataFrame, accepted: Mapping[str, Collection[str]]
) -> DataFrame:
    """Return the non-null values outside each column's ``accepted`` list, with their row count and net amount."""
    invalid_cols = [
        when(~col(name).isin(*values), col(name)).alias(name)
        for name, values in accepted.items()
    ]
    return (
        fact.select("net_amount", *invalid_cols)
        .unpivot("net_amount", list(accepted), "column_name", "found_value")
        .where("found_value IS NOT NULL")
        .groupBy("column_name", "found_value")
        .agg(count("*").alias("fact_rows"), money_sum("net_amount").alias("net_amount"))
    )


def find_amount_violations(transactions: DataFrame) -> DataFrame:
    """Return one row per transaction and violated rule in ``AMOUNT_RULES``. Rules with a null input are skipped."""
    stack_args = ", ".join(
        f"'{name}', {name}, CAST({rule} AS decimal(34,2))"
        for name, rule in AMOUNT_RULES.items()
    )
    return transactions.selectExpr(
        "_src_file",
        "_src_row_number",
        "transaction_id",
        f"stack({len(AMOUNT_RULES)}, {stack_args}) AS (column_name, stated, expected)",
    ).where(f"abs(stated - expected) > {AMOUNT_TOLERANCE}")


def reconcile_totals(
    transactions: DataFrame, fact: DataFrame, daily_sales: DataFrame, view: SemanticView
) -> DataFrame:
    """Reconcile totals across silver, the fact table, the daily aggregate, the semantic layer and the dashboard."""
    layer_totals = [
        transactions.selectExpr("count(*) AS silver_rows"),
        fact.selectExpr(
            "count(*) AS fact_rows",
            "count_if(is_completed) AS fact_orders",
            "sum(if(is_completed, net_amount, NULL)) AS fact_revenue",
        ),
        daily_sales.selectExpr(
            "sum(orders) AS aggregate_orders", "sum(net_revenue) AS aggregate_revenue"
        ),
        view.query(["net_revenue"]).toDF("semantic_revenue"),
        dashboard.kpis(dashboard.Selection().of(fact)).selectExpr(
            "orders AS dashboard_orders", "net_revenue AS dashboard_revenue"
        ),
    ]
    totals = union_all(
        layer.selectExpr(
            f"explode(map({', '.join(_named_total_sql(name) for name in layer.columns)}))"
        )
        for layer in layer_totals
    ).selectExpr("map_from_entries(collect_list(struct(key, value))) AS total")
    checks = ", ".join(
        f"'{name}', total['{expected}'], total['{actual}']"
        for name, (expected, actual) in RECONCILIATIONS.items()
    )
    return totals.selectExpr(
        f"stack({len(RECONCILIATIONS)}, {checks}) AS (check_name, expected, actual)"
    ).selectExpr(
        "*",
        f"CAST(actual - expected AS {MONEY_TYPE}) AS difference",
        "actual = expected AS agrees",
    )


def _named_total_sql(name: str) -> str:
    return f"'{name}', CAST(coalesce({name}, 0) AS {MONEY_TYPE})"
