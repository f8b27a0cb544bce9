"""Sales dashboard queries over the sales fact table or a filtered subset of it."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    bround,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    when,
)

from tillhouse.errors import Refused
from tillhouse.functions.numbers import (
    MONEY_TYPE,
    money_sum,
    zero_if_null,
    percentage,
    rounded_ratio,
    format_thousands,
)
from tillhouse.operators.sales import COMPLETED
from tillhouse.sources.inline import create_inline_df

# Maps each chart's panel name to its (dimension column, measure).
CHARTS = {
    "day": ("order_date", "net_revenue"),
    "hour": ("order_hour", "net_revenue"),
    "category": ("category", "net_revenue"),
    "channel": ("channel", "orders"),
    "tier": ("customer_tier", "net_revenue"),
}
KPI_COLUMNS = ("orders", "net_revenue", "margin_pct", "avg_order_value")


class EmptySelectionError(Refused):
    """Raised when the user has deselected every channel or every status."""


@dataclass(frozen=True)
class Selection:
    """The user's dashboard filters. Defaults to completed sales across all dates and channels.

    Rows with a null date or channel are always excluded, as if every value were selected in a checkbox list.
    """

    first_day: date | None = None
    last_day: date | None = None
    channels: Collection[str] | None = None
    statuses: Collection[str] = (COMPLETED,)

    def __post_init__(self) -> None:
        if not self.statuses or (self.channels is not None and not self.channels):
            raise EmptySelectionError(
                "A selection needs one or more channels and one or more statuses"
            )

    def of(self, fact: DataFrame) -> DataFrame:
        """Apply the filters to ``fact``. Values are bound as literals, never interpolated into SQL."""
        order_date = col("order_date")
        channel = col("channel")
        predicate = order_date.isNotNull() & col("status").isin(*self.statuses)
        predicate &= (
            channel.isNotNull()
            if self.channels is None
            else channel.isin(*self.channels)
        )
        if self.first_day:
            predicate &= order_date >= lit(self.first_day)
        if self.last_day:
            predicate &= order_date <= lit(self.last_day)
        return fact.where(predicate)


def kpis(sales: DataFrame) -> DataFrame:
    """Return the KPIs as one row of numeric values and display strings. Empty input gives zeros."""
    totals = _with_kpis(sales.agg(*_total_aggregates()))
    return totals.select(
        "orders",
        "net_revenue",
        "margin",
        expr(
            "coalesce(try_divide(100 * double(margin), double(net_revenue)), 0) AS margin_pct"
        ),
        expr("coalesce(try_divide(double(net_revenue), orders), 0) AS avg_order_value"),
        format_thousands(col("orders")).alias("orders_text"),
        format_thousands(bround("net_revenue")).alias("net_revenue_text"),
        expr("CAST(margin_pct AS decimal(22,1)) || '%' AS margin_pct_text"),
        format_thousands(col("avg_order_value")).alias("avg_order_value_text"),
    )


def page(sales: DataFrame) -> DataFrame:
    """Compute the KPIs and all chart data in one scan, as ``panel``, ``label`` and ``amount``.

    The ``kpi`` panel comes first, and each chart is ordered by its own key, so hour 2 precedes hour 10.
    """
    keys = [key for key, _ in CHARTS.values()]
    default_row = create_inline_df(
        sales.sparkSession, [("kpi", 0)], "panel string, orders bigint"
    )
    panel_cases = " ".join(
        f"WHEN grouping({key}) = 0 THEN '{panel}'" for panel, (key, _) in CHARTS.items()
    )
    totals = (
        sales.groupBy(*keys)
        .agg(*_total_aggregates())
        .groupingSets([*[[key] for key in keys], []], *keys)
        .agg(expr(f"CASE {panel_cases} ELSE 'kpi' END AS panel"), *_rollup_aggregates())
        # Grouping sets produce no grand total for empty input, but the KPI panel must always be present.
        .unionByName(default_row, allowMissingColumns=True)
        .groupBy("panel", *keys)
        .agg(*_rollup_aggregates())
    )
    kpi_entries = ", ".join(f"'{name}', {name}" for name in KPI_COLUMNS)
    chart_cases = " ".join(
        f"WHEN '{panel}' THEN array(struct(string({key}) AS key, {measure} AS value))"
        for panel, (key, measure) in CHARTS.items()
    )
    is_kpi = col("panel") == "kpi"
    exploded = _with_kpis(totals, only=is_kpi).selectExpr(
        "*",
        f"posexplode(CASE panel {chart_cases} ELSE map_entries(map({kpi_entries})) END)",
    )
    panel_order = array_position(lit(["kpi", *CHARTS]), col("panel"))
    ordered = exploded.orderBy(panel_order, *map(asc_nulls_last, keys), "pos")
    return ordered.selectExpr(
        "panel", "col.key AS label", f"CAST(col.value AS {MONEY_TYPE}) AS amount"
    )


def top_products(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by net revenue. Ids that share a name, brand and category count as one product."""
    product_keys = ["product_name", "brand", "category"]
    sort_order = [desc_nulls_last("net_revenue"), *map(asc_nulls_last, product_keys)]
    top_sellers = (
        sales.groupBy(*product_keys)
        .agg(
            F.sum("quantity").alias("units"),
            money_sum("net_amount").alias("net_revenue"),
        )
        .orderBy(*sort_order)
        .limit(limit)
    )
    return top_sellers.select(
        row_number().over(Window.orderBy(*sort_order)).alias("position"), "*"
    )


def filter_options(fact: DataFrame) -> DataFrame:
    """Return the filter options: the first and last date, and the sorted channels and statuses, nulls last."""
    filter_values = (
        fact.select("order_date", "channel", "status").distinct().selectExpr("""stack(4,
                'channel', channel, NULL, 'status', status, NULL,
                'date_from', NULL, order_date, 'date_to', NULL, order_date
            ) AS (filter_name, label, day)""")
    )
    default_rows = create_inline_df(
        fact.sparkSession, [("date_from",), ("date_to",)], "filter_name string"
    )
    options = (
        filter_values.unionByName(default_rows, allowMissingColumns=True)
        .groupBy("filter_name", "label")
        .agg(
            expr(
                "coalesce(label, string(if(filter_name = 'date_to', max(day), min(day)))) AS option_value"
            )
        )
    )
    window = Window.partitionBy("filter_name").orderBy(asc_nulls_last("option_value"))
    return options.select(
        "filter_name", row_number().over(window).alias("position"), "option_value"
    )


def freshness(fact: DataFrame) -> DataFrame:
    """Return the gold row count (``n``) and ``latest`` event time, independent of the dashboard filters."""
    return fact.selectExpr("count(*) AS n", "max(event_ts) AS latest")


def build_summary_feed(summaries: DataFrame) -> DataFrame:
    """Number the daily summaries, newest first. With one row per day, an unpartitioned window is safe."""
    position = row_number().over(Window.orderBy(desc("order_date")))
    return summaries.select(position.alias("position"), "order_date", "summary")


def _total_aggregates() -> list[Column]:
    return [
        count("*").alias("orders"),
        money_sum("net_amount").alias("net_revenue"),
        money_sum("margin_amount").alias("margin"),
    ]


def _rollup_aggregates() -> list[Column]:
    return [
        F.sum("orders").alias("orders"),
        *[money_sum(name).alias(name) for name in ("net_revenue", "margin")],
    ]


def _with_kpis(totals: DataFrame, only: Column | None = None) -> DataFrame:
    """Fill null sums with 0 (on rows matching ``only``, if given) and add the display ratios, rounded half to even."""
    filled_sums = {name: zero_if_null(name) for name in ("net_revenue", "margin")}
    if only is not None:
        filled_sums = {
            name: when(only, filled).otherwise(col(name))
            for name, filled in filled_sums.items()
        }
    ratios = {
        "margin_pct": zero_if_null(percentage("margin", "net_revenue", half_even=True)),
        "avg_order_value": zero_if_null(
            rounded_ratio("net_revenue", "orders", 2, half_even=True)
        ),
    }
    return totals.withColumns({**filled_sums, **ratios})
