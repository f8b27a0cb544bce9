"""Daily summaries for store managers: fact lines, summary generation and validation of quoted numbers."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    posexplode,
    transform,
    when,
)

from tillhouse.functions.numbers import magnitude_text, money_sum, extract_numbers
from tillhouse.operators.figures import METRIC_COLUMNS, RANKED_DIMENSIONS
from tillhouse.operators.phrasing import (
    TextGenerator,
    extract_absolute_values,
    generate_text,
    contains_only_allowed_numbers,
    count_sentences,
)

# Templates for a day's verified facts, in output order. Placeholders are ``compute_daily_metrics`` columns.
FACT_LINES = (
    "Total: net revenue {net_revenue} AUD from {orders} completed orders; margin {margin_pct}%.",
    "Refunded or cancelled: {refund_cancel_pct}% of all transactions.",
    "Top channel: {top_channel} with {top_channel_net} AUD net revenue (average order {top_channel_aov} AUD).",
    "Top category: {top_category} with {top_category_net} AUD net revenue (average order {top_category_aov} AUD).",
)

# Fallback summary templates. Each sentence uses the first variant whose metrics are all non-null.
SUMMARY_SENTENCES = (
    (
        "Completed orders numbered {orders} and brought in {net_revenue} AUD at a margin of {margin_pct}%.",
        "Completed orders numbered {orders} and brought in {net_revenue} AUD.",
        "Completed orders numbered {orders}.",
    ),
    ("Refunds and cancellations made up {refund_cancel_pct}% of all transactions.",),
    (
        "The best channel{channel_name} took {top_channel_net} AUD at {top_channel_aov} AUD an order, and the "
        "best category{category_name} took {top_category_net} AUD at {top_category_aov} AUD an order.",
    ),
)

SUMMARY_INSTRUCTION = (
    "Below are the checked results of one trading day. Tell the store manager how it went, in three plain "
    "sentences that include the share of refunds and cancellations. Copy each figure as it stands, work out "
    "none of your own, and reply with the sentences alone."
)
BEST_CHANNEL_INSTRUCTION = "Below is each channel's net revenue. Name the strongest channel in a single sentence."


def fill(template: str) -> Column:
    """Render a template, replacing each ``{column}`` with its value. The result is null if any value is null."""
    parts = [
        (literal, f", string({column})" if column else "")
        for literal, column, *_ in Formatter().parse(template)
    ]
    return expr(
        f"concat({', '.join(f'{literal!r}{value}' for literal, value in parts)})"
    )


def fact_lines(metrics_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Render ``FACT_LINES`` for each ``compute_daily_metrics`` row, dropping lines that reference a null value."""
    lines_df = metrics_df.select(
        *group_cols, "order_date", posexplode(array(*map(fill, FACT_LINES)))
    )
    return lines_df.where("col IS NOT NULL").selectExpr(
        *group_cols, "order_date", "pos + 1 AS line_no", "col AS line"
    )


def format_fact_lines() -> Column:
    """Concatenate the fact lines of a ``compute_daily_metrics`` row into one string for the model prompt."""
    return concat_ws("\n", *map(fill, FACT_LINES))


def add_summaries(
    metrics_df: DataFrame, generator: TextGenerator | None = None
) -> DataFrame:
    """Add ``summary`` and ``phrased_by`` columns to the output of ``compute_daily_metrics``.

    A summary has at most three sentences, includes the refund and cancellation rate, and quotes only that day's metrics.
    """

    def is_valid(text: Column) -> Column:
        has_refund_rate = array_contains(
            extract_absolute_values(text), magnitude_text(col("refund_cancel_pct"))
        )
        return (
            has_refund_rate
            & contains_only_allowed_numbers(text, _absolute_metric_values())
            & (count_sentences(text) <= 3)
        )

    name_cols = {
        f"{dim}_name": _parenthesised_name(col(f"top_{dim}"))
        for dim in RANKED_DIMENSIONS
    }
    fallback = concat_ws(
        " ", *[coalesce(*map(fill, variants)) for variants in SUMMARY_SENTENCES]
    )
    summaries_df = generate_text(
        metrics_df.withColumns(name_cols),
        generator,
        SUMMARY_INSTRUCTION,
        format_fact_lines(),
        is_valid,
        fallback,
    )
    return summaries_df.drop(*name_cols).withColumnRenamed("text", "summary")


def _absolute_metric_values() -> Column:
    return transform(expr(f"array({', '.join(METRIC_COLUMNS)})"), magnitude_text)


def _parenthesised_name(name: Column) -> Column:
    """Wrap a name in parentheses, or omit it if it is null or could be parsed as a number or sentence boundary."""
    return when(~name.rlike("[0-9.!?]"), concat(lit(" ("), name, lit(")"))).otherwise(
        ""
    )


def best_channel_sentences(
    fact_df: DataFrame, generator: TextGenerator | None = None
) -> DataFrame:
    """Generate a sentence naming the top channel for each day, plus one with a null date for the whole period."""
    order_date = col("order_date")
    channel = col("channel")
    channel_revenue_df = (
        fact_df.where("is_completed")
        .dropna(subset=["order_date", "channel", "net_amount"])
        .groupBy(order_date, channel)
        .agg(money_sum("net_amount").alias("net"))
        .groupingSets([[order_date, channel], [channel]], order_date, channel)
        .agg(money_sum("net").alias("net"))
    )
    periods_df = channel_revenue_df.groupBy("order_date").agg(
        expr(
            "listagg(channel || ': ' || net, '; ') WITHIN GROUP (ORDER BY channel) AS fact_lines"
        ),
        expr("min(struct(-net, channel, net)) AS best"),
    )
    facts = col("fact_lines")

    def is_valid(text: Column) -> Column:
        mentions_channel = text.contains(col("best_channel"))
        return (
            mentions_channel
            & contains_only_allowed_numbers(text, extract_absolute_values(facts))
            & (count_sentences(text) == 1)
        )

    top_channels_df = periods_df.selectExpr(
        "order_date", "fact_lines", "best.channel AS best_channel", "best.net"
    )
    fallback = fill(
        "The best channel was {best_channel}, with net revenue of {net} AUD."
    )
    sentences_df = generate_text(
        top_channels_df, generator, BEST_CHANNEL_INSTRUCTION, facts, is_valid, fallback
    )
    return sentences_df.selectExpr(
        "order_date", "fact_lines", "best_channel", "text AS sentence"
    )


def validate_quoted_numbers(
    summaries_df: DataFrame, metrics_df: DataFrame
) -> DataFrame:
    """Return every number in every summary, flagged as ``supported`` if it matches one of that day's metrics.

    Signs and formatting are ignored, so ``1,000`` matches ``1000.00``. A metric that was rounded further does not match.
    """
    allowed_df = metrics_df.select(
        "order_date", _absolute_metric_values().alias("known")
    )
    quoted_df = summaries_df.select(
        "order_date", posexplode(extract_numbers("summary"))
    ).join(allowed_df, "order_date", "left")
    is_supported = array_contains("known", magnitude_text(col("col")))
    return quoted_df.select(
        "order_date",
        expr("pos + 1 AS position"),
        expr("col AS number_text"),
        coalesce(is_supported, lit(False)).alias("supported"),
    )
