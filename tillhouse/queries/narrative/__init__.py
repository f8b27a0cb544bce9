"""Daily sales metrics and the narrative summaries generated from them."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import figures, narrative
from tillhouse.operators.phrasing import TextGenerator, get_configured_text_generator
from tillhouse.operators.sales import aggregate_daily_sales
from tillhouse.plans.gold import NarrativeRun, generate_new_summaries, update_narrative
from tillhouse.queries.common import create_scratch_table, read_fact
from tillhouse.sources.export import Export
from tillhouse.sources.warehouse import NARRATIVE


def day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily completed orders, revenue, margin percentage and refund/cancellation rate."""
    return figures.day_totals(read_fact(spark, data_dir))


def dimension_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily completed sales by channel and by category, in long format."""
    return figures.dimension_totals(
        aggregate_daily_sales(read_fact(spark, data_dir, "category"))
    )


def top_per_day_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top channel and top category with their average order value."""
    return figures.top_per_day(dimension_totals(spark, data_dir))


def narrative_fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verified fact sentences used to generate each daily summary."""
    return narrative.fact_lines(
        figures.compute_daily_metrics(read_fact(spark, data_dir, "category"))
    )


def best_channel_sentence(
    spark: SparkSession, data_dir: str, text_generator: TextGenerator | None = None
) -> DataFrame:
    """Generate a sentence naming the top channel for each day and for the whole period."""
    return narrative.best_channel_sentences(
        read_fact(spark, data_dir),
        text_generator or get_configured_text_generator(spark),
    )


def daily_sales_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append summaries for missing days and return all summaries, with metrics for the new days."""
    run = _update_stored_narrative(spark, data_dir, full_refresh=False)
    metric_columns = [
        "orders",
        "net_revenue",
        "margin_pct",
        "refund_cancel_pct",
        "top_channel",
        "top_category",
    ]
    return (
        run.table.read()
        .join(run.added.select("order_date", *metric_columns), "order_date", "left")
        .selectExpr(
            "order_date",
            "orders IS NOT NULL AS is_new",
            *metric_columns,
            "summary",
            "generated_at"
        )
    )


def narrative_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored summaries with ones regenerated from the current fact table."""
    run = _update_stored_narrative(spark, data_dir, full_refresh=True)
    stored_dates = (
        Export(spark, data_dir)
        .table("stored_summaries")
        .selectExpr("order_date", "true AS was_stored")
    )
    return (
        run.table.read()
        .join(run.added.select("order_date", "orders", "net_revenue"), "order_date")
        .join(stored_dates, "order_date", "left")
        .fillna(False, ["was_stored"])
        .select(
            "order_date",
            "was_stored",
            "orders",
            "net_revenue",
            "summary",
            "generated_at",
        )
    )


def narrative_model_phrasing(
    spark: SparkSession, data_dir: str, text_generator: TextGenerator | None = None
) -> DataFrame:
    """Generate each daily summary with a language model and report whether it passed numeric validation.

    Uses ``text_generator`` if given, otherwise the model configured on the session. Without either, every day falls
    back to the fixed template and is labelled ``template``.
    """
    text_generator = text_generator or get_configured_text_generator(spark)
    summaries = generate_new_summaries(
        figures.compute_daily_metrics(read_fact(spark, data_dir, "category")),
        None,
        text_generator,
    )
    return summaries.select(
        "order_date",
        narrative.format_fact_lines().alias("facts"),
        "summary",
        "phrased_by",
    )


def _update_stored_narrative(
    spark: SparkSession, data_dir: str, full_refresh: bool
) -> NarrativeRun:
    table = create_scratch_table(spark, NARRATIVE).overwrite(
        Export(spark, data_dir).table("stored_summaries")
    )
    return update_narrative(
        table,
        read_fact(spark, data_dir, "category"),
        get_configured_text_generator(spark),
        full_refresh,
    )
