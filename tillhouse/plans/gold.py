"""Publish silver views and write the gold tables, one model at a time."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.feeds import TRANSACTION, Feed
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.deliveries import Silver, current_rows_sql
from tillhouse.operators.figures import compute_daily_metrics
from tillhouse.operators.narrative import add_summaries
from tillhouse.operators.phrasing import TextGenerator
from tillhouse.operators.sales import aggregate_daily_sales, sales_fact
from tillhouse.operators.semantic import SemanticModel
from tillhouse.sources.scratch import materialize, checkpoint_to_scratch
from tillhouse.sources.table import Table, distinct_days

NARRATIVE_COLUMNS = ("order_date", "summary", "generated_at")


def publish_silver(spark: SparkSession, feed: Feed, bronze_relation: str) -> DataFrame:
    """Create the temporary view ``silver_<feed>`` over ``bronze_relation`` and return it as a DataFrame.

    The view selects the current loads at query time, so it picks up later loads without being recreated.
    """
    view_name = f"silver_{feed.name}"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS {current_rows_sql(bronze_relation, feed)}"
    )
    return spark.table(view_name)


def write_sales_fact(
    table: Table, silver: Silver, retained_df: DataFrame | None = None
) -> Table:
    """Overwrite the sales fact table, partitioned by order date because readers filter on it.

    The source loads are recorded in the table metadata so that ``refresh_fact`` can merge in later loads.
    ``retained_df`` holds existing rows to preserve, such as those of other environments.
    """
    metadata = {"loads": silver.loads[TRANSACTION.name]} if silver.loads else {}
    fact_df = (
        sales_fact(silver)
        if retained_df is None
        else sales_fact(silver).unionByName(retained_df)
    )
    # Rebalance to get well-sized files in each partition and to split skewed dates across several tasks.
    return table.overwrite(
        fact_df.hint("rebalance", "order_date"), "order_date", **metadata
    )


def write_daily_sales(table: Table, fact_df: DataFrame) -> Table:
    """Overwrite the daily sales aggregate."""
    return table.overwrite(aggregate_daily_sales(fact_df))


def write_semantic_model(table: Table, model: SemanticModel) -> Table:
    """Overwrite the stored catalogue, from which any session can rebuild the semantic model."""
    return table.overwrite(model.catalogue(table.spark).coalesce(1))


@dataclass(frozen=True)
class NarrativeRun:
    """The result of a narrative update: the updated ``table`` and the ``added`` days with all their metrics."""

    table: Table
    added: DataFrame


def update_narrative(
    table: Table,
    fact_df: DataFrame,
    text_generator: TextGenerator | None = None,
    full_refresh: bool = False,
    extra_keys: Sequence[str] = (),
    retained_df: DataFrame | None = None,
) -> NarrativeRun:
    """Add a summary for every order date that lacks one, however old, creating the table on the first run.

    Text generation can be expensive, so each day is summarised once and is not regenerated after a correction.
    ``full_refresh`` overwrites every summary instead, except for the existing rows in ``retained_df``.
    ``extra_keys`` lists additional key columns, such as ``env``.
    """
    is_incremental = table.exists and not full_refresh
    added_df = generate_new_summaries(
        compute_daily_metrics(fact_df, extra_keys),
        table.read() if is_incremental else None,
        text_generator,
        extra_keys,
    )
    output_df = added_df.select(*extra_keys, *NARRATIVE_COLUMNS).hint("rebalance")
    if not is_incremental:
        table = table.overwrite(
            output_df if retained_df is None else output_df.unionByName(retained_df)
        )
    elif not added_df.isEmpty():
        table = table.append(output_df)
    return NarrativeRun(table, added_df)


def generate_new_summaries(
    metrics_df: DataFrame,
    existing_df: DataFrame | None,
    text_generator: TextGenerator | None = None,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the daily metrics not yet in ``existing_df``, adding ``summary`` (generated once) and ``generated_at``."""
    if existing_df is not None and extra_keys:
        metrics_df = metrics_df.join(
            existing_df, [*extra_keys, "order_date"], "left_anti"
        )
    elif existing_df is not None:
        # Filter on literals so the predicate is pushed down and prunes the fact partitions already summarised.
        existing_dates = [
            expr(f"DATE '{day}'")
            for day in distinct_days(existing_df, "order_date")
            if day
        ]
        metrics_df = metrics_df.where(~col("order_date").isin(existing_dates))
    # materialize() may evaluate rows twice, so checkpoint instead to avoid duplicate language model calls.
    summaries_df = (
        checkpoint_to_scratch(add_summaries(metrics_df, text_generator))
        if text_generator
        else materialize(add_summaries(metrics_df))
    )
    return summaries_df.withColumn("generated_at", timestamp_literal(datetime.now(UTC)))
