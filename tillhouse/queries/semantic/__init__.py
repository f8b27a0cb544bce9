"""Semantic layer queries by metric name, business term or natural language, and ad hoc SQL validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import union_all
from tillhouse.operators.questions import answer_questions
from tillhouse.operators.requests import answer_business_term_requests
from tillhouse.operators.sales import fact_columns, sales_fact
from tillhouse.operators.semantic import Between, Filters, SemanticView
from tillhouse.operators.sql_guard import validate_statements
from tillhouse.queries.common import read_fact, read_silver
from tillhouse.sales_model import SALES_VOCABULARY, SALES
from tillhouse.sources.export import Export

_DIMENSIONS = tuple(term.name for term in SALES.dimensions)
_METRICS = tuple(term.name for term in SALES.metrics)

TOP_TIERS_IN_TRADING_HOURS = {
    "customer_tier": ("gold", "platinum"),
    "order_hour": Between(9, 21),
}


def semantic_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the semantic model and its catalogue, and ask it for net revenue and orders by channel."""
    SALES.publish(spark)
    return semantic_query(
        spark, data_dir, ["net_revenue", "order_count"], by=["channel"], where={}
    )


def semantic_metrics_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every metric grouped by each dimension, plus the grand total."""
    return SemanticView(SALES, read_fact(spark, data_dir, *_DIMENSIONS)).overview()


def semantic_query(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] = _METRICS,
    by: Sequence[str] = ("order_date", "customer_state", "brand", "campaign_name"),
    where: Filters = TOP_TIERS_IN_TRADING_HOURS,
) -> DataFrame:
    """Query metrics grouped and filtered by the given dimensions. Only the referenced attributes are joined."""
    required_dimensions = [SALES.dimension(term).name for term in (*by, *where)]
    return SemanticView(SALES, read_fact(spark, data_dir, *required_dimensions)).query(
        metrics, by, where
    )


def metric_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's net revenue with that of the previous calendar day."""
    comparison = SemanticView(SALES, read_fact(spark, data_dir)).day_over_day(
        "net_revenue"
    )
    return comparison.toDF(
        "order_date", "net_revenue", "previous_revenue", "revenue_change", "change_pct"
    )


def semantic_synonym_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the stored business-term requests, rejecting those with an unknown term."""
    view = SemanticView(SALES, read_fact(spark, data_dir, *_DIMENSIONS))
    return answer_business_term_requests(
        view, Export(spark, data_dir).table("metric_requests")
    ).drop("suggestions")


def ask_the_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer or reject the stored questions and follow-ups, returning the interpretation and SQL for each.

    ``origin`` distinguishes conversations in the question tab from free-text metric requests. The latter form a
    single conversation and have no timestamp, so they are treated as asked on the day after the last sale.
    """
    export = Export(spark, data_dir)
    silver = read_silver(spark, data_dir)
    default_asked_at = (
        silver["transaction"].selectExpr("max(event_ts) + INTERVAL 1 DAY").scalar()
    )
    requests = (
        export.table("metric_requests")
        .where("question IS NOT NULL")
        .withColumn("asked_at", default_asked_at)
    )
    sources = {
        "metric_requests": requests.selectExpr(
            "request_id AS question_id", "0L AS conversation_id", "*"
        ),
        "chat_questions": export.table("chat_questions", missing_ok=True),
    }
    questions = union_all(
        df.selectExpr(
            *[
                f"struct('{origin}' AS origin, {name}) AS {name}"
                for name in ("question_id", "conversation_id")
            ],
            "asked_at",
            "question",
        )
        for origin, df in sources.items()
    )
    view = SemanticView(SALES, sales_fact(silver, fact_columns(*_DIMENSIONS)))
    return answer_questions(view, SALES_VOCABULARY, questions).selectExpr(
        "question_id.*", "* EXCEPT (question_id)"
    )


def guarded_sql_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the text-based read-only check to the logged SQL statements without executing them."""
    return validate_statements(Export(spark, data_dir).table("chat_statements")).select(
        "statement_id", "body", "verdict"
    )
