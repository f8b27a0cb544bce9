"""Tests for querying metrics by name, by business synonym and in natural language."""

from dataclasses import replace
from decimal import Decimal

import pytest

from tests.support import (
    at,
    customer,
    make_fact_df,
    jan,
    product,
    collect_sorted_rows,
    sale,
)
from tillhouse.operators.questions import answer_questions
from tillhouse.operators.requests import answer_business_term_requests
from tillhouse.operators.semantic import (
    Between,
    SemanticModel,
    SemanticView,
    UnknownTermError,
)
from tillhouse.operators.sql_guard import run_read_only
from tillhouse.sales_model import SALES_VOCABULARY, SALES
from tillhouse.sources.export import SCHEMAS
from tillhouse.sources.inline import create_inline_df
from tillhouse.sources.scratch import materialize

# A synthetic conversation dated Wednesday, 14 January. Each expected answer has one row of grouping keys and metric
# values per group (ordered for rankings), or is None if the question must be rejected.
CONVERSATION = [
    ("And by brand?", None),
    (
        "What was net revenue by channel?",
        {("in_store", 12), ("mobile_app", 16), ("phone", None), ("web", 3)},
    ),
    ("And for gold members?", {("in_store", 4), ("web", 1)}),
    ("Why is that?", None),
    ("What about platinum instead?", {("in_store", 8), ("mobile_app", 16), ("web", 2)}),
    ("Now the bottom 2 days", [("2026-01-01", 2), ("2026-01-02", 8)]),
    ("only  IN_STORE, please.", [("2026-01-02", 8)]),
    ("How many orders did gold tier members place?", {(2,)}),
    ("What was revenue between 1 January and 10 January?", {(31,)}),
    ("Sales from January 2, 2026 to 2026-01-09", {(12,)}),
    ("How many refunds were there?", {(2,)}),
    ("How many orders were cancelled?", {(1,)}),
    ("And yesterday?", {(1,)}),
    ("How many gold customers do we have?", None),
    ("How many platinum customers were there?", None),
    ("Top 10 products by revenue", [("Lamp", 16), (None, 15)]),
    ("Top 3 channels by orders", [("in_store", 2), ("web", 2), ("mobile_app", 1)]),
    ("Which channel had the lowest turnover?", [("web", 3)]),
    (
        "Which channels made the least revenue?",
        [("web", 3), ("in_store", 12), ("mobile_app", 16), ("phone", None)],
    ),
    (
        "Revenue and orders by channel",
        {("in_store", 12, 2), ("mobile_app", 16, 1), ("phone", None, 0), ("web", 3, 2)},
    ),
    (
        "Revenue by channel and category",
        {
            ("in_store", None, 12),
            ("mobile_app", "Home", 16),
            ("phone", None, None),
            ("web", None, 3),
        },
    ),
    (
        "Compare revenue day over day in the first week of January 2026",
        {("2026-01-01", 3), ("2026-01-02", 12)},
    ),
    ("Margin per brand last weekend", {("O'Hara & Co", 1)}),
    ("Show me takings last week via web or mobile app", {(16,)}),
    ("Hourly orders on 2 January", {("9", 1), ("19", 1)}),
    ('Turnover where brand is "O\'Hara & Co" or "Sales by Day"', {(16,)}),
    ('Orders for sales channel "Web"', {(0,)}),
    ("Revenue and orders on 2031-05-05", {(None, 0)}),
    ("And by channel?", set()),
    ("Revenue except web", None),
    ("Revenue on 30 February", None),
    ("Revenue yesterday and last week", None),
    ("Daily revenue by channel", None),
    ("Revenue by city", None),
    ("?", None),
    (None, None),
]


@pytest.fixture(scope="module")
def fact(spark):
    sales = [
        sale(net="1", customer_id=1),
        sale(net="2", customer_id=2),
        sale(net="4", customer_id=1, channel="in_store", event_ts=at(2, 9)),
        sale(net="8", customer_id=2, channel="in_store", event_ts=at(2, 19)),
        sale(
            net="16",
            customer_id=2,
            channel="mobile_app",
            event_ts=at(10),
            product_id=1,
            campaign_id=1,
        ),
        sale(None, net="32", channel="phone", event_ts=at(13), status="cancelled"),
        *[
            sale(channel="phone", event_ts=at(13, 5), status=status)
            for status in ("cancelled", "refunded", "refunded")
        ],
    ]
    customers = [customer(1, tier="gold"), customer(2, tier="platinum")]
    lamp = product(1, brand="O'Hara & Co", category="Home", product_name="Lamp")
    return materialize(make_fact_df(spark, sales, customers, [lamp]))


@pytest.fixture(scope="module")
def answers(spark, fact):
    question_rows = [
        (question_id, 1, at(14, 9), question)
        for question_id, (question, _) in enumerate(CONVERSATION)
    ]
    interleaved_rows = [
        (-1, 2, at(14, 8), "Orders by state"),
        (99, 2, at(14, 9), "And in NSW?"),
    ]
    questions_df = create_inline_df(
        spark, question_rows + interleaved_rows, SCHEMAS["chat_questions"]
    )
    answers_df = answer_questions(
        SemanticView(SALES, fact), SALES_VOCABULARY, questions_df
    )
    return answers_df.orderBy("position").toArrow().to_pylist()


def test_query_accepts_synonyms_lists_and_ranges(fact):
    filters = {
        "Loyalty Tier": ["gold", "platinum"],
        "hour": Between(9, 12),
        "status": "completed",
    }
    result_df = SemanticView(SALES, fact).query(
        [" Turnover ", "orders"], ["sales channel"], filters
    )
    assert result_df.columns == ["channel", "net_revenue", "order_count"]
    assert collect_sorted_rows(result_df) == [("in_store", 4, 1), ("web", 3, 2)]


def test_empty_aggregation_returns_null_sums_and_zero_counts(fact):
    metrics = [term.name for term in SALES.metrics]
    null_id_filter = {"channel": "phone", "hour": 0}
    assert collect_sorted_rows(
        SemanticView(SALES, fact).query(metrics, where=null_id_filter)
    ) == [(None, 0, None, 0)]


def test_unknown_term_is_rejected_with_suggestions(spark, fact):
    view = SemanticView(SALES, fact)
    with pytest.raises(UnknownTermError) as exc_info:
        view.query(["revenue"], by=["chanel"])
    assert exc_info.value.suggestions[0] == "channel"
    with pytest.raises(UnknownTermError):
        view.query(["channel"])

    schema = "request_id bigint, metric_term string, group_term string, filter_term string, filter_value string"
    requests_df = create_inline_df(spark, [(1, "revenu", None, None, None)], schema)
    ((outcome, suggestions),) = collect_sorted_rows(
        answer_business_term_requests(view, requests_df), "outcome", "suggestions"
    )
    assert (outcome, suggestions[0]) == ("unknown_term", "revenue")


def test_day_over_day_uses_previous_calendar_day_even_outside_range(fact):
    comparison_df = SemanticView(SALES, fact).day_over_day("revenue", jan(2), jan(10))
    assert collect_sorted_rows(comparison_df) == [
        (jan(2), 12, 3, 9, Decimal("300.0")),
        (jan(10), 16, None, None, None),
    ]


def test_republishing_replaces_model_and_catalogue(spark):
    replace(SALES, dimensions=()).publish(spark)
    SALES.publish(spark)
    assert SemanticModel.from_catalogue(spark.table("sales_catalogue")) == SALES
    kind_counts_df = spark.table("sales_catalogue").groupBy("kind").count()
    assert dict(collect_sorted_rows(kind_counts_df)) == {
        "table": 1,
        "key": 1,
        "fact": 3,
        "dimension": 11,
        "metric": 4,
    }


@pytest.mark.parametrize(
    "number",
    range(len(CONVERSATION)),
    ids=[str(question) for question, _ in CONVERSATION],
)
def test_answer_matches_generated_sql_or_question_is_rejected(
    spark, fact, answers, number
):
    expected = CONVERSATION[number][1]
    rows = [row for row in answers if row["question_id"] == number]
    if expected is None:
        assert [(row["outcome"], row["sql"], row["metric_value"]) for row in rows] == [
            ("unclear", None, None)
        ]
        return

    def load_sales(session, _):
        return SemanticView(
            SALES, session.createDataFrame(fact.toArrow(), fact.schema)
        ).rows()

    sql_result_df = run_read_only(spark, rows[0]["sql"], ["sales"], load_sales)
    metrics = [
        name
        for name in sql_result_df.columns
        if name in {term.name for term in SALES.metrics}
    ]
    group_exprs = [
        f"string({name})" for name in sql_result_df.columns if name not in metrics
    ]
    assert (
        type(expected)(
            map(tuple, sql_result_df.selectExpr(*group_exprs, *metrics).collect())
        )
        == expected
    )

    metrics_by_group = {}
    for row in rows:
        if row["metric"]:
            metrics_by_group.setdefault(
                (row["group_1"], row["group_2"])[: len(group_exprs)], {}
            )[row["metric"]] = row["metric_value"]
    assert (
        type(expected)(
            (*group, *map(values.get, metrics))
            for group, values in metrics_by_group.items()
        )
        == expected
    )
