"""Tests for dashboard filters, KPIs and charts."""

from decimal import Decimal

import pytest

from tests.support import at, make_fact_df, jan, collect_rows, collect_sorted_rows, sale
from tillhouse.operators import dashboard
from tillhouse.operators.dashboard import EmptySelectionError, Selection
from tillhouse.plans.serving import WarehouseReader
from tillhouse.queries.dashboard import narrative_feed
from tillhouse.sources.scratch import materialize


@pytest.fixture(scope="module")
def fact(spark):
    sales = [
        sale("a", net="2000.25", event_ts=at(1, 10)),
        sale("b", net="0.25", event_ts=at(2, 2), channel="it's"),
        sale("no channel", channel=None),
        sale("no date", event_ts=None),
        sale("refund", status="refunded"),
    ]
    return materialize(make_fact_df(spark, sales))


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), ["a", "b"]),
        (Selection(jan(2), jan(2)), ["b"]),
        (
            Selection(last_day=jan(1), statuses=["completed", "refunded"]),
            ["a", "refund"],
        ),
        (Selection(channels=["it's"]), ["b"]),
        (Selection(channels=["web' OR '1'='1"]), []),
    ],
)
def test_selection_matches_exact_values_and_excludes_nulls(fact, selection, expected):
    assert collect_sorted_rows(selection.of(fact), "transaction_id") == expected


@pytest.mark.parametrize("empty", ["channels", "statuses"])
def test_selection_rejects_empty_filter_list(empty):
    with pytest.raises(EmptySelectionError):
        Selection(**{empty: []})


def test_formatted_kpis_round_half_to_even(fact):
    text_columns = [
        "orders_text",
        "net_revenue_text",
        "margin_pct_text",
        "avg_order_value_text",
    ]
    assert collect_sorted_rows(dashboard.kpis(Selection().of(fact)), *text_columns) == [
        ("2", "2,000", "0.1%", "1,000.25")
    ]
    assert collect_sorted_rows(dashboard.kpis(Selection(jan(9)).of(fact))) == [
        (0, 0, 0, 0, 0, "0", "0", "0.0%", "0.00")
    ]


def test_page_lists_kpis_first_and_sorts_hours_numerically(fact):
    page = collect_rows(dashboard.page(Selection().of(fact)))
    assert page[:4] == [
        ("kpi", "orders", 2),
        ("kpi", "net_revenue", Decimal("2000.50")),
        ("kpi", "margin_pct", Decimal("0.1")),
        ("kpi", "avg_order_value", Decimal("1000.25")),
    ]
    small_amount = Decimal("0.25")
    large_amount = Decimal("2000.25")
    assert page[4:] == [
        ("day", "2026-01-01", large_amount),
        ("day", "2026-01-02", small_amount),
        ("hour", "2", small_amount),
        ("hour", "10", large_amount),
        ("category", None, large_amount + small_amount),
        ("channel", "it's", 1),
        ("channel", "web", 1),
        ("tier", None, large_amount + small_amount),
    ]


def test_missing_narrative_table_returns_no_rows(spark, warehouse, tmp_path):
    assert WarehouseReader(warehouse).summaries().isEmpty()
    assert narrative_feed(spark, str(tmp_path)).isEmpty()
