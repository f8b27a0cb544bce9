"""Tests for built-in jobs on small exports with hand-calculated results: ties, null groups and boundary timestamps."""

from datetime import UTC, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    at,
    customer,
    write_test_export,
    jan,
    make_landing_path,
    product,
    make_provenance,
    collect_sorted_rows,
    sale,
    make_transaction_line,
)
from tillhouse.queries import (
    dashboard,
    history,
    ingestion,
    landing,
    narrative,
    semantic,
    streams,
)

TICK = timedelta(microseconds=1)

GOOD, BAD, MENDED, UNHEARD = (
    make_landing_path("transaction", day) for day in (1, 2, 3, 4)
)
SECOND_BAD_PATH = make_landing_path("transaction", 2, "b.csv")


@pytest.fixture(scope="module")
def sales_dir(spark, tmp_path_factory):
    products = [
        product(product_id, product_name="Lamp", brand="Lux", category="Home")
        for product_id in (1, 2)
    ]
    products += [
        product(3, product_name="Axe", category="Tools"),
        product(4, product_name="Axe", brand="Zed"),
    ]
    sales = [
        sale(net="5.00", product_id=1),
        sale(net="5.01", product_id=2),
        sale(None, net="10.01", product_id=3, channel=None),
        sale(net="10.01", day=2, product_id=4, channel="Web"),
        sale(net=None, day=2, channel="phone"),
        sale(net="-1.00", day=2, event_ts=None),
        sale(net="99.00", day=3, status="refunded", event_ts=at(3, 23)),
        sale(net="500.00", day=3, file="0.csv", status="outranked", event_ts=at(9)),
    ]
    return write_test_export(tmp_path_factory.mktemp("sales"), sales, products=products)


@pytest.fixture(scope="module")
def landing_dir(spark, tmp_path_factory):
    versions = {
        (GOOD, at(2)): [
            "header",
            make_transaction_line("a"),
            "",
            make_transaction_line("a"),
        ],
        (BAD, at(3)): [
            '"broken header',
            make_transaction_line("b"),
            make_transaction_line("c", net="1O"),
            '"open',
            '"open',
        ],
        (SECOND_BAD_PATH, at(3)): ["header", "too,few"],
        (MENDED, at(4)): [
            "header",
            make_transaction_line("d", net="x").replace("2026-01-01", "2026-02-30"),
        ],
        (MENDED, at(18)): ["é"],
        (UNHEARD, at(5)): ["header"],
        ("shop/ecommerce/product/2026-13-01/2026-01-01.ctrl", at(1)): [""],
        ("shop/ecommerce/product/2026-01-01/a.CSV", at(1)): ["header", "not checked"],
        ("shop/ecommerce/products/2026-01-01/a.csv", at(1)): ["a", "b"],
    }
    notices = [
        (GOOD, at(2), at(5, 12)),
        (GOOD, at(2), at(19, 12) - TICK),
        (GOOD, at(2), at(19, 12)),
        (BAD, at(3), at(6)),
        (BAD, at(3), at(6)),
        (SECOND_BAD_PATH, at(3), at(6)),
        (MENDED, at(4), at(5, 12) - TICK),
        (MENDED, at(18), at(19, 12) + TICK),
        (UNHEARD, at(1), at(6)),
        (GOOD.replace(".csv", ".ctrl"), at(2), at(7)),
        (GOOD.replace(".csv", ".ctrl"), at(1), at(1)),
        (make_landing_path("product", 1, "a.ctrl"), at(1), at(1)),
        (make_landing_path("product", 1, "a.CSV"), at(1), at(1)),
    ]
    notice_rows = [(1, *notice) for notice in notices]
    return write_test_export(
        tmp_path_factory.mktemp("landing"),
        versions=versions,
        landing_notices=notice_rows,
    )


def test_top_products_merge_ids_and_break_ties_by_name_then_brand_nulls_last(
    spark, sales_dir
):
    assert collect_sorted_rows(dashboard.dashboard_top_products(spark, sales_dir)) == [
        (1, "Axe", "Zed", None, 1, Decimal("10.01")),
        (2, "Lamp", "Lux", "Home", 2, Decimal("10.01")),
        (3, None, None, None, 1, None),
    ]


def test_filter_options_sort_by_code_point_nulls_last(spark, sales_dir):
    assert collect_sorted_rows(
        dashboard.dashboard_filter_options(spark, sales_dir)
    ) == [
        *[
            ("channel", position, value)
            for position, value in enumerate(["Web", "phone", "web", None], 1)
        ],
        ("date_from", 1, "2026-01-01"),
        ("date_to", 1, "2026-01-03"),
        ("status", 1, "completed"),
        ("status", 2, "refunded"),
    ]


def test_freshness_counts_current_rows_and_excludes_superseded_rows(spark, sales_dir):
    assert collect_sorted_rows(dashboard.gold_freshness(spark, sales_dir)) == [
        (7, at(3, 23))
    ]


def test_dimension_totals_keep_null_dates_values_and_sums(spark, sales_dir):
    tied_revenue = Decimal("10.01")
    assert collect_sorted_rows(narrative.dimension_totals(spark, sales_dir)) == [
        (None, "category", None, -1, 1),
        (None, "channel", "web", -1, 1),
        (jan(1), "category", "Home", tied_revenue, 2),
        (jan(1), "category", "Tools", tied_revenue, 1),
        (jan(1), "channel", None, tied_revenue, 1),
        (jan(1), "channel", "web", tied_revenue, 2),
        (jan(2), "category", None, tied_revenue, 2),
        (jan(2), "channel", "Web", tied_revenue, 1),
        (jan(2), "channel", "phone", None, 1),
    ]


def test_top_per_day_breaks_ties_by_lowest_value_and_rounds_average_half_up(
    spark, sales_dir
):
    tied_revenue = Decimal("10.01")
    assert collect_sorted_rows(narrative.top_per_day_dimension(spark, sales_dir)) == [
        (jan(1), "category", "Home", tied_revenue, Decimal("5.01")),
        (jan(1), "channel", "web", tied_revenue, Decimal("5.01")),
        (jan(2), "category", None, tied_revenue, Decimal("5.01")),
        (jan(2), "channel", "Web", tied_revenue, tied_revenue),
    ]


def test_metrics_by_dimension_count_ids_of_any_status_and_sum_only_completed_sales(
    spark, sales_dir
):
    rows = collect_sorted_rows(semantic.semantic_metrics_by_dimension(spark, sales_dir))
    assert [
        row
        for row in rows
        if row[0] in ("all", "campaign_name", "order_hour", "product_name")
    ] == [
        ("all", None, Decimal("29.03"), 6, 6, 6),
        ("campaign_name", None, Decimal("29.03"), 6, 6, 6),
        ("order_hour", None, -1, 1, 1, 1),
        ("order_hour", "12", Decimal("30.03"), 5, 5, 4),
        ("order_hour", "23", None, 0, None, 1),
        ("product_name", None, -1, 2, 2, 3),
        ("product_name", "Axe", Decimal("20.02"), 2, 2, 1),
        ("product_name", "Lamp", Decimal("10.01"), 2, 2, 2),
    ]
    assert len({row[0] for row in rows}) == 12


def test_restatement_starts_one_microsecond_after_previous_build(spark, tmp_path):
    build_time = at(20, 20).replace(tzinfo=UTC)
    sales = [
        sale(day=1, _loaded_at=build_time),
        sale(day=2, net=None, _loaded_at=build_time + TICK),
        sale(day=3, product_id=1),
        sale(day=4),
        sale(day=4, net="7.00", loaded=25),
        sale(day=4, event_ts=None, loaded=25),
        sale(day=20, loaded=25),
    ]
    products = [
        product(1, category="Old"),
        product(1, category="New", **make_provenance("product", 22)),
    ]
    assert collect_sorted_rows(
        history.gold_restatement(
            spark, write_test_export(tmp_path, sales, products=products)
        )
    ) == [
        (jan(2), None, 0, 1, 0, 0, 0),
        (jan(3), "New", 0, 1, 0, 10, 10),
        (jan(3), "Old", 1, 0, 10, 0, -10),
        (jan(4), None, 1, 1, 10, 7, -3),
    ]


def test_load_audit_distinguishes_reloaded_and_outranked_statuses(spark, tmp_path):
    sales = [sale(), sale(), sale(loaded=9), sale(file="b.csv"), sale(day=None)]
    customers = [customer(1), customer(1, day=2), customer(1, day=None, loaded=9)]
    audit_df = history.load_audit(spark, write_test_export(tmp_path, sales, customers))
    assert collect_sorted_rows(
        audit_df, "feed", "_file_date", "standing", "row_count"
    ) == [
        ("customer", None, "outranked", 1),
        ("customer", jan(1), "outranked", 1),
        ("customer", jan(2), "current", 1),
        ("transaction", None, "current", 1),
        ("transaction", jan(1), "current", 1),
        ("transaction", jan(1), "outranked", 1),
        ("transaction", jan(1), "reloaded", 2),
    ]


def test_lateness_is_signed_difference_in_calendar_days(spark, tmp_path):
    sales = [
        sale(day=5, event_ts=event_ts)
        for event_ts in (at(5) - TICK, at(5), at(6) - TICK, None)
    ]
    sales += [sale(day=5, event_ts=at(6), status="pending"), sale(day=None)]
    assert collect_sorted_rows(
        history.late_event_report(spark, write_test_export(tmp_path, sales)).drop(
            "_src_file"
        )
    ) == [
        (None, jan(1), None, 1, 10),
        (jan(5), None, None, 1, 10),
        (jan(5), jan(4), 1, 1, 10),
        (jan(5), jan(5), 0, 2, 20),
        (jan(5), jan(6), -1, 1, None),
    ]


def test_landing_listing_matches_full_path_segments_case_sensitively_and_counts_bytes(
    spark, landing_dir
):
    rows = {
        path: tuple(values)
        for path, *values in collect_sorted_rows(
            landing.landing_listing(spark, landing_dir)
        )
    }
    assert len(rows) == 8
    assert rows[MENDED] == ("transaction", "data", jan(3), 2, at(18), 3)
    assert rows["shop/ecommerce/product/2026-13-01/2026-01-01.ctrl"] == (
        "product",
        "manifest",
        None,
        1,
        at(1),
        1,
    )
    assert rows["shop/ecommerce/product/2026-01-01/a.CSV"] == (
        "product",
        "ignored",
        jan(1),
        1,
        at(1),
        19,
    )
    assert rows["shop/ecommerce/products/2026-01-01/a.csv"] == (
        None,
        "ignored",
        jan(1),
        1,
        at(1),
        4,
    )


def test_error_report_lists_malformed_records_of_all_versions_excluding_headers(
    spark, landing_dir
):
    assert collect_sorted_rows(
        landing.load_error_report(spark, landing_dir).drop("line_text")
    ) == [
        (BAD, at(3), 3, "value", "net_amount"),
        (BAD, at(3), 4, "layout", None),
        (BAD, at(3), 5, "layout", None),
        (SECOND_BAD_PATH, at(3), 2, "layout", None),
        (MENDED, at(4), 2, "value", "event_ts"),
    ]


def test_load_history_spans_exactly_two_weeks(spark, landing_dir):
    assert collect_sorted_rows(
        landing.load_history(spark, landing_dir).drop("feed", "first_error_message")
    ) == [
        (GOOD, at(5, 12), "loaded", 2, None),
        (GOOD, at(19, 12), "loaded", 2, None),
        (BAD, at(6), "skipped", 0, 3),
        (SECOND_BAD_PATH, at(6), "skipped", 0, 2),
    ]


def test_ingest_status_counts_distinct_paths_and_breaks_failure_ties_by_max_path(
    spark, landing_dir
):
    assert collect_sorted_rows(landing.ingest_status(spark, landing_dir)) == [
        ("shop", "transaction", "pending", 2, 2, 1, at(19, 12) + TICK, SECOND_BAD_PATH)
    ]


def test_file_version_counts_as_new_only_in_hour_of_first_notice(spark, landing_dir):
    assert collect_sorted_rows(streams.stream_notice_routing(spark, landing_dir)) == [
        ("ignored", at(1), 1, 1, 0),
        ("manifest", at(1), 2, 2, 0),
        ("manifest", at(7), 1, 1, 0),
        ("transaction", at(5, 11), 1, 1, 0),
        ("transaction", at(5, 12), 1, 1, 0),
        ("transaction", at(6), 4, 3, 1),
        ("transaction", at(19, 11), 1, 0, 1),
        ("transaction", at(19, 12), 2, 1, 1),
    ]


def test_manifest_pairing_completes_regardless_of_arrival_order(spark, landing_dir):
    assert collect_sorted_rows(streams.stream_manifest_pairing(spark, landing_dir)) == [
        (make_landing_path("product", 1), None, at(1), "awaiting_data"),
        (GOOD, at(5, 12), at(1), "complete"),
        (BAD, at(6), None, "awaiting_manifest"),
        (SECOND_BAD_PATH, at(6), None, "awaiting_manifest"),
        (MENDED, at(5, 12) - TICK, None, "awaiting_manifest"),
        (UNHEARD, at(6), None, "awaiting_manifest"),
    ]


def test_selective_build_updates_only_selected_table_and_isolates_failures_per_run(
    spark, tmp_path
):
    cutoff = at(5, 20)
    duplicates_path = make_landing_path("transaction", 1, env="twice")
    versions = {
        (GOOD, cutoff): ["header", make_transaction_line("a", "11.00")],
        (GOOD, cutoff + TICK): ["header", make_transaction_line("a", "22.00", day=2)],
        (duplicates_path, cutoff): [
            "header",
            make_transaction_line("a"),
            make_transaction_line("a"),
        ],
    }
    result = ingestion.selective_build(
        spark, write_test_export(tmp_path, versions=versions)
    ).toArrow()
    assert collect_sorted_rows(result.drop_columns("summary")) == [
        (1, "shop", jan(1), 1, 1, 1),
        (1, "twice", jan(1), 2, 0, None),
        (2, "shop", jan(1), 0, 1, 1),
        (2, "shop", jan(2), 1, 0, None),
        (2, "twice", jan(1), 2, 0, None),
        (3, "shop", jan(1), 0, 0, 1),
        (3, "shop", jan(2), 1, 1, None),
        (3, "twice", jan(1), 2, 2, None),
        (4, "shop", jan(2), 1, 1, 4),
        (4, "twice", jan(1), 2, 2, 4),
    ]
    summaries = collect_sorted_rows(result, "env", "summary_run", "summary")
    amount_matches = {
        (run, "22.00" in text) for env, run, text in summaries if run and env == "shop"
    }
    assert amount_matches == {(1, False), (4, True)}
