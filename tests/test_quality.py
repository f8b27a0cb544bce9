"""Tests that each data quality check flags injected errors and accepts valid data."""

import hashlib
from decimal import Decimal

from tests.support import (
    make_landing_archive,
    at,
    make_bronze_df,
    customer,
    make_landing_path,
    collect_sorted_rows,
    sale,
    make_transaction_line,
    make_silver,
)
from tillhouse.feeds import CAMPAIGN, TRANSACTION
from tillhouse.operators import manifests, quality
from tillhouse.operators.landing_reports import find_header_mismatches
from tillhouse.operators.sales import aggregate_daily_sales, sales_fact
from tillhouse.operators.semantic import SemanticView
from tillhouse.plans.loading import load_new_files
from tillhouse.sales_model import ACCEPTED_VALUES, SALES


def test_detects_key_violations_and_unaccepted_values(spark):
    silver = make_silver(
        spark,
        sales=[
            sale("a", customer_id=1),
            sale("A", customer_id=9, channel="web "),
            sale(None, channel=None),
        ],
        customers=[customer(2), customer(1), customer(1), customer(None)],
    )
    fact_df = sales_fact(silver)
    assert collect_sorted_rows(quality.find_snapshot_key_violations(silver)) == [
        ("customer", None, 1, 4),
        ("customer", 1, 2, 2),
    ]
    assert collect_sorted_rows(quality.find_orphaned_foreign_keys(silver)) == [
        ("customer", 9, 1, 10)
    ]
    assert collect_sorted_rows(quality.find_duplicate_transaction_ids(fact_df)) == [
        ("a", 2, 1)
    ]
    assert collect_sorted_rows(
        quality.find_unaccepted_values(fact_df, ACCEPTED_VALUES)
    ) == [("channel", "web ", 1, 10)]


def test_amount_check_has_one_cent_tolerance(spark):
    pricing = {"gross_amount": Decimal("0.50"), "discount_pct": Decimal("0.75")}
    sales = [
        sale("close", "0.14", **pricing),
        sale("off", "0.11", **pricing),
        sale("not checked", "0.11"),
    ]
    violations_df = quality.find_amount_violations(
        make_bronze_df(spark, TRANSACTION, sales)
    )
    assert collect_sorted_rows(
        violations_df, "transaction_id", "column_name", "expected"
    ) == [("off", "net_amount", Decimal("0.13"))]


def test_reconciliation_identifies_mismatched_layers(spark):
    silver = make_silver(
        spark, [sale("a"), sale("b", "5.00"), sale("no channel", "1.00", channel=None)]
    )
    fact_df = sales_fact(silver)
    stale_aggregate_df = aggregate_daily_sales(fact_df.where("transaction_id != 'b'"))
    checks_df = quality.reconcile_totals(
        silver["transaction"], fact_df, stale_aggregate_df, SemanticView(SALES, fact_df)
    )
    assert dict(
        collect_sorted_rows(checks_df.where("NOT agrees"), "check_name", "difference")
    ) == {
        "aggregate_orders": -1,
        "aggregate_revenue": -5,
        "dashboard_orders": -1,
        "dashboard_revenue": -1,
    }


def test_validates_row_counts_and_checksums_against_manifests(shop, warehouse):
    def write_manifest(day, row_count, *extra_lines):
        md5 = (
            hashlib.md5(f"header\n{make_transaction_line('a')}\n".encode())
            .hexdigest()
            .upper()
        )
        shop.deliver(
            "transaction",
            day,
            f"a.csv,{row_count},{md5},,,",
            *extra_lines,
            name="a.ctrl",
        )

    for day in range(1, 6):
        shop.deliver(
            "transaction", day, "cut off" if day == 3 else make_transaction_line("a")
        )
    for day, row_count in {1: 1, 2: 7, 3: 1, 6: 1}.items():
        write_manifest(day, row_count)
    write_manifest(4, 1, "b.csv,1,,,,")
    load_new_files(warehouse, shop.landing)

    counts_df = manifests.reconcile_counts(
        shop.landing, warehouse.bronze_layer(), warehouse.history()
    )
    unchecked_statuses = ["bad_manifest", "no_manifest", "no_data"]
    assert [row[-1] for row in collect_sorted_rows(counts_df)] == [
        "ok",
        "mismatch",
        "skipped",
        *unchecked_statuses,
    ]
    assert [
        row[-1] for row in collect_sorted_rows(manifests.verify_digests(shop.landing))
    ] == ["ok", "ok", "mismatch", *unchecked_statuses]


def test_header_drift_distinguishes_moved_and_renamed_columns(spark):
    id_col, code_col, name_col, *other_cols = CAMPAIGN.column_names
    headers = {
        1: ["﻿" + id_col.upper(), f'"{code_col}"', name_col, *other_cols],
        2: ["id", name_col, code_col, *other_cols[:-1]],
    }
    file_versions = {
        (make_landing_path("campaign", day), at(3)): [",".join(names)]
        for day, names in headers.items()
    }
    assert collect_sorted_rows(
        find_header_mismatches(make_landing_archive(spark, file_versions)),
        "position",
        "drift",
    ) == [
        (1, "renamed"),
        (2, "moved"),
        (3, "moved"),
        (9, "missing"),
    ]
