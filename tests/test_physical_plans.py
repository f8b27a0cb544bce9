"""Tests for physical plan properties that determine whether a job scales."""

import re
from functools import partial

import pytest

from tests.support import jan, product, sale, settings, make_silver
from tillhouse.feeds import CUSTOMER, TRANSACTION
from tillhouse.operators.dashboard import Selection
from tillhouse.operators.deliveries import current_rows
from tillhouse.operators.lookups import LookupLimits
from tillhouse.operators.sales import fact_columns, sales_fact
from tillhouse.plans.gold import write_sales_fact
from tillhouse.queries import common, discover_jobs
from tillhouse.queries.common import read_silver
from tillhouse.sources.export import Export


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_shuffles(plan: str) -> list[str]:
    return re.findall(
        r"Arguments: ((?:hash|range)partitioning\(.*?\)|SinglePartition)", plan
    )


def test_current_rows_does_not_shuffle(spark, sample_dir, plan_of):
    bronze = Export(spark, sample_dir).bronze()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        events_plan, snapshot_plan = (
            plan_of(current_rows(bronze[feed.name], feed))
            for feed in (TRANSACTION, CUSTOMER)
        )
    assert not find_shuffles(events_plan) and not find_shuffles(snapshot_plan)
    assert re.search(r"PushedFilters: .*EqualTo\(_src_file", snapshot_plan)


def test_large_snapshot_is_shuffled_only_if_its_columns_are_selected(
    spark, sample_dir, plan_of
):
    silver = read_silver(spark, sample_dir)
    limits = LookupLimits(few_rows=0, broadcast_bytes=1000)
    assert not find_shuffles(plan_of(sales_fact(silver, fact_columns(), limits)))
    shuffles = find_shuffles(
        plan_of(sales_fact(silver, fact_columns("customer_tier"), limits))
    )
    assert len(shuffles) == 2 and all(
        re.search("customer_id.*_salt", shuffle) for shuffle in shuffles
    )


def test_dimension_with_few_but_large_rows_is_not_broadcast(spark, plan_of):
    silver = make_silver(
        spark, [sale(product_id=1)], products=[product(1, product_name="x" * 5000)]
    )
    assert find_shuffles(
        plan_of(sales_fact(silver, limits=LookupLimits(broadcast_bytes=1000)))
    )


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("semantic_revenue_by_channel", "channel"),
        ("check_transaction_id_unique", "transaction_id"),
    ],
)
def test_job_shuffles_only_by_grouping_key_when_snapshots_exceed_broadcast_limit(
    spark, sample_dir, plan_of, monkeypatch, name, key
):
    low_limits = LookupLimits(few_rows=0, broadcast_bytes=1000)
    monkeypatch.setattr(common, "sales_fact", partial(sales_fact, limits=low_limits))
    (shuffle,) = find_shuffles(plan_of(discover_jobs()[name](spark, sample_dir)))
    assert shuffle.startswith(f"hashpartitioning({key}")


def test_header_drift_check_uses_one_scan_and_no_join(spark, sample_dir, plan_of):
    plan = plan_of(discover_jobs()["check_header_drift"](spark, sample_dir))
    assert plan.count("Location: ") == 1 and "Join" not in plan


def test_dashboard_selection_prunes_fact_scan_and_pushes_down_filters(
    spark, sample_dir, table, plan_of
):
    fact_df = write_sales_fact(table, read_silver(spark, sample_dir)).read()
    plan = plan_of(Selection(jan(5), jan(6), ["web"]).of(fact_df).select("net_amount"))
    assert re.search(r"PartitionFilters: .*order_date#\d+ >= 2026-01-05", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(channel,web\)", plan)
    assert (
        "ReadSchema: struct<status:string,channel:string,net_amount:decimal(12,2)>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "narrative_fact_lines",
        "semantic_metrics_by_dimension",
        "semantic_synonym_requests",
        "dashboard_filter_options",
        "metric_day_over_day",
        "check_missing_dimensions",
        "daily_build_replay",
        "revenue_by_tier_as_sold",
        "approx_buyers",
    ],
)
def test_report_scans_transactions_once_and_stays_in_jvm(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(discover_jobs()[name](spark, sample_dir))
    assert len(re.findall(r"Location: .*bronze_transaction", plan)) == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|MapInArrow", plan)
