"""Tests for the risk and forecast models, including that holdout data does not leak into training."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import expr

from tests.support import at, make_bronze_df, jan, collect_sorted_rows, sale
from tillhouse.feeds import TRANSACTION
from tillhouse.operators.forecast import forecast_hourly_orders
from tillhouse.operators.risk import score_risk_since


def test_risk_reflects_training_data_and_ignores_holdout_labels(spark):
    training_rows = [
        sale(
            channel=channel, status="refunded" if index < refund_count else "completed"
        )
        for channel, refund_count in (("web", 10), ("phone", 60))
        for index in range(100)
    ]

    def score_with_status(status):
        holdout_rows = [
            sale(channel, day=5, channel=channel, status=status)
            for channel in ("web", "unseen", "phone")
        ]
        scored_df = score_risk_since(
            make_bronze_df(spark, TRANSACTION, training_rows + holdout_rows * 50),
            jan(5),
        )
        return dict(collect_sorted_rows(scored_df, "transaction_id", "risk"))

    risks = score_with_status("completed")
    assert risks == pytest.approx(score_with_status("cancelled"))
    assert 0.1 <= risks["web"] < risks["unseen"] < risks["phone"] <= 0.6


@pytest.mark.parametrize("own_weights", [512, 6], ids=["own weight", "shared weight"])
def test_rare_feature_level_with_enough_samples_affects_risk(
    spark, monkeypatch, own_weights
):
    monkeypatch.setattr("tillhouse.operators.risk.OWN_WEIGHTS", own_weights)
    training_rows = [
        sale(status=status, quantity=copies)
        for status, copies in (("completed", 95_000), ("refunded", 5_000))
    ]
    training_rows += [
        sale(channel="kiosk", status=status, quantity=50)
        for status in ("completed", "refunded")
    ]
    holdout_rows = [
        sale(channel, day=5, channel=channel) for channel in ("web", "kiosk")
    ]
    exploded_quantity = expr("explode(array_repeat(1L, int(quantity)))")
    sales_df = make_bronze_df(
        spark, TRANSACTION, training_rows + holdout_rows
    ).withColumn("quantity", exploded_quantity)
    risks = dict(
        collect_sorted_rows(
            score_risk_since(sales_df, jan(5)), "transaction_id", "risk"
        )
    )
    assert (
        risks["web"] == pytest.approx(0.05, abs=0.005) and 0.35 < risks["kiosk"] < 0.5
    )


def test_forecast_includes_channel_with_only_old_orders(spark):
    sales = [sale(day=20)] * 10 + [
        sale(channel="phone", event_ts=at(1, 9) - timedelta(days=4000))
    ]
    forecast_df = forecast_hourly_orders(
        make_bronze_df(spark, TRANSACTION, sales), jan(22)
    )
    totals = dict(
        collect_sorted_rows(forecast_df.groupBy("channel").sum("forecast_orders"))
    )
    assert 0 < totals["phone"] < totals["web"] / 1000


def test_forecast_follows_weekly_seasonality_despite_spike_and_outage(spark):
    def get_order_count(day):
        baseline = 20 if jan(day).weekday() >= 5 else 10
        return {6: 200, 14: 1, 23: 500}.get(day, baseline)

    sales = [
        sale(event_ts=at(day, 9) + timedelta(hours=index % 2 * 8))
        for day in range(1, 24)
        for index in range(2 * get_order_count(day))
    ]
    forecast_df = forecast_hourly_orders(
        make_bronze_df(spark, TRANSACTION, sales), jan(22)
    )
    rows = collect_sorted_rows(
        forecast_df, "order_date", "order_hour", "actual_orders", "forecast_orders"
    )
    assert len(rows) == 7 * 24
    for day, hour, actual, predicted in rows:
        assert predicted == pytest.approx(
            (20 if day.weekday() >= 5 else 10) if hour in (9, 17) else 0
        )
        assert actual == (
            get_order_count(day.day) if hour in (9, 17) and day <= jan(23) else 0
        )
