"""Tests for the built-in jobs against their reference SQL, on sample, edge-case and empty datasets."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_export import EdgeCaseExportGenerator
from tests.support import assert_same_rows, collect_rows, run_reference_sql
from tillhouse.queries import discover_jobs
from tillhouse.sales_model import SALES

JOBS = discover_jobs()
METRICS = {term.name for term in SALES.metrics}

RUN_METADATA_COLUMNS = {"_src_file_checksum", "_loaded_at"}
LOADERS = [
    "bronze_load_transaction",
    "bronze_load_customer",
    "bronze_load_product",
    "bronze_load_campaign",
    "feed_onboarding",
]

# Columns that the reference SQL cannot reproduce. Each is tested separately below.
IGNORED_COLUMNS = {
    **dict.fromkeys(LOADERS, RUN_METADATA_COLUMNS),
    "load_history": {"first_error_message"},
    "best_channel_sentence": {"sentence"},
    "daily_sales_narrative": {"summary", "generated_at"},
    "narrative_full_refresh": {"summary", "generated_at"},
    "stream_late_day_catch_up": {"summary"},
    "selective_build": {"summary"},
    "approx_load_profile": {"distinct_values"},
    "approx_buyers": {"buyers"},
    "approx_order_value_quantiles": {"p50", "p90", "p99"},
    "refund_cancel_risk": {"risk"},
    "hourly_orders_forecast": {"forecast_orders"},
}
JOBS_WITHOUT_SQL = {"ask_the_data", "narrative_model_phrasing"}


class JobResults:
    """Job results for one export. Jobs run concurrently because Spark query planning dominates small jobs."""

    def __init__(self, spark, data_dir: str, pool: ThreadPoolExecutor):
        self.data_dir = data_dir
        self.started = datetime.now(UTC)
        self._running = {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for name, job in JOBS.items()
        }

    def actual(self, name: str) -> pa.Table:
        return self._running[name].result()

    def stated(self, name: str) -> pa.Table:
        return run_reference_sql(JOBS[name], self.data_dir)

    def paired(self, name: str, *join_keys: str) -> list[tuple[dict, dict]]:
        expected_by_key = {
            tuple(row[column] for column in join_keys): row
            for row in self.stated(name).to_pylist()
        }
        return [
            (row, expected_by_key[tuple(row[column] for column in join_keys)])
            for row in self.actual(name).to_pylist()
        ]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def results(request, spark, sample_dir, tmp_path_factory):
    data_dir = sample_dir
    if request.param != "sample":
        data_dir = EdgeCaseExportGenerator(seed=1).write(
            tmp_path_factory.mktemp(request.param), empty=request.param == "empty"
        )
    pool = ThreadPoolExecutor(max_workers=4)
    yield JobResults(spark, data_dir, pool)
    pool.shutdown(cancel_futures=True)


def parse_numbers(text: str) -> set[Decimal]:
    return {
        Decimal(number.replace(",", ""))
        for number in re.findall(r"[0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?", text)
    }


def get_allowed_numbers(sales: list[dict]) -> set[Decimal]:
    """Return the absolute values that a summary of one day's fact rows may quote."""

    def sum_column(rows: list[dict], column: str) -> Decimal:
        return sum((row[column] or 0 for row in rows), Decimal(0))

    def round_ratio(numerator, denominator, step: str) -> Decimal:
        return (
            (Decimal(numerator) / denominator).quantize(Decimal(step), ROUND_HALF_UP)
            if denominator
            else Decimal(0)
        )

    completed = [row for row in sales if row["status"] == "completed"]
    refund_cancel_count = sum(
        row["status"] in ("refunded", "cancelled") for row in sales
    )
    net_revenue = sum_column(completed, "net_amount")
    metric_values = {
        len(completed),
        net_revenue,
        round_ratio(100 * sum_column(completed, "margin_amount"), net_revenue, "0.1"),
    }
    metric_values.add(round_ratio(100 * refund_cancel_count, len(sales), "0.1"))
    for dimension in ("channel", "category"):
        groups = [
            [row for row in completed if row[dimension] == value]
            for value in {row[dimension] for row in completed}
        ]
        groups_with_amounts = [
            rows
            for rows in groups
            if any(row["net_amount"] is not None for row in rows)
        ]
        group_totals = [
            (sum_column(rows, "net_amount"), len(rows)) for rows in groups_with_amounts
        ]
        for group_revenue, count in group_totals:
            if group_revenue == max(group_totals)[0]:
                metric_values |= {
                    group_revenue,
                    round_ratio(group_revenue, count, "0.01"),
                }
    return set(map(abs, metric_values))


def count_sentences(text: str) -> int:
    return len(re.findall(r"[.!?](?:\s|$)", text))


@pytest.mark.parametrize("name", LOADERS)
def test_each_file_has_one_load_time_and_content_checksum(results, name):
    loads = set(
        collect_rows(
            results.actual(name),
            "_src_file",
            "_src_file_modified",
            "_src_file_checksum",
            "_loaded_at",
        )
    )
    assert len(loads) == len({path for path, *_ in loads})
    assert all(
        checksum and loaded_at >= results.started for *_, checksum, loaded_at in loads
    )

    contents: dict[tuple, str] = {}
    lines = pq.read_table(f"{results.data_dir}/landing_lines.parquet").sort_by(
        "line_no"
    )
    for path, modified, text in collect_rows(
        lines, "object_path", "modified_at", "line_text"
    ):
        contents[path, modified] = contents.get((path, modified), "") + text + "\n"
    pairs = {
        (contents[path, modified], checksum) for path, modified, checksum, _ in loads
    }
    assert (
        len(pairs)
        == len({content for content, _ in pairs})
        == len({checksum for _, checksum in pairs})
    )


def test_error_message_is_set_only_for_skipped_attempts(results):
    attempts = collect_rows(
        results.actual("load_history"), "status", "first_error_message"
    )
    assert all(bool(message) == (status == "skipped") for status, message in attempts)


@pytest.mark.parametrize(
    "name",
    ["daily_sales_narrative", "narrative_full_refresh", "narrative_model_phrasing"],
)
def test_new_summary_quotes_refund_rate_and_only_same_day_metrics(results, name):
    totals = {
        day: metric_values
        for day, *metric_values in collect_rows(results.stated("day_totals"))
    }
    top_groups = collect_rows(
        results.stated("top_per_day_dimension"), "order_date", "net", "aov"
    )
    rows = results.actual(name).to_pylist()
    assert totals.keys() <= {row["order_date"] for row in rows}
    for row in rows:
        if row.get("is_new", True):
            day, quoted_numbers = row["order_date"], parse_numbers(row["summary"])
            metric_values = totals[day] + [
                value
                for order_date, *group_metrics in top_groups
                if order_date == day
                for value in group_metrics
            ]
            assert quoted_numbers <= {
                abs(value) for value in metric_values if value is not None
            }
            assert totals[day][-1] in quoted_numbers
            assert 1 <= count_sentences(row["summary"]) <= 3
            assert row.get("generated_at", results.started) >= results.started


def test_stored_summaries_are_unchanged(results):
    narrative = results.actual("daily_sales_narrative")
    existing_summaries = narrative.filter(
        pa.array(
            [not is_new for is_new in collect_rows(narrative, "is_new")], pa.bool_()
        )
    )
    assert_same_rows(
        existing_summaries,
        pq.read_table(f"{results.data_dir}/stored_summaries.parquet"),
    )


def test_streamed_summary_quotes_only_metrics_from_its_build(results):
    for row, expected in results.paired("stream_late_day_catch_up", "order_date"):
        required_numbers = {
            abs(row[name])
            for name in ("orders", "net_revenue")
            if row[name] is not None
        }
        assert (
            required_numbers
            <= parse_numbers(row["summary"])
            <= get_allowed_numbers(expected["sales"])
        )


def test_summary_run_is_set_only_for_days_with_summary(results):
    days = collect_rows(results.actual("selective_build"), "summary_run", "summary")
    assert all((run is None) == (text is None) for run, text in days)


def test_best_channel_sentence_names_channel_and_quotes_only_source_numbers(results):
    for row in results.actual("best_channel_sentence").to_pylist():
        assert row["best_channel"] in row["sentence"]
        assert parse_numbers(row["sentence"]) <= parse_numbers(row["fact_lines"])
        assert count_sentences(row["sentence"]) == 1


def test_stored_questions_are_marked_unclear_or_answers_match_generated_sql(results):
    answers = defaultdict(list)
    for row in results.actual("ask_the_data").to_pylist():
        answers[row["origin"], row["question_id"], row["sql"]].append(row)
    question_ids = pq.read_table(f"{results.data_dir}/chat_questions.parquet")[
        "question_id"
    ].to_pylist()
    assert sorted(
        question_id for origin, question_id, _ in answers if origin == "chat_questions"
    ) == sorted(question_ids)

    with duckdb.connect() as connection:
        connection.execute("CREATE MACRO string(value) AS value::VARCHAR")
        connection.register("fact", results.stated("fct_sales"))
        fact_expressions = ", ".join(
            f"{term.expression} AS {term.name}" for term in SALES.facts
        )
        connection.execute(
            f"CREATE VIEW sales AS SELECT *, {fact_expressions} FROM fact"
        )
        for (_, _, sql), rows in answers.items():
            assert all(
                row["outcome"] == ("answered" if sql else "unclear") for row in rows
            )
            reference_rows = (
                pa.table(connection.sql(sql.replace("\\'", "''"))).to_pylist()
                if sql
                else []
            )
            expected = Counter(
                (
                    tuple(
                        str(value) for name, value in row.items() if name not in METRICS
                    ),
                    metric,
                    row[metric] or 0,
                )
                for row in reference_rows
                for metric in row.keys() & METRICS
            )
            dimension_count = (
                len(reference_rows[0].keys() - METRICS) if reference_rows else 0
            )
            actual = Counter(
                (
                    (str(row["group_1"]), str(row["group_2"]))[:dimension_count],
                    row["metric"],
                    row["metric_value"] or 0,
                )
                for row in rows
                if row["metric"]
            )
            assert actual == expected, sql


@pytest.mark.parametrize(
    ("name", "column", "key"),
    [
        (
            "approx_load_profile",
            "distinct_values",
            ("_src_file", "_loaded_at", "column_name"),
        ),
        ("approx_buyers", "buyers", ("grain", "order_date", "channel")),
    ],
)
def test_distinct_counts_are_within_five_percent(results, name, column, key):
    for estimate, exact in results.paired(name, *key):
        assert abs(estimate[column] - exact[column]) <= max(2, 0.05 * exact[column])
        assert (estimate[column] == 0) == (exact[column] == 0)


def test_quantiles_are_observed_values_within_rank_tolerance(results):
    for row, exact in results.paired(
        "approx_order_value_quantiles", "channel", "category"
    ):
        amounts, count = exact["amounts"], exact["orders"]
        assert row["p50"] <= row["p90"] <= row["p99"]
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = range(
                bisect_left(amounts, row[column]) + 1,
                bisect_right(amounts, row[column]) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def area_under_curve(scores: list[float], labels: list[int]) -> float:
    positives = sum(labels)
    rank_sum = sum(
        rank for rank, label in zip(pd.Series(scores).rank(), labels) if label
    )
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_risk_auc_beats_channel_baseline_on_holdout_sales(results, sample_dir):
    pairs = results.paired("refund_cancel_risk", "_src_file", "_src_row_number")
    assert all(0 <= row["risk"] <= 1 for row, _ in pairs)
    if results.data_dir == sample_dir:
        labelled = [
            row | reference for row, reference in pairs if reference["lost"] is not None
        ]
        risks, baselines, labels = (
            [row[name] for row in labelled] for name in ("risk", "baseline", "lost")
        )
        assert area_under_curve(risks, labels) > area_under_curve(baselines, labels)


def test_forecast_beats_hourly_mean_on_holdout_week(results, sample_dir):
    pairs = results.paired(
        "hourly_orders_forecast", "channel", "order_date", "order_hour"
    )
    assert all(0 <= row["forecast_orders"] < float("inf") for row, _ in pairs)
    if results.data_dir == sample_dir:
        error = sum(
            abs(row["forecast_orders"] - row["actual_orders"]) for row, _ in pairs
        )
        assert error < sum(
            abs(reference["baseline"] - reference["actual_orders"])
            for _, reference in pairs
        )
