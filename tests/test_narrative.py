"""Tests for daily metrics, narrative summaries and validation of LLM output."""

import pytest

from tests.support import (
    Stopped,
    write_test_export,
    make_fact_df,
    jan,
    product,
    collect_sorted_rows,
    sale,
    settings,
    stop_at_commit,
)
from tillhouse.operators.figures import compute_daily_metrics
from tillhouse.operators.narrative import (
    best_channel_sentences,
    fact_lines,
    validate_quoted_numbers,
    add_summaries,
)
from tillhouse.operators.phrasing import (
    MODEL_CONFIG_KEY,
    TextGenerator,
    get_configured_text_generator,
)
from tillhouse.plans.gold import update_narrative
from tillhouse.queries.narrative import narrative_model_phrasing
from tillhouse.sources.inline import create_inline_df
from tillhouse.sources.scratch import materialize


def make_stub_llm(response):
    """Return a stub text generator that answers every prompt with ``response``."""
    return TextGenerator(lambda prompts: [response] * len(prompts), parallel_calls=1)


@pytest.fixture(scope="module")
def figures(spark):
    sales = [
        sale(net="1000.01", product_id=1, channel="web"),
        sale(net="0.00", product_id=1, channel="web"),
        sale(net="1000.01", product_id=1, channel="phone"),
        sale(status="refunded"),
        sale(day=2, status="cancelled"),
        sale(day=3, net="-5.00"),
        sale(day=3, net=None, channel="phone"),
        sale(day=3, status="pending", channel="phone"),
    ]
    return materialize(
        compute_daily_metrics(
            make_fact_df(spark, sales, products=[product(1, category="4K TVs")])
        )
    )


def test_fact_lines_with_missing_metrics_are_omitted(figures):
    assert collect_sorted_rows(fact_lines(figures)) == [
        (
            jan(1),
            1,
            "Total: net revenue 2000.02 AUD from 3 completed orders; margin 0.1%.",
        ),
        (jan(1), 2, "Refunded or cancelled: 25.0% of all transactions."),
        (
            jan(1),
            3,
            "Top channel: phone with 1000.01 AUD net revenue (average order 1000.01 AUD).",
        ),
        (
            jan(1),
            4,
            "Top category: 4K TVs with 2000.02 AUD net revenue (average order 666.67 AUD).",
        ),
        (jan(2), 2, "Refunded or cancelled: 100.0% of all transactions."),
        (
            jan(3),
            1,
            "Total: net revenue -5.00 AUD from 2 completed orders; margin -40.0%.",
        ),
        (jan(3), 2, "Refunded or cancelled: 0.0% of all transactions."),
        (
            jan(3),
            3,
            "Top channel: web with -5.00 AUD net revenue (average order -5.00 AUD).",
        ),
    ]


def test_template_summaries_pass_number_validation(figures):
    assert set(
        collect_sorted_rows(
            validate_quoted_numbers(add_summaries(figures), figures), "supported"
        )
    ) == {True}


def test_phrasing_job_attributes_only_generated_summaries_to_model(spark, tmp_path):
    data_dir = write_test_export(
        tmp_path, sales=[sale(), sale(day=2, status="refunded")]
    )
    assert collect_sorted_rows(
        narrative_model_phrasing(spark, data_dir), "phrased_by"
    ) == ["template", "template"]
    text = "A quiet day. We took 10 AUD. Refunds were 0%."
    result_df = narrative_model_phrasing(spark, data_dir, make_stub_llm(text))
    summary_rows = collect_sorted_rows(result_df, "order_date", "phrased_by", "summary")
    assert [(source, summary == text) for _, source, summary in summary_rows] == [
        ("model", True),
        ("template", False),
    ]


@pytest.mark.parametrize(
    ("text", "phrased_by"),
    [
        ("We took 2,000.02 AUD. Sadly 25% fell through.", "model"),
        ("We took about 2000 AUD. Sadly 25% fell through.", "template"),
        ("We took 2000.02 AUD.", "template"),
        ("Well. Well. Well. 25% fell through.", "template"),
        (None, "template"),
    ],
)
def test_model_output_is_used_only_if_accurate_complete_and_short(
    figures, text, phrased_by
):
    first_day_df = figures.where(figures.order_date == jan(1))
    ((summary, source),) = collect_sorted_rows(
        add_summaries(first_day_df, make_stub_llm(text)), "summary", "phrased_by"
    )
    assert (source, summary == text) == (phrased_by, phrased_by == "model")


def test_prompt_contains_only_caller_instruction_and_aggregates(spark):
    echo_generator = TextGenerator(
        lambda prompts: [prompt.replace("\n\n", " ") for prompt in prompts],
        "Pick from",
        parallel_calls=1,
    )
    fact_df = make_fact_df(spark, [sale(), sale(), sale(channel="phone")])
    assert (
        collect_sorted_rows(best_channel_sentences(fact_df, echo_generator), "sentence")
        == ["Pick from phone: 10.00; web: 20.00"] * 2
    )


def test_model_is_loaded_from_session_config(spark):
    assert get_configured_text_generator(spark) is None
    with settings(spark, {MODEL_CONFIG_KEY: "builtins:list"}):
        assert get_configured_text_generator(spark).model is list


def test_number_validation_ignores_formatting(spark, figures):
    summaries = [
        (jan(1), "Took -2,000.020 from 03 orders, about 2000."),
        (jan(9), "Only 3."),
        (jan(2), None),
    ]
    assert collect_sorted_rows(
        validate_quoted_numbers(
            create_inline_df(spark, summaries, "order_date date, summary string"),
            figures,
        )
    ) == [
        (jan(1), 1, "2,000.020", True),
        (jan(1), 2, "03", True),
        (jan(1), 3, "2000", False),
        (jan(9), 1, "3", False),
    ]


def test_daily_summary_is_regenerated_only_on_full_refresh(spark, table, tmp_path):
    call_log_path = tmp_path / "calls"

    def record_calls(prompts):
        with call_log_path.open("a") as log:
            log.write("x" * len(prompts))
        return [None] * len(prompts)

    generator = TextGenerator(record_calls, parallel_calls=1)
    table = update_narrative(
        table, make_fact_df(spark, [sale(day=1), sale(day=3)]), generator
    ).table
    initial_rows = collect_sorted_rows(table.read())
    corrected_df = make_fact_df(
        spark, [sale(day=1, net="77.00"), sale(day=2), sale(day=2, event_ts=None)]
    )
    table = update_narrative(table, corrected_df, generator).table
    assert [
        row for row in collect_sorted_rows(table.read()) if row[0] != jan(2)
    ] == initial_rows
    assert (
        update_narrative(table, corrected_df, generator).table.version == table.version
    )
    assert (table.read().count(), call_log_path.read_text()) == (3, "xxx")

    with pytest.raises(Stopped), stop_at_commit():
        update_narrative(table, corrected_df, full_refresh=True)
    assert table.latest().read().count() == 3
    refreshed_rows = collect_sorted_rows(
        update_narrative(table, corrected_df, full_refresh=True).table.read(),
        "order_date",
        "summary",
    )
    assert [(day, "77.00" in summary) for day, summary in refreshed_rows] == [
        (jan(1), True),
        (jan(2), False),
    ]
