"""End-to-end tests for the command-line interface."""

import json

import pytest

from tests.support import (
    make_landing_archive,
    at,
    make_landing_path,
    collect_sorted_rows,
    make_transaction_line,
)
from tillhouse.cli import EXIT_REJECTED, EXIT_TESTS_FAILED, main
from tillhouse.queries import discover_jobs


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0) -> str:
        assert main([str(arg) for arg in args], spark) == status
        captured = capsys.readouterr()
        return (captured.out + captured.err).replace(" ", "")

    return run_command


def test_publish_ingest_reload_and_query_end_to_end(spark, run, shop, tmp_path):
    landing_args = ["--landing", shop.root]
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    archive = make_landing_archive(
        spark,
        {
            (make_landing_path("transaction", 1), at(2)): [
                "header",
                make_transaction_line("a"),
                make_transaction_line("a"),
            ]
        },
    )
    archive.rows.write.parquet(str(tmp_path / "archive"))

    run("publish", *landing_args, "--archive", tmp_path / "archive", "2026-01-01")
    assert "|a|2026-01-0112:00:00|" in run("preview", *landing_args)
    run("ingest", *landing_args, *warehouse_args)
    assert "|unique_transaction_id|fail|1|" in run(
        "build", *warehouse_args, status=EXIT_TESTS_FAILED
    )

    shop.deliver(
        "transaction",
        1,
        make_transaction_line("a"),
        make_transaction_line("b", net="5.00"),
    )
    assert (
        "|true|"
        in run("status", *landing_args, *warehouse_args).partition("stale_files")[2]
    )
    assert "Unknownfeed" in run(
        "reload",
        *landing_args,
        *warehouse_args,
        "returns",
        ".*[.]csv",
        status=EXIT_REJECTED
    )
    assert "loaded:2.Rowsremoved:2" in run(
        "reload", *landing_args, *warehouse_args, "transaction", ".*[.]csv"
    )
    assert "|2|no_manifest|" in run("verify", *landing_args, *warehouse_args)
    run("build", *warehouse_args)
    assert "|loaded|" not in run("backfill", *landing_args, *warehouse_args)
    assert "|2|0|0|" in run("purge", *warehouse_args, "transaction")
    assert "1dayskept" in run("refresh", *warehouse_args)

    page = run("dashboard", *warehouse_args, "--channel", "web")
    assert "|kpi|net_revenue|15.00|" in page and "|2|15|53.3%|7.50|" in page
    assert "|web|15.00|" in run(
        "metrics",
        "revenue",
        *warehouse_args,
        "--by",
        "channel",
        "--where",
        "hour=9..12"
    )
    assert "|web|NULL|order_count|2.00|" in run(
        "ask", *warehouse_args, "How many orders by channel?"
    )
    run("sql", *warehouse_args, "DROP VIEW fct_sales", status=EXIT_REJECTED)
    run(
        "sql",
        *warehouse_args,
        "SELECT email FROM silver_customer",
        "--gold-only",
        status=EXIT_REJECTED
    )
    query = "SELECT net_amount FROM fct_sales WHERE transaction_id = :id"
    run("sql", *warehouse_args, query, "--bind", "id=b", "--output", tmp_path / "out")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out" / "rows"))) == [
        5
    ]


def test_run_builds_only_selected_models_and_environments(run, shop, warehouse):
    for env in ("east", "west"):
        shop.deliver("transaction", 1, make_transaction_line("a"), env=env)
    run(
        "run",
        "--landing",
        shop.root,
        "--warehouse",
        warehouse.root,
        "--select",
        "+fct_sales",
        "--env",
        "east",
    )
    assert collect_sorted_rows(warehouse.gold("fct_sales").read(), "env") == ["east"]
    assert not warehouse.gold("agg_daily_sales").exists


def test_loads_feed_declared_in_config_file(run, shop, tmp_path):
    feeds_path = tmp_path / "feeds.json"
    feeds_path.write_text(
        json.dumps({"depot": {"columns": {"id": "bigint"}, "member_id": "id"}})
    )
    shop.deliver("depot", 1, "1", "2")
    path_args = [
        "--landing",
        shop.root,
        "--warehouse",
        tmp_path / "warehouse",
        "--feeds",
        feeds_path,
    ]
    assert "|depot|bulk|loaded|2|" in run("load", "depot", *path_args)


def test_rejects_missing_landing_root(run, tmp_path):
    assert "nolandingfolder" in run(
        "preview", "--landing", tmp_path / "missing", status=EXIT_REJECTED
    )


def test_lists_and_runs_built_in_jobs(run, sample_dir):
    assert len(run("jobs").splitlines()) == len(discover_jobs())
    assert "|position|order_date|summary|" in run("job", "narrative_feed", sample_dir)
