"""The command line. Each command is one library call, whose result is shown or written as Parquet.

The exit status is 0 on success, 1 if a data test failed, and 2 if the request was refused.
"""

import argparse
import json
import logging
import sys
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import Refused
from tillhouse.feeds import FEEDS, Feed
from tillhouse.operators import landing_reports, loader_reports, manifests
from tillhouse.operators.dashboard import Selection
from tillhouse.operators.deliveries import build_silver_layer
from tillhouse.operators.phrasing import get_configured_text_generator
from tillhouse.operators.sales import COMPLETED
from tillhouse.operators.semantic import Between
from tillhouse.plans.corrections import purge_superseded_loads, reload_files
from tillhouse.plans.daily_build import build_gold
from tillhouse.plans.environments import BuildRequest, run_environments
from tillhouse.plans.incremental import refresh_fact
from tillhouse.plans.loading import backfill, load_new_files
from tillhouse.plans.publishing import publish_days
from tillhouse.plans.serving import WarehouseReader
from tillhouse.queries import discover_jobs
from tillhouse.sales_model import SALES
from tillhouse.session import build_session
from tillhouse.sources.export import SCHEMAS
from tillhouse.sources.landing import LandingArchive, LandingFolder
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import FACT, Warehouse
from tillhouse.streaming.auto_ingest import (
    auto_ingest,
    poll_landing_folder,
    replay_notices,
    watch_folder,
)

EXIT_TESTS_FAILED = 1
EXIT_REJECTED = 2


class Commands:
    """One method per command. Its docstring is its help text."""

    def __init__(self, options: argparse.Namespace, spark: SparkSession | None):
        self.options = options
        self._given_session = spark

    @cached_property
    def spark(self) -> SparkSession:
        return self._given_session or build_session(
            self.options.master, dict(self.options.conf)
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse, self.options.feeds)

    @cached_property
    def landing(self) -> LandingFolder:
        return LandingFolder.existing(self.spark, self.options.landing)

    @cached_property
    def reader(self) -> WarehouseReader:
        return WarehouseReader(self.warehouse, self.options.env)

    def emit(self, **results: DataFrame) -> None:
        for name, rows in results.items():
            if self.options.output:
                rows.write.parquet(f"{self.options.output}/{name}")
            else:
                print(name)
                rows.show(self.options.rows, truncate=False)

    def publish(self) -> None:
        """Deliver a range of business days from a table of landing lines into a landing folder."""
        archive = LandingArchive(
            self.spark.read.schema(SCHEMAS["landing_lines"]).parquet(
                self.options.archive
            )
        )
        done = publish_days(
            archive,
            self.options.landing,
            self.options.first,
            self.options.last,
            self.options.feeds,
        )
        self.emit(files=done.files)

    def preview(self) -> None:
        """Show the first raw fields of each feed without loading anything."""
        self.emit(
            records=landing_reports.preview(self.landing, feeds=self.options.feeds)
        )

    def load(self) -> None:
        """Load the files that were never loaded, skipping bad ones whole."""
        retry = self.options.retry_skipped
        self.emit(
            attempts=load_new_files(
                self.warehouse, self.landing, *self.options.feed, retry_skipped=retry
            )
        )

    def ingest(self) -> None:
        """Load files as they are announced, or as they appear in the folder."""
        if self.options.notices:
            queue = self.spark.readStream.schema(SCHEMAS["landing_notices"]).option(
                "maxBytesPerTrigger", 1 << 30
            )
            notices = queue.parquet(self.options.notices)
            auto_ingest(
                notices, self.landing, self.warehouse, self.options.every
            ).awaitTermination()
        elif self.options.stored_notices:
            notices = self.spark.read.schema(SCHEMAS["landing_notices"]).parquet(
                self.options.stored_notices
            )
            replay_notices(notices, self.landing, self.warehouse)
        elif self.options.every:
            watch_folder(
                self.landing, self.warehouse, self.options.every
            ).awaitTermination()
        else:
            self.emit(attempts=poll_landing_folder(self.landing, self.warehouse))

    def backfill(self) -> None:
        """Load the files that no loader ever tried."""
        self.emit(attempts=backfill(self.warehouse, self.landing))

    def reload(self) -> None:
        """Load the files that match a pattern again, in place of their earlier loads, all or nothing."""
        done = reload_files(
            self.warehouse, self.landing, self.options.feed, self.options.pattern
        )
        print(f"Rows loaded: {done.rows_loaded}. Rows removed: {done.rows_removed}.")

    def purge(self) -> None:
        """Remove the loads of a feed whose file was loaded again."""
        self.emit(
            files=purge_superseded_loads(self.warehouse.bronze(self.options.feed))
        )

    def status(self) -> None:
        """Show each loader's state, its recent attempts, and the files that need a reload."""
        history = self.warehouse.history()
        feeds = self.warehouse.feeds
        self.emit(
            loaders=loader_reports.loader_status(history, self.landing, feeds),
            attempts=loader_reports.recent_attempts(
                history, datetime.now(UTC), timedelta(days=self.options.days)
            ),
            stale_files=loader_reports.stale_files(history, self.landing, feeds),
        )

    def verify(self) -> None:
        """Hold bronze's row counts and the landed files' MD5 against the manifests."""
        bronze = self.warehouse.bronze_layer()
        history = self.warehouse.history()
        feeds = self.warehouse.feeds
        self.emit(
            counts=manifests.reconcile_counts(self.landing, bronze, history, feeds),
            digests=manifests.verify_digests(self.landing, feeds),
        )

    def build(self) -> int:
        """Run the daily build of a warehouse that holds one environment."""
        phraser = get_configured_text_generator(self.spark)
        report = build_gold(
            self.warehouse, self.options.select, self.options.full_refresh, phraser
        )
        self.emit(steps=report.to_frame(self.spark))
        return EXIT_TESTS_FAILED if report.failed else 0

    def run(self) -> int:
        """Take every environment from its landed files to gold, keeping them apart."""
        options = self.options
        request = BuildRequest(
            options.env,
            options.select,
            options.full_refresh,
            get_configured_text_generator(self.spark),
        )
        failed = run_environments(self.warehouse, self.landing, request)
        self.emit(failed_environments=failed)
        return 0 if failed.isEmpty() else EXIT_TESTS_FAILED

    def refresh(self) -> None:
        """Merge new and corrected transaction files into the fact between two builds."""
        self.warehouse.require_one_environment()
        bronze = self.warehouse.bronze_layer()
        merge = refresh_fact(
            self.warehouse.gold(FACT),
            bronze.pop("transaction"),
            build_silver_layer(bronze),
        )
        print(
            ", ".join(
                f"{count} days {action}"
                for action, count in sorted(Counter(merge.actions.values()).items())
            )
        )

    def dashboard(self) -> None:
        """Show the dashboard's panels for one selection."""
        selection = Selection(
            self.options.first,
            self.options.last,
            self.options.channel,
            self.options.status,
        )
        self.emit(
            kpis=self.reader.kpis(selection),
            page=self.reader.page(selection),
            top_products=self.reader.top_products(selection),
            summaries=self.reader.summaries(),
            filter_options=self.reader.filter_options(),
            freshness=self.reader.freshness(),
        )

    def metrics(self) -> None:
        """Compute metrics by name or synonym; without any, show the catalogue of terms."""
        if self.options.metric:
            view = self.reader.metrics()
            self.emit(
                metrics=view.query(
                    self.options.metric, self.options.by, dict(self.options.where)
                )
            )
        else:
            self.emit(catalogue=SALES.catalogue(self.spark))

    def ask(self) -> None:
        """Answer a question in plain English, and any follow-ups to it."""
        answers = materialize(
            self.reader.ask(*self.options.question, asked_at=self.options.asked_at)
        )
        readings = answers.select(
            "question_id", "outcome", "interpretation", "sql"
        ).distinct()
        figures = answers.where("metric IS NOT NULL").drop(
            "question", "outcome", "interpretation", "sql"
        )
        self.emit(
            readings=readings.orderBy("question_id"),
            answers=figures.orderBy(*figures.columns),
        )

    def sql(self) -> None:
        """Run one read-only query on the silver and gold tables."""
        self.emit(
            rows=self.reader.sql(
                self.options.statement, dict(self.options.bind), self.options.gold_only
            )
        )

    def job(self) -> None:
        """Run a ready-made job over a folder of exported tables."""
        self.emit(
            **{
                self.options.name: discover_jobs()[self.options.name](
                    self.spark, self.options.data_dir
                )
            }
        )

    def jobs(self) -> None:
        """List the ready-made jobs."""
        for name, job in discover_jobs().items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    """The options of every command."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Daily e-commerce file feeds to sales figures."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(method: Callable, *places: str) -> Callable:
        sub = commands.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__
        )
        sub.set_defaults(command=method)
        if "landing" in places:
            sub.add_argument(
                "--landing", required=True, help="root of the landing folder"
            )
        if "warehouse" in places or "gold" in places:
            sub.add_argument(
                "--warehouse", required=True, help="root of the bronze and gold tables"
            )
        if "gold" in places:
            sub.add_argument(
                "--env", help="the environment to serve, if gold was built by 'run'"
            )
        shared = sub.add_argument_group("options of all commands").add_argument
        shared(
            "--feeds",
            type=_read_feeds,
            default=FEEDS,
            metavar="FILE",
            help="JSON that adds or redefines feeds",
        )
        shared(
            "--output",
            metavar="FOLDER",
            help="write each result below this folder instead of showing it",
        )
        shared("--rows", type=int, default=50, help="rows to show of each result")
        shared("--master", help="Spark master; leave it out under spark-submit")
        shared(
            "--conf",
            type=_pair,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        return sub.add_argument

    add = command(Commands.publish, "landing")
    add("--archive", required=True, help="Parquet table of landing lines")
    add("first", type=date.fromisoformat, help="first business day")
    add(
        "last",
        type=date.fromisoformat,
        nargs="?",
        help="last business day; by default the first",
    )
    command(Commands.preview, "landing")

    add = command(Commands.load, "landing", "warehouse")
    add("feed", nargs="*", help="by default all feeds")
    add(
        "--retry-skipped",
        action="store_true",
        help="try skipped files again, as after a feed gained a column",
    )
    add = command(Commands.ingest, "landing", "warehouse")
    add(
        "--notices",
        help="folder in which Parquet files of notices arrive in order; by default landing is watched",
    )
    add(
        "--stored-notices",
        help="Parquet table of past notices in any order, to be sorted and worked through",
    )
    add(
        "--every",
        help="keep running, at an interval such as '30 seconds'; by default stop when caught up",
    )
    command(Commands.backfill, "landing", "warehouse")
    add = command(Commands.reload, "landing", "warehouse")
    add("feed")
    add("pattern", help="regular expression for whole paths, ending in [.]csv")
    command(Commands.purge, "warehouse")("feed")
    command(Commands.status, "landing", "warehouse")(
        "--days", type=int, default=14, help="days of attempts to show"
    )
    command(Commands.verify, "landing", "warehouse")

    build = command(Commands.build, "warehouse")
    run = command(Commands.run, "landing", "warehouse")
    for add in (build, run):
        add(
            "--select",
            nargs="+",
            default=(),
            metavar="MODEL",
            help="+MODEL adds what it needs, MODEL+ what needs it",
        )
        add(
            "--full-refresh", action="store_true", help="write every daily summary anew"
        )
    run("--env", nargs="+", help="the environments to build; by default all")
    command(Commands.refresh, "warehouse")

    add = command(Commands.dashboard, "gold")
    add("--first", type=date.fromisoformat, help="first order date")
    add("--last", type=date.fromisoformat, help="last order date")
    add("--channel", nargs="*", help="by default all channels")
    add("--status", nargs="*", default=(COMPLETED,))
    add = command(Commands.metrics, "gold")
    add("metric", nargs="*")
    add("--by", nargs="+", default=(), metavar="DIMENSION")
    add(
        "--where",
        type=_condition,
        action="append",
        default=[],
        metavar="DIMENSION=A,B|LOW..HIGH",
    )
    add = command(Commands.ask, "gold")
    add("question", nargs="+")
    add(
        "--asked-at",
        type=datetime.fromisoformat,
        help="the time that 'yesterday' is seen from; by default now",
    )
    add = command(Commands.sql, "gold")
    add("statement")
    add(
        "--bind",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="the value of :NAME",
    )
    add(
        "--gold-only",
        action="store_true",
        help="keep silver, with its personal data, out of reach",
    )

    add = command(Commands.job)
    add("name", choices=discover_jobs(), metavar="name")
    add("data_dir")
    command(Commands.jobs)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return options.command(Commands(options, spark)) or 0
    except (Refused, FileNotFoundError) as refusal:
        print(refusal, file=sys.stderr)
        return EXIT_REJECTED


def _pair(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _condition(text: str) -> tuple[str, Between | list[str]]:
    dimension, wanted = _pair(text)
    low, is_range, high = wanted.partition("..")
    return dimension, Between(low, high) if is_range else wanted.split(",")


def _read_feeds(path: str) -> tuple[Feed, ...]:
    """The four feeds, with those of ``{"<name>": {"columns": {"<column>": "<type>"}, "member_id": ...}}``."""
    feeds = {feed.name: feed for feed in FEEDS}
    for name, definition in json.loads(Path(path).read_text(encoding="utf-8")).items():
        feeds[name] = Feed(
            name, tuple(definition["columns"].items()), definition.get("member_id")
        )
    return tuple(feeds.values())
