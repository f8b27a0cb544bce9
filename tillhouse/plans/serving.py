"""Serving layer over a built warehouse: tables by name, the dashboard, metrics, natural-language questions and SQL."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.errors import Refused
from tillhouse.feeds import FEEDS, Feed
from tillhouse.operators import dashboard
from tillhouse.operators.dashboard import Selection
from tillhouse.operators.deliveries import current_rows
from tillhouse.operators.questions import answer_questions
from tillhouse.operators.semantic import SemanticModel, SemanticView
from tillhouse.operators.sql_guard import run_read_only
from tillhouse.sales_model import SALES_VOCABULARY, SALES
from tillhouse.sources.export import SCHEMAS
from tillhouse.sources.inline import create_inline_df
from tillhouse.sources.warehouse import (
    DAILY_SALES,
    FACT,
    NARRATIVE,
    SEMANTIC_MODEL,
    Warehouse,
)

GOLD_TABLES = (FACT, DAILY_SALES, NARRATIVE, SALES.name, SEMANTIC_MODEL)


def open_warehouse(
    spark: SparkSession,
    location: str,
    env: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> "WarehouseReader":
    """Open silver, gold and the semantic model in any session. A multi-environment warehouse requires ``env``."""
    return WarehouseReader(Warehouse(spark, location, feeds), env)


class WarehouseReader:
    """Read-only access to a warehouse.

    Every call resolves the latest table versions, so loads appear in silver and builds in gold as soon as any
    application commits them. A DataFrame that was already returned stays pinned to its original versions.
    """

    def __init__(self, warehouse: Warehouse, env: str | None = None):
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._env = env
        self._silver = {f"silver_{feed.name}": feed for feed in warehouse.feeds}

    def read(self, name: str = FACT) -> DataFrame:
        """Read ``silver_<feed>`` or one of the ``GOLD_TABLES`` by name."""
        if name in self._silver:
            return self._current_rows(self._silver[name])
        if name == SALES.name:
            return self.metrics().rows()
        df = self._warehouse.gold(name).read()
        if name == SEMANTIC_MODEL:
            return df
        if ("env" in df.columns) != (self._env is not None):
            raise Refused(
                "Name an environment exactly if gold was built per environment"
            )
        return (
            df if self._env is None else df.where(col("env") == self._env).drop("env")
        )

    def kpis(self, selection: Selection = Selection()) -> DataFrame:
        """Return the four KPIs as numbers and as formatted strings."""
        return dashboard.kpis(selection.of(self.read()))

    def page(self, selection: Selection = Selection()) -> DataFrame:
        """Return the KPIs and the data for the five charts. The date filter prunes the fact table's partitions."""
        return dashboard.page(selection.of(self.read()))

    def top_products(self, selection: Selection = Selection()) -> DataFrame:
        """Return the ten best-selling products."""
        return dashboard.top_products(selection.of(self.read()))

    def filter_options(self) -> DataFrame:
        """Return the dates, channels and statuses available as filter values."""
        return dashboard.filter_options(self.read())

    def freshness(self) -> DataFrame:
        """Return the fact table's row count and latest event time."""
        return dashboard.freshness(self.read())

    def summaries(self) -> DataFrame:
        """Return the daily summaries, newest first, or an empty DataFrame if the narrative table does not exist."""
        empty_df = create_inline_df(self._spark, [], "order_date date, summary string")
        return dashboard.build_summary_feed(
            self.read(NARRATIVE) if self._warehouse.gold(NARRATIVE).exists else empty_df
        )

    def metrics(self) -> SemanticView:
        """Return a view of the fact table through the warehouse's stored semantic model."""
        return SemanticView(
            SemanticModel.from_catalogue(self.read(SEMANTIC_MODEL)), self.read()
        )

    def ask(self, *questions: str, asked_at: datetime | None = None) -> DataFrame:
        """Answer a plain-English question and any follow-ups as one conversation, by default as of now in UTC."""
        asked_at = asked_at or datetime.now(UTC).replace(tzinfo=None)
        rows = [
            (question_no, 0, asked_at, question)
            for question_no, question in enumerate(questions, 1)
        ]
        questions_df = create_inline_df(self._spark, rows, SCHEMAS["chat_questions"])
        return answer_questions(self.metrics(), SALES_VOCABULARY, questions_df)

    def sql(
        self,
        statement: str,
        params: Mapping[str, Any] | Sequence[Any] | None = None,
        gold_only: bool = False,
    ) -> DataFrame:
        """Run a single read-only query on the tables available through ``read``. Silver contains customer PII."""

        def read_table(session: SparkSession, name: str) -> DataFrame:
            return open_warehouse(
                session, self._warehouse.root, self._env, self._warehouse.feeds
            ).read(name)

        allowed_tables = GOLD_TABLES if gold_only else (*GOLD_TABLES, *self._silver)
        return run_read_only(self._spark, statement, allowed_tables, read_table, params)

    def _current_rows(self, feed: Feed) -> DataFrame:
        bronze = self._warehouse.bronze(feed.name)
        if self._env is not None:
            return current_rows(bronze.rows_of([self._env]), feed)
        self._warehouse.require_one_environment()
        return current_rows(bronze.rows(), feed)
