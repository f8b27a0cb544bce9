"""Storage layout and table access for a single warehouse."""

from collections.abc import Callable, Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import Refused
from tillhouse.feeds import FEEDS, Feed
from tillhouse.functions.paths import extract_environment
from tillhouse.sources.bronze import BronzeTable
from tillhouse.sources.table import Table

FACT = "fct_sales"
DAILY_SALES = "agg_daily_sales"
NARRATIVE = "daily_sales_narrative"
SEMANTIC_MODEL = "sales_catalogue"


class UnknownFeedError(Refused):
    """The requested feed has not been declared."""


class MultipleEnvironmentsError(Refused):
    """The job requires a single environment, but the bronze layer contains several."""


class Warehouse:
    """The tables under one root folder: ``bronze/<feed>`` and ``gold/<model>``."""

    def __init__(self, spark: SparkSession, root: str, feeds: Iterable[Feed] = FEEDS):
        self.spark = spark
        self.root = str(root)
        self._feeds = {feed.name: feed for feed in feeds}

    @property
    def feeds(self) -> list[Feed]:
        return list(self._feeds.values())

    def declare(self, feed: Feed) -> BronzeTable:
        """Add a feed or change its definition. Its table is created or altered in place, keeping its rows."""
        bronze = self._open(feed, BronzeTable.declare)
        self._feeds[feed.name] = feed
        return bronze

    def bronze(self, name: str) -> BronzeTable:
        """Open the latest version of a feed's bronze table. ``name`` is case-insensitive."""
        if name.lower() not in self._feeds:
            raise UnknownFeedError(
                f"Unknown feed {name!r}; the feeds are {', '.join(self._feeds)}"
            )
        return self._open(self._feeds[name.lower()])

    def bronze_layer(
        self, environments: Collection[str] | None = None
    ) -> dict[str, DataFrame]:
        """Return each bronze table's rows keyed by feed name, optionally filtered to ``environments``."""
        tables = {feed.name: self._open(feed) for feed in self.feeds}
        if environments is None:
            return {name: table.rows() for name, table in tables.items()}
        return {name: table.rows_of(environments) for name, table in tables.items()}

    def require_one_environment(self) -> None:
        """Raise if the warehouse has multiple environments, whose files would conflict on the same business days."""
        min_env, max_env = (
            self.history()
            .agg(F.min(extract_environment()), F.max(extract_environment()))
            .first()
        )
        if min_env != max_env:
            raise MultipleEnvironmentsError(
                f"The warehouse holds both {min_env} and {max_env}, so work per environment"
            )

    def history(self) -> DataFrame:
        """Return the load history of all feeds."""
        return reduce(
            DataFrame.unionByName, [self._open(feed).history() for feed in self.feeds]
        )

    def gold(self, model: str) -> Table:
        """Open the latest version of a gold table. The table does not have to exist yet."""
        return Table.open(self.spark, f"{self.root}/gold/{model}")

    def _open(
        self, feed: Feed, table_factory: Callable[..., BronzeTable] = BronzeTable.open
    ) -> BronzeTable:
        return table_factory(self.spark, f"{self.root}/bronze/{feed.name}", feed)
