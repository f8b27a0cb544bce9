"""Build the silver layer by selecting the current loads from bronze.

Bronze keeps every load of every file. The *delivery* for a business day is the latest load of the greatest
path with that date; undated paths form one additional group. An event feed's current rows come from all its
deliveries, and a snapshot feed's from its latest one, with undated deliveries ranked lowest. Deduplication is
by file, never by id, so duplicate and null ids pass through to the data quality checks.

The current loads are selected from the distinct loads and then applied as a filter. Ranking the rows themselves
would shuffle all of bronze and put a whole day, or a snapshot feed's whole history, into one task.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, when

from tillhouse.feeds import FEEDS, LOAD_KEY_COLUMNS, TRANSACTION, Feed
from tillhouse.functions.paths import extract_environment, path_date, path_date_sql
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.frames import union_all
from tillhouse.sources.inline import create_inline_df
from tillhouse.sources.scratch import materialize

# Bronze tables by feed name.
Bronze = Mapping[str, DataFrame]


class Load(NamedTuple):
    """A single file load: the path date as a string, the path, and the load time in epoch microseconds."""

    day: str | None
    path: str
    loaded_at: int


@dataclass(frozen=True)
class Silver:
    """The current rows and row count of each feed. ``scope`` lists the columns that distinguish source systems.

    For a single system, ``loads`` lists the loads that each feed's rows come from.
    """

    tables: Mapping[str, DataFrame]
    row_counts: Mapping[str, int]
    scope: tuple[str, ...] = ()
    loads: Mapping[str, Sequence[Load]] = field(default_factory=dict)

    def __getitem__(self, feed: str) -> DataFrame:
        return self.tables[feed]

    def with_transactions(self, transactions: DataFrame) -> "Silver":
        """Return a copy with the same snapshots and different transactions, such as a streaming micro-batch."""
        return replace(
            self, tables={**self.tables, TRANSACTION.name: transactions}, loads={}
        )


def count_loads(bronze: Bronze, *extra_keys: str) -> DataFrame:
    """Return one row per ``feed``, load and ``extra_keys`` combination, with its ``row_count`` and ``_file_date``."""
    rows = union_all(
        df.selectExpr(f"'{name}' AS feed", *LOAD_KEY_COLUMNS, *extra_keys)
        for name, df in bronze.items()
    )
    return (
        rows.groupBy(rows.columns)
        .agg(expr("count(*) AS row_count"))
        .withColumn("_file_date", path_date())
    )


def get_latest_loads(loads: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the latest ``count_loads`` row in each group, ranked by file date, then path, then load time."""
    latest = loads.groupBy(*group_by).agg(
        expr("max(struct(_file_date, _src_file, _loaded_at, row_count)) AS best")
    )
    return latest.selectExpr(
        *[column for column in group_by if column != "_file_date"], "best.*"
    )


def load_partition_date() -> Column:
    """Return the partition key for ranking loads within a ``feed``.

    This is the file date for event feeds, and null for snapshot feeds, which have only one current load.
    """
    snapshot_feeds = [feed.name for feed in FEEDS if feed.is_snapshot]
    return when(~col("feed").isin(snapshot_feeds), col("_file_date"))


def collect_deliveries(bronze: Bronze) -> dict[str, dict[Load, int]]:
    """Collect each feed's deliveries and row counts to the driver: at most one per day, regardless of bronze size."""
    latest = get_latest_loads(count_loads(bronze), ["feed", "_file_date"])
    deliveries: dict[str, dict[Load, int]] = {name: {} for name in bronze}
    metadata = latest.selectExpr(
        "feed",
        "row_count",
        "string(_file_date)",
        "_src_file",
        "unix_micros(_loaded_at)",
    )
    for feed, row_count, *load_fields in metadata.collect():
        deliveries[feed][Load(*load_fields)] = row_count
    return deliveries


def select_current_loads(loads: Iterable[Load], feed: Feed) -> list[Load]:
    """Return the loads that supply the feed's current rows, oldest day first."""
    ranked = sorted(loads, key=lambda load: (load.day or "", load.path, load.loaded_at))
    return (
        ranked[-1:]
        if feed.is_snapshot
        else list({load.day: load for load in ranked}.values())
    )


def filter_by_load_times(bronze: DataFrame, epoch_micros: Iterable[int]) -> DataFrame:
    """Keep rows with the given load times. The predicate is pushed down, so the scan skips other loads."""
    times = ", ".join(
        f"timestamp_micros({micros})" for micros in sorted(set(epoch_micros))
    )
    return bronze.where(f"_loaded_at IN ({times or 'NULL'})")


def rows_of(bronze: DataFrame, loads: Collection[Load]) -> DataFrame:
    """Return the bronze rows of the given deliveries (at most one per day), unchanged, with ``_file_date`` added."""
    bronze = filter_by_load_times(bronze, [load.loaded_at for load in loads])
    if len(loads) == 1:
        (load,) = loads
        return bronze.where(col("_src_file") == load.path).withColumn(
            "_file_date", lit(load.day).cast("date")
        )
    loads_df = create_inline_df(
        bronze.sparkSession, loads, "day string, _src_file string, micros bigint"
    )
    loads_df = loads_df.selectExpr(
        "_src_file", "timestamp_micros(micros) AS _loaded_at", "date(day) AS _file_date"
    )
    return bronze.join(broadcast(loads_df), list(LOAD_KEY_COLUMNS)).selectExpr(
        *bronze.columns, "_file_date"
    )


def build_silver_layer(bronze: Bronze, feeds: Iterable[Feed] = FEEDS) -> Silver:
    """Select the current rows of the given bronze tables, finding the loads in one job over their metadata columns."""
    deliveries = collect_deliveries(bronze)
    current = {
        feed.name: select_current_loads(deliveries[feed.name], feed)
        for feed in feeds
        if feed.name in bronze
    }
    return Silver(
        tables={name: rows_of(bronze[name], loads) for name, loads in current.items()},
        row_counts={
            name: sum(deliveries[name][load] for load in loads)
            for name, loads in current.items()
        },
        loads=current,
    )


def current_rows(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the current rows of a single feed."""
    return build_silver_layer({feed.name: bronze}, [feed])[feed.name]


def build_silver_per_environment(bronze: Bronze) -> Silver:
    """Select the current rows of all four feeds, treating each ``env`` as an independent system.

    The number of current loads grows with the number of environments, so they are joined rather than collected.
    """
    loads = count_loads(bronze).withColumns(
        {"env": extract_environment("_src_file"), "contest": load_partition_date()}
    )
    current = materialize(
        get_latest_loads(loads, ["feed", "env", "contest"]).drop("contest")
    )
    counts = dict(current.groupBy("feed").sum("row_count").collect())

    def get_feed_rows(feed: Feed) -> DataFrame:
        feed_loads = current.where(col("feed") == feed.name).drop("feed", "row_count")
        return bronze[feed.name].join(feed_loads, list(LOAD_KEY_COLUMNS))

    return Silver(
        tables={feed.name: get_feed_rows(feed) for feed in FEEDS},
        row_counts={feed.name: counts.get(feed.name, 0) for feed in FEEDS},
        scope=("env",),
    )


def current_rows_sql(bronze: str, feed: Feed) -> str:
    """Return view SQL equivalent to ``current_rows``, re-evaluated against the relation ``bronze`` on every query."""
    group_by_clause = "" if feed.is_snapshot else "GROUP BY _file_date"
    # Redundant with the join, but a scalar subquery's value is pushed down, so the scan skips older snapshots.
    pruning_filter = (
        "WHERE bronze._src_file = (SELECT best._src_file FROM chosen)"
        if feed.is_snapshot
        else ""
    )
    return f"""
        WITH bronze AS (SELECT * FROM {bronze}),
        loads AS (SELECT {path_date_sql()} AS _file_date, * FROM (SELECT DISTINCT _src_file, _loaded_at FROM bronze)),
        chosen AS (SELECT max(struct(_file_date, _src_file, _loaded_at)) AS best FROM loads {group_by_clause})
        SELECT /*+ BROADCAST(chosen) */ bronze.*, best._file_date AS _file_date
        FROM bronze JOIN chosen ON bronze._src_file = best._src_file AND bronze._loaded_at = best._loaded_at
        {pruning_filter}
    """


def loaded_by(bronze: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the bronze rows loaded at or before ``cutoff``, as seen by a build at that time."""
    return bronze.where(col("_loaded_at") <= timestamp_literal(cutoff))


def loaded_after(bronze: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the bronze rows loaded after ``cutoff``, which a build at that time did not see."""
    return bronze.where(col("_loaded_at") > timestamp_literal(cutoff))
