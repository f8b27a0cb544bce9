"""Load landed files into bronze. A file with an invalid record is skipped entirely; other files still load."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest

from tillhouse.feeds import Feed
from tillhouse.functions.paths import extract_feed_name, is_data_file
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.attempts import build_history_rows
from tillhouse.operators.frames import union_all
from tillhouse.operators.reading import LOADED, ReadResult, read_files
from tillhouse.session import run_concurrently
from tillhouse.sources.bronze import BronzeTable, empty_history
from tillhouse.sources.landing import VERSION_COLUMNS, LandingStore
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def load_new_files(
    warehouse: Warehouse,
    landing: LandingStore,
    *feed_names: str,
    retry_skipped: bool = False,
) -> DataFrame:
    """Bulk-load the data files not yet loaded for ``feed_names`` (default: all) and return the load attempts.

    A rerun never loads a file twice, even if it was overwritten: use ``reload_files`` for corrections. A skipped
    file is retried once it changes; set ``retry_skipped`` to retry it after a change to its feed definition.
    """
    tables = [
        warehouse.bronze(name)
        for name in feed_names or [feed.name for feed in warehouse.feeds]
    ]
    history_df = union_all(bronze.history() for bronze in tables)
    loaded_df = history_df.where(col("status") == LOADED)
    files_df = _list_data_files(landing, tables).join(
        loaded_df, "object_path", "left_anti"
    )
    if not retry_skipped:
        files_df = files_df.join(history_df, list(VERSION_COLUMNS), "left_anti")
    return load_file_versions(tables, landing, with_attempted_at(files_df), "bulk")


def backfill(
    warehouse: Warehouse,
    landing: LandingStore,
    notifications_df: DataFrame | None = None,
) -> DataFrame:
    """Load the data files that no loader has picked up and return the load attempts.

    Paths in the load history are excluded, even if their load failed. So are paths in ``notifications_df``, the
    event notifications for existing file versions, because the automatic loader handles those.
    """
    tables = [warehouse.bronze(feed.name) for feed in warehouse.feeds]
    known_dfs = [bronze.history() for bronze in tables] + (
        [] if notifications_df is None else [notifications_df]
    )
    known_paths_df = union_all(df.select("object_path") for df in known_dfs).distinct()
    missed_df = _list_data_files(landing, tables).join(
        known_paths_df, "object_path", "left_anti"
    )
    return load_file_versions(tables, landing, with_attempted_at(missed_df), "bulk")


def load_file_versions(
    tables: list[BronzeTable],
    landing: LandingStore,
    attempts_df: DataFrame,
    loaded_by: str,
    files_per_commit: int = 10_000,
    bytes_per_commit: int = 32 << 30,
) -> DataFrame:
    """Load the listed file versions, each with its ``attempted_at``, into their feeds' bronze tables.

    Data and load history are committed atomically. A feed that exceeds the file or byte limit is split into batches
    of roughly that size, one commit each. This bounds how much is listed and cached at once, and how much work an
    interruption can lose. Returns the new history rows.
    """
    attempts_df = materialize(
        attempts_df.withColumn(
            "feed", extract_feed_name(feeds=[bronze.feed for bronze in tables])
        )
    )
    batch_count_col = ceil(
        greatest(count("*") / files_per_commit, F.sum("size_bytes") / bytes_per_commit)
    )
    batch_counts = dict(attempts_df.groupBy("feed").agg(batch_count_col).collect())

    def load_feed(bronze: BronzeTable) -> DataFrame:
        feed, history_dfs = bronze.feed, []
        num_batches = batch_counts[feed.name]
        for batch_id in range(num_batches):
            batch_df = attempts_df.where(
                f"feed = '{feed.name}' AND pmod(xxhash64(object_path), {num_batches}) = {batch_id}"
            )
            with read_files(landing, batch_df, feed) as read_result:
                history_dfs.append(
                    build_history_rows(
                        read_result.verdicts, batch_df, [feed], loaded_by
                    )
                )
                bronze = bronze.add(
                    bronze_rows(read_result, batch_df, feed), history_dfs[-1]
                )
        return union_all(history_dfs)

    pending_tables = [bronze for bronze in tables if bronze.feed.name in batch_counts]
    return (
        union_all(run_concurrently(landing.spark, load_feed, pending_tables))
        if pending_tables
        else empty_history(landing.spark)
    )


def with_attempted_at(files_df: DataFrame) -> DataFrame:
    """Add an ``attempted_at`` column with the same load timestamp for every file."""
    return files_df.withColumn("attempted_at", timestamp_literal(datetime.now(UTC)))


def bronze_rows(
    read_result: ReadResult, attempts_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return the records of valid files with lineage columns, once per load attempt of their file version."""
    return read_result.records.join(
        attempts_df.select(*VERSION_COLUMNS, "attempted_at"), list(VERSION_COLUMNS)
    ).select(
        *feed.column_names,
        col("object_path").alias("_src_file"),
        col("record_no").alias("_src_row_number"),
        col("checksum").alias("_src_file_checksum"),
        col("modified_at").alias("_src_file_modified"),
        col("attempted_at").alias("_loaded_at"),
    )


def _list_data_files(landing: LandingStore, tables: list[BronzeTable]) -> DataFrame:
    feeds = [bronze.feed for bronze in tables]
    return landing.objects(feeds).where(is_data_file(feeds=feeds))
