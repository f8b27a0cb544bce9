"""Bronze corrections: reload overwritten files and purge superseded loads.

Both operations rewrite only the affected partitions (by business day and environment bucket) and commit inserts
and deletes atomically.
"""

import re
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.errors import Refused
from tillhouse.feeds import LOAD_KEY_COLUMNS
from tillhouse.functions.paths import extract_environment, is_data_file, path_date
from tillhouse.operators.attempts import build_history_rows
from tillhouse.operators.reading import SKIPPED, read_files
from tillhouse.plans.loading import with_attempted_at, bronze_rows
from tillhouse.sources.bronze import BronzeTable, bucket_of
from tillhouse.sources.inline import create_inline_df
from tillhouse.sources.landing import LandingStore
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import PartitionKey
from tillhouse.sources.warehouse import UnknownFeedError, Warehouse

# Limits reload patterns to allowlisted characters and requires a suffix that matches only data files.
SAFE_PATTERN = re.compile(r"[A-Za-z0-9_./*\[\]-]*\[\.\]csv")


class ReloadError(Refused):
    """Raised when a reload is rejected, leaving bronze unchanged. ``outcome`` is the reason code used in reports."""

    outcome: str


class InvalidPatternError(ReloadError):
    outcome = "bad_pattern"


class InvalidFeedError(ReloadError):
    outcome = "bad_feed"


class InvalidFileError(ReloadError):
    outcome = "aborted"


class NothingLoadedError(ReloadError):
    outcome = "nothing_loaded"


@dataclass(frozen=True)
class ReloadResult:
    """The result of a reload. ``bad_files`` holds the verdicts of files that cancelled their environment's reload."""

    rows_loaded: int
    rows_removed: int
    bad_files: DataFrame


def reload_files(
    warehouse: Warehouse,
    landing: LandingStore,
    feed_name: str,
    pattern: str,
    per_environment: bool = False,
) -> ReloadResult:
    """Reload the feed's files whose full path matches ``pattern``, even if unchanged, replacing earlier loads.

    Earlier loads are removed only for files that yield at least one row. The reload is atomic: one invalid record
    raises ``InvalidFileError`` or, with ``per_environment``, cancels the reload for that file's environment only.
    """
    path_filter = _path_matcher(warehouse.spark, pattern)
    try:
        bronze = warehouse.bronze(feed_name)
    except UnknownFeedError as error:
        raise InvalidFeedError(str(error)) from error

    files_df = landing.objects([bronze.feed]).where(
        is_data_file(feeds=[bronze.feed]) & path_filter
    )
    attempts_df = materialize(with_attempted_at(files_df))
    with read_files(landing, attempts_df, bronze.feed) as read_result:
        bad_files_df = read_result.verdicts.where(col("status") == SKIPPED)
        bad_file = bad_files_df.first()
        if bad_file and per_environment:
            failed_envs_df = bad_files_df.select(
                extract_environment().alias("cancelled")
            ).distinct()
            attempts_df = materialize(
                attempts_df.join(
                    failed_envs_df,
                    extract_environment() == col("cancelled"),
                    "left_anti",
                )
            )
        if bad_file and (not per_environment or attempts_df.isEmpty()):
            raise InvalidFileError(
                f"{bad_file.object_path}, line {bad_file.first_error_line}: {bad_file.first_error_message}"
            )

        history_df = build_history_rows(
            read_result.verdicts, attempts_df, [bronze.feed], "reload"
        )
        history_df = materialize(history_df.where(col("row_count") > 0))
        partition_counts = _count_rows_per_partition(
            history_df.withColumnRenamed("object_path", "_src_file")
        )
        if not partition_counts:
            raise NothingLoadedError(
                f"No {bronze.feed.name} file that matches {pattern} holds a record"
            )

        existing_df = bronze.rows(partition_counts)
        reloaded_files_df = history_df.select(col("object_path").alias("_src_file"))
        rows_removed = existing_df.join(
            reloaded_files_df, "_src_file", "left_semi"
        ).count()
        retained_df = existing_df.join(reloaded_files_df, "_src_file", "left_anti")
        new_df = bronze_rows(read_result, attempts_df, bronze.feed)
        bronze.add(
            retained_df.unionByName(new_df, allowMissingColumns=True),
            history_df,
            replacing=partition_counts,
        )
    return ReloadResult(sum(partition_counts.values()), rows_removed, bad_files_df)


def _count_rows_per_partition(loads_df: DataFrame) -> dict[PartitionKey, int]:
    """Sum ``row_count`` by day and bucket. The collected result is bounded by the number of days and buckets."""
    totals_df = loads_df.groupBy(path_date().cast("string"), bucket_of()).agg(
        F.sum("row_count")
    )
    return {(day, bucket): row_count for day, bucket, row_count in totals_df.collect()}


def _path_matcher(spark: SparkSession, pattern: str) -> Column:
    if not SAFE_PATTERN.fullmatch(pattern):
        raise InvalidPatternError(
            f"{pattern!r} must use only letters, digits and _./*[]- and end with [.]csv"
        )
    path_filter = col("object_path").rlike(rf"(?s)\A(?:{pattern})\z")
    try:
        create_inline_df(spark, [("",)], "object_path string").select(
            path_filter
        ).first()
    except PySparkException as error:
        raise InvalidPatternError(f"{pattern!r} is not a regular expression") from error
    return path_filter


def purge_superseded_loads(bronze: BronzeTable) -> DataFrame:
    """Delete every load superseded by a later load of the same file. Silver is unaffected.

    Returns one row per file with the retained load's timestamp and row count, and the loads and rows removed.
    """
    latest_loaded_at = F.max("_loaded_at").over(Window.partitionBy("_src_file"))
    superseded_df = materialize(
        bronze.rows()
        .groupBy(*LOAD_KEY_COLUMNS)
        .agg(count("*").alias("row_count"))
        .withColumn("latest", latest_loaded_at)
        .where(col("_loaded_at") < col("latest"))
    )
    if partition_counts := _count_rows_per_partition(superseded_df):
        bronze = bronze.add(
            bronze.rows(partition_counts).join(
                superseded_df, list(LOAD_KEY_COLUMNS), "left_anti"
            ),
            replacing=partition_counts,
        )

    removed_df = superseded_df.groupBy("_src_file").agg(
        count("*").alias("loads_removed"), F.sum("row_count").alias("rows_removed")
    )
    retained_df = (
        bronze.rows()
        .groupBy("_src_file")
        .agg(F.max("_loaded_at").alias("kept_loaded_at"), count("*").alias("rows_kept"))
    )
    report_df = retained_df.join(removed_df, "_src_file", "left").fillna(
        0, ["loads_removed", "rows_removed"]
    )
    return report_df.select(lit(bronze.feed.name).alias("feed"), "*")
