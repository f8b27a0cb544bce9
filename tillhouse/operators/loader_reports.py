"""Load history reports: recent attempts, loader status, and files that need reloading."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.feeds import FEEDS, Feed
from tillhouse.functions.paths import (
    extract_environment,
    extract_feed_name,
    is_data_file,
)
from tillhouse.functions.times import timestamp_literal, to_utc_ntz
from tillhouse.operators.attempts import (
    DEDUP_WINDOW,
    get_candidate_attempts,
    build_history_rows,
    select_load_attempts,
)
from tillhouse.operators.deliveries import Bronze, count_loads
from tillhouse.operators.reading import LOADED, SKIPPED, inspect_files
from tillhouse.sources.landing import VERSION_COLUMNS, LandingStore
from tillhouse.sources.scratch import materialize


def build_history_from_notifications(
    notifications_df: DataFrame, landing: LandingStore, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Build the history that the automatic loader would write for these notifications, without loading any rows."""
    candidates_df = get_candidate_attempts(
        notifications_df.where(is_data_file(feeds=feeds)), landing
    )
    attempts_df = materialize(select_load_attempts(candidates_df))
    return build_history_rows(
        inspect_files(landing, attempts_df, feeds), attempts_df, feeds, "auto"
    )


def with_bronze_row_counts(history_df: DataFrame, bronze: Bronze) -> DataFrame:
    """Add ``rows_held`` to each attempt: the number of rows from that load currently in the bronze tables."""
    row_counts_df = count_loads(bronze).selectExpr(
        "_src_file AS object_path",
        "_loaded_at AS attempted_at",
        "row_count AS rows_held",
    )
    return history_df.join(
        row_counts_df, ["object_path", "attempted_at"], "left"
    ).fillna(0, ["rows_held"])


def recent_attempts(
    history_df: DataFrame, now: datetime, lookback: timedelta = DEDUP_WINDOW
) -> DataFrame:
    """Return the attempts between ``now - lookback`` and ``now`` inclusive, ordered by load time."""
    recent_df = history_df.where(
        col("attempted_at").between(
            timestamp_literal(now - lookback), timestamp_literal(now)
        )
    )
    return recent_df.select(
        col("object_path").alias("file_name"),
        to_utc_ntz(col("attempted_at")).alias("last_load_time"),
        "feed",
        "status",
        "row_count",
        "first_error_line",
        "first_error_message",
    ).orderBy("last_load_time", "file_name")


def loader_status(
    history_df: DataFrame, landing: LandingStore, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Count loaded, failed and pending files per environment and feed, and report the last error even if resolved."""
    last_attempts_df = history_df.groupBy("object_path").agg(
        expr("max(attempted_at) AS last_attempt"),
        expr(f"max(attempted_at) FILTER (WHERE status = '{SKIPPED}') AS last_failure"),
    )
    status_df = (
        landing.objects(feeds)
        .where(is_data_file(feeds=feeds))
        .join(last_attempts_df, "object_path", "left")
        .groupBy(
            extract_environment().alias("env"),
            extract_feed_name(feeds=feeds).alias("feed"),
        )
        .agg(
            expr(
                "count_if(last_attempt IS DISTINCT FROM last_failure) AS loaded_files"
            ),
            expr("count_if(last_attempt = last_failure) AS failed_files"),
            expr("count_if(last_attempt IS NULL) AS pending_files"),
            to_utc_ntz(F.max("last_attempt")).alias("last_attempt_at"),
            expr(
                "max(nvl2(last_failure, struct(last_failure, object_path), NULL)).object_path AS last_error_file"
            ),
        )
    )
    return status_df.selectExpr(
        "env",
        "feed",
        "if(pending_files > 0, 'pending', 'idle') AS loader_state",
        "* EXCEPT (env, feed)",
    )


def stale_files(
    history_df: DataFrame, landing: LandingStore, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return previously attempted files whose landing content differs from what was last loaded into bronze.

    A file overwritten with identical bytes is not stale. ``reloadable`` indicates whether a reload would succeed now.
    Only files that were overwritten or never loaded are read.
    """
    successful_load_sql = (
        f"if(status = '{LOADED}', struct(attempted_at, modified_at, checksum), NULL)"
    )
    last_loads_df = history_df.groupBy("object_path").agg(
        expr(f"max({successful_load_sql}) AS held")
    )
    # Spark cannot estimate the size of a directory listing and would otherwise broadcast it however large it is.
    objects_df = materialize(landing.objects(feeds))
    candidates_df = materialize(
        objects_df.join(last_loads_df, "object_path")
        .selectExpr(
            *VERSION_COLUMNS,
            "size_bytes",
            "held.modified_at AS loaded_version",
            "held.checksum AS loaded_checksum",
        )
        .where("loaded_version IS DISTINCT FROM modified_at")
    )
    return (
        candidates_df.join(
            inspect_files(landing, candidates_df, feeds), list(VERSION_COLUMNS)
        )
        .where("loaded_checksum IS DISTINCT FROM checksum")
        .withColumn("feed", extract_feed_name(feeds=feeds))
        .selectExpr(
            "object_path",
            "feed",
            "loaded_version",
            "modified_at AS landing_version",
            "row_count > 0 AS reloadable",
        )
    )
