"""Streaming jobs that each process an exported table to completion and return their target table.

Exported files are unordered, so jobs that require ordered micro-batches first stage their input rows
by time range.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from tillhouse.feeds import CUSTOMER, TRANSACTION, Feed
from tillhouse.functions.paths import is_data_file
from tillhouse.functions.times import to_utc_ntz
from tillhouse.operators.loader_reports import with_bronze_row_counts
from tillhouse.operators.phrasing import get_configured_text_generator
from tillhouse.queries.common import (
    create_scratch_table,
    create_scratch_warehouse,
    read_snapshots,
)
from tillhouse.sources.export import Export
from tillhouse.sources.landing import VERSION_COLUMNS, LandingFolder
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.warehouse import DAILY_SALES, NARRATIVE, Warehouse
from tillhouse.streaming.auto_ingest import poll_landing_folder, replay_notices
from tillhouse.streaming.deliveries import maintain_daily_sales, maintain_silver
from tillhouse.streaming.notices import count_notices, pair_manifests
from tillhouse.streaming.replay import ROWS_PER_BATCH, replay_in_order
from tillhouse.streaming.summaries import SUMMARISED_COLUMNS, SummaryStream

TEN_DAY_BUILD_SCHEDULE = tuple(
    datetime(2026, 1, day, 20, tzinfo=UTC) for day in (10, 20, 30)
)


def stream_auto_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four bronze tables from file notifications and report each attempt with its bronze row count."""
    export = Export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    archive = export.archive()
    landing = archive.restore_versions(
        create_scratch_folder(spark, "landing"),
        archive.versions().where(is_data_file()),
    )
    replay_notices(export.table("landing_notices"), landing, warehouse)
    return _report_load_attempts(warehouse)


def stream_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded file arrivals into a polled folder and report each load attempt.

    The loader polls the folder once on each day with arrivals, right after that day's last arrival.
    """
    export = Export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    root = create_scratch_folder(spark, "landing")
    archive = export.archive()
    arrivals = materialize(
        export.table("folder_arrivals").join(
            archive.versions(), list(VERSION_COLUMNS), "left_semi"
        )
    )
    arrived_at = col("arrived_at")
    poll_times = arrivals.groupBy(arrived_at.cast("date")).agg(F.max(arrived_at))
    for day, poll_time in sorted(poll_times.collect()):
        latest_arrival = max_by(
            struct(arrived_at, *VERSION_COLUMNS), struct(arrived_at, "arrival_id")
        ).alias("copy")
        arrivals_to_date = arrivals.where(arrived_at.cast("date") <= day)
        current_files = materialize(
            arrivals_to_date.groupBy("file_path")
            .agg(latest_arrival)
            .select("file_path", "copy.*")
        )
        landing = LandingFolder(
            spark,
            root,
            current_files.selectExpr("file_path AS object_path", "modified_at"),
        )
        landing.put(archive.copies(current_files.where(arrived_at.cast("date") == day)))
        poll_landing_folder(landing, warehouse, poll_time)
    return _report_load_attempts(warehouse)


def _report_load_attempts(warehouse: Warehouse) -> DataFrame:
    return (
        with_bronze_row_counts(warehouse.history(), warehouse.bronze_layer())
        .withColumn("attempted_at", to_utc_ntz(col("attempted_at")))
        .selectExpr(
            "object_path",
            "attempted_at",
            "feed",
            "modified_at",
            "status",
            "rows_held AS bronze_rows",
        )
    )


def stream_silver_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current transactions, retracting superseded deliveries."""
    return _stream_silver(spark, data_dir, TRANSACTION)


def stream_silver_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current customers, with each newer snapshot replacing all earlier ones."""
    return _stream_silver(spark, data_dir, CUSTOMER)


def _stream_silver(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    table = create_scratch_table(spark, f"silver_{feed.name}")
    maintain_silver(
        Export(spark, data_dir).stream(f"bronze_{feed.name}"), feed, table
    ).awaitTermination()
    return table.latest().read()


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily sales by channel and category through late days and corrections."""
    table = create_scratch_table(spark, DAILY_SALES)
    transactions = Export(spark, data_dir).stream("bronze_transaction")
    maintain_daily_sales(
        transactions, read_snapshots(spark, data_dir), table
    ).awaitTermination()
    return table.latest().read()


def stream_late_day_catch_up(
    spark: SparkSession,
    data_dir: str,
    schedule: Sequence[datetime] = TEN_DAY_BUILD_SCHEDULE,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Generate daily summaries at each scheduled build and at end of stream, and report which build added each."""
    summary_stream = SummaryStream(
        create_scratch_table(spark, NARRATIVE),
        read_snapshots(spark, data_dir),
        schedule,
        get_configured_text_generator(spark),
    )
    transactions = (
        Export(spark, data_dir).table("bronze_transaction").select(*SUMMARISED_COLUMNS)
    )
    replay_in_order(
        transactions,
        col("_loaded_at"),
        summary_stream.start,
        create_scratch_folder(spark, "loads"),
        rows_per_batch,
    )
    return (
        summary_stream.finish()
        .read()
        .select("order_date", "build_no", "orders", "net_revenue", "summary")
    )


def stream_notice_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly notification counts and duplicate counts per route."""
    table = create_scratch_table(spark, "notice_counts")
    count_notices(
        Export(spark, data_dir).stream("landing_notices"), table
    ).awaitTermination()
    return table.latest().read()


def stream_manifest_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which deliveries are complete and which are still missing a data file or manifest."""
    table = create_scratch_table(spark, "pairings")
    pair_manifests(
        Export(spark, data_dir).stream("landing_notices"), table
    ).awaitTermination()
    return table.latest().read().drop("_file_date")
