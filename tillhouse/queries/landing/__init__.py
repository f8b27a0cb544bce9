"""Queries for landing files, load status and manifest reconciliation."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import landing_reports, loader_reports, manifests
from tillhouse.plans.loading import load_new_files
from tillhouse.queries.common import create_scratch_warehouse, restore_landing
from tillhouse.sources.export import Export


def landing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every object in the landing zone with the feed it would be loaded into."""
    return landing_reports.list_landing_files(
        Export(spark, data_dir).archive().versions()
    )


def landing_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first two raw fields of the first five records per environment and feed."""
    return landing_reports.preview(restore_landing(spark, data_dir))


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing record that would cause its file to be rejected, with the reason."""
    return landing_reports.find_bad_records(Export(spark, data_dir).archive())


def check_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find header fields that do not match the column the loader expects at that position."""
    return landing_reports.find_header_mismatches(Export(spark, data_dir).archive())


def load_history(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2026, 1, 19, 12, tzinfo=UTC),
) -> DataFrame:
    """Return auto-ingest attempts in the 14 days up to ``now``, with each file's row count and first error."""
    return loader_reports.recent_attempts(
        _auto_ingest_history(Export(spark, data_dir)), now
    )


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each loader's loaded, failed and pending files and last error after all notifications arrive."""
    export = Export(spark, data_dir)
    return loader_reports.loader_status(_auto_ingest_history(export), export.archive())


def stale_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that need a reload because auto-ingest has not loaded their current content."""
    export = Export(spark, data_dir)
    return loader_reports.stale_files(_auto_ingest_history(export), export.archive())


def reconcile_control_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files and reconcile each file's bronze row count with its manifest's record count."""
    warehouse = create_scratch_warehouse(spark)
    landing = restore_landing(spark, data_dir)
    load_new_files(warehouse, landing)
    return manifests.reconcile_counts(
        landing, warehouse.bronze_layer(), warehouse.history()
    )


def verify_control_md5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the MD5 checksum of each landing data file against its manifest."""
    return manifests.verify_digests(restore_landing(spark, data_dir))


def _auto_ingest_history(export: Export) -> DataFrame:
    return loader_reports.build_history_from_notifications(
        export.table("landing_notices"), export.archive()
    )
