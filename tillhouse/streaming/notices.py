"""Streaming monitors for the notification queue. Notifications may arrive out of order or arbitrarily late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.paths import (
    data_path,
    extract_feed_name,
    is_data_file,
    is_manifest,
    path_date,
)
from tillhouse.functions.times import hour_start
from tillhouse.sources.landing import VERSION_COLUMNS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table, distinct_days
from tillhouse.streaming.batches import (
    merge_into_partitions,
    is_new,
    start_foreach_batch,
)


def count_notices(
    notices_df: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly ``notices``, ``new_objects`` and ``repeats`` counts per route in ``table``.

    A route is the feed that loads the object, ``manifest`` or ``ignored``. An object version counts as new in the
    hour of its earliest notification, so a late-arriving notification can move it to an earlier hour.
    """
    route = (
        when(is_data_file(), extract_feed_name())
        .when(is_manifest(), "manifest")
        .otherwise("ignored")
    )
    routed_df = notices_df.select(
        *VERSION_COLUMNS,
        route.alias("route"),
        hour_start(col("received_at")).alias("hour_start")
    )
    # First-seen hour of each object version. Partitioned by modification date, so a batch scans few partitions.
    first_seen_table = table.companion("sightings")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_counts = table.latest()
        latest_first_seen = first_seen_table.latest()
        if not is_new(latest_first_seen, batch_id):
            return
        updates_df = _find_first_seen_updates(batch_df, latest_first_seen).persist()
        try:
            # Commit the counts first, because they are derived from the first-seen state before this batch.
            if is_new(latest_counts, batch_id):
                latest_counts.overwrite(
                    _update_counts(latest_counts, batch_df, updates_df), batch=batch_id
                )
            merge_into_partitions(
                latest_first_seen,
                updates_df.drop("route", "known_hour"),
                "day",
                _aggregate_first_seen,
                batch_id,
            )
        finally:
            updates_df.unpersist()

    return start_foreach_batch(
        routed_df, process_batch, table.home.uri, trigger_interval
    )


def _aggregate_first_seen(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*VERSION_COLUMNS, "day").agg(
        F.min("first_hour").alias("first_hour")
    )


def _find_first_seen_updates(batch_df: DataFrame, first_seen_table: Table) -> DataFrame:
    """Return the object versions in ``batch_df`` that are new or appear earlier than their stored ``known_hour``."""
    dated_df = batch_df.withColumn("day", col("modified_at").cast("date"))
    first_seen_df = dated_df.groupBy(*VERSION_COLUMNS, "day", "route").agg(
        F.min("hour_start").alias("first_hour")
    )
    existing_df = (
        first_seen_table.read(distinct_days(dated_df, "day"))
        if first_seen_table.exists
        else first_seen_df.limit(0)
    )
    known_hours_df = existing_df.select(
        *VERSION_COLUMNS, col("first_hour").alias("known_hour")
    )
    return first_seen_df.join(known_hours_df, list(VERSION_COLUMNS), "left").where(
        "known_hour IS NULL OR first_hour < known_hour"
    )


def _update_counts(
    counts_table: Table, batch_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    deltas_df = batch_df.selectExpr(
        "route", "hour_start", "1L AS notices", "0L AS new_objects"
    ).unionByName(
        updates_df.selectExpr(
            "route",
            "0L AS notices",
            "stack(2, first_hour, 1L, known_hour, -1L) AS (hour_start, new_objects)",
        ).where("hour_start IS NOT NULL")
    )
    if counts_table.exists:
        deltas_df = deltas_df.unionByName(counts_table.read().drop("repeats"))
    return deltas_df.groupBy("route", "hour_start").agg(
        expr("sum(notices) AS notices"),
        expr("sum(new_objects) AS new_objects"),
        expr("sum(notices) - sum(new_objects) AS repeats"),
    )


def pair_manifests(
    notices_df: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per delivery in ``table``, tracking whether its data file and manifest notifications arrived.

    The table is the only state, so either notification can wait indefinitely for its match. Each batch is merged
    into the affected business date partitions by keeping the earliest notification of each type, which is idempotent.
    """
    received_at = col("received_at")
    arrivals_df = notices_df.where(is_data_file() | is_manifest()).select(
        data_path().alias("data_path"),
        when(is_data_file(), received_at).alias("data_received_at"),
        when(is_manifest(), received_at).alias("manifest_received_at"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_into_partitions(
            table.latest(),
            materialize(_compute_pairing_status(batch_df)),
            "_file_date",
            _compute_pairing_status,
            batch_id,
        )

    return start_foreach_batch(
        arrivals_df, process_batch, table.home.uri, trigger_interval
    )


def _compute_pairing_status(arrivals_df: DataFrame) -> DataFrame:
    min_received_cols = [
        F.min(col_name).alias(col_name)
        for col_name in ("data_received_at", "manifest_received_at")
    ]
    status_sql = """CASE
        WHEN data_received_at IS NULL THEN 'awaiting_data'
        WHEN manifest_received_at IS NULL THEN 'awaiting_manifest'
        ELSE 'complete'
    END"""
    deliveries_df = arrivals_df.groupBy("data_path").agg(*min_received_cols)
    return deliveries_df.withColumns(
        {"pairing": expr(status_sql), "_file_date": path_date("data_path")}
    )
