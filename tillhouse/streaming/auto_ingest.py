"""Automatic ingestion into bronze, driven by file notifications or by polling a landing folder."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.paths import is_data_file
from tillhouse.functions.times import timestamp_literal, from_utc_ntz, to_utc_ntz
from tillhouse.operators.attempts import (
    DEDUP_WINDOW,
    get_candidate_attempts,
    select_load_attempts,
)
from tillhouse.operators.frames import union_all
from tillhouse.plans.loading import load_file_versions
from tillhouse.sources.landing import LandingStore
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import start_foreach_batch
from tillhouse.streaming.replay import replay_in_order


def auto_ingest(
    notifications: DataFrame,
    landing: LandingStore,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load the data files referenced by a stream of ``object_path, modified_at, received_at`` notifications.

    Each micro-batch is ordered by ``received_at``. A late notification is ignored if an earlier batch already
    attempted its path at a later timestamp. ``replay_notices`` replays stored notifications in order to avoid this.
    """
    return start_foreach_batch(
        notifications,
        lambda batch_df, _: load_notified_files(batch_df, landing, warehouse),
        f"{warehouse.root}/bronze",
        trigger_interval,
    )


def replay_notices(
    notifications: DataFrame,
    landing: LandingStore,
    warehouse: Warehouse,
    per_batch: int = 1_000_000,
) -> None:
    """Replay stored notifications through the loader in ordered, bounded micro-batches.

    The load history ensures that rerunning after an interruption loads exactly the files that are still missing.
    """
    scratch_path = create_scratch_folder(warehouse.spark, "notices")

    def start_query(stream: DataFrame) -> StreamingQuery:
        return start_foreach_batch(
            stream,
            lambda batch_df, _: load_notified_files(batch_df, landing, warehouse),
            scratch_path,
        )

    data_file_notifications = notifications.where(is_data_file(feeds=warehouse.feeds))
    replay_in_order(
        data_file_notifications,
        from_utc_ntz(col("received_at")),
        start_query,
        f"{scratch_path}/staging",
        per_batch,
    )


def load_notified_files(
    notifications: DataFrame, landing: LandingStore, warehouse: Warehouse
) -> DataFrame:
    """Process one batch of notifications and return the resulting load attempts.

    The load history is the loader's only state. It is committed with the rows and deduplicates each path for two
    weeks, so a replayed batch loads exactly the files that its first run did not. Older history is not read.
    """
    tables = [warehouse.bronze(feed.name) for feed in warehouse.feeds]
    candidates = materialize(
        get_candidate_attempts(
            notifications.where(is_data_file(feeds=warehouse.feeds)), landing
        )
    )
    first_day = (
        candidates.agg(to_utc_ntz(F.min("attempted_at")).cast("date")).first()[0]
        or date.max
    )
    history = union_all(
        bronze.history(since=max(first_day, date.min + DEDUP_WINDOW) - DEDUP_WINDOW)
        for bronze in tables
    )
    return load_file_versions(
        tables, landing, select_load_attempts(candidates, history), "auto"
    )


def watch_folder(
    landing: LandingStore, warehouse: Warehouse, trigger_interval: str
) -> StreamingQuery:
    """Call ``poll_landing_folder`` at an interval such as ``"30 seconds"``, until the query is stopped."""
    trigger_stream = (
        landing.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    scratch_path = create_scratch_folder(landing.spark, "clock")
    return start_foreach_batch(
        trigger_stream,
        lambda *_: poll_landing_folder(landing, warehouse),
        scratch_path,
        trigger_interval,
    )


def poll_landing_folder(
    landing: LandingStore, warehouse: Warehouse, now: datetime | None = None
) -> DataFrame:
    """Poll a folder that has no file notifications once, load any new files, and return the load attempts.

    Executors list the folder and the listing is joined to the load history, so no separate per-path state builds up.
    A new path is loaded regardless of its name or age. A file whose modification time has changed since its last
    attempt was overwritten, and is reloaded on the first poll at least two weeks after that attempt.
    """
    tables = [warehouse.bronze(feed.name) for feed in warehouse.feeds]
    history = union_all(bronze.history() for bronze in tables)
    last_attempts = history.groupBy("object_path").agg(
        F.max(struct("attempted_at", "modified_at")).alias("last")
    )
    now = now or datetime.now(UTC)
    is_reload_due = (col("last.modified_at") != col("modified_at")) & (
        col("last.attempted_at") <= timestamp_literal(now - DEDUP_WINDOW)
    )
    files = landing.objects(warehouse.feeds).where(is_data_file(feeds=warehouse.feeds))
    files_to_load = files.join(last_attempts, "object_path", "left").where(
        col("last").isNull() | is_reload_due
    )
    return load_file_versions(
        tables,
        landing,
        files_to_load.drop("last").withColumn("attempted_at", timestamp_literal(now)),
        "auto",
    )
