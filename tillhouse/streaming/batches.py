"""Helpers for exactly-once ``foreachBatch`` writes to versioned tables.

Spark replays the last micro-batch after a restart, so each table commits its last applied ``batch`` ID atomically
with the rows. A stream's checkpoint is stored inside its table's folder so that the two always stay together.
"""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.scratch import short_lived_scratch
from tillhouse.sources.table import ConcurrentModificationError, Table, distinct_days

# Maximum number of times a micro-batch is retried after a commit conflict with another job.
MAX_RETRIES = 3


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_root: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` with each micro-batch and its ID.

    With a ``trigger_interval`` such as ``"30 seconds"``, the query runs until it is stopped. Otherwise it processes
    all available data and then terminates, which suits a scheduled job.
    """

    def process_with_retries(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            # A concurrent reload or purge may commit first. Batch processing is idempotent, so retrying is safe.
            for _ in range(MAX_RETRIES):
                with suppress(ConcurrentModificationError):
                    return process_batch(batch_df, batch_id)
            return process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.option(
        "checkpointLocation", f"{checkpoint_root}/_checkpoint"
    )
    return writer.foreachBatch(process_with_retries).trigger(**trigger).start()


def is_new(table: Table, batch_id: int) -> bool:
    """Return True if this micro-batch has not yet been committed to the table."""
    return batch_id > table.notes.get("batch", -1)


def merge_into_partitions(
    table: Table,
    updates_df: DataFrame,
    day_column: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> Table:
    """Merge ``updates_df`` with the existing rows using ``merge_fn`` and overwrite the affected day partitions.

    This keeps each partition in one folder no matter how many batches add to it. Other partitions are not read.
    """
    affected_days = distinct_days(updates_df, day_column)
    combined_df = (
        updates_df.unionByName(table.read(affected_days).select(*updates_df.columns))
        if table.exists
        else updates_df
    )
    return table.append(
        merge_fn(combined_df).hint("rebalance", day_column),
        day_column,
        affected_days,
        batch=batch_id,
    )
