"""Incremental maintenance of silver tables and daily sales from streaming bronze rows.

Rows may arrive out of order, and a load may span micro-batches. A superseding delivery must retract every row of
the previous one, regardless of its age, so there is no watermark and the table itself serves as the state.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import Feed
from tillhouse.operators.deliveries import Silver
from tillhouse.plans.incremental import (
    CONTRIBUTIONS,
    merge_deliveries,
    sync_daily_sales,
    upsert_daily_sales,
)
from tillhouse.sources.table import Table
from tillhouse.streaming.batches import is_new, start_foreach_batch


def maintain_silver(
    bronze: DataFrame, feed: Feed, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Keep ``table`` in sync with the feed's silver view over all rows streamed so far."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_table = table.latest()
        if is_new(latest_table, batch_id):
            merge_deliveries(
                latest_table, batch_df, feed, whole_loads=False, batch=batch_id
            )

    return start_foreach_batch(bronze, process_batch, table.home.uri, trigger_interval)


def maintain_daily_sales(
    transactions: DataFrame,
    snapshots: Silver,
    table: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep ``table`` in sync with the daily aggregate of the streamed bronze transactions, using ``snapshots``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new(table.companion(CONTRIBUTIONS), batch_id):
            upsert_daily_sales(
                table.latest(), batch_df, snapshots, whole_loads=False, batch=batch_id
            )
        else:
            sync_daily_sales(table.latest())

    return start_foreach_batch(
        transactions, process_batch, table.home.uri, trigger_interval
    )
