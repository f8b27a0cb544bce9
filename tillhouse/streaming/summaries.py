"""Generate daily summaries from streaming transactions, including late-arriving days."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import LOAD_KEY_COLUMNS, SNAPSHOT_FEEDS, TRANSACTION
from tillhouse.functions.times import epoch_micros, to_utc_ntz
from tillhouse.operators.deliveries import Silver, current_rows, loaded_by
from tillhouse.operators.figures import (
    compute_daily_aggregates,
    compute_metrics_from_aggregates,
)
from tillhouse.operators.phrasing import TextGenerator
from tillhouse.operators.sales import sales_fact
from tillhouse.plans.gold import generate_new_summaries
from tillhouse.sources.inline import create_inline_df
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.streaming.batches import (
    merge_into_partitions,
    is_new,
    start_foreach_batch,
)

# The bronze columns that the stream needs.
SUMMARISED_COLUMNS = (
    *LOAD_KEY_COLUMNS,
    *(feed.member_id for feed in SNAPSHOT_FEEDS),
    *(
        "_src_row_number",
        "event_ts",
        "channel",
        "status",
        "net_amount",
        "margin_amount",
    ),
)
_AGGREGATION_COLUMNS = (
    "order_date",
    "channel",
    "category",
    "status",
    "is_completed",
    "net_amount",
    "margin_amount",
)


class SummaryStream:
    """Runs a summary build at each time in ``schedule``, using the stream's ``_loaded_at`` as event time.

    A build reads the rows loaded up to its scheduled time and appends the days missing from ``narrative_table``,
    with their metrics and its ``build_no``. There is no watermark, so late days are never dropped, and existing
    summaries are never updated. The build number is committed with the rows, so no build runs twice.

    Transactions are pre-aggregated per load on arrival, so builds filter the aggregates without rescanning the
    transactions.
    """

    def __init__(
        self,
        narrative_table: Table,
        snapshots: Silver,
        schedule: Sequence[datetime],
        text_generator: TextGenerator | None = None,
    ):
        self._narrative = narrative_table
        self._snapshots = snapshots
        self._schedule = sorted(schedule)
        self._phraser = text_generator

    def start(
        self, transactions_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Consume bronze transactions. Batches must arrive in ``_loaded_at`` order; rows within one may be unordered."""
        return start_foreach_batch(
            transactions_df, self._apply, self._narrative.home.uri, trigger_interval
        )

    def finish(self) -> Table:
        """Run the remaining scheduled builds and a final build over all rows. Call after the stream has ended."""
        aggregates_table = self._narrative.companion("tallies")
        aggregates_df = (
            aggregates_table.read()
            if aggregates_table.exists
            else self._tally(
                create_inline_df(aggregates_table.spark, [], TRANSACTION.bronze_schema)
            )
        )
        return self._run_builds(aggregates_df, len(self._schedule) + 1)

    def _tally(self, transactions_df: DataFrame) -> DataFrame:
        fact_df = sales_fact(
            self._snapshots.with_transactions(transactions_df),
            [*LOAD_KEY_COLUMNS, *_AGGREGATION_COLUMNS],
        )
        return compute_daily_aggregates(fact_df, LOAD_KEY_COLUMNS).withColumn(
            "load_day", to_utc_ntz(col("_loaded_at")).cast("date")
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        aggregates_table = self._narrative.companion("tallies")
        if is_new(aggregates_table, batch_id):
            aggregates_table = merge_into_partitions(
                aggregates_table,
                materialize(self._tally(batch_df)),
                "load_day",
                lambda df: df,
                batch_id,
            )
        # A build is ready only once a strictly later row arrives, since rows at its exact cutoff may still follow.
        aggregates_df = aggregates_table.read()
        max_loaded_micros = aggregates_df.selectExpr(
            "unix_micros(max(_loaded_at))"
        ).first()[0]
        if max_loaded_micros is not None:
            self._run_builds(
                aggregates_df,
                sum(
                    epoch_micros(build_time) < max_loaded_micros
                    for build_time in self._schedule
                ),
            )

    def _run_builds(self, aggregates_df: DataFrame, last_build_no: int) -> Table:
        narrative_table = self._narrative.latest()
        for build_no in range(
            narrative_table.notes.get("build", 0) + 1, last_build_no + 1
        ):
            as_of_df = (
                loaded_by(aggregates_df, self._schedule[build_no - 1])
                if build_no <= len(self._schedule)
                else aggregates_df
            )
            metrics_df = compute_metrics_from_aggregates(
                current_rows(as_of_df, TRANSACTION)
            )
            new_summaries_df = generate_new_summaries(
                metrics_df,
                narrative_table.read() if narrative_table.exists else None,
                self._phraser,
            )
            narrative_table = narrative_table.append(
                new_summaries_df.withColumn("build_no", lit(build_no)).hint(
                    "rebalance"
                ),
                build=build_no,
            )
        return narrative_table
