"""Update tables incrementally from bronze, rewriting only the business days whose delivery changed.

Each table records the source load of every ``_file_date`` in its metadata, and is best partitioned by that date.
Unchanged days keep the snapshot attributes they were written with until the daily build restates them.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.feeds import TRANSACTION, Feed
from tillhouse.operators.deliveries import (
    Load,
    Silver,
    select_current_loads,
    collect_deliveries,
    rows_of,
)
from tillhouse.operators.frames import null_safe_join
from tillhouse.operators.sales import (
    DAILY_GRAIN,
    DAILY_MEASURES,
    combine_daily_sales,
    aggregate_daily_sales,
    fact_columns,
    sales_fact,
)
from tillhouse.sources.table import Day, Table, distinct_days

CONTRIBUTIONS = "contributions"


@dataclass(frozen=True)
class MergeResult:
    """The merged ``table`` and the action taken for each of its days: ``added``, ``replaced`` or ``kept``."""

    table: Table
    actions: dict[Day, str]


def merge_deliveries(
    table: Table,
    bronze: DataFrame,
    feed: Feed,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    whole_loads: bool = True,
    **notes: Any,
) -> MergeResult:
    """Select the current loads across ``bronze`` and the table, and upsert them in a single commit.

    ``transform`` maps current rows to the table's rows and must preserve ``_file_date``. With ``whole_loads``, loads
    already in the table are skipped, so ``bronze`` may be just the new loads or the entire bronze table.
    Otherwise it is the next micro-batch of a stream, and additional rows of an existing load are appended.
    """
    existing_loads = {Load(*load) for load in table.notes.get("loads", [])}
    if table.exists and "loads" not in table.notes:
        raise ValueError(
            f"{table.home.uri} was not written delivery by delivery, so it cannot be merged into"
        )
    source_loads = set(collect_deliveries({feed.name: bronze})[feed.name])
    current_loads = select_current_loads(existing_loads | source_loads, feed)
    superseded_days = {load.day for load in existing_loads.difference(current_loads)}
    loads_to_write = source_loads.intersection(current_loads) - (
        existing_loads if whole_loads else set()
    )

    if loads_to_write or not table.exists:
        df = rows_of(bronze, loads_to_write)
        df = transform(df) if transform else df
        partition_column = table.day_column or "_file_date"
        days_to_overwrite = superseded_days
        if superseded_days and partition_column != "_file_date":
            # The daily build partitions the fact by order date, so rewrite every partition with superseded rows.
            days_to_overwrite = distinct_days(
                table.read().where(_is_in_days("_file_date", superseded_days)),
                partition_column,
            )
            df = df.unionByName(
                table.read(days_to_overwrite).where(
                    ~_is_in_days("_file_date", superseded_days)
                )
            )
        df = df.hint("rebalance", partition_column) if transform else df
        table = table.append(
            df, partition_column, days_to_overwrite, loads=current_loads, **notes
        )
    actions = {
        load.day: (
            "kept"
            if load in existing_loads
            else "replaced" if load.day in superseded_days else "added"
        )
        for load in current_loads
    }
    return MergeResult(table, actions)


def refresh_fact(
    table: Table, transactions_df: DataFrame, snapshots: Silver
) -> MergeResult:
    """Merge complete bronze loads into a sales fact table. The merge is idempotent."""
    return merge_deliveries(
        table,
        transactions_df,
        TRANSACTION,
        lambda df: sales_fact(snapshots.with_transactions(df)),
    )


def upsert_daily_sales(
    table: Table,
    transactions_df: DataFrame,
    snapshots: Silver,
    whole_loads: bool = True,
    **notes: Any,
) -> Table:
    """Merge bronze loads into a daily aggregate, giving the same result as a full rebuild.

    A delivery can contain sales for any order date, and a correction must retract exactly what the superseded
    delivery contributed. Per-delivery partial aggregates are therefore stored in a companion table and summed
    to produce the aggregate. Earlier transactions are never reread.
    """

    def aggregate_by_delivery(df: DataFrame) -> DataFrame:
        fact_df = sales_fact(snapshots.with_transactions(df), fact_columns("category"))
        return aggregate_daily_sales(fact_df, ["_file_date"])

    merge_deliveries(
        table.companion(CONTRIBUTIONS),
        transactions_df,
        TRANSACTION,
        aggregate_by_delivery,
        whole_loads,
        **notes,
    )
    return sync_daily_sales(table)


def sync_daily_sales(table: Table) -> Table:
    """Overwrite the order date partitions where the aggregate differs from the sum of its contributions.

    Diffing the tables, rather than tracking changes, also recovers from an interrupted merge.
    """
    expected_df = combine_daily_sales(table.companion(CONTRIBUTIONS).read())
    if not table.exists:
        return table.overwrite(
            expected_df.hint("rebalance", "order_date"), "order_date"
        )
    unmatched_df = (
        expected_df.unionByName(table.read())
        .groupBy(expected_df.columns)
        .count()
        .where("count = 1")
    )
    changed_days = distinct_days(unmatched_df, "order_date")
    if not changed_days:
        return table
    changed_df = expected_df.where(_is_in_days("order_date", changed_days))
    return table.append(
        changed_df.hint("rebalance", "order_date"), "order_date", changed_days
    )


def label_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Add an ``action`` column to the merged daily aggregate ``after_df``: inserted, updated or unchanged."""
    measures = f"struct({', '.join(DAILY_MEASURES)})"
    previous_df = before_df.selectExpr(*DAILY_GRAIN, f"{measures} AS earlier")
    return null_safe_join(after_df, previous_df, DAILY_GRAIN, "left").selectExpr(
        *after_df.columns,
        f"CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier = {measures} THEN 'unchanged' "
        "ELSE 'updated' END AS action",
    )


def _is_in_days(column_name: str, days: set[Day]) -> Column:
    date_col = col(column_name)
    matches_date = date_col.isNotNull() & date_col.isin(
        [lit(day).cast("date") for day in days - {None}]
    )
    return matches_date | date_col.isNull() if None in days else matches_date
