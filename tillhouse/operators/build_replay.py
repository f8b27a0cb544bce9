"""Reconstruct the gold totals after each daily build from the bronze load history.

Rebuilding the fact table for each build would scan the transactions every time. Instead, they are aggregated once
per load and joined to the builds for which that load was current. Snapshots affect the totals only through join
fan-out on duplicate ids, so only those ids are kept as grouping keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lead,
    max_by,
    struct,
)

from tillhouse.feeds import LOAD_KEY_COLUMNS, SNAPSHOT_FEEDS, TRANSACTION
from tillhouse.functions.numbers import money_sum
from tillhouse.functions.times import dates_between
from tillhouse.operators.deliveries import (
    Bronze,
    get_latest_loads,
    load_partition_date,
    count_loads,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookups import LookupLimits, left_join_all
from tillhouse.operators.provenance import first_build_date
from tillhouse.operators.sales import ROW_KEY_COLUMNS, if_completed, with_order_columns
from tillhouse.sources.scratch import materialize, checkpoint_to_scratch


def replay_builds(bronze: Bronze, limits: LookupLimits = LookupLimits()) -> DataFrame:
    """Return one row per build with new loads, with its fact table totals and count of newly summarised days."""
    loads = count_loads(bronze).withColumns(
        {"contest": load_partition_date(), "build_date": first_build_date()}
    )
    new_loads = materialize(get_latest_loads(loads, ["feed", "contest", "build_date"]))
    builds = new_loads.select("build_date").distinct()
    current_loads = materialize(_get_current_loads_per_build(new_loads, builds))
    duplicate_ids = checkpoint_to_scratch(
        _find_duplicate_ids(bronze).join(current_loads, ["feed", *LOAD_KEY_COLUMNS])
    )

    load_totals = _aggregate_loads(bronze[TRANSACTION.name], duplicate_ids, limits)
    build_inputs = load_totals.join(
        current_loads.where(col("feed") == TRANSACTION.name), list(LOAD_KEY_COLUMNS)
    )
    for feed in SNAPSHOT_FEEDS:
        duplicate_counts = duplicate_ids.where(col("feed") == feed.name).selectExpr(
            "build_date",
            f"member_id AS {feed.member_id}",
            f"copies AS {feed.name}_copies",
        )
        build_inputs = build_inputs.join(
            duplicate_counts, ["build_date", feed.member_id], "left"
        )

    fanout = " * ".join(f"coalesce({feed.name}_copies, 1)" for feed in SNAPSHOT_FEEDS)
    daily_totals = build_inputs.groupBy("build_date", "order_date").agg(
        expr(f"sum(fact_rows * {fanout}) AS fact_rows"),
        expr(f"sum(orders * {fanout}) AS orders"),
        money_sum(expr(f"net_revenue * ({fanout})")).alias("net_revenue"),
    )
    return (
        daily_totals.withColumn(
            "first_build", F.min("build_date").over(Window.partitionBy("order_date"))
        )
        .unionByName(builds, allowMissingColumns=True)
        .groupBy("build_date")
        .agg(
            expr("coalesce(sum(fact_rows), 0) AS fact_rows"),
            expr("coalesce(sum(orders), 0) AS orders"),
            money_sum("net_revenue").alias("net_revenue"),
            expr(
                "count(order_date) FILTER (WHERE first_build = build_date) AS new_days"
            ),
        )
        .withColumn(
            "summarised_days", F.sum("new_days").over(Window.orderBy("build_date"))
        )
    )


def _get_current_loads_per_build(new_loads: DataFrame, builds: DataFrame) -> DataFrame:
    """Return the loads that were current as of each build.

    ``new_loads`` has at most one row per feed, partition date (``contest``) and build date.
    """
    window = Window.partitionBy("feed", "contest").orderBy("build_date")
    last_build = builds.agg(F.max("build_date")).scalar()
    validity_ranges = new_loads.select(
        "feed",
        *[
            max_by(name, struct("_file_date", *LOAD_KEY_COLUMNS))
            .over(window)
            .alias(name)
            for name in LOAD_KEY_COLUMNS
        ],
        col("build_date").alias("first"),
        coalesce(date_sub(lead("build_date").over(window), 1), last_build).alias(
            "last"
        ),
    )
    valid_dates = explode(dates_between(col("first"), col("last"))).alias("build_date")
    return validity_ranges.select("feed", *LOAD_KEY_COLUMNS, valid_dates).join(
        builds, "build_date", "left_semi"
    )


def _find_duplicate_ids(bronze: Bronze) -> DataFrame:
    members = union_all(
        bronze[feed.name].selectExpr(
            f"'{feed.name}' AS feed",
            *LOAD_KEY_COLUMNS,
            f"{feed.member_id} AS member_id",
        )
        for feed in SNAPSHOT_FEEDS
    )
    return (
        members.dropna()
        .groupBy(members.columns)
        .agg(count("*").alias("copies"))
        .where("copies > 1")
    )


def _aggregate_loads(
    transactions: DataFrame, duplicate_ids: DataFrame, limits: LookupLimits
) -> DataFrame:
    """Aggregate transactions by load, order date and dimension ids. Ids never duplicated in a snapshot become null."""
    lookups = {
        feed.member_id: duplicate_ids.where(col("feed") == feed.name)
        .selectExpr(f"member_id AS {feed.member_id}", f"member_id AS {feed.name}")
        .distinct()
        for feed in SNAPSHOT_FEEDS
    }
    joined = left_join_all(
        with_order_columns(transactions), lookups, ROW_KEY_COLUMNS, limits=limits
    )
    id_columns = [col(feed.name).alias(feed.member_id) for feed in SNAPSHOT_FEEDS]
    return joined.groupBy(*LOAD_KEY_COLUMNS, "order_date", *id_columns).agg(
        expr("count(*) AS fact_rows"),
        expr("count_if(is_completed) AS orders"),
        money_sum(if_completed("net_amount")).alias("net_revenue"),
    )
