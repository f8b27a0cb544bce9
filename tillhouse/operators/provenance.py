"""Bronze layer audits that use only the provenance columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    lit,
    percentile,
    struct,
    unix_micros,
    when,
)

from tillhouse.feeds import LOAD_KEY_COLUMNS
from tillhouse.functions.times import dates_between, from_utc_ntz, to_utc_ntz
from tillhouse.operators.deliveries import (
    Bronze,
    get_latest_loads,
    load_partition_date,
    count_loads,
)
from tillhouse.sources.scratch import materialize

# Hour (UTC) of the daily gold build.
BUILD_HOUR = 20

# Target latency from a file landing to being loaded into bronze.
LATENCY_TARGET_SECONDS = 120


def first_build_date(timestamp_col: str = "_loaded_at") -> Column:
    """Return the date of the first daily build at or after the given timestamp."""
    shifted_ts = to_utc_ntz(col(timestamp_col)) - expr(
        f"INTERVAL '{BUILD_HOUR}:00:00.000001' HOUR TO SECOND"
    )
    return date_add(shifted_ts.cast("date"), 1)


def classify_loads(bronze: Bronze) -> DataFrame:
    """Count rows per file, checksum and load, and report each load's status as ``standing``.

    The status is ``current`` if silver uses the load, ``reloaded`` if the same file was loaded again later, and
    otherwise ``outranked`` (superseded by another file).
    """
    sort_key = struct("_file_date", *LOAD_KEY_COLUMNS)
    is_current = sort_key == F.max(sort_key).over(
        Window.partitionBy("feed", load_partition_date())
    )
    is_reloaded = col("_loaded_at") < F.max("_loaded_at").over(
        Window.partitionBy("feed", "_src_file")
    )
    load_status = (
        when(is_current, "current").when(is_reloaded, "reloaded").otherwise("outranked")
    )
    return count_loads(bronze, "_src_file_checksum").select(
        "feed",
        "_src_file",
        "_src_file_checksum",
        "_loaded_at",
        "_file_date",
        "row_count",
        load_status.alias("standing"),
    )


def compute_load_latency(
    bronze: Bronze, target_seconds: int = LATENCY_TARGET_SECONDS
) -> DataFrame:
    """Compute landing-to-bronze latency per feed in whole seconds: lower median, maximum and loads over target."""
    latency_micros = unix_micros("_loaded_at") - unix_micros(
        from_utc_ntz(F.min("_src_file_modified"))
    )
    loads_df = (
        count_loads(bronze, "_src_file_modified")
        .groupBy("feed", *LOAD_KEY_COLUMNS)
        .agg(latency_micros.alias("micros"))
    )
    # Compute the median from a histogram so that only a feed's distinct latencies are shuffled to a single task.
    histogram_df = loads_df.groupBy(
        "feed", expr("(micros - pmod(micros, 1000000)) div 1000000 AS seconds")
    ).agg(expr("count(*) AS loads"), expr("min(_src_file) AS first_file"))
    feed_window = Window.partitionBy("feed")
    is_upper_half = 2 * F.sum("loads").over(feed_window.orderBy("seconds")) >= F.sum(
        "loads"
    ).over(feed_window)
    return (
        histogram_df.withColumn("upper_half", is_upper_half)
        .groupBy("feed")
        .agg(
            expr("sum(loads) AS loads"),
            expr(f"sum(if(seconds > {target_seconds:d}, loads, 0)) AS slow_loads"),
            expr("min(seconds) FILTER (WHERE upper_half) AS median_seconds"),
            expr("max(seconds) AS max_seconds"),
            expr("max_by(first_file, seconds) AS slowest_file"),
        )
    )


def build_arrival_calendar(bronze: Bronze) -> DataFrame:
    """Classify file arrival as ``on_time``, ``late`` or ``missing`` for every feed and business date.

    A file is on time if it was loaded by the time of the next day's build. The calendar spans the dates of all feeds.
    """
    arrivals_df = (
        count_loads(bronze)
        .where("_file_date IS NOT NULL")
        .groupBy("feed", col("_file_date").alias("business_date"))
        .agg(
            expr("count(DISTINCT _src_file) AS files"),
            expr("count(*) AS loads"),
            expr("min(_loaded_at) AS first_loaded_at"),
        )
    )
    arrivals_df = materialize(arrivals_df)
    calendar_df = (
        arrivals_df.agg(
            dates_between(F.min("business_date"), F.max("business_date")).alias("days")
        )
        .select(explode("days").alias("business_date"))
        .select(explode(lit(list(bronze))).alias("feed"), "business_date")
    )
    is_late = first_build_date("first_loaded_at") > date_add("business_date", 1)
    return (
        calendar_df.join(arrivals_df, ["feed", "business_date"], "left")
        .withColumn(
            "arrival",
            when(is_late, "late").when(~is_late, "on_time").otherwise("missing"),
        )
        .fillna(0, ["files", "loads"])
    )


def compare_delivery_volumes(
    bronze: Bronze, lookback: int = 7, tolerance: int = 2
) -> DataFrame:
    """Compare each dated delivery's row count with the median of the previous ``lookback`` deliveries.

    A file truncated at a line boundary still passes validation, and as a snapshot it would silently drop dimension
    rows. ``volume`` is ``low`` or ``high`` beyond a factor of ``tolerance``, ``first`` with no history, else ``usual``.
    """
    lookback_window = (
        Window.partitionBy("feed").orderBy("_file_date").rowsBetween(-lookback, -1)
    )
    deliveries_df = get_latest_loads(count_loads(bronze), ["feed", "_file_date"]).where(
        "_file_date IS NOT NULL"
    )
    return deliveries_df.withColumn(
        "usual_rows", percentile("row_count", 0.5).over(lookback_window)
    ).selectExpr(
        "feed",
        "_file_date AS business_date",
        "_src_file",
        "row_count",
        "usual_rows",
        f"""CASE
            WHEN usual_rows IS NULL THEN 'first'
            WHEN row_count * {tolerance} < usual_rows THEN 'low'
            WHEN row_count > usual_rows * {tolerance} THEN 'high'
            ELSE 'usual'
        END AS volume""",
    )
