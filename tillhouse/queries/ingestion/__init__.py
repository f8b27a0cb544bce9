"""Ingestion jobs for bronze and downstream layers. Each restores the exported store to real files and loads them."""

import logging
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillhouse.feeds import (
    CAMPAIGN,
    CUSTOMER,
    FEEDS,
    LOAD_KEY_COLUMNS,
    PRODUCT,
    TRANSACTION,
    Feed,
)
from tillhouse.functions.paths import is_data_file
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.attempts import get_candidate_attempts
from tillhouse.operators.deliveries import build_silver_per_environment
from tillhouse.operators.frames import union_all
from tillhouse.operators.loader_reports import with_bronze_row_counts
from tillhouse.operators.phrasing import get_configured_text_generator
from tillhouse.operators.restatements import compare_daily_sales
from tillhouse.plans import corrections
from tillhouse.plans.environments import (
    BuildRequest,
    build_environments,
    rebuild_sales,
    run_environments,
)
from tillhouse.plans.loading import (
    load_file_versions,
    with_attempted_at,
    backfill,
    load_new_files,
)
from tillhouse.plans.publishing import publish_days
from tillhouse.queries.common import create_scratch_warehouse, restore_landing
from tillhouse.session import run_concurrently
from tillhouse.sources.export import Export
from tillhouse.sources.landing import VERSION_COLUMNS, LandingStore
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.warehouse import DAILY_SALES, FACT, NARRATIVE, Warehouse

log = logging.getLogger(__name__)

# Matches the transaction files for the first four days of January.
CORRECTED_FILES_PATTERN = ".*transaction/2026-01-0[1-4]/.*[.]csv"

JANUARY_5_BUILD_TIME = datetime(2026, 1, 5, 20, tzinfo=UTC)

STOCK = Feed(
    "stock",
    (
        ("product_id", "bigint"),
        ("depot", "string"),
        ("on_hand", "bigint"),
        ("snapshot_date", "date"),
    ),
    member_id="product_id",
)


def landing_publish(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 1, 1),
    last_day: date = date(2026, 1, 7),
) -> DataFrame:
    """Publish a range of business days to a landing folder and list the files with their size and MD5."""
    return publish_days(
        Export(spark, data_dir).archive(),
        create_scratch_folder(spark, "landing"),
        first_day,
        last_day,
    ).files


def bronze_load_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the landed transaction files and return the bronze table."""
    return _bulk_load(spark, data_dir, TRANSACTION)


def bronze_load_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the landed customer snapshots and return the bronze table."""
    return _bulk_load(spark, data_dir, CUSTOMER)


def bronze_load_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the landed product snapshots and return the bronze table."""
    return _bulk_load(spark, data_dir, PRODUCT)


def bronze_load_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the landed campaign snapshots and return the bronze table."""
    return _bulk_load(spark, data_dir, CAMPAIGN)


def feed_onboarding(
    spark: SparkSession, data_dir: str, feed: Feed = STOCK
) -> DataFrame:
    """Onboard a feed by declaring its schema, load its already landed files, and return its bronze table."""
    return _bulk_load(spark, data_dir, feed)


def _bulk_load(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    warehouse.declare(feed)
    load_new_files(warehouse, restore_landing(spark, data_dir, [feed]), feed.name)
    return warehouse.bronze(feed.name).rows()


def bronze_schema_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the products, evolve their schema in place by adding ``colour``, and retry the skipped files."""
    warehouse = create_scratch_warehouse(spark)
    landing = restore_landing(spark, data_dir, [PRODUCT])
    load_new_files(warehouse, landing, PRODUCT.name)
    warehouse.declare(PRODUCT.with_column("colour", "string"))
    retried_df = load_new_files(warehouse, landing, PRODUCT.name, retry_skipped=True)
    flagged_df = _flag_loads(
        warehouse.bronze(PRODUCT.name).rows(), retried_df, "after_change"
    )
    product_columns = [
        "product_id",
        "product_name",
        "unit_price",
        "snapshot_date",
        "colour",
    ]
    return flagged_df.select(
        "_src_file", "_src_row_number", *product_columns, "after_change"
    )


def backfill_missed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the data files that were never announced, and report each with its rows in bronze."""
    reader = Export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    notifications_df = get_candidate_attempts(
        reader.table("landing_notices").where(is_data_file()), reader.archive()
    )
    attempts_df = backfill(
        warehouse, restore_landing(spark, data_dir), notifications_df
    )
    return with_bronze_row_counts(attempts_df, warehouse.bronze_layer()).selectExpr(
        "object_path", "feed", "modified_at", "status", "rows_held AS rows_loaded"
    )


def reload_files(
    spark: SparkSession, data_dir: str, pattern: str = CORRECTED_FILES_PATTERN
) -> DataFrame:
    """Load the original transaction files, reload the corrected ones, and return the resulting bronze rows."""
    archive = Export(spark, data_dir).archive()
    warehouse = create_scratch_warehouse(spark)
    landing = archive.restore(
        create_scratch_folder(spark, "landing"), archive.originals([TRANSACTION])
    )
    load_new_files(warehouse, landing, TRANSACTION.name)
    _reload_or_warn(
        warehouse,
        archive.update(landing, archive.objects([TRANSACTION])),
        "Transaction",
        pattern,
    )

    bronze = warehouse.bronze(TRANSACTION.name)
    flagged_df = _flag_loads(
        bronze.rows(), bronze.history().where("loaded_by = 'reload'"), "reloaded"
    )
    return flagged_df.select(
        "_src_file",
        "_src_row_number",
        "_src_file_modified",
        "transaction_id",
        "status",
        "net_amount",
        "reloaded",
    )


def purge_superseded_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the bronze tables, purge loads superseded by a later load of the same file, and report per file."""
    bronze_dfs = Export(spark, data_dir).bronze()
    warehouse = create_scratch_warehouse(spark)

    def purge_feed(feed: Feed) -> DataFrame:
        return corrections.purge_superseded_loads(
            warehouse.bronze(feed.name).add(bronze_dfs[feed.name])
        )

    return union_all(run_concurrently(spark, purge_feed, FEEDS))


def landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every environment from landing to gold, and return the daily sales of those that pass the data tests."""
    warehouse = create_scratch_warehouse(spark)
    run_environments(warehouse, restore_landing(spark, data_dir))
    return warehouse.gold(DAILY_SALES).read()


def selective_build(
    spark: SparkSession,
    data_dir: str,
    initial_load_time: datetime = JANUARY_5_BUILD_TIME,
) -> DataFrame:
    """Run a full build, load the later files, then rebuild one model at a time; report gold after each of the four runs.

    The three rebuilds select the fact with its upstream models, the aggregate, and the narrative with a full refresh.
    """
    archive = Export(spark, data_dir).archive()
    warehouse = create_scratch_warehouse(spark)
    landing = archive.restore(
        create_scratch_folder(spark, "landing"),
        archive.as_of(initial_load_time).objects(),
    )
    load_new_files(warehouse, landing)
    run_start_times, gold_state_dfs = [], []

    def run_build(*selectors: str, full_refresh: bool = False) -> None:
        run_start_times.append(datetime.now(UTC))
        build_environments(
            warehouse,
            BuildRequest(
                None, selectors, full_refresh, get_configured_text_generator(spark)
            ),
        )
        gold_state_dfs.append(_summarise_gold_by_day(warehouse, run_start_times))

    run_build()
    updated_landing = archive.update(landing, archive.objects())
    changed_df = (
        updated_landing.objects()
        .where(is_data_file())
        .join(landing.stamps, list(VERSION_COLUMNS), "left_anti")
    )
    load_file_versions(
        [warehouse.bronze(feed.name) for feed in FEEDS],
        updated_landing,
        with_attempted_at(changed_df),
        "bulk",
    )
    run_build(f"+{FACT}")
    run_build(DAILY_SALES)
    run_build(NARRATIVE, full_refresh=True)
    return union_all(gold_state_dfs)


def _summarise_gold_by_day(
    warehouse: Warehouse, run_start_times: list[datetime]
) -> DataFrame:
    """Return the current state of the gold tables per environment and order date, and which run wrote each summary."""
    run_no = sum(
        (col("generated_at") >= timestamp_literal(start)).cast("int")
        for start in run_start_times
    )
    gold_dfs = (
        warehouse.gold(FACT).read().selectExpr("env", "order_date", "1 AS sales"),
        warehouse.gold(DAILY_SALES).read().select("env", "order_date", "orders"),
        warehouse.gold(NARRATIVE).read().withColumn("summary_run", run_no),
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), gold_dfs
    )
    return combined_df.groupBy(
        lit(len(run_start_times)).alias("run_no"), "env", "order_date"
    ).agg(
        expr("count(sales) AS fact_rows"),
        expr("coalesce(sum(orders), 0) AS aggregate_orders"),
        expr("max(summary_run) AS summary_run"),
        expr("max(summary) AS summary"),
    )


def correction_to_gold(
    spark: SparkSession, data_dir: str, pattern: str = CORRECTED_FILES_PATTERN
) -> DataFrame:
    """Compare each environment's daily sales before and after reloading its corrected transaction files."""
    archive = Export(spark, data_dir).archive()
    warehouse = create_scratch_warehouse(spark)
    landing = archive.restore(
        create_scratch_folder(spark, "landing"), archive.originals()
    )
    load_new_files(warehouse, landing)
    before_df = rebuild_sales(
        warehouse, build_silver_per_environment(warehouse.bronze_layer())
    )

    updated_landing = archive.update(landing, archive.objects([TRANSACTION]))
    _reload_or_warn(
        warehouse, updated_landing, TRANSACTION.name, pattern, per_environment=True
    )
    after_df = rebuild_sales(
        warehouse, build_silver_per_environment(warehouse.bronze_layer())
    )
    return compare_daily_sales(before_df, after_df, ["env", "order_date"])


def _reload_or_warn(
    warehouse: Warehouse,
    landing: LandingStore,
    feed_name: str,
    pattern: str,
    per_environment: bool = False,
) -> None:
    try:
        result = corrections.reload_files(
            warehouse, landing, feed_name, pattern, per_environment
        )
        log.info(
            "The reload added %d rows and removed %d",
            result.rows_loaded,
            result.rows_removed,
        )
    except (corrections.InvalidFileError, corrections.NothingLoadedError) as exc:
        log.warning("Bronze is unchanged: %s", exc)


def _flag_loads(
    bronze_df: DataFrame, attempts_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` marking the rows written by a load in ``attempts_df``."""
    loads_df = attempts_df.select("object_path", "attempted_at", lit(True)).toDF(
        *LOAD_KEY_COLUMNS, flag_column
    )
    return bronze_df.join(loads_df, list(LOAD_KEY_COLUMNS), "left").fillna(
        False, [flag_column]
    )
