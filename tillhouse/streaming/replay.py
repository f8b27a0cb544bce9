"""Replay a stored table into a stream that requires time-ordered batches."""

import math
from collections.abc import Callable

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.storage import Folder, escape_glob

ROWS_PER_BATCH = 500_000_000


def replay_in_order(
    df: DataFrame,
    time_col: Column,
    start_query: Callable[[DataFrame], StreamingQuery],
    staging_path: str,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> None:
    """Replay ``df`` as a stream in batches of about ``rows_per_batch`` rows, with batches ordered by ``time_col``.

    The rows are staged once, partitioned into consecutive time ranges. Each partition is then moved in turn into the
    stream's source directory, and ``start_query`` runs the stream until it has caught up. After an interruption,
    call this again with the same ``staging_path`` to resume from the in-progress batch.
    """
    staging_dir = Folder(df.sparkSession, staging_path)
    if not staging_dir.exists("staged"):
        dir_name = f"ranges-{len(staging_dir.names())}"
        bucketed_df = _with_time_range(df, time_col, rows_per_batch)
        bucketed_df.write.partitionBy("_range").parquet(f"{staging_dir.uri}/{dir_name}")
        staging_dir.create_text("staged", dir_name)

    def process_available_files() -> None:
        reader = df.sparkSession.readStream.schema(df.schema).options(
            recursiveFileLookup=True, maxFileAge="3650d"
        )
        start_query(
            reader.parquet(escape_glob(f"{staging_dir.uri}/released"))
        ).awaitTermination()

    if staging_dir.exists("released"):
        process_available_files()
    pending_dir = staging_dir.read_text("staged")
    for dir_name in staging_dir.names(pending_dir):
        if dir_name.startswith("_range="):
            staging_dir.move(f"{pending_dir}/{dir_name}", "released")
            process_available_files()


def _with_time_range(df: DataFrame, time_col: Column, rows_per_batch: int) -> DataFrame:
    """Add ``_range``, a bucket label that sorts chronologically. Rows with the same timestamp share a bucket."""
    num_buckets = math.ceil(df.count() / rows_per_batch)
    if num_buckets <= 1:
        return df.withColumn("_range", lit("all"))
    discretizer = QuantileDiscretizer(
        numBuckets=num_buckets,
        relativeError=0.1 / num_buckets,
        inputCol="_time",
        outputCol="_range",
    )
    timestamped_df = df.withColumn("_time", unix_micros(time_col))
    bucketed_df = (
        discretizer.fit(timestamped_df).transform(timestamped_df).drop("_time")
    )
    return bucketed_df.withColumn(
        "_range", format_string("%09d", col("_range").cast("long"))
    )
