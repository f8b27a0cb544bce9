"""A feed's bronze table and its load history."""

import uuid
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import DateType, IntegerType, StructType

from tillhouse.feeds import Feed
from tillhouse.functions.paths import extract_environment, path_date
from tillhouse.functions.times import to_utc_ntz
from tillhouse.sources.inline import create_inline_df
from tillhouse.sources.storage import escape_glob
from tillhouse.sources.table import BUCKET, PartitionKey, Table

# One row per attempt to load a version of a file. ``loaded_by`` is ``bulk``, ``auto`` or ``reload``.
HISTORY_COLUMNS = {
    "object_path": "string",
    "modified_at": "timestamp_ntz",
    "attempted_at": "timestamp_ltz",
    "feed": "string",
    "loaded_by": "string",
    "status": "string",
    "row_count": "bigint",
    "checksum": "string",
    "first_error_line": "bigint",
    "first_error_message": "string",
}
_HISTORY_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in HISTORY_COLUMNS.items()
)

# Compact a day's history into one folder once it reaches this many folders, e.g. under frequent streaming writes.
MAX_HISTORY_FOLDERS = 32

# Each day's rows are hashed by environment into this many buckets, so a correction rewrites only a few shops' data.
ENVIRONMENT_BUCKETS = 64


def bucket_of(path_column: str = "_src_file") -> Column:
    """Return the bucket for a file's rows by hashing the environment in its path."""
    return pmod(F.hash(extract_environment(path_column)), lit(ENVIRONMENT_BUCKETS))


def empty_history(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the load history schema."""
    return create_inline_df(spark, [], _HISTORY_SCHEMA)


@dataclass(frozen=True)
class BronzeTable:
    """One version of a bronze table, partitioned by the date and the environment in each row's file path.

    Rows and load history are committed atomically, so the history never records a load that is missing from
    the table, or vice versa.
    """

    feed: Feed
    table: Table

    @classmethod
    def open(cls, spark: SparkSession, path: str, feed: Feed) -> "BronzeTable":
        """Open the latest version with the feed's schema, or an empty table if none exists. Nothing is written."""
        return cls(
            feed, Table.open(spark, path).widened(_stored_schema(feed), "_file_date")
        )

    @classmethod
    def declare(cls, spark: SparkSession, path: str, feed: Feed) -> "BronzeTable":
        """Create the table, or add missing columns, to match the feed's schema."""
        return cls(
            feed, Table.open(spark, path).define(_stored_schema(feed), "_file_date")
        )

    def rows(self, partitions: Collection[PartitionKey] | None = None) -> DataFrame:
        """Read the feed's data and lineage columns, optionally limited to ``partitions``."""
        return self.table.read(partitions).drop("_file_date", BUCKET)

    def rows_of(self, environments: Collection[str]) -> DataFrame:
        """Read the rows for the given environments, pruning all other buckets."""
        buckets = [
            pmod(F.hash(lit(name)), lit(ENVIRONMENT_BUCKETS)) for name in environments
        ]
        predicate = col(BUCKET).isin(buckets) & extract_environment("_src_file").isin(
            list(environments)
        )
        return self.table.read().where(predicate).drop("_file_date", BUCKET)

    def history(self, since: date = date.min) -> DataFrame:
        """Return the ``HISTORY_COLUMNS`` of all load attempts, or of those on or after the UTC date ``since``."""
        folders = self.table.notes.get("history", [])
        return self._attempts_in(
            [
                folder
                for folder in folders
                if _parse_partition_day(folder) >= since.isoformat()
            ]
        )

    def add(
        self,
        df: DataFrame,
        attempts: DataFrame | None = None,
        replacing: Collection[PartitionKey] = (),
    ) -> "BronzeTable":
        """Atomically append ``df``, record ``attempts`` and drop existing rows in the ``replacing`` partitions."""
        history_folders = self._history_with(attempts)
        # Rows read with an older feed schema lack the columns added since, so fill those with nulls.
        input_columns = df.columns
        missing_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in self.table.schema
            if field.name not in input_columns
        }
        aligned_df = df.withColumns(
            {**missing_columns, "_file_date": path_date(), BUCKET: bucket_of()}
        )
        # Rebalance to produce well-sized files and split skewed partitions across tasks.
        rebalanced_df = aligned_df.hint("rebalance", "_file_date", BUCKET)
        return replace(
            self,
            table=self.table.append(
                rebalanced_df, "_file_date", replacing, history=history_folders
            ),
        )

    def _attempts_in(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_history(self.table.spark)
        paths = [escape_glob(f"{self.table.home.uri}/{folder}") for folder in folders]
        return self.table.spark.read.schema(_HISTORY_SCHEMA).parquet(*paths)

    def _history_with(self, attempts: DataFrame | None) -> list[str]:
        """Write ``attempts`` partitioned by day and return the updated list of history folders."""
        folders = self.table.notes.get("history", [])
        if attempts is None:
            return folders
        folders_per_day = Counter(map(_parse_partition_day, folders))
        folders_to_compact = [
            folder
            for folder in folders
            if folders_per_day[_parse_partition_day(folder)] >= MAX_HISTORY_FOLDERS
        ]
        attempts = attempts.select(*HISTORY_COLUMNS).unionByName(
            self._attempts_in(folders_to_compact)
        )
        attempts_with_day = attempts.withColumn(
            "day", to_utc_ntz(col("attempted_at")).cast("date")
        )
        output_dir = f"history/{uuid.uuid4().hex}"
        attempts_with_day.hint("rebalance", "day").write.partitionBy("day").parquet(
            f"{self.table.home.uri}/{output_dir}"
        )
        new_folders = [
            f"{output_dir}/{entry}"
            for entry in self.table.home.names(output_dir)
            if entry.startswith("day=")
        ]
        return [
            folder for folder in folders if folder not in folders_to_compact
        ] + new_folders


def _parse_partition_day(history_folder: str) -> str:
    return history_folder.rpartition("=")[2]


def _stored_schema(feed: Feed) -> StructType:
    return feed.bronze_schema.add("_file_date", DateType()).add(BUCKET, IntegerType())
