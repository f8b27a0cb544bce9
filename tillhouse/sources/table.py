"""Versioned Parquet tables with atomic commits.

Overwriting a plain Parquet folder deletes the old rows before the new ones exist. Here every write goes to a
new folder, and a small versioned manifest then lists the folders that make up the table::

    <table>/data/_write=<id>/[<day column>=<day>/[_bucket=<number>/]]part-*.parquet
    <table>/_versions/<number>.json

A job that stops before writing the manifest leaves the table unchanged. Files are never deleted, so concurrent
readers are unaffected by writes.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.sources.inline import create_inline_df
from tillhouse.sources.storage import Folder, escape_glob

# A day as ``yyyy-mm-dd``; None represents rows with a null date, or all rows of an unpartitioned table.
Day = str | None

# If a table has this integer column, each day partition is subpartitioned by it.
BUCKET = "_bucket"

# Identifies a partition that can be read or replaced independently: a day, or one bucket of a day.
PartitionKey = Day | tuple[Day, int]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentModificationError(RuntimeError):
    """Another job changed the table first. Nothing was committed; reopen the table and retry."""


@dataclass(frozen=True)
class Table:
    """An immutable snapshot of one table version. Methods that change the table return the new version.

    ``notes`` holds job-defined commit metadata, such as the ID of the last applied micro-batch. It is committed
    atomically with the rows, which makes it safe to rerun an interrupted job.
    """

    spark: SparkSession
    home: Folder
    version: int = 0
    schema: StructType | None = None
    day_column: str | None = None
    folders: tuple[str, ...] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open the latest version of the table at ``path``. The table does not have to exist yet."""
        return cls(spark, Folder(spark, path)).latest()

    def latest(self) -> "Table":
        """Return the latest version of this table."""
        # Versions are contiguous, so exponential search finds the latest in a few probes, even after many commits.
        version, step = self.version, 1
        while step:
            if self.home.exists(_version_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version == self.version:
            return self
        manifest = json.loads(self.home.read_text(_version_file(version)))
        return replace(
            self,
            version=version,
            schema=StructType.fromJson(manifest["schema"]),
            day_column=manifest["day_column"],
            folders=tuple(manifest["folders"]),
            notes=manifest["notes"],
        )

    def companion(self, name: str) -> "Table":
        """Open the latest version of an auxiliary table stored in this table's folder and used to maintain it."""
        return Table.open(self.spark, f"{self.home.uri}/{name}")

    @property
    def exists(self) -> bool:
        return self.schema is not None

    def read(self, partitions: Collection[PartitionKey] | None = None) -> DataFrame:
        """Read this version, optionally limited to the given ``partitions``."""
        if not self.exists:
            raise FileNotFoundError(f"There is no table at {self.home.uri}")
        folders = [
            folder
            for folder in self.folders
            if partitions is None or _matches_partitions(folder, partitions)
        ]
        if not folders:
            return create_inline_df(self.spark, [], self.schema)
        data_path = f"{self.home.uri}/data"
        reader = self.spark.read.schema(self.schema).option("basePath", data_path)
        return reader.parquet(
            *[escape_glob(f"{data_path}/{folder}") for folder in folders]
        ).select(*self.schema.names)

    def overwrite(
        self, rows: DataFrame, day_column: str | None = None, **notes: Any
    ) -> "Table":
        """Replace all rows and commit metadata. ``day_column`` names a date column to partition by."""
        empty_table = replace(self, schema=None, day_column=None, folders=(), notes={})
        return empty_table.append(rows, day_column, **notes)

    def append(
        self,
        rows: DataFrame,
        day_column: str | None = None,
        replacing: Collection[PartitionKey] = (),
        **notes: Any,
    ) -> "Table":
        """Append rows, creating the table if needed, and drop the existing rows of the partitions in ``replacing``.

        Other partitions are not rewritten.
        """
        schema = rows.schema.toNullable()
        if self.exists and (_column_types(schema), day_column) != (
            _column_types(self.schema),
            self.day_column,
        ):
            raise ValueError(
                f"The columns or the partitioning differ from those of {self.home.uri}"
            )
        retained_folders = [
            folder
            for folder in self.folders
            if not _matches_partitions(folder, replacing)
        ]
        return self._commit(
            schema=self.schema or schema,
            day_column=day_column,
            folders=(*retained_folders, *self._write(rows, day_column)),
            notes={**self.notes, **notes},
        )

    def widened(self, schema: StructType, day_column: str | None = None) -> "Table":
        """Return this version with ``schema`` merged in, without committing. New columns read as null.

        Existing columns are never dropped, and their types cannot change.
        """
        current_schema = self.schema or StructType()
        merged_schema = StructType(
            [
                *current_schema,
                *[
                    column
                    for column in schema
                    if column.name not in current_schema.names
                ],
            ]
        )
        if self.exists and (
            day_column != self.day_column
            or not _column_types(schema) <= _column_types(merged_schema)
        ):
            raise ValueError(
                f"The column types and the partitioning of {self.home.uri} cannot be changed"
            )
        return replace(self, schema=merged_schema, day_column=day_column)

    def define(self, schema: StructType, day_column: str | None = None) -> "Table":
        """Create the table, or add any missing columns without rewriting data."""
        evolved_table = self.widened(schema, day_column)
        return self if evolved_table.schema == self.schema else evolved_table._commit()

    def _write(self, rows: DataFrame, day_column: str | None) -> list[str]:
        partition_columns = [
            name for name in (day_column, BUCKET) if day_column and name in rows.columns
        ]
        folders = [f"_write=w{uuid.uuid4().hex}"]
        rows.write.partitionBy(partition_columns).parquet(
            f"{self.home.uri}/data/{folders[0]}"
        )
        for column in partition_columns:
            children = (
                (folder, name)
                for folder in folders
                for name in self.home.names(f"data/{folder}")
            )
            folders = [
                f"{folder}/{name}"
                for folder, name in children
                if name.startswith(f"{column}=")
            ]
        return folders

    def _commit(self, **changes: Any) -> "Table":
        table = replace(self, version=self.version + 1, **changes)
        manifest = {
            "schema": table.schema.jsonValue(),
            "day_column": table.day_column,
            "folders": table.folders,
            "notes": table.notes,
        }
        try:
            self.home.create_text(_version_file(table.version), json.dumps(manifest))
        except FileExistsError as exc:
            raise ConcurrentModificationError(
                f"{self.home.uri} changed after version {self.version}"
            ) from exc
        return table


def distinct_days(rows: DataFrame, column: str) -> set[Day]:
    """Collect the distinct days in a date column. Dates have low cardinality, so the result fits on the driver."""
    return {
        row[0]
        for row in rows.select(column)
        .distinct()
        .select(col(column).cast("string"))
        .collect()
    }


def _version_file(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _matches_partitions(folder: str, partitions: Collection[PartitionKey]) -> bool:
    day, *bucket = [segment.partition("=")[2] for segment in folder.split("/")[1:]] or [
        _NULL_PARTITION
    ]
    day = None if day == _NULL_PARTITION else day
    return day in partitions or (day, *map(int, bucket)) in partitions


def _column_types(schema: StructType) -> set[tuple[str, str]]:
    return {(column.name, column.dataType.simpleString()) for column in schema}
