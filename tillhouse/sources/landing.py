"""Landing stores, which hold delivered files until they are loaded.

``LandingFolder`` is a folder of files. ``LandingArchive`` is a versioned store backed by a table of lines, which
retains the previous contents of overwritten files. ``VersionedFolder`` is a versioned store backed by files. The
loaders accept any of them.
"""

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    length,
    lit,
    max_by,
    min_by,
    octet_length,
    sort_array,
    struct,
    substr,
    substring_index,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.feeds import FEEDS, Feed
from tillhouse.functions.paths import DOMAIN, extract_feed_name
from tillhouse.functions.times import timestamp_literal, from_utc_ntz, to_utc_ntz
from tillhouse.sources import objects
from tillhouse.sources.inline import create_inline_df
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import Folder

# The columns that identify one version of an object.
VERSION_COLUMNS = ("object_path", "modified_at")


class LandingStore(Protocol):
    """The landing store interface used by loaders. Listings contain ``VERSION_COLUMNS`` and ``size_bytes``."""

    spark: SparkSession
    # The listing columns that uniquely identify a file in the store.
    key: tuple[str, ...]

    def objects(self, feeds: Iterable[Feed] = FEEDS) -> DataFrame:
        """List the current objects in the folders of ``feeds``."""

    def versions_of(self, paths: DataFrame) -> DataFrame:
        """List the available versions of each ``object_path`` in ``paths``."""

    def lines(self, files: DataFrame) -> DataFrame:
        """Return the ``key``, ``block`` and ``line_text`` of every line of the versions listed in ``files``.

        Blocks have a bounded size and are numbered in file order. A block's lines are contiguous and ordered
        within one partition. ``line_no`` is the store's line number, or null if the store does not track one.
        """


class LandingFolder:
    """A landing root on a shared file system or object store.

    ``stamps`` overrides the file system's ``modified_at`` values, so restored files keep their original timestamps.
    """

    key = ("object_path",)

    def __init__(self, spark: SparkSession, root: str, stamps: DataFrame | None = None):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.stamps = stamps
        self.root = self._folder.uri

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "LandingFolder":
        """Open a root that must already exist, so that a mistyped path is not treated as an empty store."""
        if not Folder(spark, root).exists():
            raise FileNotFoundError(f"There is no landing folder at {root}")
        return cls(spark, root)

    def objects(self, feeds: Iterable[Feed] = FEEDS) -> DataFrame:
        """List the feeds' files in every environment. Executors list one level at a time, down to each day's folder."""
        root_df = create_inline_df(self.spark, [("",)], "entry string")
        feed_paths = [concat("entry", lit(f"/{DOMAIN}/{feed.name}")) for feed in feeds]
        environments = self._in_tasks(
            objects.list_entries, root_df, objects.ENTRIES_SCHEMA
        )
        feed_folders = environments.select(explode(array(*feed_paths)).alias("entry"))
        day_entries = self._in_tasks(
            objects.list_entries, self._spread(feed_folders), objects.ENTRIES_SCHEMA
        )
        return self._stamped(
            self._in_tasks(
                objects.list_files, self._spread(day_entries), objects.LISTING_SCHEMA
            )
        )

    def versions_of(self, paths: DataFrame) -> DataFrame:
        """Look up the given paths without listing the store. A folder holds one version per path."""
        distinct_paths = self._spread(paths.select("object_path")).distinct()
        return self._stamped(
            self._in_tasks(objects.look_up, distinct_paths, objects.LISTING_SCHEMA)
        )

    def lines(self, files: DataFrame) -> DataFrame:
        """Read the files in blocks of ``spark.sql.files.maxPartitionBytes``, whatever their number, size or name."""
        block_bytes = (
            self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        block_starts = files.selectExpr(
            "*",
            f"explode(sequence(0L, greatest(size_bytes - 1, 0), {block_bytes}L)) AS block",
        )
        block_end_expr = f"if(block + {block_bytes} < size_bytes, block + {block_bytes}, NULL) AS block_end"
        blocks = block_starts.selectExpr("object_path", "block", block_end_expr)
        # Sort so that a retried task yields its lines in the same order.
        sorted_blocks = (
            self._spread(blocks).distinct().sortWithinPartitions("object_path", "block")
        )
        lines = self._in_tasks(
            objects.read_lines, sorted_blocks, objects.LINES_SCHEMA
        ).withColumn("line", explode("lines"))
        return lines.selectExpr(
            "object_path",
            "block",
            "string(line) AS line_text",
            "bigint(NULL) AS line_no",
        )

    def digests(self, files: DataFrame) -> DataFrame:
        """Compute ``size_bytes`` and ``md5`` for each ``object_path``. Files are streamed, so they can be any size."""
        return self._in_tasks(
            objects.digest,
            self._spread(files.select("object_path")),
            objects.DIGESTS_SCHEMA,
        )

    def put(self, chunks: DataFrame) -> None:
        """Create or overwrite one file per ``object_path`` from its ``content``, in ``block`` order."""
        sorted_chunks = chunks.repartition("object_path").sortWithinPartitions(
            "object_path", "block"
        )
        self._in_tasks(
            objects.write, sorted_chunks, objects.WRITTEN_PATHS_SCHEMA
        ).write.format("noop").mode("append").save()

    def _spread(self, df: DataFrame) -> DataFrame:
        # Use a fixed partition count: a list of paths is small, but each path is expensive to process.
        return df.repartition(self.spark.sparkContext.defaultParallelism, *df.columns)

    def _in_tasks(
        self, task_fn: Callable, rows: DataFrame, output_schema: pa.Schema
    ) -> DataFrame:
        return rows.mapInArrow(
            partial(task_fn, self.root),
            from_arrow_schema(output_schema, prefer_timestamp_ntz=True),
        )

    def _stamped(self, listing: DataFrame) -> DataFrame:
        if self.stamps is None:
            return listing
        timestamp_overrides = self.stamps.select(
            "object_path", col("modified_at").alias("stamp")
        )
        return listing.join(timestamp_overrides, "object_path", "left").select(
            "object_path",
            coalesce("stamp", "modified_at").alias("modified_at"),
            "size_bytes",
        )


class LandingArchive:
    """A versioned landing store backed by a table of ``object_path, modified_at, line_no, line_text``.

    A version's content is its lines in ``line_no`` order, each followed by a line feed, encoded as UTF-8.
    """

    key = VERSION_COLUMNS

    def __init__(self, rows: DataFrame, block_lines: int = 20_000):
        self.spark = rows.sparkSession
        self.rows = rows
        self._block_lines = block_lines

    def versions(self) -> DataFrame:
        """List every version of every object."""
        return self.rows.groupBy(*VERSION_COLUMNS).agg(
            F.sum(octet_length("line_text") + 1).alias("size_bytes")
        )

    def objects(self, feeds: Iterable[Feed] = FEEDS) -> DataFrame:
        """List the latest version of each object in the feeds' folders."""
        return _select_version_per_path(self.versions(), F.max, max_by, feeds)

    def originals(self, feeds: Iterable[Feed] = FEEDS) -> DataFrame:
        """List the earliest version of each object in the feeds' folders."""
        return _select_version_per_path(self.versions(), F.min, min_by, feeds)

    def versions_of(self, paths: DataFrame) -> DataFrame:
        """List every version of the given paths."""
        return self.versions().join(
            paths.select("object_path").distinct(), "object_path", "left_semi"
        )

    def lines(self, files: DataFrame) -> DataFrame:
        """Return the lines of the given versions, repartitioned by block to distribute large files across tasks."""
        return (
            self._blocks(files)
            .repartition(*VERSION_COLUMNS, "block")
            .sortWithinPartitions(*VERSION_COLUMNS, "line_no")
        )

    def chunks(self, files: DataFrame) -> DataFrame:
        """Return the bytes of the given versions as one ``content`` value per ``block``."""
        sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))[
            "line_text"
        ]
        content = concat(array_join(sorted_lines, "\n"), lit("\n")).cast("binary")
        return (
            self._blocks(files)
            .groupBy(*VERSION_COLUMNS, "block")
            .agg(content.alias("content"))
        )

    def copies(self, files: DataFrame) -> DataFrame:
        """Return the ``chunks`` of the given versions once per ``file_path``, which becomes their ``object_path``."""
        chunks = self.chunks(files).join(files, list(VERSION_COLUMNS))
        return chunks.selectExpr("file_path AS object_path", "block", "content")

    def restore(self, root: str, files: DataFrame) -> LandingFolder:
        """Write the given versions, at most one per path, to a folder that reports their original timestamps."""
        files = materialize(files.select(*VERSION_COLUMNS))
        folder = LandingFolder(self.spark, root, stamps=files)
        folder.put(self.chunks(files))
        return folder

    def restore_versions(self, root: str, files: DataFrame) -> "VersionedFolder":
        """Write any number of versions per path to a folder, so that loaders avoid a table scan for each batch."""
        files = materialize(files)
        folder = LandingFolder(self.spark, root)
        folder.put(self.chunks(files).withColumn("object_path", _versioned_path()))
        return VersionedFolder(folder, files)

    def update(self, folder: LandingFolder, files: DataFrame) -> LandingFolder:
        """Upsert the given versions into a restored folder, skipping those it already holds."""
        changed_files = materialize(
            files.select(*VERSION_COLUMNS).join(
                folder.stamps, list(VERSION_COLUMNS), "left_anti"
            )
        )
        folder.put(self.chunks(changed_files))
        timestamp_overrides = folder.stamps.join(
            changed_files, "object_path", "left_anti"
        ).unionByName(changed_files)
        return LandingFolder(self.spark, folder.root, timestamp_overrides)

    def as_of(self, timestamp: datetime) -> "LandingArchive":
        """Return a snapshot of the store that excludes versions modified after ``timestamp``."""
        snapshot_df = self.rows.where(
            col("modified_at") <= to_utc_ntz(timestamp_literal(timestamp))
        )
        return LandingArchive(snapshot_df, self._block_lines)

    def _blocks(self, files: DataFrame) -> DataFrame:
        lines = self.rows.join(files, list(VERSION_COLUMNS), "left_semi")
        return lines.withColumn("block", floor(col("line_no") / self._block_lines))


class VersionedFolder:
    """A versioned landing store backed by a folder with one file per version and a listing of those ``versions``."""

    key = VERSION_COLUMNS

    def __init__(self, folder: LandingFolder, versions: DataFrame):
        self.spark = folder.spark
        self._folder = folder
        self._versions = versions

    def objects(self, feeds: Iterable[Feed] = FEEDS) -> DataFrame:
        """List the latest version of each object in the feeds' folders."""
        return _select_version_per_path(self._versions, F.max, max_by, feeds)

    def versions_of(self, paths: DataFrame) -> DataFrame:
        """List every version of the given paths."""
        return self._versions.join(
            paths.select("object_path").distinct(), "object_path", "left_semi"
        )

    def lines(self, files: DataFrame) -> DataFrame:
        """Read the lines of the given versions without opening any other files."""
        lines = self._folder.lines(files.withColumn("object_path", _versioned_path()))
        epoch_micros = substring_index("object_path", "/", 1)
        modified_at = to_utc_ntz(timestamp_micros(epoch_micros.cast("long")))
        object_path = substr("object_path", length(epoch_micros) + 2)
        return lines.withColumns(
            {"modified_at": modified_at, "object_path": object_path}
        )


def _versioned_path() -> Column:
    return concat_ws("/", unix_micros(from_utc_ntz(col("modified_at"))), "object_path")


def _select_version_per_path(
    versions: DataFrame, agg_fn: Callable, agg_by_fn: Callable, feeds: Iterable[Feed]
) -> DataFrame:
    by_path = versions.where(extract_feed_name(feeds=feeds).isNotNull()).groupBy(
        "object_path"
    )
    return by_path.agg(
        agg_fn("modified_at").alias("modified_at"),
        agg_by_fn("size_bytes", "modified_at").alias("size_bytes"),
    )
