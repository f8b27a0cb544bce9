"""Read landing files into typed, numbered records and a validation result per file.

No step processes a whole file at once. Lines are parsed and counted per block in the partition that reads them,
and only the counts are shuffled to convert block-relative positions into file-relative positions.
"""

import secrets
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, when, xxhash64

from tillhouse.feeds import FEEDS, Feed
from tillhouse.functions.records import (
    validate_records,
    describe_parse_error,
    is_blank,
    parse_records,
)
from tillhouse.sources.landing import VERSION_COLUMNS, LandingStore
from tillhouse.sources.scratch import materialize

LOADED = "loaded"
SKIPPED = "skipped"


@dataclass(frozen=True)
class ReadResult:
    """Validation results and parsed records for a set of files.

    ``verdicts`` has one row per file version: ``status``, ``row_count`` (0 for an invalid file), ``checksum``,
    ``first_error_line`` and ``first_error_message``. ``records`` has one row per record of a valid file: the
    file version, its ``checksum``, a 1-based ``record_no``, and the feed's columns.
    """

    verdicts: DataFrame
    records: DataFrame


@contextmanager
def read_files(
    landing: LandingStore, files: DataFrame, feed: Feed
) -> Iterator[ReadResult]:
    """Parse and validate the listed files once. ``records`` is valid only inside the ``with`` block."""
    lines = parse_records(landing.lines(files), feed).withColumn(
        "line_hash", xxhash64("line_text")
    )
    with numbered(
        lines, landing.key, keep=["line_hash", "fault", *feed.column_names]
    ) as numbered_lines:
        results = materialize(
            _build_validation_results(numbered_lines, files, landing.key, [feed])
        )
        valid_files = results.where(f"status = '{LOADED}'").select(
            *VERSION_COLUMNS, "checksum"
        )
        records = numbered_lines.where("record_no IS NOT NULL").join(
            valid_files, list(landing.key)
        )
        yield ReadResult(
            results,
            records.selectExpr(
                *VERSION_COLUMNS, "checksum", "record_no", *feed.column_names
            ),
        )


def inspect_files(
    landing: LandingStore, files: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Validate each listed data file against its feed's schema and return the results without loading it."""
    lines = validate_records(landing.lines(files), feeds).withColumn(
        "line_hash", xxhash64("line_text")
    )
    with numbered(lines, landing.key, keep=["line_hash", "fault"]) as numbered_lines:
        return materialize(
            _build_validation_results(numbered_lines, files, landing.key, feeds)
        )


@contextmanager
def numbered(
    lines: DataFrame, file_key: Sequence[str], keep: Sequence[str]
) -> Iterator[DataFrame]:
    """Number the output of ``LandingStore.lines`` within each file, passing through the ``keep`` columns.

    ``position`` numbers all lines from 1. ``record_no`` numbers records from 1 and is null for the header and
    blank lines. The lines stay persisted inside the ``with`` block, which pins the file splits: a lost
    partition is recomputed with the same boundaries and gets the same numbers.
    """
    indexed = lines.select(
        *file_key,
        "block",
        "line_no",
        *keep,
        # Each id expression increments only when evaluated, so the second counts only non-blank lines.
        monotonically_increasing_id().alias("line_id"),
        when(~is_blank(), monotonically_increasing_id()).alias("filled_id"),
        # Make the plan unique: identical plans share a cache entry, which another read could unpersist too early.
        lit(secrets.randbits(63)).alias("reading"),
    ).persist()
    position = """CASE
        WHEN line_id BETWEEN first_line_id AND last_line_id THEN line_id + line_shift
        ELSE raise_error('A file changed or was split differently while it was being read; read it again')
    END"""
    try:
        yield indexed.join(
            materialize(_compute_block_offsets(indexed, file_key)),
            [*file_key, "block"],
            "left",
        ).selectExpr(
            *file_key,
            f"{position} AS position",
            f"coalesce(line_no, {position}) AS line_no",
            f"if({position} > 1, filled_id + record_shift, NULL) AS record_no",
            *keep,
        )
    finally:
        indexed.unpersist()


def _compute_block_offsets(indexed: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Compute the per-block offsets that convert generated ids into line and record numbers within the file."""
    blocks = indexed.groupBy(*file_key, "block").agg(
        expr("min(line_id) AS first_line_id"),
        expr("min(filled_id) AS first_filled_id"),
        expr("count(line_id) AS lines"),
        expr("count(filled_id) AS filled"),
        expr("min_by(int(filled_id IS NOT NULL), line_id) AS starts_filled"),
    )
    running_window = f"OVER (PARTITION BY {', '.join(file_key)} ORDER BY block)"
    header_offset = f"first(starts_filled) {running_window}"
    return blocks.selectExpr(
        *file_key,
        "block",
        "first_line_id",
        "first_line_id + lines - 1 AS last_line_id",
        f"sum(lines) {running_window} - lines + 1 - first_line_id AS line_shift",
        f"sum(filled) {running_window} - filled - {header_offset} + 1 - first_filled_id AS record_shift",
    )


def _build_validation_results(
    lines: DataFrame, files: DataFrame, file_key: Sequence[str], feeds: Sequence[Feed]
) -> DataFrame:
    # Hash each line with its position so a file's checksum can be computed in parallel across any number of tasks.
    hashed_lines = lines.selectExpr(
        *file_key,
        "record_no",
        "fault",
        "if(record_no IS NOT NULL AND fault IS NOT NULL, line_no, NULL) AS bad_line",
        "xxhash64(position, line_hash) AS high",
        "xxhash64(line_hash, position) AS low",
    )
    # Union in the file listing so that empty files still get a validation result.
    file_stats = (
        hashed_lines.unionByName(
            files.select(*VERSION_COLUMNS, "size_bytes"), allowMissingColumns=True
        )
        .groupBy(*file_key)
        .agg(
            expr("max(modified_at) AS version"),
            expr("count(record_no) AS records"),
            expr(
                "md5(concat_ws(':', max(size_bytes), bit_xor(high), bit_xor(low))) AS checksum"
            ),
            expr("min(bad_line) AS first_error_line"),
            expr("min_by(fault, bad_line) AS fault"),
        )
    )
    return file_stats.withColumn("error", describe_parse_error(feeds)).selectExpr(
        "object_path",
        "version AS modified_at",
        f"if(fault IS NULL, '{LOADED}', '{SKIPPED}') AS status",
        "if(fault IS NULL, records, 0) AS row_count",
        "checksum",
        "first_error_line",
        "error.message AS first_error_message",
    )
