"""Reconciliation of data files against the record counts and checksums in their manifests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr

from tillhouse.feeds import FEEDS, MANIFEST, Feed
from tillhouse.functions.paths import (
    data_path,
    extract_feed_name,
    is_data_file,
    is_manifest,
)
from tillhouse.operators.deliveries import Bronze, count_loads
from tillhouse.operators.reading import SKIPPED, read_files
from tillhouse.sources.landing import LandingStore, LandingFolder
from tillhouse.sources.scratch import materialize


def deliveries_with_manifests(
    landing: LandingStore, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return one row per ``data_path`` that has a data file (``has_data``), a manifest or both.

    ``record_count`` and ``md5`` are null unless the manifest is valid and contains exactly one record.
    """
    objects_df = materialize(landing.objects(feeds))
    manifests_df = objects_df.where(is_manifest(feeds=feeds))
    with read_files(landing, manifests_df, MANIFEST) as read_result:
        valid_manifests_df = read_result.records.join(
            read_result.verdicts.where("row_count = 1"), "object_path", "left_semi"
        )
        return materialize(
            objects_df.where(is_data_file(feeds=feeds) | is_manifest(feeds=feeds))
            .select("object_path")
            .unionByName(
                valid_manifests_df.select("object_path", "record_count", "md5"),
                allowMissingColumns=True,
            )
            .groupBy(data_path().alias("data_path"))
            .agg(
                bool_or(is_data_file(feeds=feeds)).alias("has_data"),
                bool_or(is_manifest(feeds=feeds)).alias("has_manifest"),
                expr("max(record_count) AS record_count"),
                expr("max(md5) AS md5"),
            )
        )


def reconcile_counts(
    landing: LandingStore,
    bronze: Bronze,
    history_df: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Compare the bronze row count of each file's latest load with its manifest's record count."""
    loads_by_path = count_loads(bronze).groupBy(col("_src_file").alias("data_path"))
    attempts_by_path = history_df.groupBy(col("object_path").alias("data_path"))
    return (
        deliveries_with_manifests(landing, feeds)
        .join(
            loads_by_path.agg(expr("max_by(row_count, _loaded_at) AS held")),
            "data_path",
            "left",
        )
        .join(
            attempts_by_path.agg(
                expr(f"max_by(status = '{SKIPPED}', attempted_at) AS skipped")
            ),
            "data_path",
            "left",
        )
        .withColumn("feed", extract_feed_name("data_path", feeds))
        .selectExpr(
            "data_path",
            "feed",
            "record_count AS expected_rows",
            "if(has_data, coalesce(held, 0), NULL) AS loaded_rows",
            _outcome_sql("expected_rows", "loaded_rows", "WHEN skipped THEN 'skipped'"),
        )
    )


def verify_digests(landing: LandingFolder, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Compare each data file's MD5 checksum with the one in its manifest. Records are not validated."""
    deliveries_df = deliveries_with_manifests(landing, feeds)
    digests_df = landing.digests(
        deliveries_df.where("has_data").selectExpr("data_path AS object_path")
    )
    return deliveries_df.join(
        digests_df.selectExpr("object_path AS data_path", "md5 AS actual_md5"),
        "data_path",
        "left",
    ).selectExpr(
        "data_path",
        "lower(md5) AS expected_md5",
        "actual_md5",
        _outcome_sql("expected_md5", "actual_md5"),
    )


def _outcome_sql(expected: str, actual: str, extra_when_clause: str = "") -> str:
    return f"""CASE
        WHEN NOT has_data THEN 'no_data'
        WHEN NOT has_manifest THEN 'no_manifest'
        WHEN {expected} IS NULL THEN 'bad_manifest'
        {extra_when_clause}
        WHEN {expected} != {actual} THEN 'mismatch'
        ELSE 'ok'
    END AS outcome"""
