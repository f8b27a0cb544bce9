"""Reports that inspect the landing zone without loading any data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    ltrim,
    min_by,
    row_number,
    when,
)

from tillhouse.feeds import FEEDS, Feed
from tillhouse.functions.paths import (
    extract_environment,
    extract_feed_name,
    is_data_file,
    is_manifest,
    path_date,
)
from tillhouse.functions.records import (
    validate_records,
    describe_parse_error,
    is_blank,
    split_fields,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.reading import numbered
from tillhouse.sources.landing import VERSION_COLUMNS, LandingStore, LandingArchive
from tillhouse.sources.scratch import materialize


def list_landing_files(
    versions_df: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return one row per path with its latest version, and its feed and ``kind`` as classified by the loaders."""
    objects_df = versions_df.groupBy("object_path").agg(
        expr("count(*) AS versions"),
        expr("max(modified_at) AS modified_at"),
        expr("max_by(size_bytes, modified_at) AS size_bytes"),
    )
    kind = when(is_data_file(feeds=feeds), "data").when(
        is_manifest(feeds=feeds), "manifest"
    )
    return objects_df.select(
        "object_path",
        extract_feed_name(feeds=feeds).alias("feed"),
        kind.otherwise("ignored").alias("kind"),
        path_date("object_path").alias("file_date"),
        "versions",
        "modified_at",
        "size_bytes",
    )


def preview(
    landing: LandingStore,
    records: int = 5,
    num_fields: int = 2,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Return the first ``num_fields`` raw fields of the first ``records`` rows per environment and feed, by path.

    Types and field counts are not validated, so malformed files are included. Reading starts with each feed's first
    file, and the number of files is quadrupled until there are enough records or no files remain.
    """
    group_keys = ["env", "feed"]
    path_cols = {"env": extract_environment(), "feed": extract_feed_name(feeds=feeds)}
    files_df = materialize(
        landing.objects(feeds).where(is_data_file(feeds=feeds)).withColumns(path_cols)
    )

    def read_first_records(selected_files_df: DataFrame) -> DataFrame:
        lines_df = landing.lines(selected_files_df).withColumn(
            "fields", F.slice(split_fields(), 1, num_fields)
        )
        with numbered(lines_df, landing.key, keep=["fields"]) as numbered_df:
            record_window = Window.partitionBy(*group_keys).orderBy(
                "object_path", "record_no"
            )
            return materialize(
                numbered_df.where("record_no IS NOT NULL AND fields IS NOT NULL")
                .withColumns(path_cols)
                .withColumn("position", row_number().over(record_window))
                .where(col("position") <= records)
                .selectExpr(
                    *group_keys,
                    "position",
                    "object_path",
                    *[
                        f"get(fields, {index}) AS field_{index + 1}"
                        for index in range(num_fields)
                    ],
                )
            )

    preview_dfs, file_limit = [], 1
    while True:
        file_rank = row_number().over(
            Window.partitionBy(*group_keys).orderBy("object_path")
        )
        candidates_df = materialize(
            files_df.withColumn("place", file_rank).where(
                col("place") <= file_limit + 1
            )
        )
        preview_df = read_first_records(candidates_df.where(col("place") <= file_limit))
        complete_df = preview_df.where(col("position") == records)
        incomplete_df = materialize(
            candidates_df.where(col("place") > file_limit)
            .join(complete_df, group_keys, "left_anti")
            .select(*group_keys)
        )
        if incomplete_df.isEmpty():
            return union_all([*preview_dfs, preview_df])
        preview_dfs.append(preview_df.join(incomplete_df, group_keys, "left_anti"))
        files_df = files_df.join(incomplete_df, group_keys, "left_semi")
        file_limit = 4 * file_limit


def find_bad_records(
    archive: LandingArchive, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return every record that would cause its file to be rejected, across all versions of all data files."""
    lines_df = archive.rows.where(is_data_file(feeds=feeds))
    headers_df = lines_df.groupBy(*VERSION_COLUMNS).agg(
        F.min("line_no").alias("line_no")
    )
    # A plain filter on ``fault`` would be pushed down below the parser and re-split the line for every field.
    invalid_lines_df = validate_records(lines_df.where(~is_blank()), feeds).selectExpr(
        *VERSION_COLUMNS,
        "line_text",
        "inline(if(fault IS NULL, NULL, array(struct(line_no, fault AS found))))",
    )
    bad_records_df = invalid_lines_df.join(
        headers_df, [*VERSION_COLUMNS, "line_no"], "left_anti"
    )
    return bad_records_df.withColumn(
        "error", describe_parse_error(feeds, "found")
    ).selectExpr(
        *VERSION_COLUMNS,
        "line_no",
        "error.kind AS error_kind",
        "error.column_name",
        "line_text",
    )


def find_header_mismatches(
    archive: LandingArchive, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return the positions at which a data file's header differs from the feed's schema.

    Loaders skip the header and bind columns by position, so two swapped columns of the same type would load silently.
    ``drift`` is ``moved`` if the header name belongs elsewhere in the schema, and otherwise ``renamed``, ``missing``
    or ``extra``. The comparison ignores case and any byte order mark.
    """
    expected_cols = coalesce(
        *[when(col("feed") == feed.name, lit(feed.column_names)) for feed in feeds]
    )
    return (
        archive.rows.groupBy(*VERSION_COLUMNS)
        .agg(min_by("line_text", "line_no").alias("line_text"))
        .where(is_data_file(feeds=feeds))
        .withColumns(
            {
                "feed": extract_feed_name(feeds=feeds),
                "header": ltrim("line_text", lit("\ufeff")),
            }
        )
        .withColumns({"declared": expected_cols, "found": split_fields("header")})
        .selectExpr("*", "posexplode(arrays_zip(declared, coalesce(found, array())))")
        .selectExpr(
            *VERSION_COLUMNS,
            "feed",
            "pos + 1 AS position",
            "declared",
            "inline(array(col)) AS (expected, found)",
        )
        .where("expected IS NULL OR expected IS DISTINCT FROM lower(found)")
        .selectExpr(
            "* EXCEPT (declared)",
            """CASE
                WHEN array_contains(declared, lower(found)) THEN 'moved'
                WHEN expected IS NULL THEN 'extra'
                WHEN found IS NULL THEN 'missing'
                ELSE 'renamed'
            END AS drift""",
        )
    )
