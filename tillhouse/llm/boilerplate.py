"""Line-level deduplication of boilerplate that appears on many sites, such as notices and licence lines."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.documents import join_document_results, document_key
from tillhouse.llm.frames import salted_join, stage, staged

# Minimum distance from the threshold, in standard errors, at which an estimate is used without an exact count.
_SKETCH_ERROR_MARGIN = 6


def remove_boilerplate_lines(
    documents: DataFrame,
    site: Column | str = "source",
    min_sites: int = 10,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites and add a ``removed_lines`` count.

    Text is split on line feeds, and lines are compared exactly after trimming whitespace. Repeats within a site
    count once. Each task tracks a line's sites in a HyperLogLog sketch with ``2 ** sketch_bits`` registers, and the
    aggregation merges the sketches, so even a line on every page costs only one sketch per task. Exact distinct
    counts are computed only for lines whose estimate is near the threshold.

    Blank lines and null texts are preserved, and a text with all its lines removed becomes empty. Null sites count
    as a single site. Every row is returned, including those with null or duplicate ids. Other columns pass through,
    but an existing ``removed_lines`` is overwritten. Empty input produces empty output.
    """
    if min_sites < 2:
        raise ValueError("Boilerplate is what at least two sites share")
    joined_df, result_col = join_document_results(
        documents, _find_boilerplate_positions(documents, site, min_sites, sketch_bits)
    )
    # Store the split lines in a column to avoid splitting the text again for every retained line.
    joined_df = joined_df.withColumn(
        result_col,
        struct(
            col(result_col)["line_numbers"].alias("cut"), _split_lines().alias("lines")
        ),
    )
    removed_indices = col(result_col)["cut"]
    lines = col(result_col)["lines"]
    retained_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), removed_indices),
        lambda i: lines[i],
    )
    output_columns = {
        "text": when(removed_indices.isNull(), col("text")).otherwise(
            array_join(retained_lines, "\n")
        ),
        "removed_lines": coalesce(array_size(removed_indices), lit(0)),
    }
    return joined_df.withColumns(output_columns).drop(result_col)


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line_hash`` with at least ``min_sites`` distinct ``site`` values, and its row count as ``uses``."""
    margin = 1 + math.ceil(
        min_sites * _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(1 << sketch_bits)
    )
    approx_sites = hll_sketch_estimate(hll_sketch_agg(xxhash64("site"), sketch_bits))
    line_stats = occurrences.groupBy("line_hash").agg(
        approx_sites.alias("sites"), count("*").alias("uses")
    )
    candidates = stage(
        line_stats.where(
            (col("uses") >= min_sites) & (col("sites") >= min_sites - margin)
        )
    )

    above_margin = col("sites") >= min_sites + margin
    borderline_df = salted_join(
        occurrences,
        candidates.where(~above_margin),
        "line_hash",
        ["key", "line_number"],
    )
    exact_counts = borderline_df.groupBy("line_hash", "uses").agg(
        count_distinct(struct("site")).alias("sites")
    )
    return (
        candidates.where(above_margin)
        .unionByName(exact_counts.where(col("sites") >= min_sites))
        .drop("sites")
    )


@staged
def _find_boilerplate_positions(
    documents: DataFrame, site: Column | str, min_sites: int, sketch_bits: int
) -> DataFrame:
    site = col(site) if isinstance(site, str) else site
    projected_df = documents.select(
        document_key().alias("key"), site.alias("site"), "text"
    )
    lines = projected_df.select(
        "key", "site", posexplode(_split_lines()).alias("line_number", "line")
    )
    trimmed = btrim("line", lit(" \t\v\f\r"))
    occurrences = stage(
        lines.where(trimmed != "")
        .withColumn("line_hash", unhex(md5(trimmed)))
        .drop("line")
    )
    boilerplate = stage(find_boilerplate_lines(occurrences, min_sites, sketch_bits))
    matches = salted_join(occurrences, boilerplate, "line_hash", ["key", "line_number"])
    return matches.groupBy("key").agg(collect_set("line_number").alias("line_numbers"))


def _split_lines() -> Column:
    return split("text", "\n")
