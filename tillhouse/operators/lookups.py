"""Joins against lookup tables of any size, on keys that may be heavily skewed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.operators.frames import union_all
from tillhouse.sources.scratch import materialize

MAX_HOT_IDS = 100_000


@dataclass(frozen=True)
class LookupLimits:
    """Thresholds that control broadcasting and salting in lookup joins.

    A lookup table of at most ``broadcast_bytes`` is broadcast. Larger tables use a shuffle join, where keys with more
    than ``rows_per_task`` rows are salted across several tasks. A lookup table that contributes no columns is first
    filtered to its duplicate keys, unless the row count is at most ``few_rows``.
    """

    few_rows: int = 10_000
    broadcast_bytes: int = 128 << 20
    rows_per_task: int = 1_000_000


def left_join_all(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    spread_by: Sequence[str],
    scope: Sequence[str] = (),
    limits: LookupLimits = LookupLimits(),
    known_bytes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Left-join each lookup table on ``scope`` and its id column, using a broadcast or salted join based on its size.

    A single job estimates the sizes of all tables missing from ``known_bytes``, and a single pass over ``df`` finds
    the skewed keys for all tables that are too large to broadcast.
    """
    sizes = dict(known_bytes or {})
    sizes |= estimate_table_bytes(
        {
            id_col: lookup_df
            for id_col, lookup_df in lookups.items()
            if id_col not in sizes
        }
    )
    salted_id_cols = [
        id_col for id_col in lookups if sizes[id_col] > limits.broadcast_bytes
    ]
    if salted_id_cols:
        ids_df = df.unpivot(list(scope), salted_id_cols, "_column", "_id")
        all_skewed_keys_df = find_skewed_keys(
            ids_df, ids_df.columns, limits.rows_per_task
        )
    for id_col, lookup_df in lookups.items():
        if id_col in salted_id_cols:
            skewed_keys_df = all_skewed_keys_df.where(col("_column") == id_col).select(
                *scope, col("_id").alias(id_col), "_salts"
            )
            df = salted_left_join(
                df, lookup_df, [*scope, id_col], skewed_keys_df, spread_by
            )
        else:
            df = df.join(broadcast(lookup_df), [*scope, id_col], "left")
    return df


def estimate_fixed_row_bytes(num_columns: int) -> int:
    """Estimate the bytes that one row occupies in a hash table, excluding string data."""
    return 32 + 12 * num_columns


def estimate_table_bytes(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Estimate the bytes that each table occupies in a hash table."""

    def estimate_row_sizes(name: str, df: DataFrame) -> DataFrame:
        string_lengths = [
            f"coalesce(octet_length(`{column}`), 0)"
            for column, dtype in df.dtypes
            if dtype == "string"
        ]
        size_sql = " + ".join(
            [f"{estimate_fixed_row_bytes(len(df.columns))}L", *string_lengths]
        )
        return df.selectExpr(f"'{name}' AS name", f"{size_sql} AS size")

    if not tables:
        return {}
    totals_df = (
        union_all(estimate_row_sizes(name, df) for name, df in tables.items())
        .groupBy("name")
        .sum("size")
    )
    return dict.fromkeys(tables, 0) | dict(totals_df.collect())


def find_duplicate_key_rows(lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose non-null key occurs more than once."""
    duplicate_keys_df = materialize(
        lookup_df.dropna(subset=keys)
        .groupBy(*keys)
        .count()
        .where("count > 1")
        .drop("count")
    )
    return lookup_df.join(duplicate_keys_df, list(keys), "left_semi")


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Return the keys with more than ``rows_per_task`` rows, and the number of salt buckets (``_salts``) each needs.

    Counts are estimated from a sample. They affect only how a join is partitioned, never its result. The output is
    limited to the ``MAX_HOT_IDS`` most frequent keys so that it can be broadcast.
    """
    fraction = min(1.0, 100 / rows_per_task)
    sample_counts_df = (
        df.select(*keys).dropna().sample(fraction, seed=0).groupBy(*keys).count()
    )
    salt_counts_df = sample_counts_df.select(
        *keys, ceil(col("count") / (fraction * rows_per_task)).alias("_salts")
    )
    return materialize(
        salt_counts_df.where("_salts > 1")
        .orderBy(desc("_salts"), *keys)
        .limit(MAX_HOT_IDS)
    )


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    skewed_keys_df: DataFrame,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join with salting, distributing rows with skewed or null keys across multiple tasks.

    The salt is a deterministic hash of the ``spread_by`` columns, so a retried task partitions its rows the same way.
    """
    keys, num_salts, row_hash = (
        list(keys),
        coalesce("_salts", lit(1)),
        xxhash64(*spread_by),
    )
    has_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in keys))
    salt = when(has_key, pmod(row_hash, num_salts)).otherwise(row_hash)
    skewed_keys_df = broadcast(skewed_keys_df)
    salted_df = (
        df.join(skewed_keys_df, keys, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated_df = lookup_df.join(skewed_keys_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(
        replicated_df.drop("_salts").hint("merge"), [*keys, "_salt"], "left"
    ).drop("_salt")
