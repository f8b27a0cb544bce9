"""Skew-resistant DataFrame utilities."""

import math
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillhouse.sources.scratch import create_scratch_folder, short_lived_scratch
from tillhouse.sources.storage import escape_glob

# Applied while staging: clean up shuffle files right after the write, and keep Arrow batches of long texts small.
_STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16MB",
}

# Maximum number of range buckets per group, which bounds the number of subtotals summed by a single task.
MAX_RANGES = 1 << 17

_MAX_HOT_KEYS = 100_000
_MIN_ROWS_PER_SALT = 64
_FILTER_ROWS, _FILTER_WORDS = 1 << 16, 16
_FETCH_ROUNDS = 8


def stage(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in shared scratch storage, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'corpus')}/rows"
    original_conf = {key: spark.conf.get(key) for key in _STAGING_SETTINGS}
    try:
        for key, value in _STAGING_SETTINGS.items():
            spark.conf.set(key, value)
        df.write.parquet(path, compression="zstd")
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def staged(transform: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to ``stage`` its result and then delete its intermediate staged tables."""

    @wraps(transform)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(df.sparkSession, "corpus")
        with short_lived_scratch():
            return stage(transform(df, *args, **kwargs), folder)

    return wrapper


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def make_unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    also: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a staged ``lookup`` table whose ``uses`` column holds the row count of each ``key`` in ``df``.

    Rows with a hot key are salted with a hash of ``salt_cols`` and the partition ID, which also distributes duplicate
    rows and is stable across task retries. The matching lookup row is replicated for every salt. A key is hot above
    1 / 100,000 of all uses, so at most 100,000 fixed-width keys are broadcast. ``also`` lists additional join keys.
    """
    join_keys = [key, *also]
    total_uses, max_uses = lookup.agg(F.sum("uses"), F.max("uses")).first()
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT, math.ceil((total_uses or 0) / _MAX_HOT_KEYS)
    )
    if (max_uses or 0) <= rows_per_salt:
        return df.join(lookup, join_keys, how)

    salts_needed = least(
        ceil(F.max("uses") / rows_per_salt), lit(4 * get_shuffle_partitions(df))
    )
    hot_keys = broadcast(
        lookup.where(col("uses") > rows_per_salt)
        .groupBy(key)
        .agg(salts_needed.alias("salts"))
    )
    num_salts = coalesce("salts", lit(1))
    salt = pmod(xxhash64(*salt_cols, spark_partition_id()), num_salts)
    salted = df.join(hot_keys, key, "left").withColumn("salt", salt)
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [*join_keys, "salt"], how)
        .drop("salt")
    )


def with_approx_membership(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Add ``maybe_listed``, a Bloom filter flag that is true for each ``key`` in ``keys_df`` and false for most others.

    ``df`` is not shuffled, so this is a cheap prefilter for an exact join. The filter is a broadcast bitmap of at most
    8 MB. Beyond 100 million keys it saturates and rejects few rows.
    """
    key_hash = xxhash64(key)
    bucket = pmod(shiftright(key_hash, 16), lit(_FILTER_ROWS)).alias("filter_row")
    word_index = pmod(shiftright(key_hash, 6), lit(_FILTER_WORDS)).cast("int")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    word_exprs = ", ".join(
        f"bit_or(if(word = {i}, bit, 0))" for i in range(_FILTER_WORDS)
    )
    key_bits = keys_df.select(bucket, word_index.alias("word"), bit_mask.alias("bit"))
    bitmap = broadcast(
        key_bits.groupBy("filter_row").agg(expr(f"array({word_exprs}) AS filter_words"))
    )
    is_set = coalesce(
        get("filter_words", word_index).bitwiseAND(bit_mask) != 0, lit(False)
    )
    return (
        df.select("*", bucket)
        .join(bitmap, "filter_row", "left")
        .select(*df.columns, is_set.alias("maybe_listed"))
    )


def hash_range(df: DataFrame, hash_col: Column | str) -> Column:
    """Map a 64-bit hash column to equal-width, order-preserving range buckets, a few per shuffle partition."""
    return shiftright(
        hash_col, 64 - min(2 * get_shuffle_partitions(df), MAX_RANGES - 1).bit_length()
    )


def with_running_total(
    df: DataFrame,
    name: str,
    value: Column,
    order_by: Sequence[Column | str],
    bucket: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name``, the exclusive running sum of ``value``, grouped by ``keys`` and ordered by ``order_by``.

    No single task processes a whole group. ``bucket`` splits the rows into ranges and must be non-decreasing along
    ``order_by``. Each bucket is summed independently, then offset by the totals of the preceding buckets.
    """
    bucket_col = make_unique_column_name(df, "cell")
    offset_col = make_unique_column_name(df, "before")
    bucketed = df.withColumn(bucket_col, struct(*keys, bucket.alias("chunk")))

    def prefix_sum(column: Column | str, window) -> Column:
        return coalesce(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    group_window = Window.partitionBy(*(f"{bucket_col}.{key}" for key in keys)).orderBy(
        f"{bucket_col}.chunk"
    )
    offsets = (
        bucketed.groupBy(bucket_col)
        .agg(F.sum(value).alias("total"))
        .select(bucket_col, prefix_sum("total", group_window).alias(offset_col))
    )
    local_sum = prefix_sum(value, Window.partitionBy(bucket_col).orderBy(*order_by))
    return (
        bucketed.join(offsets, bucket_col)
        .withColumn(name, col(offset_col) + local_sum)
        .drop(bucket_col, offset_col)
    )


def hash_to_unit_interval(column: str, seed: int) -> Column:
    """Return a seeded hash of a column, uniformly distributed between 0 and 1."""
    return xxhash64(column, lit(seed)) / float(1 << 64) + 0.5


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows using a seeded hash of the ``key`` column."""
    sample_hash = hash_to_unit_interval(key, seed)
    return (
        df.where(sample_hash * df.count() <= 2 * max_rows + 100)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def collect_bounded_examples(
    examples: DataFrame, max_rows: int, max_size: int
) -> list[Row]:
    """Collect staged training examples in ``draw`` order, up to ``max_rows`` and a total ``size`` of ``max_size``."""
    cumulative_size = F.sum("size").over(Window.orderBy("draw")).alias("spent")
    candidates = (
        examples.orderBy("draw").limit(max_rows).select("draw", cumulative_size)
    )
    cutoff = candidates.where(col("spent") <= max_size).agg(F.max("draw")).first()[0]
    selected = examples.where(col("draw") <= lit(cutoff)).dropDuplicates(["draw"])
    return sorted(
        selected.coalesce(_FETCH_ROUNDS).toLocalIterator(prefetchPartitions=True)
    )
