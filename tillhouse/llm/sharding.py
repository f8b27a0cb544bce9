"""Deterministic global shuffle into shards, using a Feistel permutation of the row numbers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    expr,
    get,
    lit,
    percentile_approx,
    split,
    struct,
    when,
)

from tillhouse.llm.documents import content_hash
from tillhouse.llm.frames import (
    MAX_RANGES,
    hash_range,
    hash_to_unit_interval,
    get_shuffle_partitions,
    stage,
    make_unique_column_name,
    with_running_total,
)
from tillhouse.llm.words import mix64, seeded_random_uint64

_FEISTEL_ROUNDS = 6
_SAMPLES_PER_RANGE = 20
_MAX_DOC_ID = (1 << 63) - 1


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded, invertible permutation of ``range(size)`` that can be evaluated independently for any index.

    The network's domain is the smallest power of four that covers ``size``. Out-of-range results are permuted again
    until they are in range (cycle walking), which takes at most four passes on average.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, seeded_random_uint64(self.seed, _FEISTEL_ROUNDS))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers, so a reader can resume from any position."""
        return self._walk(
            positions, seeded_random_uint64(self.seed, _FEISTEL_ROUNDS)[::-1]
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"The permutation covers only the numbers below {self.size}"
            )
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << half_bits) - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(documents: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each document a ``shard`` and a contiguous ``slot`` within it. Shard sizes differ by at most one row.

    Rows are numbered in ``doc_id`` order, and the row numbers are permuted. Position ``p`` maps to slot
    ``p // num_shards`` of shard ``p % num_shards``, so the result depends on the ids and seed, not on partitioning.

    Null ids sort first. Rows with equal ids are ordered by content hash, and each copy of a duplicate row gets its
    own slot. Any text is accepted, and all columns pass through except an existing ``shard`` or ``slot``, which is
    replaced. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    df = documents.drop("shard", "slot")
    row_count = df.count()
    permutation = FeistelPermutation(row_count, seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    index_col = make_unique_column_name(df, "number")
    numbered = with_running_total(
        df,
        index_col,
        lit(1),
        ["doc_id", content_hash(df)],
        _range_partition_id(df, row_count),
    )
    shard_columns = {
        "shard": expr(f"int({index_col} % {num_shards:d})"),
        "slot": expr(f"{index_col} div {num_shards:d}"),
    }
    return (
        numbered.withColumn(index_col, permute(index_col))
        .withColumns(shard_columns)
        .drop(index_col)
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``assign_shards`` output as ``shard=S/shard_part=P`` partitions, each one Parquet file sorted by slot.

    Parts are written independently, so a shard can be far larger than one task can handle. The path must not exist.
    """
    parts = sharded.withColumn("shard_part", expr(f"slot div {rows_per_file:d}"))
    ordered = parts.repartition("shard", "shard_part").sortWithinPartitions(
        "shard", "shard_part", "slot"
    )
    ordered.write.partitionBy("shard", "shard_part").parquet(path)


def _range_partition_id(df: DataFrame, row_count: int) -> Column:
    """Return a key that range-partitions rows about evenly by id, splitting hot ids further by content hash."""
    num_ranges = min(8 * get_shuffle_partitions(df), MAX_RANGES)
    id_counts = stage(df.groupBy(col("doc_id").cast("long").alias("doc_id")).count())
    # Sample first: a quantile sketch accurate enough for this many ranges would be nearly as large as the full id set.
    sample = id_counts.where(
        hash_to_unit_interval("doc_id", seed=0) * row_count
        <= _SAMPLES_PER_RANGE * num_ranges * col("count")
    )
    quantiles = _constant_array(
        [i / num_ranges for i in range(1, num_ranges)], "double"
    )
    bounds = sample.agg(percentile_approx("doc_id", quantiles, 4 * num_ranges)).first()[
        0
    ] or [0]

    # Each hot id fills a whole range, so this collects at most num_ranges rows.
    hot_ids = {
        row.doc_id
        for row in id_counts.where(
            col("count") > max(row_count / num_ranges, _SAMPLES_PER_RANGE)
        ).collect()
    }
    hot_id_bounds = [
        bound
        for doc_id in hot_ids - {None}
        for bound in (doc_id, min(doc_id + 1, _MAX_DOC_ID))
    ]
    range_id = _search_sorted_bounds(
        sorted([*bounds, *hot_id_bounds, -_MAX_DOC_ID - 1])
    )
    if not hot_ids:
        return range_id
    is_hot = col("doc_id").isNull() | col("doc_id").isin(list(hot_ids - {None}))
    return struct(range_id, when(is_hot, hash_range(df, content_hash(df))))


def _search_sorted_bounds(bounds: list[int]) -> Column:
    """Count the sorted bounds less than or equal to ``doc_id`` using binary search. A null id returns zero."""
    bounds_array = _constant_array(bounds, "long")
    steps = _constant_array(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) <= col("doc_id"), index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def _constant_array(values: list, element_type: str) -> Column:
    """Build an array that constant-folds to a single literal, avoiding one expression per value."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
