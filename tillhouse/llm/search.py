"""Exact top-k inner product search using tiled matrix multiplication."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillhouse.llm.words import counts_to_offsets

_SCORES_PER_CHUNK = 1 << 20
_LONG_MAX = (1 << 63) - 1


def quantize(vector: Column | str, scale: int) -> Column:
    """Apply ``floor(scale * x)`` to each component. Return null for a null vector or any null or non-finite value."""
    return when(
        _is_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    query_rows: int = 8192,
    shard_rows: int = 8192,
    fan_in: int = 32,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an array ``embedding``. Queries are hash-partitioned into blocks and
    candidates into shards; neither is broadcast. Each task multiplies one block by one shard and keeps the top ``k``
    per query. The partial results are combined by a tree reduction that merges ``fan_in`` lists at a time.

    Integer vectors produce exact integer scores, clamped to the range of a long; other vectors produce doubles. Ties
    go to the smaller id. Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are treated as zero-padded. Duplicate candidates are listed once per copy, duplicate queries are
    deduplicated, and distinct vectors that share an id are ranked separately. Other columns are ignored. If either
    input is empty, the result is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be positive and the fan-in at least two")
    inputs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "long" if is_integral else "double"
    queries, candidates = (_select_valid_vectors(df, element_type) for df in inputs)
    num_blocks = max(1, math.ceil(inputs[0].count() / query_rows))
    num_shards = max(1, math.ceil(inputs[1].count() / shard_rows))

    def group_by_tile(
        rows: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        partitioned = rows.withColumn(
            partition_col,
            pmod(xxhash64("vec_id", "embedding"), lit(num_partitions)).cast("int"),
        )
        return partitioned.withColumn(
            replica_col, explode(expr(f"sequence(0, {num_replicas - 1})"))
        ).groupBy("block", "shard")

    queries = queries.distinct().withColumn("variant", xxhash64("embedding"))
    grouped_queries = group_by_tile(queries, "block", num_blocks, "shard", num_shards)
    tiles = grouped_queries.cogroup(
        group_by_tile(candidates, "shard", num_shards, "block", num_blocks)
    )
    schema = f"query_id long, variant long, shard int, best array<struct<cost: {element_type}, vec_id: long>>"
    top_k = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k, exclude_own_id), schema
    )
    while num_shards > 1:
        num_shards = math.ceil(num_shards / fan_in)
        merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k)
        top_k = top_k.groupBy(
            "query_id", "variant", (col("shard") % num_shards).alias("shard")
        ).agg(merged.alias("best"))
    ranked = top_k.select("query_id", posexplode("best").alias("place", "hit"))
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "-hit.cost AS score"
    )


def _is_finite(vector: Column | str) -> Column:
    return forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )


def _select_valid_vectors(rows: DataFrame, element_type: str) -> DataFrame:
    typed = rows.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    )
    return typed.where(col("vec_id").isNotNull() & _is_finite("embedding"))


def _search_tile(
    queries: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    """Return each query's sorted top ``k`` hits in a shard. ``cost`` is the negated score, so the best sorts first."""
    shard = shard.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    left = _to_embedding_matrix(queries)
    right = _to_embedding_matrix(shard)
    dim = min(left.shape[1], right.shape[1])
    compute_costs = _select_cost_function(left[:, :dim], right[:, :dim])

    hit_chunks = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, left.dtype))
    ]
    chunk_size = max(1, _SCORES_PER_CHUNK // max(len(candidate_ids), 1))
    for start in range(0, len(query_ids) if len(candidate_ids) else 0, chunk_size):
        costs = compute_costs(left[start : start + chunk_size, :dim])
        allowed = (query_ids[start : start + chunk_size, None] != candidate_ids) | (
            not exclude_own_id
        )
        rows, columns = np.nonzero(
            _lowest_k_mask(costs, allowed, min(k, len(candidate_ids)))
        )
        hit_chunks.append((rows + start, candidate_ids[columns], costs[rows, columns]))

    rows, hit_ids, costs = (np.concatenate(parts) for parts in zip(*hit_chunks))
    order = np.lexsort((hit_ids, costs, rows))
    hits = pa.StructArray.from_arrays(
        [costs[order], hit_ids[order]], ["cost", "vec_id"]
    )
    top_k = pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(rows, minlength=len(query_ids))), hits
    )
    return pa.table(
        {
            "query_id": query_ids,
            "variant": queries["variant"],
            "shard": queries["shard"],
            "best": top_k,
        }
    )


def _lowest_k_mask(costs: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` lowest allowed costs per row, without a full sort. Ties go to the lowest index."""
    kth_cost = np.partition(np.where(allowed, costs, costs.max()), k - 1, axis=1)[
        :, k - 1 : k
    ]
    below = allowed & (costs < kth_cost)
    tied = allowed & (costs == kth_cost)
    remaining_slots = k - below.sum(axis=1, keepdims=True)
    return below | (tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= remaining_slots))


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    vectors = rows["embedding"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _select_cost_function(left: np.ndarray, right: np.ndarray):
    """Use float64, or arbitrary precision if integer sums could reach 2 ** 53, beyond which float64 would round."""
    max_abs = [
        np.abs(matrix.astype(np.float64)).max(initial=0) for matrix in (left, right)
    ]
    if left.dtype.kind == "i" and max_abs[0] * max_abs[1] * left.shape[1] >= 1 << 53:
        return partial(_compute_arbitrary_precision_costs, right.astype(object).T)
    return partial(_compute_float64_costs, right.astype(np.float64).T)


def _compute_float64_costs(columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
    costs = -(rows.astype(np.float64) @ columns)
    # An inner product whose terms overflow to both +inf and -inf is NaN; rank it last.
    costs[np.isnan(costs)] = np.inf
    return costs.astype(rows.dtype, copy=False)


def _compute_arbitrary_precision_costs(
    columns: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    return np.clip(-(rows.astype(object) @ columns), -_LONG_MAX, _LONG_MAX).astype(
        np.int64
    )
