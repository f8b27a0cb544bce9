"""Pairwise match verification within candidate buckets of any size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.components import compute_component_labels
from tillhouse.llm.frames import salted_join, stage
from tillhouse.llm.words import Batches

# Takes two lists of payloads and returns a boolean matrix marking the matching pairs.
Verifier = Callable[[Sequence[bytes], Sequence[bytes]], np.ndarray]

_BLOCK_BYTES = 4 << 20
_EDGES_PER_BATCH = 10_000


def build_verified_edges(
    members: DataFrame, verify: Verifier, block_rows: int
) -> DataFrame:
    """Build edges (``node``, ``other``) with the same connected components as all-pairs verification per bucket.

    ``members`` has one row per ``bucket`` and ``node``, with the node's ``payload`` and its number of ``copies``.

    Buckets are split into blocks of about ``block_rows`` members or 4 MB. A task compares at most two blocks (a tile)
    at a time and emits a spanning forest instead of all matching pairs. The first pass compares each block with itself
    and with the bucket's leader, the member with the most copies. Members connected to the leader need no further
    comparison with each other, so a large cluster of near-duplicates takes linear work. The second pass compares
    only the remaining unmatched members (flagged ``stray``) against all blocks.
    """
    estimated_blocks = greatest(
        count("*") / block_rows, F.sum(octet_length("payload")) / _BLOCK_BYTES
    )
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("uses"),
        ceil(estimated_blocks).alias("blocks"),
        F.max(struct("copies", "node"))["node"].alias("leader"),
    )
    buckets = stage(bucket_stats.where("uses > 1"))

    is_leader = col("node") == col("leader")
    assigned_block = array(pmod(xxhash64("node"), "blocks"))
    block_ids = when(is_leader, sequence(lit(0), col("blocks") - 1)).otherwise(
        assigned_block
    )
    tiles = salted_join(members, buckets, "bucket", ["node"]).withColumn(
        "tile", explode(block_ids)
    )
    forests = stage(
        _build_spanning_forests(
            tiles.withColumns({"right": lit(False), "follows": ~is_leader}), verify
        )
    )

    large_buckets = buckets.where("blocks > 1")
    if not large_buckets.isEmpty():
        non_leaders = salted_join(members, large_buckets, "bucket", ["node"]).where(
            ~is_leader
        )
        joined_df = non_leaders.join(forests, ["bucket", "node"], "left")
        flagged_df = stage(
            joined_df.withColumn("stray", ~col("other").eqNullSafe(col("leader"))).drop(
                "uses"
            )
        )
        forests = forests.unionByName(
            _build_spanning_forests(_build_unmatched_tiles(flagged_df), verify)
        )
    return forests.select("node", "other")


def _build_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of unmatched members with itself, later unmatched blocks and all matched blocks."""
    unmatched_ratio = avg(col("stray").cast("int"))
    block_counts = members.groupBy("bucket").agg(
        count("*").alias("uses"),
        ceil(F.max("blocks") * unmatched_ratio).alias("stray_blocks"),
        ceil(F.max("blocks") * (1 - unmatched_ratio)).alias("led_blocks"),
    )
    node_hash = xxhash64("node", "bucket")
    unmatched_blocks = col("stray_blocks")
    matched_blocks = col("led_blocks")
    block = col("block")
    paired_block = col("partner")
    return (
        salted_join(
            members, stage(block_counts.where(unmatched_blocks > 0)), "bucket", ["node"]
        )
        .withColumn(
            "block",
            when(col("stray"), pmod(node_hash, unmatched_blocks)).otherwise(
                unmatched_blocks + pmod(node_hash, matched_blocks)
            ),
        )
        .withColumn(
            "partner",
            explode(
                sequence(
                    lit(0),
                    unmatched_blocks
                    + when(col("stray"), matched_blocks).otherwise(0)
                    - 1,
                )
            ),
        )
        .withColumn(
            "tile",
            least(block, paired_block) * (unmatched_blocks + matched_blocks)
            + greatest(block, paired_block),
        )
        .withColumns({"right": block > paired_block, "follows": lit(True)})
    )


def _build_spanning_forests(tiles: DataFrame, verify: Verifier) -> DataFrame:
    """Connect each node to the first node of its component within a tile. The leader, if present, sorts first."""
    sorted_df = tiles.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "right", "follows", "node"
    )
    projected_df = sorted_df.select("bucket", "tile", "right", "node", "payload")
    return projected_df.mapInArrow(
        partial(_generate_edge_batches, verify), "bucket long, node long, other long"
    )


def _generate_edge_batches(verify: Verifier, batches: Batches) -> Batches:
    rows = chain.from_iterable(
        zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )
        for batch in batches
    )
    tiles = groupby(rows, itemgetter(0, 1))
    edges = chain.from_iterable(
        _generate_tile_edges(verify, bucket, members) for (bucket, _), members in tiles
    )
    while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
        yield pa.record_batch(
            list(np.array(edge_batch, np.int64).T), names=["bucket", "node", "other"]
        )


def _generate_tile_edges(
    verify: Verifier, bucket: int, members: Iterable[tuple]
) -> Iterator[tuple[int, int, int]]:
    """Yield spanning forest edges from comparing a tile's left block with its right block, or itself if there is none.

    Rows of the left block must come first in ``members``.
    """
    *_, is_right, nodes, payloads = zip(*members)
    left_size = is_right.count(False)
    if left_size == 0 or len(nodes) == 1:
        return
    right_start = 0 if left_size == len(nodes) else left_size
    left, right = np.nonzero(verify(payloads[:left_size], payloads[right_start:]))
    for index, root in enumerate(
        compute_component_labels(len(nodes), left, right + right_start).tolist()
    ):
        if index != root:
            yield bucket, nodes[index], nodes[root]
