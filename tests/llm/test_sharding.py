"""Tests for the Feistel permutation, shard assignment and shard writing."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    to_multiset,
    collect_dicts,
    documents,
    prose,
    with_colliding_columns,
)
from tillhouse.llm.sharding import FeistelPermutation, assign_shards, write_shards


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 256, 257, 1000])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=3)
    positions = permutation.forward(np.arange(size))
    assert sorted(positions) == list(range(size))
    assert permutation.backward(positions).tolist() == list(range(size))


def test_permutation_shuffles_by_seed_and_supports_large_ranges():
    indices = np.arange(5000)
    first, second = (FeistelPermutation(5000, seed).forward(indices) for seed in (1, 2))
    for left, right in ((indices, first), (first, second), (first[1:], first[:-1])):
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.05
    large_permutation = FeistelPermutation(10**15)
    assert (
        large_permutation.backward(large_permutation.forward(indices)).tolist()
        == indices.tolist()
    )
    with pytest.raises(ValueError):
        FeistelPermutation(3).forward(np.array([3]))


def test_shard_and_slot_depend_on_id_rank_regardless_of_partitioning(spark):
    ids = sorted({n**3 - 5000 for n in range(300)} | {2**62 + n for n in range(50)})
    positions = FeistelPermutation(len(ids), seed=9).forward(np.arange(len(ids)))
    expected = Counter(
        (doc_id, position % 7, position // 7)
        for doc_id, position in zip(ids, positions)
    )
    docs_df = documents(spark, [(doc_id, "text") for doc_id in ids])
    for input_df in (docs_df, docs_df.repartition(5)):
        assert (
            to_multiset(
                collect_dicts(assign_shards(input_df, 7, seed=9)),
                "doc_id",
                "shard",
                "slot",
            )
            == expected
        )


def test_null_and_duplicate_ids_are_ranked_in_order_without_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    docs_df = session.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 3001 END AS doc_id", "id AS text"
    )
    actual = (
        assign_shards(docs_df, 1)
        .select("doc_id", "slot", spark_partition_id().alias("task"))
        .collect()
    )
    ranks = FeistelPermutation(6000).backward(np.array([row.slot for row in actual]))
    assert sorted(ranks) == list(range(6000))
    expected_ids = [None] * 2000 + sorted([*range(0, 6000, 3), *[3001] * 2000])
    assert [actual[i].doc_id for i in np.argsort(ranks)] == expected_ids
    assert max(Counter(row.task for row in actual).values()) < 2000


def test_assigns_unique_slot_to_each_edge_case_row(spark):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, "b"),
        (2, "c"),
        (2, "c"),
        (3, prose(0, 100_000)),
    ]
    sharded = collect_dicts(
        assign_shards(
            with_colliding_columns(documents(spark, rows)).withColumn(
                "Shard", lit("old")
            ),
            3,
        )
    )
    assert to_multiset(sharded, "doc_id", "text") == Counter(rows)
    assert sorted(3 * row["slot"] + row["shard"] for row in sharded) == list(range(7))
    assert_colliding_columns_preserved(sharded)
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, [(n, str(n)) for n in range(50)]), 2),
        str(tmp_path / "out"),
        10,
    )
    texts = []
    for shard in (0, 1):
        parts = [
            pq.ParquetFile(file).read()
            for file in sorted(tmp_path.glob(f"out/shard={shard}/*/*.parquet"))
        ]
        assert [len(part) for part in parts] == [10, 10, 5]
        assert [slot for part in parts for slot in part["slot"].to_pylist()] == list(
            range(25)
        )
        texts += [text for part in parts for text in part["text"].to_pylist()]
    assert sorted(map(int, texts)) == list(range(50))
