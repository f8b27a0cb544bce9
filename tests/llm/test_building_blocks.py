"""Test salted joins, running totals, connected components and bucket verification against brute-force results."""

import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, expr, spark_partition_id

from tests.llm.corpus import brute_force_components, get_executed_plan
from tillhouse.llm.buckets import build_verified_edges
from tillhouse.llm.components import connected_components
from tillhouse.llm.documents import document_key, select_documents_by_key
from tillhouse.llm.frames import (
    bounded_sample,
    collect_bounded_examples,
    salted_join,
    stage,
    staged,
    with_approx_membership,
    with_running_total,
)
from tillhouse.sources.inline import create_inline_df


@pytest.fixture
def shuffling(spark):
    """Return a session with auto-broadcast joins and AQE disabled, so small tables are planned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_salted_join_spreads_hot_key_across_partitions_without_losing_rows(shuffling):
    df = shuffling.range(9000).selectExpr("id", "if(id % 3 > 0, -1, id) AS word")
    lookup_df = stage(
        df.groupBy("word").agg(count("*").alias("uses")).where("word % 2 != 0")
    )
    joined = (
        salted_join(df, lookup_df, "word", ["id"], "left")
        .select("id", "uses", spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in joined) == [
        (n, 6000 if n % 3 else 1 if n % 2 else None) for n in range(9000)
    ]
    assert max(Counter(row[2] for row in joined).values()) < 3000


def test_salted_join_spreads_duplicate_rows_across_partitions(shuffling):
    df = shuffling.range(0, 9000, 1, 20).selectExpr("id div 9000 AS word")
    lookup_df = stage(df.groupBy("word").agg(count("*").alias("uses")))
    partition_sizes = Counter(
        row[0]
        for row in salted_join(df, lookup_df, "word", ["word"])
        .select(spark_partition_id())
        .collect()
    )
    assert partition_sizes.total() == 9000 and max(partition_sizes.values()) < 4500


def test_select_by_key_deduplicates_map_side_before_single_shuffle(shuffling):
    df = stage(
        shuffling.range(900).selectExpr("nullif(id % 3, 0) AS doc_id", "'same' AS text")
    )
    selected_df = select_documents_by_key(
        df, stage(df.select(document_key().alias("key")).distinct())
    )
    plan = get_executed_plan(selected_df)
    assert plan.count("WindowGroupLimit") == 2 and plan.count("Exchange") == 2
    assert Counter(row.doc_id for row in selected_df.collect()) == {None: 1, 1: 1, 2: 1}


def test_approx_membership_has_no_false_negatives_with_undersized_filter(
    spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.llm.frames._FILTER_ROWS", 4)
    flagged_df = with_approx_membership(
        spark.range(10_000), spark.range(0, 10_000, 10), "id"
    )
    candidate_ids = {row.id for row in flagged_df.where("maybe_listed").collect()}
    assert set(range(0, 10_000, 10)) < candidate_ids and len(candidate_ids) < 4000


def test_running_totals_span_chunks_and_treat_null_as_a_group(spark):
    df = spark.range(100).selectExpr("id", "nullif(id % 2, 0) AS cell")
    totals_df = with_running_total(
        df, "total", col("id"), ["id"], expr("id div 7"), ["cell"]
    )
    totals_by_id = dict(totals_df.select("id", "total").collect())
    for ids in (range(0, 100, 2), range(1, 100, 2)):
        assert [totals_by_id[n] for n in ids] == list(accumulate(ids, initial=0))[:-1]


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(
            spark.range(0, 5000, 1, num_partitions), "id", 40, seed=1
        ).collect()
        for num_partitions in (1, 5)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40
    examples_df = spark.range(10).selectExpr("id AS draw", "10 AS size")
    assert [
        row.draw
        for row in collect_bounded_examples(examples_df, max_rows=5, max_size=35)
    ] == [0, 1, 2]
    assert len(collect_bounded_examples(examples_df, max_rows=5, max_size=999)) == 5
    assert collect_bounded_examples(examples_df, max_rows=5, max_size=9) == []


def test_staged_function_deletes_intermediate_files(spark):
    intermediate_files = []

    @staged
    def double_ids(df):
        intermediate_df = stage(df)
        intermediate_files.extend(
            Path(uri.removeprefix("file://")) for uri in intermediate_df.inputFiles()
        )
        assert all(file.exists() for file in intermediate_files)
        return intermediate_df.selectExpr("2 * id AS id")

    assert sorted(row.id for row in double_ids(spark.range(3)).collect()) == [0, 2, 4]
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(1).sample(range(-150, 150), 300)
    edges = [
        *zip(path, path[1:]),
        *((9999, leaf) for leaf in range(1000, 1400)),
        (7000, 7001),
        (7001, 7000),
    ]
    actual = connected_components(
        create_inline_df(session, edges, "node long, other long")
    ).collect()
    expected = (
        dict.fromkeys(path, -150)
        | dict.fromkeys([9999, *range(1000, 1400)], 1000)
        | {7000: 7000, 7001: 7000}
    )
    assert sorted(map(tuple, actual)) == sorted(expected.items())


def test_oversized_bucket_preserves_connectivity_across_task_retries(spark):
    rng = random.Random(2)
    positions = dict(
        enumerate(
            [rng.randrange(3) for _ in range(60)]
            + [rng.randrange(250) for _ in range(70)]
        )
    )
    rows = [
        (1, node, bytes([position]), 1 + (node == 0))
        for node, position in positions.items()
    ]
    members_df = create_inline_df(
        spark,
        [*rows, (2, 999, b"\0", 1)],
        "bucket long, node long, payload binary, copies long",
    )

    def flaky_verify(left, right):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor was lost")
        assert len(left) + len(right) < 80
        return np.array([[abs(a[0] - b[0]) <= 3 for b in right] for a in left])

    edges = {
        frozenset(edge)
        for edge in build_verified_edges(
            members_df, flaky_verify, block_rows=12
        ).collect()
    }
    expected = brute_force_components(
        positions, lambda a, b: abs(positions[a] - positions[b]) <= 3
    )
    assert brute_force_components(positions, lambda a, b: {a, b} in edges) == expected
    assert len(edges) < 300
