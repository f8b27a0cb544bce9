"""Tests for source mixing: per-source targets, quota apportionment and block selection."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    to_multiset,
    collect_dicts,
    documents,
    get_executed_plan,
    with_colliding_columns,
)
from tillhouse.llm.mixing import mix_sources, weights_by_name, round_robin_weights


def test_shard_quotas_match_sequential_sainte_lague_apportionment(spark):
    rows = [(n, "word " * 10, "abc"[n % 3]) for n in range(12)]
    mixture = mix_sources(
        documents(spark, rows), weights_by_name({"a": 67, "b": 38, "c": 15}), shards=7
    )
    weights = {"a": 67, "b": 38, "c": 15}
    block_counts = Counter()
    expected = Counter()
    for position in range(120):
        next_source = max(
            weights, key=lambda source: weights[source] / (2 * block_counts[source] + 1)
        )
        block_counts[next_source] += 1
        expected[position * 7 // 120, next_source] += 1
    assert {
        (row.shard, row.source): row.blocks for row in mixture.quotas().collect()
    } == expected
    assert "Python" not in get_executed_plan(mixture.usage())


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    rng = random.Random(3)
    rows = [(0, "w " * 10, "A"), (1, "w " * 7000, "B"), (2, "", "empty")]
    rows += [
        (n, "w " * rng.randint(0, 300), None if n % 4 == 0 else "b")
        for n in range(3, 300)
    ]
    mixture = mix_sources(documents(spark, rows), round_robin_weights(5, 4, 1))
    usage = collect_dicts(mixture.usage())
    total_words = sum(row["size"] for row in usage)
    # B starts below its cap and exceeds it only after the other sources' excess is redistributed.
    assert total_words * 4 / 19 < 21_000 < total_words * 4 / 9
    remaining_words = total_words - 21_030
    targets = {
        "A": 30,
        "B": 21_000,
        "b": remaining_words / 5,
        "empty": 0,
        None: remaining_words * 4 / 5,
    }
    assert {row["source"]: row["target"] for row in usage} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in usage if row["source"] == source and row["size"]]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= mixture.block_words
        )
        assert all(
            abs(row["taken"] / row["size"] - target / row["source_size"]) < 1
            for row in source_rows
        )
        assert sum(row["taken"] % row["size"] > 0 for row in source_rows) <= 4
    assert all(row["taken"] <= 3 * row["size"] for row in usage)

    spans = collect_dicts(mixture.spans())
    block_sizes = Counter(
        span["position"] for span in spans for _ in range(span["words"])
    )
    assert sorted(block_sizes) == list(range(len(block_sizes)))
    assert sum(
        num_words != mixture.block_words for num_words in block_sizes.values()
    ) <= 3 * len(targets)
    sampled_words = [
        (span["doc_id"], span["epoch"], span["first_word"] + i)
        for span in spans
        for i in range(span["words"])
    ]
    assert (
        len(set(sampled_words))
        == len(sampled_words)
        == sum(row["taken"] for row in usage)
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    df = documents(spark, [(n, "w " * 50, "ab"[n % 2]) for n in range(200)])
    baseline, repartitioned, reseeded = (
        to_multiset(
            collect_dicts(
                mix_sources(
                    input_df, weights_by_name({"a": 1}), share=0.2, seed=seed
                ).usage()
            ),
            "doc_id",
            "taken",
        )
        for input_df, seed in ((df, 1), (df.repartition(5), 1), (df, 2))
    )
    assert baseline == repartitioned != reseeded
    assert sum(num_words for _, num_words in baseline) == 2000 and not any(
        num_words for n, num_words in baseline if n % 2
    )


def test_upsamples_edge_case_rows_as_whole_documents(spark):
    long_text = "w " * 100_000
    rows = [
        (None, "a b", "x"),
        (1, "c", "x"),
        (1, "c", "x"),
        (2, None, "x"),
        (3, " ", None),
        (4, long_text, None),
    ]
    df = with_colliding_columns(documents(spark, rows))
    mixture = mix_sources(df, round_robin_weights(1))
    expected_usage = [(None, 6), (1, 3), (1, 3), (2, 0), (3, 0), (4, 100_000)]
    assert to_multiset(collect_dicts(mixture.usage()), "doc_id", "taken") == Counter(
        expected_usage
    )
    mixed_df = mixture.documents()
    assert mixed_df.columns == df.columns
    assert to_multiset(collect_dicts(mixed_df), "doc_id", "text") == {
        (None, "a b"): 3,
        (1, "c"): 6,
        (4, long_text): 1,
    }
    assert_colliding_columns_preserved(collect_dicts(mixed_df))


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_sources(documents(spark, []), round_robin_weights(5, 2, 1))
        .usage()
        .collect()
        == []
    )
