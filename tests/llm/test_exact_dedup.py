"""Tests for exact deduplication using a tree merge of sorted digest runs."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    to_multiset,
    collect_dicts,
    documents,
    get_executed_plan,
    prose,
    with_colliding_columns,
)
from tillhouse.llm.documents import document_key
from tillhouse.llm.exact_dedup import ExactDedup

LONG_TEXT = prose(0, 100_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "Ab"),
    (4, "aB"),
    (None, "ab"),
    (5, "É"),
    (6, "é"),
    (7, "x"),
    (7, "x"),
    (7, "y"),
]
EDGE_CASE_ROWS += [
    (None, "alone"),
    (8, LONG_TEXT),
    (9, LONG_TEXT + "!"),
    (10, LONG_TEXT.upper()),
]


@pytest.mark.parametrize(
    "settings", [{}, {"digest_bits": 2}, {"verify": "sha256", "lanes": 10, "fan_in": 3}]
)
def test_groups_by_exact_text_despite_digest_collisions(spark, settings):
    texts = ["hot" if n % 3 == 2 else f"text {n % 140}" for n in range(300)]
    actual = collect_dicts(
        ExactDedup(**settings).groups(documents(spark, enumerate(texts)))
    )
    expected = [
        (
            n,
            texts.index(text),
            texts.count(text),
            n == texts.index(text),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for n, text in enumerate(texts)
    ]
    assert to_multiset(
        actual, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    ) == Counter(expected)


def test_keeps_one_row_per_group_for_edge_cases(spark):
    dedup = ExactDedup(keep="largest", fold_case=True)
    df = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    kept_rows = [
        (2, 2, 2),
        (4, 4, 3),
        (5, 5, 1),
        (6, 6, 1),
        (7, 7, 2),
        (7, 7, 1),
        (None, None, 1),
        (9, 9, 1),
        (10, 10, 2),
    ]
    dropped_rows = [(1, 2, 2), (3, 4, 3), (None, 4, 3), (7, 7, 2), (8, 10, 2)]
    expected = Counter(
        [(*row, True) for row in kept_rows] + [(*row, False) for row in dropped_rows]
    )
    assert (
        to_multiset(
            collect_dicts(dedup.groups(df)), "doc_id", "keep_id", "group_size", "kept"
        )
        == expected
    )

    deduplicated_df = dedup.drop_copies(df)
    assert deduplicated_df.columns == df.columns
    assert to_multiset(collect_dicts(deduplicated_df), "doc_id") == Counter(
        row[:1] for row in kept_rows
    )
    assert_colliding_columns_preserved(collect_dicts(deduplicated_df))


def test_keeps_one_row_when_duplicates_span_partitions(spark):
    df = spark.range(0, 3000, 1, 6).selectExpr(
        "nullif(id % 2, 0) AS doc_id", "string(id % 2) AS text"
    )
    groups_df = ExactDedup().groups(df)
    assert "Window" not in get_executed_plan(groups_df)
    expected = {
        (doc_id, 1500, is_kept): 1 if is_kept else 1499
        for doc_id in (None, 1)
        for is_kept in (False, True)
    }
    assert (
        to_multiset(collect_dicts(groups_df), "doc_id", "group_size", "kept")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert ExactDedup().groups(documents(spark, [])).collect() == []
    assert ExactDedup().drop_copies(documents(spark, [])).collect() == []


def test_each_merge_round_shuffles_sorted_runs_without_python_udfs(spark):
    entries_df = documents(spark, EDGE_CASE_ROWS[:3]).select(
        document_key().alias("key"), xxhash64("text").alias("digest"), "text"
    )
    plan = get_executed_plan(
        ExactDedup(lanes=8).merge_runs(entries_df.withColumnRenamed("text", "witness"))
    )
    assert plan.count("REPARTITION_BY_COL") == 3
    assert (
        "SortAggregate" in plan and "HashAggregate" not in plan and "Python" not in plan
    )
