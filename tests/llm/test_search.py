"""Tests for tiled top-k search against a brute-force reference."""

import math
import random

import pytest

from tests.llm.corpus import get_executed_plan, with_colliding_columns
from tillhouse.llm.search import quantize, top_inner_products
from tillhouse.sources.inline import create_inline_df


def make_vectors_df(spark, rows, element_type="long"):
    return create_inline_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )


def found(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("element", ["long", "double"])
def test_top_k_is_exact_with_ties_across_tiles_and_merge_levels(spark, element):
    rng = random.Random(1)
    rows = [
        (n, [1, 1, 1] if n % 3 == 0 else [rng.randint(-2, 2) for _ in range(3)])
        for n in range(150)
    ]
    expected = []
    for query_id, query in rows[::10]:
        neg_scores = sorted(
            (-sum(map(math.prod, zip(query, candidate))), n)
            for n, candidate in rows
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(neg_scores[:5], 1)
        ]
    queries_df = make_vectors_df(spark, rows[::10], element)
    candidates_df = make_vectors_df(spark, rows, element)
    result = top_inner_products(
        queries_df,
        candidates_df,
        5,
        exclude_own_id=True,
        query_rows=2,
        shard_rows=7,
        fan_in=3,
    )
    assert found(result) == expected
    assert "Join" not in get_executed_plan(
        result
    ) and "Cartesian" not in get_executed_plan(result)


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [-1.0, 1.0, 9.0]),
    ]
    rows += [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    quantized_df = with_colliding_columns(
        make_vectors_df(spark, rows, "float").withColumn(
            "embedding", quantize("embedding", 256)
        )
    )
    result = top_inner_products(
        quantized_df.where("vec_id IN (0, 4, 6)"), quantized_df, 5, exclude_own_id=True
    )
    assert found(result) == [
        (0, 1, 1, 32768),
        (0, 2, 1, 32768),
        (0, 3, 2, 0),
        (0, 4, 3, -65792),
    ]


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    candidates_df = make_vectors_df(
        spark, [(1, [2**30, 0]), (2, [2**30, 1]), (3, [2**62, 0])]
    )
    result = top_inner_products(
        make_vectors_df(spark, [(0, [2**30, 1])]), candidates_df, 3
    )
    assert found(result) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**60 + 1),
        (0, 3, 1, 2**60),
    ]


def test_returns_no_rows_without_queries_or_eligible_candidates(spark):
    single_df = make_vectors_df(spark, [(0, [1])])
    empty_df = make_vectors_df(spark, [])
    for queries_df, candidates_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert (
            found(top_inner_products(queries_df, candidates_df, 2, exclude_own_id=True))
            == []
        )
