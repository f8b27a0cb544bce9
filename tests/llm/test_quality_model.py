"""Tests for the quality classifier's features, solver and edge case handling."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    collect_dicts,
    documents,
    get_executed_plan,
    prose,
    with_colliding_columns,
)
from tillhouse.llm.quality import (
    dual_coordinate_descent,
    log_count_ratios,
    extract_ngram_features,
    train_quality_model,
)
from tillhouse.sources.inline import create_inline_df


def labels(spark, rows):
    return create_inline_df(spark, rows, "doc_id long, label int")


def make_spam_text(seed: int, num_words: int = 30) -> str:
    """Generate synthetic spam from uppercase words and exclamation marks."""
    return prose(seed, num_words).upper().replace(" ", "!! ")


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b", "", "b", "b b c Déjà 12", " ", "c"]
    features, offsets = extract_ngram_features(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            features[start:end].tolist()
            == extract_ngram_features(pa.array([text]))[0].tolist()
        )


def test_log_count_ratios_favour_class_containing_ngram():
    ratios = log_count_ratios(
        [np.array([1, 3]), np.array([2, 3])], np.array([True, False])
    )
    assert ratios[:4] == pytest.approx([0, np.log(6 / 5), -np.log(6 / 5), 0])


def test_dual_solver_matches_objective_of_primal_subgradient_descent():
    rng = np.random.default_rng(1)
    feature_mask = rng.random((80, 5)) < 0.5
    squared_scales = rng.random(5) * 4
    is_positive = feature_mask[:, 0] ^ (rng.random(80) < 0.1)
    vectors = np.column_stack(
        [
            feature_mask
            * np.sqrt(squared_scales)
            / np.sqrt(1 + feature_mask @ squared_scales)[:, None],
            np.ones(80),
        ]
    )
    signed_vectors = np.where(is_positive, 1, -1)[:, None] * vectors

    def objective(weights):
        return weights @ weights / 2 + np.maximum(1 - signed_vectors @ weights, 0).sum()

    primal_weights = np.zeros(6)
    for step in range(1, 20_000):
        primal_weights -= (
            primal_weights
            - signed_vectors[signed_vectors @ primal_weights < 1].sum(axis=0)
        ) / step
    coef, intercept = dual_coordinate_descent(
        [np.flatnonzero(row) for row in feature_mask],
        is_positive,
        squared_scales,
        cost=1,
        seed=0,
    )
    assert objective(
        np.append(coef / np.sqrt(squared_scales), intercept)
    ) == pytest.approx(objective(primal_weights), rel=0.03)


def test_scores_unseen_and_edge_case_documents_by_text_only(spark):
    train_rows = [
        (n, make_spam_text(n) if n % 4 == 0 else prose(n, 30)) for n in range(120)
    ] + [(None, "x"), (1, None)]
    label_rows = [(n, int(n % 4 > 0)) for n in range(120)] + [
        (0, 1),
        (5, None),
        (None, 1),
        (999, 0),
    ]
    train_df = with_colliding_columns(documents(spark, train_rows))
    model = train_quality_model(train_df, labels(spark, label_rows), max_examples=100)

    test_rows = [
        (1, prose(500, 30)),
        (None, prose(500, 30)),
        (2, prose(501, 100_000)),
        (3, make_spam_text(502, 100_000)),
    ]
    test_rows += [(4, None), (5, ""), (5, "")]
    test_df = with_colliding_columns(documents(spark, test_rows)).withColumn(
        "score", lit("old")
    )
    scores = {
        row["doc_id"]: row["score"] for row in collect_dicts(model.score(test_df))
    }
    assert (
        scores[1] == scores[None] > 0.9
        and scores[2] > 0.7 > scores[3]
        and 0 < scores[4] == scores[5] < 1
    )

    accepted_df = model.accepted(test_df, 0.7)
    assert (
        accepted_df.dtypes == test_df.dtypes
        and get_executed_plan(accepted_df).count("ArrowEvalPython") == 1
    )
    assert {row["doc_id"] for row in collect_dicts(accepted_df)} == {
        doc_id for doc_id, score in scores.items() if score >= 0.7
    }
    assert_colliding_columns_preserved(collect_dicts(accepted_df))
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("known", "score"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(1, 0)], 1 / 3)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, known, score):
    model = train_quality_model(
        documents(spark, [(1, "a"), (2, "b")]), labels(spark, known)
    )
    assert model.probabilities(pa.array(["a", "other"])) == pytest.approx(
        [score, score]
    )
