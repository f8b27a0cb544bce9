"""Text quality classifier: a support vector machine on binary n-gram features scaled by Naive Bayes ratios (NBSVM)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, struct, xxhash64

from tillhouse.llm.documents import sanitize_text
from tillhouse.llm.frames import bounded_sample, collect_bounded_examples, stage
from tillhouse.llm.words import (
    Batches,
    Words,
    counts_to_offsets,
    slice_batches,
    mix64,
    split_words,
)
from tillhouse.sources.scratch import short_lived_scratch

FEATURE_BITS = 20

_SMOOTHING = 10
_FOLDS = 4
_MAX_EPOCHS = 30
_TOLERANCE = 0.1

# Byte classes for word shapes: letters map to one class per case, digits to one class, and symbols to themselves.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[ord("a") : ord("z") + 1] = _BYTE_CLASS[128:] = ord("a")
_BYTE_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS[ord("0") : ord("9") + 1] = ord("0")


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of each non-null text as a flat array with per-text offsets.

    Features are word unigrams and bigrams, plus 1-, 2- and 4-grams of word shapes, which generalize to unseen words.
    A shape encodes the classes of the first byte and the last two bytes, whether the word is long, and whether it
    repeats the previous word.
    """
    words = split_words(texts)
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint64), np.diff(words.offsets)
    )
    word_hashes = Words(pc.ascii_lower(words.values), words.offsets).hashes()
    shape_hashes = _hash_word_shapes(words.values, word_hashes + text_indices)

    pair_chunks = []
    for ngrams, widths in ((word_hashes, (1, 2)), (shape_hashes, (1, 2, 4))):
        for width in widths:
            if width > 1:
                ngrams = mix64(3 * ngrams[: -(width // 2)] + ngrams[width // 2 :])
            within_text = text_indices[: len(ngrams)] == text_indices[width - 1 :]
            pair_chunks.append(
                (
                    (text_indices[: len(ngrams)] << FEATURE_BITS)
                    | (ngrams >> (64 - FEATURE_BITS))
                )[within_text]
            )
    pairs = np.sort(np.concatenate(pair_chunks))
    pairs = pairs[np.diff(pairs, prepend=pairs[:1] + 1) != 0].view(np.int64)
    counts = np.bincount(pairs >> FEATURE_BITS, minlength=len(texts))
    return (pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32), counts_to_offsets(
        counts
    )


def _hash_word_shapes(words: pa.LargeStringArray, word_keys: np.ndarray) -> np.ndarray:
    offsets = counts_to_offsets(pc.binary_length(words).to_numpy())
    content = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    starts = offsets[:-1]
    ends = offsets[1:]
    shapes = 2 * (ends - starts > 3).astype(np.uint64) + (
        np.diff(word_keys, prepend=word_keys[:1] + 1) == 0
    )
    for positions in (starts, np.maximum(ends - 2, starts), ends - 1):
        shapes = (shapes << 8) | _BYTE_CLASS[content[positions]]
    return mix64(shapes)


@dataclass(frozen=True)
class QualityModel:
    """Models the log odds that a text is good as ``bias + sum(weights) / sqrt(1 + sum(masses))`` over its n-grams."""

    weights: np.ndarray
    masses: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good. Texts must be non-null."""
        features, offsets = extract_ngram_features(texts)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        weight_sums, squared_norms = (
            np.bincount(text_indices, values[features], len(texts))
            for values in (self.weights, self.masses)
        )
        return _sigmoid(self.bias + weight_sums / np.sqrt(1 + squared_norms))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each document's full text is good. Requires no shuffle.

        The score depends only on the text, regardless of nulls or duplicates in other columns. A null or blank text
        has no n-grams and is scored on the bias alone. An existing ``score`` column is replaced. Empty input produces
        empty output.
        """

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            batch_scores = [
                self.probabilities(batch["text"])
                for batch in slice_batches([pa.record_batch({"text": texts})])
            ]
            return pa.array(np.concatenate([np.empty(0), *batch_scores]))

        # Mark the UDF nondeterministic so the optimizer does not evaluate it for both a filter and the projection.
        return documents.withColumn(
            "score", score_texts.asNondeterministic()(sanitize_text("text"))
        )

    def accepted(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score at least ``threshold``, with their columns unchanged."""
        packed = documents.select(struct("*").alias("document"), "text")
        return self.score(packed).where(col("score") >= threshold).select("document.*")


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_ngrams: int = 16_000_000,
    cost: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train a model on ``labels``, which maps ``doc_id`` to ``label``: 1 for good, 0 for bad.

    Training uses a seeded sample of at most ``max_examples`` labelled, untruncated texts, with at most ``max_ngrams``
    n-grams (4 bytes each) in total. Only the sampled labels are broadcast, and n-grams are extracted on the executors.

    Null labels and labels with no matching document are ignored, and an id with conflicting labels counts as bad.
    With only one class or no examples, every text is scored as the smoothed fraction of good examples.
    """
    valid_labels = (
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
    )
    with short_lived_scratch():
        sample = broadcast(bounded_sample(valid_labels, "doc_id", max_examples, seed))
        labelled = documents.select("doc_id", "text").join(sample, "doc_id")
        sampling_hash = xxhash64("doc_id", "text", lit(seed)).alias("draw")
        texts = labelled.select(
            sampling_hash, "label", sanitize_text("text").alias("text")
        )
        examples = stage(
            texts.mapInArrow(
                _featurize_batches, "draw long, label int, size long, features binary"
            )
        )
        rows = collect_bounded_examples(examples, max_examples, max_ngrams)
    features = [np.frombuffer(row.features, np.int32) for row in rows]
    return fit(features, np.array([row.label == 1 for row in rows], bool), cost, seed)


def fit(
    examples: Sequence[np.ndarray], labels: np.ndarray, cost: float, seed: int
) -> QualityModel:
    """Fit one SVM per cross-validation fold, calibrate on the out-of-fold margins, and average the models."""
    weights, mean_squared_ratios = np.zeros((2, 1 << FEATURE_BITS))
    if labels.all() or not labels.any():
        return QualityModel(
            weights,
            mean_squared_ratios,
            float(np.log((labels.sum() + 1) / ((~labels).sum() + 1))),
        )

    fold_ids = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
    margins, bias = np.zeros(len(labels)), 0.0
    for fold in range(_FOLDS):
        train_examples = [examples[index] for index in np.flatnonzero(fold_ids != fold)]
        squared_ratios = log_count_ratios(train_examples, labels[fold_ids != fold]) ** 2
        fold_weights, fold_bias = dual_coordinate_descent(
            train_examples, labels[fold_ids != fold], squared_ratios, cost, seed
        )
        for index in np.flatnonzero(fold_ids == fold):
            margins[index] = fold_bias + fold_weights[examples[index]].sum() / np.sqrt(
                1 + squared_ratios[examples[index]].sum()
            )
        weights = weights + fold_weights / _FOLDS
        mean_squared_ratios = mean_squared_ratios + squared_ratios / _FOLDS
        bias = bias + fold_bias / _FOLDS
    slope, intercept = _fit_platt_scaling(margins, labels)
    return QualityModel(
        (slope * weights).astype(np.float32),
        mean_squared_ratios.astype(np.float32),
        slope * bias + intercept,
    )


def log_count_ratios(examples: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return the log ratio of each n-gram's relative frequency in good texts to that in bad texts.

    Smoothing is split between the classes in proportion to their sizes, so unseen n-grams get zero.
    """
    counts = np.zeros((2, 1 << FEATURE_BITS))
    for features, label in zip(examples, labels):
        counts[int(label), features] += 1
    class_sizes = counts.sum(axis=1, keepdims=True) + 1
    counts += _SMOOTHING * class_sizes / class_sizes.sum()
    negative_freq, positive_freq = counts / counts.sum(axis=1, keepdims=True)
    return np.log(positive_freq / negative_freq)


def dual_coordinate_descent(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    squared_ratios: np.ndarray,
    cost: float,
    seed: int,
) -> tuple[np.ndarray, float]:
    """Minimise ``|w|^2 / 2 + cost * sum(hinge loss)`` by updating one example's dual variable at a time.

    Each feature vector holds the example's n-gram log-count ratios, normalized to roughly unit length, plus a constant
    1 for the bias. Returns the weights (``w`` times the ratios, so they apply to binary features) and the bias.
    """
    signs = np.where(labels, 1.0, -1.0).tolist()
    squared_norms = np.array([squared_ratios[features].sum() for features in examples])
    scales = (1 / np.sqrt(1 + squared_norms)).tolist()
    curvatures = (1 + squared_norms / (1 + squared_norms)).tolist()
    weights = np.zeros(len(squared_ratios))
    bias = 0.0
    alphas = [0.0] * len(examples)
    rng = np.random.default_rng(seed)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for index in rng.permutation(len(examples)).tolist():
            features, previous_alpha = examples[index], alphas[index]
            gradient = (
                signs[index] * (bias + scales[index] * weights.take(features).sum()) - 1
            )
            alphas[index] = min(
                max(previous_alpha - gradient / curvatures[index], 0.0), cost
            )
            if step := signs[index] * (alphas[index] - previous_alpha):
                weights[features] += (
                    step * scales[index] * squared_ratios.take(features)
                )
                bias += step
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights, bias


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve to the margins with smoothed targets (Platt scaling) and return its slope and intercept."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    # The logistic loss has curvature of at most 1/4, so steps based on that bound never overshoot.
    inverse_hessian_bound = np.linalg.pinv(design.T @ design / 4)
    coefficients = np.zeros(2)
    for _ in range(300):
        coefficients += inverse_hessian_bound @ (
            design.T @ (targets - _sigmoid(design @ coefficients))
        )
    # A non-positive slope indicates too few examples to calibrate on, so leave the margins unchanged.
    return (
        (float(coefficients[0]), float(coefficients[1]))
        if coefficients[0] > 0
        else (1.0, 0.0)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _featurize_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        features, offsets = extract_ngram_features(batch["text"])
        serialized = [
            features[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
        ]
        columns = {
            "draw": batch["draw"],
            "label": batch["label"],
            "size": np.diff(offsets),
            "features": serialized,
        }
        yield pa.record_batch(columns)
