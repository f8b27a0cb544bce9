"""A linear-chain conditional random field (CRF) with binary labels and named binary features."""

from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

from tillhouse.llm.words import counts_to_offsets

# A training sequence: the feature names and the label for each position.
Example = tuple[Sequence[Sequence[str]], Sequence[bool]]

_MAX_ITERATIONS = 150
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary linear-chain CRF.

    A label sequence's score is the sum of the feature ``weights`` at positions labelled true, plus
    ``transitions[previous][current]`` for each pair of adjacent labels.
    """

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, sequence: Iterable[Iterable[str]]) -> list[bool]:
        """Return the best label sequence using Viterbi. Ties favour true, so an untrained model predicts all true."""
        (neg_to_neg, neg_to_pos), (pos_to_neg, pos_to_pos) = self.transitions
        neg_score, pos_score, backpointers = 0.0, 0.0, []
        for features in sequence:
            backpointers.append(
                (
                    pos_score + pos_to_neg >= neg_score + neg_to_neg,
                    pos_score + pos_to_pos >= neg_score + neg_to_pos,
                )
            )
            if len(backpointers) > 1:
                neg_score, pos_score = max(
                    pos_score + pos_to_neg, neg_score + neg_to_neg
                ), max(pos_score + pos_to_pos, neg_score + neg_to_pos)
            pos_score += sum(map(self.weights.get, features, repeat(0.0)))
        labels, label = [], pos_score >= neg_score
        for best_previous in reversed(backpointers):
            labels.append(label)
            label = best_previous[label]
        return labels[::-1]


class NegativeLogLikelihood:
    """The L2-regularised negative log-likelihood and its gradient, vectorised across all training sequences.

    The parameter vector holds one weight per feature in ``names``, followed by the four transition weights.
    """

    def __init__(self, examples: Iterable[Example], penalty: float):
        vocabulary: dict[str, int] = {}
        features, feature_counts, labels, lengths = [], [], [], []
        for sequence, sequence_labels in examples:
            feature_ids = [
                vocabulary.setdefault(name, len(vocabulary))
                for position in sequence
                for name in position
            ]
            features.append(np.array(feature_ids, np.int32))
            feature_counts += map(len, sequence)
            labels += sequence_labels
            lengths.append(len(sequence_labels))
        self.names = list(vocabulary)
        self._penalty = penalty
        self._features = np.concatenate([np.empty(0, np.int32), *features])
        self._position_of = np.repeat(
            np.arange(len(feature_counts)), np.array(feature_counts, np.int64)
        )
        self._labels = np.array(labels, np.int64)

        lengths = np.array([length for length in lengths if length], np.int64)
        starts = counts_to_offsets(lengths)[:-1]
        self._lasts = starts + lengths - 1
        self._chain_of = np.repeat(np.arange(len(lengths)), lengths)
        self._steps = [
            starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
        ]
        self._followers = np.setdiff1d(np.arange(len(labels)), starts)
        transition_ids = (
            2 * self._labels[self._followers - 1] + self._labels[self._followers]
        )
        self._true_moves = np.bincount(transition_ids, minlength=4)

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:-4]
        transitions = parameters[-4:].reshape(2, 2)
        emissions = np.zeros((len(self._labels), 2))
        emissions[:, 1] = np.bincount(
            self._position_of, weights[self._features], len(emissions)
        )

        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in self._steps:
            forward[idx] += np.logaddexp(
                forward[idx - 1, :1] + transitions[0],
                forward[idx - 1, 1:] + transitions[1],
            )
        for idx in reversed(self._steps):
            next_scores = emissions[idx] + backward[idx]
            backward[idx - 1] = np.logaddexp(
                next_scores[:, :1] + transitions[:, 0],
                next_scores[:, 1:] + transitions[:, 1],
            )
        log_partition = np.logaddexp(forward[self._lasts, 0], forward[self._lasts, 1])
        forward -= log_partition[self._chain_of, None]

        residuals = np.exp(forward[:, 1] + backward[:, 1]) - self._labels
        idx = self._followers
        expected_transitions = np.exp(
            forward[idx - 1, :, None]
            + transitions
            + (emissions + backward)[idx, None, :]
        ).sum(axis=0)
        weight_gradient = np.bincount(
            self._features, residuals[self._position_of], len(weights)
        )
        gradient = np.concatenate(
            [weight_gradient, expected_transitions.ravel() - self._true_moves]
        )
        loss = (
            log_partition.sum()
            - emissions[:, 1] @ self._labels
            - parameters[-4:] @ self._true_moves
        )
        return (
            loss + self._penalty * (parameters @ parameters) / 2,
            gradient + self._penalty * parameters,
        )


def fit_crf(examples: Iterable[Example], penalty: float) -> LinearChainCRF:
    """Fit a CRF by maximising conditional likelihood under a Gaussian prior with precision ``penalty``."""
    objective = NegativeLogLikelihood(examples, penalty)
    parameters = _minimise_lbfgs(objective, np.zeros(len(objective.names) + 4))
    return LinearChainCRF(
        dict(zip(objective.names, parameters.tolist())),
        parameters[-4:].reshape(2, 2).tolist(),
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(point)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(gradient).max() < 0.02:
            break
        direction = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(point + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if trial[0] >= value:
            break
        history.append((direction, trial[1] - gradient))
        point, (value, gradient) = point + direction, trial
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    estimate, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ estimate / (step @ gradient_delta))
        estimate -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    estimate *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        estimate += (alpha - gradient_delta @ estimate / (step @ gradient_delta)) * step
    return estimate
