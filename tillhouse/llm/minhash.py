"""Vectorized MinHash LSH banding and exact Jaccard similarity over the word shingles of paragraphs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.words import (
    SpanHasher,
    counts_to_offsets,
    concat_ranges,
    mix64,
    seeded_random_uint64,
)

_COLUMNS_PER_CHUNK = 2048


@dataclass(frozen=True)
class Banding:
    """An LSH scheme of ``bands`` band keys, each combining ``rows`` MinHash values. Sets sharing a key collide."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at ``similarity``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {similarity}"
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity share a band key."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def keys(self, hashes: np.ndarray, offsets: np.ndarray, seed: int) -> np.ndarray:
        """Return one row of band keys per set of ``hashes``. Sets are delimited by ``offsets`` and cannot be empty."""
        multipliers = (seeded_random_uint64(seed, self.bands * self.rows) | 1).reshape(
            self.bands, self.rows
        )
        keys = np.zeros((self.bands, len(offsets) - 1), np.uint64)
        for band, permutations in enumerate(multipliers):
            for multiplier in permutations:
                keys[band] = mix64(
                    keys[band] ^ np.minimum.reduceat(hashes * multiplier, offsets[:-1])
                )
        return keys.T.view(np.int64)


def hash_shingles(
    hasher: SpanHasher, starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``width``-word shingle hashes and per-paragraph offsets. Shorter paragraphs yield a single shingle."""
    counts = np.maximum(lengths - width + 1, 1)
    positions = concat_ranges(starts, counts)
    return hasher(
        positions, positions + np.repeat(np.minimum(lengths, width), counts)
    ), counts_to_offsets(counts)


def similar_sets(
    threshold: float, left: Sequence[bytes], right: Sequence[bytes]
) -> np.ndarray:
    """Return a boolean matrix marking pairs of packed uint64 sets with exact Jaccard similarity >= ``threshold``.

    Intersection sizes are computed as a product of incidence matrices, restricted to elements present on both sides.
    """
    sizes = [
        np.array([len(packed) // 8 for packed in side], np.int32)
        for side in (left, right)
    ]
    elements = [np.frombuffer(b"".join(side), np.uint64) for side in (left, right)]
    common = np.intersect1d(*elements)
    intersection_sizes = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, len(common), _COLUMNS_PER_CHUNK):
        columns = common[start : start + _COLUMNS_PER_CHUNK]
        left_matrix, right_matrix = (
            _build_incidence_matrix(*side, columns) for side in zip(elements, sizes)
        )
        intersection_sizes += (left_matrix @ right_matrix.T).astype(np.int32)
    return (
        intersection_sizes / (sizes[0][:, None] + sizes[1] - intersection_sizes)
        >= threshold
    )


def _build_incidence_matrix(
    elements: np.ndarray, sizes: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    column_indices = np.minimum(np.searchsorted(columns, elements), len(columns) - 1)
    is_present = columns[column_indices] == elements
    matrix = np.zeros((len(sizes), len(columns)), np.float32)
    matrix[
        np.repeat(np.arange(len(sizes)), sizes)[is_present], column_indices[is_present]
    ] = 1
    return matrix
