"""Vectorised word processing within tasks, representing batches of texts as flat arrays with offsets."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterable[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


class Words(NamedTuple):
    """The flattened words of a batch of texts. Text ``i`` spans ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.LargeStringArray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.values.cast(pa.large_binary()).dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            encoded.indices.to_numpy()
        ]


def slice_batches(
    batches: Batches, target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` of ``text`` each, so working memory is independent of batch size."""
    for batch in batches:
        slice_ids = (
            counts_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
            // target_bytes
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, num_rows in zip(starts, np.diff(starts, append=batch.num_rows)):
            yield batch.slice(start, num_rows)
        # Python workers are reused across tasks, so avoid holding peak memory while idle.
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return Words(
        parts.values.filter(pa.array(is_word)),
        counts_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each ``width``-word sliding window within a group, and the window count per group."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on uint64 in which every input bit affects every output bit."""
    values = values + np.uint64(_GOLDEN)
    values = (values ^ (values >> 30)) * np.uint64(_MIX_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_SECOND)
    return values ^ (values >> 31)


def seeded_random_uint64(seed: int, count: int) -> np.ndarray:
    """Return ``count`` pseudorandom uint64 values that depend only on the seed."""
    return mix64(
        mix64(np.full(count, seed % (1 << 64), np.uint64))
        + np.arange(count, dtype=np.uint64)
    )


class SpanHasher:
    """Polynomial rolling hash that uses prefix sums to hash any span of word hashes in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        size = len(word_hashes) + 1
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(size - 1, _GOLDEN, np.uint64)),
            out=self._sums[1:],
        )
        self._shifts = np.cumprod(np.full(size, pow(_GOLDEN, -1, 1 << 64), np.uint64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])
