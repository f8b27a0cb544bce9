"""Executor-side helpers for substring deduplication: paragraph signatures, word n-gram hashing and span removal."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.documents import KEY_TYPE, WORD_PATTERN
from tillhouse.llm.minhash import Banding, hash_shingles
from tillhouse.llm.words import (
    Batches,
    SpanHasher,
    counts_to_offsets,
    slice_batches,
    split_words,
    window_starts,
)

PARAGRAPH_SCHEMA = (
    f"key {KEY_TYPE}, text_words long, first_word long, words long, digest binary, bands array<long>, "
    "anchors array<struct<anchor: long, at: long>>"
)
SHINGLE_SET_SCHEMA = "node long, payload binary"
WORD_RUN_SCHEMA = f"key {KEY_TYPE}, first_word long, run long"


@dataclass(frozen=True)
class ParagraphScanner:
    """Fingerprints batches of ``key`` and ``text`` after lowercasing. Positions are word offsets within each text."""

    banding: Banding
    shingle_words: int
    min_words: int
    seed: int

    @property
    def _anchor_words(self) -> int:
        return (self.min_words + 1) // 2

    @property
    def reach(self) -> int:
        """Maximum distance in words from the start of an n-gram to its anchor."""
        return self.min_words - self._anchor_words

    def paragraphs(self, batches: Batches) -> Batches:
        """Yield the position, digest and LSH band keys of each non-blank line, and the anchors that start in it."""
        for batch in slice_batches(batches):
            lines = pc.split_pattern(pc.utf8_lower(batch["text"]), "\n")
            words = split_words(lines.values)
            non_blank = np.flatnonzero(np.diff(words.offsets))
            if not len(non_blank):
                continue
            starts, lengths = (
                words.offsets[non_blank],
                np.diff(words.offsets)[non_blank],
            )
            row_indices = lines.value_parent_indices().to_numpy()[non_blank]
            text_offsets = words.offsets[lines.offsets]

            hashes = words.hashes()
            hasher = SpanHasher(hashes)
            bands = self.banding.keys(
                *hash_shingles(hasher, starts, lengths, self.shingle_words), self.seed
            )
            digests = [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in zip(starts, starts + lengths)
            ]

            anchor_starts = _winnow(
                hasher, text_offsets, self._anchor_words, self.min_words
            )
            relative_starts = (
                anchor_starts
                - text_offsets[
                    np.searchsorted(text_offsets, anchor_starts, "right") - 1
                ]
            )
            anchor_hashes = hasher(
                anchor_starts, anchor_starts + self._anchor_words
            ).view(np.int64)
            anchors = pa.StructArray.from_arrays(
                [anchor_hashes, relative_starts], ["anchor", "at"]
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "text_words": np.diff(text_offsets)[row_indices],
                    "first_word": starts - text_offsets[row_indices],
                    "words": lengths,
                    "digest": digests,
                    "bands": pa.ListArray.from_arrays(
                        np.arange(0, bands.size + 1, self.banding.bands), bands.ravel()
                    ),
                    "anchors": pa.ListArray.from_arrays(
                        np.searchsorted(anchor_starts, counts_to_offsets(lengths)),
                        anchors,
                    ),
                }
            )

    def shingle_sets(self, batches: Batches) -> Batches:
        """Yield the distinct shingle hashes of each paragraph listed in the ``wanted`` column."""
        for batch in slice_batches(batches):
            words = split_words(pc.utf8_lower(batch["text"]))
            requested = batch["wanted"].flatten()
            starts = np.repeat(
                words.offsets[:-1], batch["wanted"].value_lengths()
            ) + requested.field("first_word")
            lengths = requested.field("words").to_numpy()
            hashes, offsets = hash_shingles(
                SpanHasher(words.hashes()), starts, lengths, self.shingle_words
            )
            packed_sets = [
                np.unique(hashes[start:end]).tobytes()
                for start, end in zip(offsets, offsets[1:])
            ]
            yield pa.record_batch(
                {"node": requested.field("node"), "payload": packed_sets}
            )

    def runs(self, batches: Batches) -> Batches:
        """Hash each n-gram of ``min_words`` words that contains one of the ``anchors`` and is not within ``cuts``."""
        for batch in slice_batches(batches):
            words = split_words(pc.utf8_lower(batch["text"]))
            anchor_starts = (
                np.repeat(words.offsets[:-1], batch["anchors"].value_lengths())
                + batch["anchors"].flatten()
            )
            anchors_before = counts_to_offsets(
                np.bincount(anchor_starts, minlength=len(words.values))
            )
            starts, counts = window_starts(words.offsets, self.min_words)
            has_anchor = (
                anchors_before[starts + self.reach + 1] > anchors_before[starts]
            )
            mask = has_anchor & (
                starts + self.min_words
                > _compute_removal_ends(batch["cuts"], words.offsets)[starts]
            )
            starts = starts[mask]
            row_indices = np.repeat(np.arange(len(batch)), counts)[mask]
            hashes = SpanHasher(words.hashes())(starts, starts + self.min_words).view(
                np.int64
            )
            relative_starts = starts - words.offsets[row_indices]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "first_word": relative_starts,
                    "run": hashes,
                }
            )


def remove_word_ranges(
    text: str | None, word_ranges: list[list[int]]
) -> tuple[str | None, int, list[tuple[int, int]]]:
    """Remove word ranges and return the remaining text, the number of removed words, and the removed character spans.

    Of the whitespace before and after a removed range, the side with more newlines is kept.
    """
    if not word_ranges:
        return text, 0, []
    word_spans = [match.span() for match in re.finditer(WORD_PATTERN, text)]
    is_removed = np.zeros(len(word_spans), bool)
    for start, end in word_ranges:
        is_removed[start:end] = True
    spans = []
    for start, end in np.flatnonzero(
        np.diff(is_removed, prepend=False, append=False)
    ).reshape(-1, 2):
        gap_before = (word_spans[start - 1][1] if start else 0, word_spans[start][0])
        gap_after = (
            word_spans[end - 1][1],
            word_spans[end][0] if end < len(word_spans) else len(text),
        )
        if start == 0 or end == len(word_spans):
            spans.append((gap_before[0], gap_after[1]))
        elif text.count("\n", *gap_before) >= text.count("\n", *gap_after):
            spans.append((gap_before[1], gap_after[1]))
        else:
            spans.append((gap_before[0], gap_after[0]))
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        int(is_removed.sum()),
        spans,
    )


def _compute_removal_ends(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """For each word in a batch, return the end of the last removed span that starts at or before it."""
    starts, ends = spans.flatten().flatten().to_numpy().reshape(-1, 2).T + np.repeat(
        offsets[:-1], spans.value_lengths()
    )
    removal_ends = np.zeros(offsets[-1], np.int64)
    removal_ends[starts] = ends
    return np.maximum.accumulate(removal_ends)


def _winnow(
    hasher: SpanHasher, offsets: np.ndarray, anchor_words: int, window_words: int
) -> np.ndarray:
    """Return anchor start positions by winnowing: select the minimum-hash ``anchor_words``-gram in each window.

    Selection depends only on the window's contents, so identical windows have identical anchors, and adjacent windows
    usually share one.
    """
    starts, _ = window_starts(offsets, window_words)
    if not len(starts):
        return starts
    positions = np.arange(offsets[-1] - anchor_words + 1)
    min_hashes = (hasher(positions, positions + anchor_words) << 32) | positions.astype(
        np.uint64
    )
    covered = 1
    num_candidates = window_words - anchor_words + 1
    while covered < num_candidates:
        shift = min(covered, num_candidates - covered)
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        covered = covered + shift
    anchor_starts = (min_hashes[starts] & 0xFFFFFFFF).astype(np.int64)
    return anchor_starts[np.diff(anchor_starts, prepend=-1) != 0]
