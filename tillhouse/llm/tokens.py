"""Encode texts as token ids with a pretrained ``tokenizers`` vocabulary."""

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.words import counts_to_offsets, slice_batches, split_words

# Bytes of text to encode per batch. Larger batches have a lower proportion of distinct words.
TEXT_BATCH_BYTES = 16 << 20

_TEXTS_PER_CALL = 64
_WORDS_PER_CALL = 500
_PUNCTUATION = '.,;:!?#$%&*)"/'


def get_token_id_dtype(tokenizer: Tokenizer) -> np.dtype:
    """Return uint16 if the vocabulary's token ids fit in it, otherwise uint32."""
    return np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A tokenizer that marks word ends, ignores whitespace and case, and splits punctuation from letters encodes each
    word independently of its context. In that case only distinct words are tokenized, which is much faster.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = get_token_id_dtype(tokenizer)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        for token, token_id in self._tokenizer.get_vocab().items():
            self._ends_word[token_id] = bool(suffix) and token.endswith(suffix)
        parts = [part for punct in _PUNCTUATION for part in ("word", punct)]
        probe = "".join(
            f"{space}Word{punct}"
            for space, punct in zip(cycle(" \t\n\v\f\r"), _PUNCTUATION)
        )
        probe_ids, *part_ids = self._ids([probe, *parts])
        self._by_words = bool(suffix) and np.array_equal(
            probe_ids, np.concatenate(part_ids)
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield each text's token ids as packed bytes. Texts must be non-null."""
        if not self._by_words:
            yield from (ids.tobytes() for ids in self._ids(texts.to_pylist()))
            return
        # Slices share one word dictionary, but are split and reassembled one at a time to limit memory use.
        slices = (
            split_words(batch["text"])
            for batch in slice_batches([pa.record_batch({"text": texts})])
        )
        words, slice_offsets = zip(*slices)
        if not any(map(len, words)):
            yield from [b""] * len(texts)
            return
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        ids_by_word = self._encode_words(words.dictionary)
        start = 0
        for offsets in slice_offsets:
            ids = pa.LargeListArray.from_arrays(
                offsets, ids_by_word.take(words.indices[start : start + offsets[-1]])
            )
            yield from pc.binary_join(ids, pa.scalar(b"", ids_by_word.type)).to_pylist()
            start += offsets[-1]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, splitting off trailing punctuation after an ASCII letter, as both parts usually recur."""
        should_split = pc.match_substring_regex(words, f"[A-Za-z][{_PUNCTUATION}]+$")
        lengths = pc.binary_length(words).to_numpy()
        split_at = np.where(
            should_split, pc.binary_length(pc.ascii_rtrim(words, _PUNCTUATION)), lengths
        )
        parts = _buffer_to_array(
            words.buffers()[2],
            np.column_stack([split_at, lengths - split_at]).ravel(),
            words.type,
        )
        parts = pc.if_else(
            pc.utf8_is_alpha(parts), pc.ascii_lower(parts), parts
        ).dictionary_encode()

        is_alpha = pc.utf8_is_alpha(parts.dictionary)
        alpha = parts.dictionary.filter(is_alpha)
        non_alpha = parts.dictionary.filter(pc.invert(is_alpha))
        alpha_ids = [
            self._together(alpha[i : i + _WORDS_PER_CALL])
            for i in range(0, len(alpha), _WORDS_PER_CALL)
        ]
        positions = np.argsort(
            np.argsort(is_alpha.to_numpy(zero_copy_only=False), kind="stable"),
            kind="stable",
        )
        ids = pa.concat_arrays(
            [self._one_by_one(non_alpha.to_pylist()), *alpha_ids]
        ).take(positions[parts.indices])
        return _buffer_to_array(
            ids.buffers()[2],
            pc.binary_length(ids).to_numpy().reshape(-1, 2).sum(axis=1),
            ids.type,
        )

    def _together(self, alpha_words: pa.Array) -> pa.Array:
        """Encode alphabetic words as one text and split the ids at end-of-word tokens.

        Every word has an end-of-word token, so the split is correct if the counts match. Otherwise, fall back to
        encoding each word separately.
        """
        words = alpha_words.to_numpy(zero_copy_only=False).tolist()
        (ids,) = self._ids([" ".join(words)])
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):
            return self._one_by_one(words)
        return _buffer_to_array(
            pa.py_buffer(ids),
            np.diff(ends, prepend=0) * self.id_type.itemsize,
            pa.large_binary(),
        )

    def _one_by_one(self, texts: list[str]) -> pa.Array:
        return pa.array((ids.tobytes() for ids in self._ids(texts)), pa.large_binary())

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        for i in range(0, len(texts), _TEXTS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[i : i + _TEXTS_PER_CALL], add_special_tokens=False
            )
            yield from (np.array(encoding.ids, self.id_type) for encoding in encodings)


def _buffer_to_array(
    buffer: pa.Buffer, lengths: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Return a zero-copy array of consecutive buffer slices with the given lengths."""
    return pa.Array.from_buffers(
        kind, len(lengths), [None, pa.py_buffer(counts_to_offsets(lengths)), buffer]
    )
