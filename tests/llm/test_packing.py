"""Tests for tokenization, packing patterns and the round trip between documents and packed sequences."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    to_multiset,
    collect_dicts,
    documents,
    prose,
    with_colliding_columns,
)
from tillhouse.llm import tokens
from tillhouse.llm.packing import pack_documents, shortest_pack_first


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_WORDS_PER_CALL", 3)
    rng = random.Random(1)
    fragments = [
        *"aZ1 '.#\n\t\r\v\f",
        "'s",
        "é",
        "́",
        "Σ",
        "İ",
        " ",
        "\x1c",
        "\x00",
        "漢",
        "🙂",
        "<|endoftext|>",
    ]
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    encoder = tokens.TextEncoder(tokenizer)
    for batch_size in (1, 200, 200, 200):
        texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(batch_size)]
        encoded = [
            np.frombuffer(buffer, encoder.id_type).tolist()
            for buffer in encoder.encode(pa.array(texts))
        ]
        assert encoded == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@pytest.mark.parametrize("seed", range(5))
def test_patterns_match_sequential_worst_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 64) for _ in range(300)] + [rng.randint(1, 20)] * 400
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= 64:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
    patterns = shortest_pack_first(Counter(lengths), 64)
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.count)
    ) == sorted(pack_sizes)
    packed_lengths = [
        length
        for pattern in patterns
        for length, num_pieces in pattern.runs
        for _ in range(num_pieces * pattern.count)
    ]
    assert sorted(packed_lengths) == sorted(lengths)


def test_pattern_count_is_bounded_regardless_of_piece_count():
    assert (
        len(
            shortest_pack_first(
                {length: 10**12 // length for length in range(1, 257)}, 256
            )
        )
        <= 2 * 256
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [(n, prose(n, n % 25)) for n in range(150)] + [
        (150, None),
        (None, "no id"),
        (151, prose(0, 20_000)),
    ]
    rows += [(152, "twice")] * 2
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    doc_tokens = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }
    packing = pack_documents(
        with_colliding_columns(documents(spark, rows)),
        get_tokenizer_path(),
        end_id=1,
        capacity=100,
    )

    pieces = collect_dicts(packing.pieces())
    sequence_tokens = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["ids"]
            == doc_tokens[piece["doc_id"]][piece["start"] : piece["start"] + 100]
        )
        assert (piece["length"], piece["doc_tokens"]) == (
            len(piece["ids"]),
            len(doc_tokens[piece["doc_id"]]),
        )
        assert piece["offset"] == len(sequence_tokens[piece["sequence_id"]])
        sequence_tokens[piece["sequence_id"]] += piece["ids"]
    assert to_multiset(pieces, "doc_id", "start") == Counter(
        (n, start) for n, _ in rows for start in range(0, len(doc_tokens[n]), 100)
    )
    assert (
        sorted(sequence_tokens) == list(range(len(sequence_tokens)))
        and max(map(len, sequence_tokens.values())) == 100
    )
    assert sum(map(len, sequence_tokens.values())) > 0.99 * 100 * len(sequence_tokens)

    sequences = collect_dicts(packing.sequences())
    assert {
        row["sequence_id"]: row["input_ids"][: row["tokens"]] for row in sequences
    } == sequence_tokens


def test_pads_sequence_unless_length_is_a_power_of_two(spark):
    df = documents(spark, [(1, "a " * 7), (2, "a " * 8)])
    sequences = collect_dicts(
        pack_documents(df, get_tokenizer_path(), end_id=1, capacity=12).sequences(
            pad_id=7
        )
    )
    actual = {
        (row["doc_ids"][0], row["tokens"]): row["input_ids"][row["tokens"] - 1 :]
        for row in sequences
    }
    assert actual == {(1, 8): [1], (2, 9): [1, 7, 7, 7]}


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(documents(spark, []), get_tokenizer_path(), end_id=1)
        .sequences()
        .collect()
        == []
    )
