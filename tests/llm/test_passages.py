"""Tests for passage deduplication: MinHash LSH banding of paragraphs, candidate verification and span removal."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    to_multiset,
    brute_force_components,
    collect_dicts,
    documents,
    prose,
    with_colliding_columns,
    split_on_whitespace,
)
from tillhouse.llm.minhash import Banding, similar_sets
from tillhouse.llm.paragraphs import remove_word_ranges
from tillhouse.llm.passages import PassageDedup
from tillhouse.llm.words import seeded_random_uint64


def jaccard(left_text: str, right_text: str) -> float:
    left, right = (
        set(zip(*(text.split()[shift:] for shift in range(5))))
        for text in (left_text, right_text)
    )
    return len(left & right) / len(left | right)


def replace_words(text: str, *indices: int) -> str:
    return " ".join(
        f"new{i}" if i in indices else word for i, word in enumerate(text.split())
    )


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(0.8, 0.999, 32)
    assert banding == Banding(bands=10, rows=3)
    elements = seeded_random_uint64(5, 20_000 * 50).reshape(-1, 50)
    offsets = np.arange(20_001) * 45
    left, right = (
        banding.keys(sets.ravel(), offsets, seed=0)
        for sets in (elements[:, :45], elements[:, 5:])
    )
    assert (left == right).any(axis=1).mean() > 0.998
    assert not (left[1:] == right[:-1]).any()
    with pytest.raises(ValueError):
        Banding.tuned(0.1, 0.999, 8)


def test_similarity_is_exact_at_threshold():
    sets = [
        np.arange(start, end, dtype=np.uint64).tobytes()
        for start, end in ((0, 5000), (1000, 5000), (1001, 5000))
    ]
    assert similar_sets(0.8, sets[:1], sets).tolist() == [[True, True, False]]


@pytest.mark.parametrize(
    ("cuts", "remaining", "spans"),
    [
        ([[0, 2]], "c é\ne f", [(0, 4)]),
        ([[2, 4]], "a b\ne f", [(4, 8)]),
        ([[3, 4]], "a b\nc\ne f", [(5, 7)]),
        ([[4, 6], [3, 5], [0, 1]], "b\nc", [(0, 2), (5, 11)]),
        ([[0, 6]], "", [(0, 11)]),
    ],
)
def test_remove_word_ranges_preserves_surrounding_lines(cuts, remaining, spans):
    assert remove_word_ranges("a b\nc é\ne f", cuts) == (
        remaining,
        6 - len(remaining.split()),
        spans,
    )


def test_removes_each_duplicate_type_and_preserves_other_text(spark):
    shared = prose("shared", 70)
    embedded = prose("pasted", 50)
    short = prose("short", 49)
    lines = "\n".join(prose(f"line {n}", 18) for n in range(3))
    unique = [prose(n, 60) for n in range(20)]
    cases = [
        (
            f"{unique[0]}\n{shared}\n{unique[1]} {embedded} {unique[2]}\n{short}\n{lines}",
            None,
        ),
        (f"{unique[3]}\n{shared.upper()}\n{unique[4]}", f"{unique[3]}\n{unique[4]}"),
        (f"{replace_words(shared, 35)}\n\n{unique[5]}", unique[5]),
        (f"{unique[6]} {embedded} {unique[7]}", f"{unique[6]} {unique[7]}"),
        (f"{unique[8]}\n{lines}", unique[8]),
        (f"{unique[9]} {embedded.replace(' ', chr(10), 7)}", unique[9]),
        (f"{unique[10]}\n{short}\n{unique[11]} {short} {unique[12]}", None),
        (f"{unique[13]}\n{unique[13]}", None),
    ]
    actual = collect_dicts(
        PassageDedup().remove_passages(
            documents(spark, enumerate(text for text, _ in cases))
        )
    )
    assert len(actual) == len(cases)
    for row in actual:
        text, expected_text = cases[row["doc_id"]]
        assert row["text"] == (expected_text or text)
        assert row["removed_words"] == len(split_on_whitespace(text)) - len(
            split_on_whitespace(row["text"])
        )
        for span in reversed(row["removed_spans"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert text == row["text"]


def test_removes_entire_passage_that_starts_and_ends_mid_paragraph(spark):
    texts, expected = [], []
    for n, prefix_words in enumerate([60] * 30 + [4070, 4090, 4096]):
        passage = f"{prose(f'head {n}', 1 + n)}\n{prose(f'body {n}', 120)}\n{prose(f'tail {n}', 33 - n)}"
        original = f"{prose(f'a {n}', 60)} {passage} {prose(f'b {n}', 60)}"
        prefix = prose(f"c {n}", prefix_words)
        suffix = prose(f"d {n}", 60)
        texts += [original, f"{prefix} {passage} {suffix}"]
        expected += [original, f"{prefix} {suffix}"]
    actual = collect_dicts(
        PassageDedup().remove_passages(documents(spark, enumerate(texts)))
    )
    assert to_multiset(actual, "doc_id", "text") == Counter(enumerate(expected))


def test_keeps_next_occurrence_of_passage_removed_with_near_duplicate_paragraph(spark):
    long_text = prose("long", 600)
    passage = prose("passage", 55)
    unique = [prose(n, 60) for n in range(3)]
    texts = [
        long_text,
        f"{long_text} {passage}\n{unique[0]}",
        f"{unique[1]} {passage}",
        f"{unique[2]} {passage}",
    ]
    actual = collect_dicts(
        PassageDedup().remove_passages(documents(spark, enumerate(texts)))
    )
    assert to_multiset(actual, "doc_id", "text") == Counter(
        enumerate([long_text, unique[0], texts[2], unique[2]])
    )


def test_keeps_one_paragraph_per_component_among_many_near_duplicates(spark):
    rng = random.Random(7)
    texts = [
        replace_words(
            prose("crowd", 56), *rng.sample(range(8, 48), rng.choice([1, 2, 2, 3]))
        )
        for _ in range(150)
    ]
    texts += texts[-1:] * 80
    components = brute_force_components(
        range(len(texts)), lambda i, j: jaccard(texts[i], texts[j]) >= 0.8
    )
    canonical_ids = {min(component) for component in components.values()}
    assert 1 < len(canonical_ids) < 100
    actual = collect_dicts(
        PassageDedup(block_rows=10).remove_passages(documents(spark, enumerate(texts)))
    )
    assert to_multiset(actual, "doc_id", "text") == Counter(
        (n, text if n in canonical_ids else "") for n, text in enumerate(texts)
    )


def test_preserves_all_edge_case_rows(spark):
    shared = prose("shared", 50)
    long_text = prose("long", 200_000)
    rows = [
        (None, shared),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, shared),
        (4, shared),
        (5, shared),
        (5, shared),
    ]
    rows += [(5, "other"), (6, f"{long_text} {shared}")]
    actual = collect_dicts(
        PassageDedup().remove_passages(with_colliding_columns(documents(spark, rows)))
    )
    expected = [
        (None, ""),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, shared),
        (4, shared),
        (5, ""),
        (5, ""),
    ]
    expected += [(5, "other"), (6, long_text)]
    assert to_multiset(actual, "doc_id", "text") == Counter(expected)
    assert_colliding_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert PassageDedup().remove_passages(documents(spark, [])).collect() == []
