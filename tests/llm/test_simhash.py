"""Tests for SimHash fingerprints, the pivot table and near-duplicate groups against brute-force references."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    to_multiset,
    brute_force_components,
    collect_dicts,
    documents,
    prose,
    with_colliding_columns,
)
from tillhouse.llm.simhash import PivotTable, SimHashDedup, compute_simhashes


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def test_fingerprints_match_reference_implementation():
    texts = [
        "",
        " \n",
        "One",
        "a  B",
        "a b c",
        "a b c d",
        "É é \x1c\tx\vy\fz\r",
        "x " * 9,
        prose(1, 700),
        "last",
    ]
    assert compute_simhashes(pa.array(texts), 3, 42).view(np.uint64).tolist() == [
        reference_simhash(text) for text in texts
    ]
    assert compute_simhashes(pa.array([""]), 3, 42).tolist() == [0]


@pytest.mark.parametrize(
    ("distance", "agreeing"), [(0, 1), (3, 1), (3, 2), (3, 3), (6, 2)]
)
def test_similar_fingerprints_share_a_bucket_and_pass_pivot_filter(distance, agreeing):
    rng = random.Random(distance)
    table = PivotTable(distance, agreeing)
    originals = [rng.getrandbits(64) for _ in range(300)]
    bit_flips = [rng.sample(range(64), n % (distance + 3)) for n in range(300)]
    flipped = [
        bits ^ sum(1 << position for position in positions)
        for bits, positions in zip(originals, bit_flips)
    ]
    left, right = (
        next(
            table.with_cells(
                [pa.record_batch({"node": np.array(side, np.uint64).view(np.int64)})]
            )
        ).to_pydict()
        for side in (originals, flipped)
    )
    within_distance = [
        [(a ^ b).bit_count() <= distance for b in flipped] for a in originals
    ]
    assert (
        table.near(
            *([bits.to_bytes(8) for bits in side] for side in (originals, flipped))
        ).tolist()
        == within_distance
    )
    shares_bucket = np.array(
        [[not set(a).isdisjoint(b) for b in right["cells"]] for a in left["cells"]]
    )
    assert (
        shares_bucket[np.array(within_distance)].all() and shares_bucket.mean() < 0.02
    )


def test_groups_match_connected_components_of_near_duplicate_pairs(spark):
    rng = random.Random(4)
    texts = [prose(n, 30) for n in range(40)] + ["the same text again"] * 100
    for _ in range(160):
        words = prose("crowd", 120).split()
        words[rng.randrange(120)] = prose(rng.random(), 1)
        texts.append(" ".join(words))
    fingerprints = [reference_simhash(text) for text in texts]
    expected = brute_force_components(
        range(len(texts)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3,
    )
    assert any(
        (fingerprints[n] ^ fingerprints[min(group)]).bit_count() > 3
        for n, group in expected.items()
    )

    actual = (
        SimHashDedup(block_rows=16).groups(documents(spark, enumerate(texts))).collect()
    )
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == [(n, fingerprints[n], min(expected[n])) for n in range(len(texts))]


def test_deduplicates_edge_case_rows(spark):
    long_text = prose(0, 100_000)
    rows = [
        (1, None),
        (2, " "),
        (None, ""),
        (None, "own text"),
        (3, "a b"),
        (3, "a b"),
        (3, "c"),
    ]
    rows += [(4, long_text), (5, long_text + " x")]
    docs_df = with_colliding_columns(documents(spark, rows))
    expected = [
        (1, 1),
        (2, 1),
        (None, 1),
        (None, None),
        (3, 3),
        (3, 3),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert to_multiset(
        collect_dicts(SimHashDedup().groups(docs_df)), "doc_id", "component_id"
    ) == Counter(expected)
    deduped = collect_dicts(SimHashDedup().drop_copies(docs_df))
    assert to_multiset(deduped, "doc_id", "text") == Counter(
        [(1, None), (None, "own text"), (3, "a b"), (3, "c"), (4, long_text)]
    )
    assert_colliding_columns_preserved(deduped)


def test_empty_input_returns_no_groups(spark):
    assert SimHashDedup().groups(documents(spark, [])).collect() == []
