"""Near-duplicate document detection with SimHash, using a pivot table for the Hamming distance search."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lpad, unhex

from tillhouse.llm.buckets import build_verified_edges
from tillhouse.llm.components import with_component_minimum
from tillhouse.llm.documents import (
    KEY_TYPE,
    select_documents_by_key,
    select_keyed_texts,
)
from tillhouse.llm.frames import salted_join, stage, staged
from tillhouse.llm.words import (
    Batches,
    counts_to_offsets,
    slice_batches,
    mix64,
    seeded_random_uint64,
    split_words,
    window_starts,
)

_FREE_PIVOTS = 15
_ZONE_PIVOTS = 48
_UNRELATED_PER_CELL = 16
_ROWS_PER_CHUNK = 64
_SHINGLES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class SimHashDedup:
    """Clusters documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Each text is ASCII-lowercased and split into shingles of ``shingle_words`` words, keeping duplicates; a shorter
    text is a single shingle. A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes
    under ``seed``. Fingerprints are deduplicated before the search, which is exact; see ``PivotTable``.

    Null or blank texts have fingerprint zero and are linked like any other. Text length is unlimited. Rows with
    null or duplicate ids are clustered by their own texts. A null id is kept only if its cluster has no other id,
    and duplicate rows are reduced to one. Other columns are ignored, whatever their names. Empty input gives empty
    output.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    block_rows: int = 1024

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < 16:
            raise ValueError(
                "Shingles need a word, and the distance must be 0 to 15 bits"
            )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its cluster)."""
        fingerprints = stage(self._fingerprints(documents))
        members = salted_join(
            fingerprints, _find_canonical_keys(fingerprints, self), "node", ["key"]
        )
        return members.selectExpr(
            "key.doc_id", "node AS fingerprint", "keeper.doc_id AS component_id"
        )

    def drop_copies(self, documents: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the document with the smallest id in each cluster unchanged."""
        canonical_keys = _find_canonical_keys(self._fingerprints(documents), self)
        return select_documents_by_key(
            documents, canonical_keys.select(col("keeper").alias("key")).distinct()
        )

    def _fingerprints(self, documents: DataFrame) -> DataFrame:
        fingerprint_fn = partial(_fingerprint_batches, self.shingle_words, self.seed)
        return select_keyed_texts(documents).mapInArrow(
            fingerprint_fn, f"key {KEY_TYPE}, node long"
        )


def compute_simhashes(texts: pa.Array, shingle_words: int, seed: int) -> np.ndarray:
    """Return the SimHash fingerprints of non-null texts as signed 64-bit integers."""
    words = split_words(pc.ascii_lower(texts))
    starts, counts = window_starts(words.offsets, shingle_words)
    hashes = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), _SHINGLES_PER_CHUNK):
        parts = [
            words.values.take(starts[i : i + _SHINGLES_PER_CHUNK] + shift)
            for shift in range(shingle_words)
        ]
        shingles = pc.binary_join_element_wise(
            *parts, pa.scalar(" ", pa.large_string())
        ).cast(pa.large_binary())
        digests = map(
            xxhash.xxh64_intdigest,
            shingles.to_numpy(zero_copy_only=False),
            repeat(seed),
        )
        hashes[i : i + len(shingles)] = np.fromiter(digests, np.uint64, len(shingles))

    fingerprints = np.zeros(len(texts), np.uint64)
    shingled_rows = np.flatnonzero(counts)
    shingle_offsets = counts_to_offsets(counts)[shingled_rows]
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, shingle_offsets)
        fingerprints[shingled_rows] |= (2 * votes > counts[shingled_rows]).astype(
            np.uint64
        ) << bit
    for row in np.flatnonzero((counts == 0) & (np.diff(words.offsets) > 0)):
        shingle = " ".join(
            words.values[words.offsets[row] : words.offsets[row + 1]].to_pylist()
        )
        fingerprints[row] = xxhash.xxh64_intdigest(shingle.encode(), seed)
    return fingerprints.view(np.int64)


def _fingerprint_batches(shingle_words: int, seed: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        yield pa.record_batch(
            {
                "key": batch["key"],
                "node": compute_simhashes(batch["text"], shingle_words, seed),
            }
        )


class PivotTable:
    """Prunes candidate pairs using each fingerprint's Hamming distances to 64 pivots.

    By the triangle inequality, the largest difference between two fingerprints' pivot distances is a lower bound on
    their Hamming distance. Pairs are pruned by that bound, and only the remaining ones are compared bitwise.

    The table also provides blocking keys. The bits are split into ``max_distance + min_matching_zones`` zones, each
    with pivots that differ from the first pivot only in that zone. Near-duplicates match in at least
    ``min_matching_zones`` zones, where all their pivot distances, relative to the first, are equal. Each combination
    of that many zones therefore defines a grid, and every near-duplicate pair shares a cell in at least one grid.
    """

    def __init__(self, max_distance: int, min_matching_zones: int):
        self.max_distance = max_distance
        num_zones = max_distance + min_matching_zones
        bounds = [64 * zone // num_zones for zone in range(num_zones + 1)]
        masks = np.array(
            [(1 << end) - (1 << start) for start, end in zip(bounds, bounds[1:])],
            np.uint64,
        )
        self._zone_of = np.arange(_ZONE_PIVOTS) % num_zones
        self._zones = num_zones
        self._grids = [
            list(zones) for zones in combinations(range(num_zones), min_matching_zones)
        ]
        pivots = seeded_random_uint64(0, 1 + _FREE_PIVOTS + _ZONE_PIVOTS)
        pivots[-_ZONE_PIVOTS:] = pivots[0] ^ (
            pivots[-_ZONE_PIVOTS:] & masks[self._zone_of]
        )
        self.pivots = pivots

    @classmethod
    def sized_for(cls, num_fingerprints: int, max_distance: int) -> "PivotTable":
        """Build the table with the fewest grids that keeps unrelated fingerprints per cell low.

        Sizing affects only performance: every table finds the same pairs.
        """
        matching_zones = 1
        while num_fingerprints > _UNRELATED_PER_CELL * 2 ** (
            64 * matching_zones / (max_distance + matching_zones)
        ):
            matching_zones += 1
        return cls(max_distance, matching_zones)

    def distances(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return one row of pivot distances per unsigned fingerprint."""
        return np.bitwise_count(fingerprints[:, None] ^ self.pivots)

    def with_cells(self, batches: Batches) -> Batches:
        """Append a ``cells`` column with one cell id per grid for each ``node`` fingerprint."""
        for batch in batches:
            distances = self.distances(batch["node"].to_numpy().view(np.uint64))
            relative = (
                distances[:, -_ZONE_PIVOTS:] - distances[:, :1]
            ) * seeded_random_uint64(1, _ZONE_PIVOTS)
            by_zone = np.stack(
                [
                    relative[:, self._zone_of == zone].sum(axis=1)
                    for zone in range(self._zones)
                ],
                axis=1,
            )
            cells = np.stack(
                [by_zone[:, grid].sum(axis=1) for grid in self._grids], axis=1
            )
            cells = mix64(cells + seeded_random_uint64(2, len(self._grids))).view(
                np.int64
            )
            offsets = np.arange(0, cells.size + 1, len(self._grids))
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
            )

    def near(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        """Return a boolean matrix of pairs within ``max_distance``. Each fingerprint is eight big-endian bytes."""
        left_bits, right_bits = (
            np.frombuffer(b"".join(side), ">u8") for side in (left, right)
        )
        left_distances, right_distances = (
            self.distances(bits).view(np.int8) for bits in (left_bits, right_bits)
        )
        is_near = np.zeros((len(left), len(right)), bool)
        for start in range(0, len(left), _ROWS_PER_CHUNK):
            differences = (
                left_distances[start : start + _ROWS_PER_CHUNK, None] - right_distances
            )
            rows, columns = np.nonzero(
                np.abs(differences).max(axis=2) <= self.max_distance
            )
            rows += start
            is_near[rows, columns] = (
                np.bitwise_count(left_bits[rows] ^ right_bits[columns])
                <= self.max_distance
            )
        return is_near


def find_near_duplicate_edges(
    fingerprints: DataFrame, pivot_table: PivotTable, block_rows: int
) -> DataFrame:
    """Return edges connecting near-duplicates, given distinct fingerprints (``node``) and their counts (``copies``).

    Only the fingerprints are shuffled to their cells. Each block recomputes its pivot distances before comparing
    pairs, which is cheaper than shuffling 64 distances per fingerprint and grid.
    """
    schema = "node long, copies long, cells array<long>"
    cells_df = stage(
        fingerprints.select("node", "copies").mapInArrow(pivot_table.with_cells, schema)
    )
    payload = unhex(lpad(F.hex("node"), 16, "0")).alias("payload")
    members = cells_df.select(
        "node", "copies", payload, explode("cells").alias("bucket")
    )
    return build_verified_edges(members, pivot_table.near, block_rows)


@staged
def _find_canonical_keys(fingerprints: DataFrame, config: SimHashDedup) -> DataFrame:
    """Return each distinct fingerprint (``node``), its count (``uses``) and its component's minimum key (``keeper``)."""
    nodes = stage(
        fingerprints.groupBy("node").agg(
            F.min("key").alias("keeper"), count("*").alias("uses")
        )
    )
    pivot_table = PivotTable.sized_for(nodes.count(), config.max_distance)
    edges = find_near_duplicate_edges(
        nodes.withColumnRenamed("uses", "copies"), pivot_table, config.block_rows
    )
    return with_component_minimum(nodes, edges, "keeper")
