"""Pack documents into training sequences using shortest-pack-first histogram packing (SPFHP)."""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tillhouse.llm.documents import sanitize_text
from tillhouse.llm.frames import hash_range, stage, with_running_total
from tillhouse.llm.tokens import TEXT_BATCH_BYTES, TextEncoder, get_token_id_dtype
from tillhouse.llm.words import Batches, counts_to_offsets, slice_batches
from tillhouse.sources.inline import create_inline_df

_SEGMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "packed": pa.binary(),
    }
)
_SEGMENTS_PER_BATCH = 1000
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, sequences long, first_sequence long, first_offset long"


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences: ``used`` tokens arranged as ``runs`` of (length, segment count)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign segments, longest first, to the shortest packs with enough room, creating new packs as needed.

    Segments of equal length are assigned in bulk, and each length adds at most two patterns, so there are at most
    ``2 * capacity`` patterns regardless of the number of segments.
    """
    packs: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0].used + length <= capacity:
            shortest = heapq.heappop(packs)
            assigned = min(remaining, shortest.count)
            runs = Counter(dict(shortest.runs)) + Counter([length])
            heapq.heappush(
                packs,
                PackingPattern(shortest.used + length, tuple(runs.items()), assigned),
            )
            if assigned < shortest.count:
                heapq.heappush(
                    packs, shortest._replace(count=shortest.count - assigned)
                )
            remaining -= assigned
        max_per_pack = capacity // length
        for num_segments, count in (
            (max_per_pack, remaining // max_per_pack),
            (remaining % max_per_pack, 1),
        ):
            if num_segments and count:
                heapq.heappush(
                    packs,
                    PackingPattern(
                        num_segments * length, ((length, num_segments),), count
                    ),
                )
    return sorted(packs, reverse=True)


@dataclass(frozen=True)
class Packing:
    """The result of ``pack_documents``, with per-segment and per-sequence views."""

    placed: DataFrame
    id_type: np.dtype
    capacity: int

    def pieces(self) -> DataFrame:
        """Return each segment's token ``ids``, ``length``, document ``start``, and ``offset`` in ``sequence_id``."""
        ids = self._unpacked(col("packed")).alias("ids")
        return self.placed.select(
            "doc_id", "start", "length", ids, "doc_tokens", "sequence_id", "offset"
        )

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return each sequence's ``input_ids`` and its segments' ``doc_ids``, ``starts`` and ``lengths``.

        ``tokens`` is the unpadded length. Sequences are padded to the capacity, unless their length is a power of two
        and therefore already suitable for batching.
        """
        segments = sort_array(
            collect_list(struct("offset", "doc_id", "start", "length", "packed"))
        )
        grouped = self.placed.groupBy("sequence_id").agg(
            segments.alias("pieces"), F.sum("length").alias("tokens")
        )
        ids = self._unpacked(
            aggregate("pieces.packed", lit(b""), lambda acc, x: concat(acc, x))
        )
        pad_length = (
            when(bit_count("tokens") == 1, 0)
            .otherwise(self.capacity - col("tokens"))
            .cast("int")
        )
        return grouped.select(
            "sequence_id",
            *(
                col(f"pieces.{name}").alias(f"{name}s")
                for name in ("doc_id", "start", "length")
            ),
            "tokens",
            concat(ids, array_repeat(lit(pad_id), pad_length)).alias("input_ids"),
        )

    def _unpacked(self, packed: Column) -> Column:
        id_type = self.id_type

        @arrow_udf("array<int>")
        def unpack(packed_ids: pa.Array) -> pa.Array:
            offsets = (
                counts_to_offsets(pc.binary_length(packed_ids).to_numpy())
                // id_type.itemsize
            )
            ids = np.frombuffer(
                pa.concat_arrays([packed_ids]).buffers()[2], id_type, count=offsets[-1]
            )
            return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

        return unpack(packed)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int = 2048,
    seed: int = 0,
) -> Packing:
    """Tokenize documents, append the EOS token ``end_id`` to each, and pack them into ``capacity``-token sequences.

    A document is split only if it exceeds the capacity. Packing patterns are computed from the histogram of segment
    lengths alone. Segments of each length are then ranked in a seeded order, and the rank determines the sequence and
    slot. Texts are tokenized once, and token IDs are shuffled as packed binary.

    A null or empty text produces only ``end_id``; a long text spans as many sequences as needed. Every row is packed,
    including duplicates, and document IDs may be null. Other columns are ignored. Empty input produces no sequences.
    """
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    id_type = get_token_id_dtype(tokenizer)
    if capacity < 1 or not 0 <= end_id <= np.iinfo(id_type).max:
        raise ValueError(
            "The capacity must be positive and the end id within the vocabulary's range"
        )
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    # Broadcast the tokenizer so it is built once per Python worker. A per-task instance would leak its word cache.
    tokenize = partial(
        _tokenize_into_segments,
        documents.sparkSession.sparkContext.broadcast(tokenizer),
        end_id,
        capacity,
    )
    segments = texts.mapInArrow(
        tokenize, "doc_id long, start long, length long, doc_tokens long, packed binary"
    )
    segments = stage(
        segments.withColumn("draw", xxhash64("doc_id", "start", "packed", lit(seed)))
    )

    histogram = dict(segments.groupBy("length").count().collect())
    slots = create_inline_df(
        documents.sparkSession,
        _generate_slots(shortest_pack_first(histogram, capacity)),
        _SLOT_SCHEMA,
    )
    order_by = ["draw", "doc_id", "start"]
    ranked = with_running_total(
        segments, "rank", lit(1), order_by, hash_range(segments, "draw"), ["length"]
    )
    # Safe to broadcast: at most 2 * capacity patterns, each with at most sqrt(2 * capacity) distinct lengths.
    matched = ranked.join(broadcast(slots), "length").where(
        "first_rank <= rank AND rank < end_rank"
    )
    position_cols = {
        "sequence_id": expr("first_sequence + (rank - first_rank) % sequences"),
        "offset": expr("first_offset + length * ((rank - first_rank) div sequences)"),
    }
    return Packing(
        matched.withColumns(position_cols).select(
            *_SEGMENT_SCHEMA.names, *position_cols
        ),
        id_type,
        capacity,
    )


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the segment rank range, target sequences and starting offset for each run of each pattern."""
    ranks, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.runs:
            yield length, ranks[length], ranks[
                length
            ] + count * pattern.count, pattern.count, sequence_id, offset
            ranks[length] += count * pattern.count
            offset += count * length
        sequence_id += pattern.count


def _tokenize_into_segments(
    tokenizer: Broadcast, end_id: int, capacity: int, batches: Batches
) -> Batches:
    encoder = TextEncoder(tokenizer.value)
    eos = np.array(end_id, encoder.id_type).tobytes()
    itemsize = encoder.id_type.itemsize
    step = capacity * itemsize
    for batch in slice_batches(batches, TEXT_BATCH_BYTES):
        segments = (
            (
                doc_id,
                i // itemsize,
                min(len(packed) - i, step) // itemsize,
                len(packed) // itemsize,
                packed[i : i + step],
            )
            for doc_id, packed in zip(
                batch["doc_id"].to_pylist(),
                (ids + eos for ids in encoder.encode(batch["text"])),
            )
            for i in range(0, len(packed), step)
        )
        while chunk := list(islice(segments, _SEGMENTS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=_SEGMENT_SCHEMA
            )
