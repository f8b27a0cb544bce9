"""Mix sources to target weights by Sainte-Laguë apportionment of blocks, using only DataFrame operations."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.documents import WORD_PATTERN, document_key, select_documents_by_key
from tillhouse.llm.frames import (
    MAX_RANGES,
    hash_range,
    get_shuffle_partitions,
    stage,
    with_running_total,
)

# The block size is reduced if the average source would get fewer blocks than this, keeping rounding error negligible.
_MIN_BLOCKS_PER_SOURCE = 1000


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Return an expression mapping each source to its weight, defaulting to zero for unlisted sources."""
    cases = (
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


@dataclass(frozen=True)
class Mixture:
    """A data mixture planned by ``mix_sources``. Sizes and offsets are in words.

    ``sources`` lists each ``source`` with its ``weight``, ``source_size`` and ``target``. ``blocks`` lists the selected
    blocks with their ``shard`` and ``position`` in the mixture. ``layout`` holds each document's ``start`` offset
    within its source.
    """

    corpus: DataFrame
    sources: DataFrame
    blocks: DataFrame
    layout: DataFrame
    block_words: int

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return self.blocks.groupBy("shard", "origin.source").agg(
            count("*").alias("blocks")
        )

    def spans(self) -> DataFrame:
        """Return the exact document spans sampled: start (``first_word``), length (``words``) and block ``offset``."""
        spans = self._overlaps().where(col("words").isNotNull())
        position_cols = ["shard", "position", "offset"]
        return spans.select(
            *position_cols,
            "origin.source",
            "epoch",
            "key.doc_id",
            "first_word",
            "words",
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size`` and words ``taken``, with its source's size and ``target``."""
        return self._taken().select(
            "key.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def documents(self) -> DataFrame:
        """Return the mixture as whole, unmodified documents, repeated once for each time they are sampled.

        Partially sampled documents, at most four per source, are rounded to a whole number of copies.
        """
        num_copies = F.sum(F.round(try_divide("taken", "size"))).cast("int")
        copy_counts = (
            self._taken()
            .groupBy(struct("key", "origin").alias("key"))
            .agg(num_copies.alias("times"))
        )
        join_key = struct(document_key().alias("key"), _source_join_key())
        return select_documents_by_key(
            self.corpus, stage(copy_counts.where("times > 0")), join_key
        )

    def _overlaps(self) -> DataFrame:
        """Left join documents to the blocks they overlap: one row per sampled epoch, or nulls for unsampled blocks."""
        doc_end = col("start") + col("size")
        block_range_expr = f"sequence(start div {self.block_words}, (start + size - 1) div {self.block_words})"
        doc_blocks = self.layout.where("size > 0").withColumn(
            "block", explode(expr(block_range_expr))
        )
        block_start = col("block") * self.block_words
        span_start = greatest("start", block_start)
        length = when(
            col("position").isNotNull(),
            least(doc_end, block_start + self.block_words) - span_start,
        )
        span_cols = {
            "first_word": span_start - col("start"),
            "offset": span_start - block_start,
            "words": length,
        }
        return doc_blocks.join(self.blocks, ["origin", "block"], "left").withColumns(
            span_cols
        )

    def _taken(self) -> DataFrame:
        word_counts = (
            self._overlaps()
            .groupBy(*self.layout.columns)
            .agg(F.sum("words").alias("taken"))
        )
        return word_counts.unionByName(
            self.layout.where("size = 0"), allowMissingColumns=True
        ).fillna({"taken": 0})


def mix_sources(
    documents: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    shards: int = 64,
    block_words: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``share`` times the corpus word count, sampling each ``source`` in proportion to ``weight``.

    ``weight`` is an expression over ``source`` and ``source_size``. Each target is capped at ``max_epochs`` times the
    source size, and the excess is redistributed by weight. Only the per-source table is processed in a single task.

    Each source's documents are concatenated in a seeded order and split into blocks of ``block_words``; the last may
    be shorter. The k-th block has the quotient ``votes / (2k + 1)``, where ``votes`` is the target in blocks, and
    blocks are selected by descending quotient. Shards are equal ranges of that ordering, so each has integer quotas
    close to the weights. The seed determines the starting block of each epoch, and no block repeats within an epoch.

    Null or blank texts have no words and are never sampled; long texts span multiple blocks. A null source is treated
    like any other. Sources with a null or non-positive weight are not sampled. Rows are counted independently, even
    with null or duplicate IDs, and ties between quotients are broken by source order. Other columns are ignored,
    regardless of name. Empty input produces an empty mixture.
    """
    if share < 0 or min(max_epochs, shards, block_words) < 1:
        raise ValueError(
            "The share must not be negative; epochs, shards and block size must be positive"
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = stage(
        documents.select(
            document_key().alias("key"), _source_join_key(), word_count.alias("size")
        )
    )
    source_sizes = doc_sizes.groupBy("origin.source").agg(
        F.sum("size").alias("source_size")
    )
    sources = stage(
        _with_targets(
            source_sizes.withColumn("weight", greatest(weight, lit(0.0))),
            share,
            max_epochs,
        )
    )

    avg_target = sources.where("target > 0").agg(avg("target")).first()[0] or 0
    block_words = max(1, min(block_words, round(avg_target) // _MIN_BLOCKS_PER_SOURCE))
    blocks = stage(
        _select_blocks(_allocate_blocks(sources, block_words, max_epochs, shards), seed)
    )
    return Mixture(
        documents,
        sources,
        blocks,
        stage(_with_source_offsets(doc_sizes, sources, seed)),
        block_words,
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count using non-iterative water-filling.

    Sources reach their caps in order of cap / weight. Assuming that a prefix of this order is capped gives a candidate
    number of words per unit of weight for the remaining sources. The true level is the maximum of these candidates.
    """
    weight = col("weight")
    global_window = Window.partitionBy()
    cap = when(weight > 0, col("source_size") * max_epochs).otherwise(0)
    fill_window = Window.orderBy(try_divide(cap, weight), "source")
    capped_words = coalesce(
        F.sum(cap).over(fill_window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    remaining_weight = F.sum(weight).over(
        fill_window.rowsBetween(0, Window.unboundedFollowing)
    )
    budget = share * F.sum("source_size").over(global_window)
    levels = sources.withColumn(
        "level", try_divide(budget - capped_words, remaining_weight)
    )
    return levels.withColumn(
        "target", least(cap, weight * F.max("level").over(global_window))
    ).drop("level")


def _allocate_blocks(
    sources: DataFrame, block_words: int, max_epochs: int, shards: int
) -> DataFrame:
    """Return one row per allocated block (``seat``), with its ``position`` by descending quotient and its ``shard``."""
    size = col("source_size")
    target = col("target")
    blocks_per_epoch = col("per_epoch")
    full_epochs = floor(target / size)
    block_targets = (
        sources.where(target > 0)
        .withColumn(
            "per_epoch", expr(f"(source_size + {block_words - 1}) div {block_words}")
        )
        .withColumn("full_blocks", expr(f"source_size div {block_words}"))
        .withColumn(
            "votes",
            full_epochs * blocks_per_epoch
            + (target - full_epochs * size) / block_words,
        )
        .select(_source_join_key(), "per_epoch", "full_blocks", "votes")
    )
    total_blocks = round(
        block_targets.agg(F.sum(col("votes").cast("decimal(30, 6)"))).first()[0] or 0
    )

    # Explode in two strided steps so that a large source's candidates are generated across many tasks.
    stride = 4 * get_shuffle_partitions(sources)
    max_index = blocks_per_epoch * max_epochs - 1
    starts = block_targets.withColumn(
        "seat", explode(sequence(lit(0), least(max_index, lit(stride - 1))))
    )
    indices = explode(sequence("seat", max_index, lit(stride)))
    candidates = starts.repartition(stride // 4, "origin", "seat").withColumn(
        "seat", indices
    )
    quotient = col("votes") / (2 * col("seat") + 1)
    bucket = floor(min(4 * stride, MAX_RANGES) / (1 + 2 * quotient))
    ranked = with_running_total(
        candidates, "position", lit(1), [quotient.desc(), "origin"], bucket
    )
    allocated = ranked.where(col("position") < total_blocks)
    return allocated.withColumn(
        "shard", expr(f"int(position * {shards:d} div {max(total_blocks, 1)})")
    )


def _select_blocks(allocations: DataFrame, seed: int) -> DataFrame:
    """Map allocations to blocks. Each epoch cycles through full blocks from a seeded start, then the partial block."""
    index_in_epoch = col("seat") % col("per_epoch")
    full_blocks = col("full_blocks")
    start = pmod(xxhash64("origin", "epoch", lit(seed)), full_blocks)
    with_epoch = allocations.withColumn("epoch", expr("seat div per_epoch"))
    block = when(
        index_in_epoch < full_blocks, (start + index_in_epoch) % full_blocks
    ).otherwise(index_in_epoch)
    return with_epoch.select(
        "origin", "epoch", block.alias("block"), "shard", "position"
    )


def _with_source_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add each document's ``start`` offset and its source's size and target, splitting large sources to avoid skew."""
    hashed = doc_sizes.withColumn("draw", xxhash64("key", lit(seed)))
    layout = with_running_total(
        hashed,
        "start",
        col("size"),
        ["draw", "key"],
        hash_range(hashed, "draw"),
        ["origin"],
    )
    num_salts = 2 * get_shuffle_partitions(doc_sizes)
    all_salts = expr(f"explode(sequence(0L, {num_salts - 1})) AS salt")
    stats = sources.select(_source_join_key(), "source_size", "target", all_salts)
    return (
        layout.withColumn("salt", pmod("draw", lit(num_salts)))
        .join(stats, ["origin", "salt"])
        .drop("draw", "salt")
    )
