"""Substring deduplication: remove passages that also appear in an earlier document."""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.buckets import build_verified_edges
from tillhouse.llm.components import with_component_minimum
from tillhouse.llm.documents import (
    join_document_results,
    select_keyed_texts,
    sanitize_text,
)
from tillhouse.llm.frames import salted_join, stage, staged, with_approx_membership
from tillhouse.llm.minhash import Banding, similar_sets
from tillhouse.llm.paragraphs import (
    PARAGRAPH_SCHEMA,
    WORD_RUN_SCHEMA,
    SHINGLE_SET_SCHEMA,
    ParagraphScanner,
    remove_word_ranges,
)

# Bin size for the range join between anchors and removed spans. Binning avoids an all-pairs join on long texts.
_PAGE_WORDS = 4096

_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_CLEANED_TEXT_TYPE = pa.struct(
    {"text": pa.string(), "words": pa.int64(), "spans": pa.list_(_SPAN)}
)


@dataclass(frozen=True)
class PassageDedup:
    """Deduplicates passages of at least ``min_words`` words, keeping them in the document with the smallest id.

    Each line is a paragraph, compared by its lowercased ``shingle_words``-word shingles. Identical paragraphs are
    searched only once. MinHash LSH, tuned to reach ``recall`` at the threshold, generates candidate pairs. Pairs with
    a Jaccard similarity of at least ``similarity`` are linked, and each connected component has one canonical
    document. In the other documents, a span of duplicate paragraphs is removed only if it is long enough, which
    preserves headings and stock phrases.

    Paragraph similarity misses passages embedded in the middle of a paragraph. A second pass therefore uses winnowed
    anchors to check every run of ``min_words`` words that is not yet fully removed, and removes it if an earlier
    document has an exact match. This also catches the ends of a passage that extends past a removed paragraph.

    Null, blank and short texts are unchanged, and there is no maximum length. Duplicates within a document are kept.
    Rows that share an id count as one document, as do all rows with a null id, which sort last. Other columns pass
    through unless their names collide with the two added columns. Empty input produces empty output.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    max_hashes: int = 32
    seed: int = 0
    block_rows: int = 1024

    def __post_init__(self):
        if min(self.min_words, self.shingle_words) < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "Passages and shingles need a word, and the similarity must lie above 0 and up to 1"
            )

    @property
    def scanner(self) -> ParagraphScanner:
        """The paragraph scanner for this configuration, with tuned LSH band and row counts."""
        banding = Banding.tuned(self.similarity, self.recall, self.max_hashes)
        return ParagraphScanner(banding, self.shingle_words, self.min_words, self.seed)

    def remove_passages(self, documents: DataFrame) -> DataFrame:
        """Return every document with its deduplicated ``text``, ``removed_words`` and ``removed_spans``.

        Each span has a ``start`` and an exclusive ``end``, as code point offsets into the original text.
        """
        joined, result_col = join_document_results(
            documents, _find_removal_ranges(select_keyed_texts(documents), self)
        )

        @arrow_udf(
            "struct<text: string, words: long, spans: array<struct<start: long, end: long>>>"
        )
        def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
            rows = zip(texts, spans)
            return pa.array(
                (
                    remove_word_ranges(text.as_py(), ranges.as_py() or [])
                    for text, ranges in rows
                ),
                _CLEANED_TEXT_TYPE,
            )

        spans = col(result_col)["cuts"]
        cleaned = col(result_col)
        cleaned_text = coalesce(cleaned["text"], "text")
        outputs = {
            "text": cleaned_text,
            "removed_words": cleaned["words"],
            "removed_spans": cleaned["spans"],
        }
        affected_text = when(spans.isNotNull(), sanitize_text("text"))
        return (
            joined.withColumn(result_col, remove_spans(affected_text, spans))
            .withColumns(outputs)
            .drop(result_col)
        )


@staged
def _find_removal_ranges(texts: DataFrame, config: PassageDedup) -> DataFrame:
    """Return the ``[start, end)`` word ranges to remove, as ``cuts``, for each affected ``key``."""
    paragraphs = stage(texts.mapInArrow(config.scanner.paragraphs, PARAGRAPH_SCHEMA))
    duplicates = _prefiltered_join(
        paragraphs,
        _find_canonical_documents(paragraphs, texts, config),
        "digest",
        ["key", "first_word"],
    )
    spans = _merge_spans(duplicates.where(_doc_id_nulls_last() != col("keeper")))
    removed_spans = stage(spans.where(col("end") - col("start") >= config.min_words))
    return _collect_spans_by_key(
        removed_spans.unionByName(
            _find_exact_duplicate_spans(paragraphs, removed_spans, texts, config)
        )
    )


@staged
def _find_canonical_documents(
    paragraphs: DataFrame, texts: DataFrame, config: PassageDedup
) -> DataFrame:
    """Return ``digest``, count (``uses``) and canonical id (``keeper``) for paragraphs duplicated across documents."""
    representative = F.min(struct("key", "first_word", "words", "bands")).alias(
        "example"
    )
    distinct = paragraphs.groupBy("digest").agg(
        representative,
        count("*").alias("uses"),
        F.max(_doc_id_nulls_last()).alias("last"),
    )
    nodes = distinct.select(
        "digest",
        "uses",
        "last",
        "example.*",
        monotonically_increasing_id().alias("node"),
    )
    nodes = stage(nodes.withColumn("keeper", _doc_id_nulls_last()))

    bucket_members = _find_bucket_collisions(nodes)
    candidates = nodes.join(bucket_members, "node", "left_semi")
    candidates_by_key = candidates.groupBy("key").agg(
        collect_list(struct("node", "first_word", "words")).alias("wanted")
    )
    shingle_sets = _join_texts(candidates_by_key, texts).mapInArrow(
        config.scanner.shingle_sets, SHINGLE_SET_SCHEMA
    )
    members_with_shingles = stage(
        bucket_members.join(shingle_sets.dropDuplicates(["node"]), "node")
    )
    edges = build_verified_edges(
        members_with_shingles,
        partial(similar_sets, config.similarity),
        config.block_rows,
    )
    return (
        with_component_minimum(nodes, edges, "keeper")
        .where("keeper < last")
        .select("digest", "uses", "keeper")
    )


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with multiple nodes, deduplicating buckets with identical membership."""
    entries = nodes.select(
        "node", col("uses").alias("copies"), explode("bands").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("uses"), bit_xor(xxhash64("node")).alias("members")
    )
    collisions = (
        buckets.where("uses > 1")
        .groupBy("members", "uses")
        .agg(F.min("bucket").alias("bucket"))
    )
    return stage(
        _prefiltered_join(
            entries, stage(collisions.drop("members")), "bucket", ["node"]
        ).drop("uses")
    )


@staged
def _find_exact_duplicate_spans(
    paragraphs: DataFrame,
    removed_spans: DataFrame,
    texts: DataFrame,
    config: PassageDedup,
) -> DataFrame:
    """Return the spans covered by runs of ``min_words`` words that have an exact match in an earlier document.

    Runs inside ``removed_spans`` are ignored, so a passage removed with a near-duplicate paragraph is kept elsewhere.
    """

    def find_cross_document_matches(
        occurrences: DataFrame, hash_col: str, position_col: str
    ) -> DataFrame:
        hash_stats = occurrences.groupBy(hash_col).agg(
            F.min(_doc_id_nulls_last()).alias("keeper"),
            F.max(_doc_id_nulls_last()).alias("last"),
            count("*").alias("uses"),
        )
        return _prefiltered_join(
            occurrences,
            stage(hash_stats.where("keeper < last")),
            hash_col,
            ["key", position_col],
        )

    anchors = find_cross_document_matches(
        stage(_find_uncovered_anchors(paragraphs, removed_spans, config.scanner)),
        "anchor",
        "at",
    )
    candidates = anchors.groupBy("key").agg(collect_set("at").alias("anchors"))
    candidates = candidates.join(
        _collect_spans_by_key(removed_spans).hint("merge"), "key", "left"
    )
    candidates = candidates.withColumn("cuts", coalesce("cuts", array()))
    runs = stage(
        _join_texts(candidates, texts).mapInArrow(config.scanner.runs, WORD_RUN_SCHEMA)
    )
    duplicates = find_cross_document_matches(runs, "run", "first_word").where(
        _doc_id_nulls_last() != col("keeper")
    )
    return _merge_spans(duplicates.withColumn("words", lit(config.min_words)))


def _find_uncovered_anchors(
    paragraphs: DataFrame, removed_spans: DataFrame, scanner: ParagraphScanner
) -> DataFrame:
    """Return each ``anchor`` and its position, unless a single removed span covers all the runs around it."""
    flagged = with_approx_membership(paragraphs, removed_spans, "key")
    anchors = flagged.select("key", "text_words", "maybe_listed", inline("anchors"))
    bin_expr = f"explode(sequence(start div {_PAGE_WORDS}, (end - 1) div {_PAGE_WORDS})) AS page"
    binned_spans = removed_spans.selectExpr("key AS cut", "start", "end", bin_expr)
    is_covered = (
        (col("key") == col("cut"))
        & (expr(f"at div {_PAGE_WORDS}") == col("page"))
        & (greatest(col("at") - scanner.reach, lit(0)) >= col("start"))
        & (least(col("at") + scanner.min_words, "text_words") <= col("end"))
    )
    uncovered = anchors.where("maybe_listed").join(binned_spans, is_covered, "anti")
    return uncovered.unionByName(anchors.where("NOT maybe_listed")).select(
        "key", "anchor", "at"
    )


def _collect_spans_by_key(spans: DataFrame) -> DataFrame:
    return spans.groupBy("key").agg(collect_list(array("start", "end")).alias("cuts"))


def _prefiltered_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_cols: list[str]
) -> DataFrame:
    """Run a selective ``salted_join``, filtering out most unmatched rows before the shuffle."""
    return salted_join(
        with_approx_membership(df, lookup_df, join_key)
        .where("maybe_listed")
        .drop("maybe_listed"),
        lookup_df,
        join_key,
        salt_cols,
    )


def _join_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join candidates to their texts on ``key``, filtering out most unmatched texts before the shuffle."""
    candidates = stage(candidates)
    return (
        with_approx_membership(texts, candidates, "key")
        .where("maybe_listed")
        .join(candidates.hint("merge"), "key")
    )


def _doc_id_nulls_last() -> Column:
    return coalesce("key.doc_id", lit((1 << 63) - 1))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping spans into ``[start, end)`` word ranges."""
    end = col("first_word") + col("words")
    window = Window.partitionBy("key").orderBy("first_word")
    flagged = spans.withColumn(
        "opens", coalesce(lag(end).over(window) < col("first_word"), lit(True))
    )
    numbered = flagged.withColumn("stretch", count_if("opens").over(window))
    merged = numbered.groupBy("key", "stretch").agg(
        F.min("first_word").alias("start"), F.max(end).alias("end")
    )
    return merged.drop("stretch")
