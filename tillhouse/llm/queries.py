"""Predefined corpus jobs over a directory of exported tables, each a function of ``(spark, data_dir)``.

The tables are ``documents``, ``labels``, ``embeddings`` and ``pages``, stored as ``<name>.parquet``. Each job applies
one operator with its production settings to a full table. Large outputs, such as token ids, are reported as checksums.
Constants ending in ``_SQL`` are DuckDB reference queries that the tests compare results against.
"""

import os
import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
)

from tillhouse.llm.boilerplate import remove_boilerplate_lines
from tillhouse.llm.exact_dedup import ExactDedup
from tillhouse.llm.extraction import Extractor
from tillhouse.llm.mixing import Mixture, mix_sources, round_robin_weights
from tillhouse.llm.packing import Packing, pack_documents
from tillhouse.llm.passages import PassageDedup
from tillhouse.llm.quality import QualityModel, train_quality_model
from tillhouse.llm.search import quantize, top_inner_products
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import SimHashDedup
from tillhouse.sources.storage import escape_glob

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
QUALITY_THRESHOLD = 0.7
EXACT_DEDUP = ExactDedup(keep="largest", fold_case=True)
NEAR_DEDUP = SimHashDedup(shingle_words=3, max_distance=3, seed=42)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported Parquet table by name."""
    return spark.read.parquet(f"{escape_glob(str(data_dir))}/{name}.parquet")


def build_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the classifier on ``labels.quality``, holding out a quarter of the ids."""
    return train_quality_model(
        documents,
        labels.where(~_is_held_out()).select("doc_id", col("quality").alias("label")),
    )


def build_training_mix(documents: DataFrame) -> Mixture:
    """Build a mix with the corpus's word count, using round-robin source weights 5, 2, 1 and at most three epochs."""
    return mix_sources(
        documents,
        round_robin_weights(5, 2, 1),
        share=1.0,
        max_epochs=3,
        shards=NUM_SHARDS,
    )


def build_training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> Packing:
    """Sequences of 2,048 tokens in the vocabulary ``word_bpe_49k.json``, by default from ``$TOKENIZER_DIR``."""
    vocab_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pack_documents(
        documents, vocab_dir / "word_bpe_49k.json", end_id=1, capacity=2048
    )


def build_shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 40 shuffled shards balanced by row count, its stored size and checksum."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document's text."""
    cleaned = remove_boilerplate_lines(
        read_table(spark, data_dir, "documents"), site="source", min_sites=10
    )
    return cleaned.select("doc_id", "text", "removed_lines")


BOILERPLATE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 10 AS removed FROM trimmed
)
SELECT doc_id,
       CASE WHEN text IS NOT NULL
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') END AS text,
       count(*) FILTER (removed)::INTEGER AS removed_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, text
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest id in a group is canonical."""
    return EXACT_DEDUP.groups(read_table(spark, data_dir, "documents"))


EXACT_DEDUP_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label at a 0.7 threshold, and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    scored = build_quality_model(
        documents, read_table(spark, data_dir, "labels")
    ).score(documents)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def extract_main_texts(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Return each page's URL, extracted main text and text length."""
    return extractor.extract(pages).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    cleaned = PassageDedup().remove_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_words", "removed_spans")


def compute_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix uses from each document, with its source's size and target."""
    return build_training_mix(read_table(spark, data_dir, "documents")).usage()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for every fiftieth id, after quantizing to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("embedding")
    )
    return top_inner_products(
        vectors.where(col("vec_id") % 50 == 0), vectors, k=5, exclude_own_id=True
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_zip(query.steps, other.steps) AS factors,
           coalesce(list_sum(list_transform(factors, lambda x: x[1] * x[2])), 0)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def build_packing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""

    @arrow_udf("long")
    def compute_checksums(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            (zlib.crc32(chunk.values.to_numpy().astype("<u4")) for chunk in token_ids),
            pa.int64(),
        )

    chunks = build_training_sequences(read_table(spark, data_dir, "documents")).pieces()
    return chunks.withColumn("ids", compute_checksums("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component at Hamming distance <= 3."""
    groups = NEAR_DEDUP.groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
