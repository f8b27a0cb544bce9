"""Build packed training sequences from raw documents: quality filtering, exact and near deduplication, mixing, packing.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of exported tables. Every
stage except the last preserves the input columns, regardless of their names.

All stages handle nulls in any column, texts of any length and empty tables. Null text is treated as empty for scoring
and deduplication, and is excluded from the mix, which is based on word counts. Deduplication keeps one of each set of
duplicate rows and breaks ties by id, ranking null ids last. A null source is treated as a separate source.

    spark-submit --py-files tillhouse.zip --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import queries
from tillhouse.llm.frames import staged
from tillhouse.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and keep the documents that meet the threshold."""
    model = queries.build_quality_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return model.accepted(docs, queries.QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep the document with the largest id in each group."""
    return queries.EXACT_DEDUP.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the document with the smallest id in each cluster."""
    return queries.NEAR_DEDUP.drop_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Each appears zero to three times, with its original id."""
    return queries.build_training_mix(docs).documents()


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed sequence, with its padded ``input_ids`` and the ``doc_ids`` it contains."""
    return queries.build_training_sequences(docs).sequences()


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in shared scratch storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = staged(lambda df, stage_fn=stage_fn: stage_fn(spark, df, sf_dir))(docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
