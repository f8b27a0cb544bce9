"""Document join keys and helpers for joining results computed without the text back to their documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.llm.frames import make_unique_column_name

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "struct<anonymous: boolean, doc_id: long, text_hash: long>"


def document_key() -> Column:
    """Build a compact join key that distinguishes different texts even when ``doc_id`` is null or duplicated.

    Keys sort by id with nulls last, and are equal only for rows with the same id and text.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def sanitize_text(column: str) -> Column:
    """Make a string column safe to pass to Python by converting null to empty and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only the ``key`` and sanitized ``text`` of each document."""
    return documents.select(
        document_key().alias("key"), sanitize_text("text").alias("text")
    )


def content_hash(df: DataFrame) -> Column:
    """Hash all columns, regardless of type, for use as a deterministic tiebreaker."""
    return xxhash64(struct(*all_columns(df)).cast("string"))


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve correctly."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def join_document_results(
    documents: DataFrame, results: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``results`` (one row per ``key``) as a struct column. Return the DataFrame and that column's name."""
    result_col = make_unique_column_name(documents, "result")
    # Force a sort-merge join instead of a broadcast: results grow with the corpus, and their arrays compress so
    # well that the size on disk is misleading.
    result_structs = results.select(struct("*").alias(result_col)).hint("merge")
    return (
        documents.join(
            result_structs, document_key() == col(result_col)["key"], "left"
        ),
        result_col,
    )


def select_documents_by_key(
    documents: DataFrame, selected_keys: DataFrame, key: Column | None = None
) -> DataFrame:
    """Return one unchanged document per distinct ``key`` in ``selected_keys``, repeated by ``times`` if present.

    The key defaults to ``document_key``. Rows that share a key are deduplicated deterministically. Each task
    shuffles only its first row per key, so no task receives all copies of a heavily duplicated row.
    """
    key_col, times_col, copy_col = (
        make_unique_column_name(documents, name) for name in ("key", "times", "copy")
    )
    repeat_counts = selected_keys.select(
        "key", "times" if "times" in selected_keys.columns else lit(1)
    ).toDF(key_col, times_col)
    # Matching key types let the join reuse the window's partitioning, so texts are shuffled only once.
    keyed_df = documents.withColumn(
        key_col,
        (document_key() if key is None else key).cast(
            selected_keys.schema["key"].dataType
        ),
    )
    window = Window.partitionBy(key_col).orderBy(content_hash(documents.drop("text")))
    deduplicated_df = (
        keyed_df.withColumn(copy_col, row_number().over(window))
        .where(col(copy_col) == 1)
        .join(repeat_counts, key_col)
    )
    return deduplicated_df.withColumn(
        copy_col, explode(sequence(lit(1), times_col))
    ).drop(key_col, times_col, copy_col)
