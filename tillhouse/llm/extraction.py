"""Main text extraction from web pages, using a conditional random field to classify HTML blocks."""

from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from tillhouse.llm.crf import LinearChainCRF, fit_crf
from tillhouse.llm.documents import sanitize_text
from tillhouse.llm.frames import (
    bounded_sample,
    collect_bounded_examples,
    get_shuffle_partitions,
    stage,
)
from tillhouse.llm.html_blocks import (
    extract_block_features,
    extract_leaf_blocks,
    find_main_region,
)
from tillhouse.llm.words import Batches
from tillhouse.sources.scratch import short_lived_scratch

_EXAMPLE_SCHEMA = pa.schema(
    {
        "draw": pa.int64(),
        "size": pa.int64(),
        "features": pa.list_(pa.string()),
        "labels": pa.list_(pa.bool_()),
    }
)


@dataclass(frozen=True)
class Extractor:
    """A trained model that labels each leaf block of a page as main text or boilerplate."""

    model: LinearChainCRF

    def main_text(self, html: str) -> str:
        """Return the blocks predicted to be main text, in page order, one per line."""
        blocks = extract_leaf_blocks(html)
        return "\n".join(
            block.text
            for block in compress(
                blocks, self.model.decode(extract_block_features(blocks))
            )
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the main text extracted from each page's full ``html``, without a shuffle.

        Null or empty HTML and boilerplate-only pages produce an empty string. Runtime is linear in page length, even
        for deeply nested or malformed HTML. The result depends only on ``html``, so nulls or duplicates in other
        columns have no effect. An existing ``text`` column is overwritten. Empty input produces empty output.
        """

        @arrow_udf("string")
        def extract_main_text_udf(html_batch: pa.Array) -> pa.Array:
            return pa.array(
                (self.main_text(html.as_py()) for html in html_batch), pa.string()
            )

        return pages.withColumn("text", extract_main_text_udf(sanitize_text("html")))


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 2000,
    max_blocks: int = 100_000,
    max_page_blocks: int = 500,
    penalty: float = 0.3,
    seed: int = 0,
) -> Extractor:
    """Train an extractor on pages with ``html`` and ground-truth main ``text`` (one block per line).

    Training uses a seeded sample of at most ``max_pages`` whole pages, with at most ``max_page_blocks`` blocks per page
    and ``max_blocks`` in total. Executors parse the pages and label their blocks by aligning them with the text. Rows
    with null HTML or text are ignored. With no training examples, the model keeps every block.
    """
    sample = bounded_sample(
        labelled_pages.select("html", "text").dropna(), "html", max_pages, seed
    )
    sample_hash = xxhash64("html", "text", lit(seed)).alias("draw")
    pages = sample.select(
        sample_hash,
        sanitize_text("html").alias("html"),
        sanitize_text("text").alias("text"),
    )
    schema = "draw long, size long, features array<string>, labels array<boolean>"
    with short_lived_scratch():
        repartitioned_df = pages.repartition(get_shuffle_partitions(pages), "draw")
        examples = stage(
            repartitioned_df.mapInArrow(
                partial(_build_training_examples, max_page_blocks), schema
            )
        )
        rows = collect_bounded_examples(examples, max_pages, max_blocks)
    sequences = (
        ([names.split() for names in row.features], row.labels) for row in rows
    )
    return Extractor(fit_crf(sequences, penalty))


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Label pages automatically, returning ``html`` and main ``text`` for those whose markup identifies the content.

    Content is taken from an ``article`` element, falling back to ``main`` or an element named like either. Regions
    marked as boilerplate are excluded.
    """

    def extract_marked_text(html: str) -> str:
        blocks = extract_leaf_blocks(html)
        content_regions = {find_main_region(blocks)} & {"article", "content"}
        return "\n".join(
            block.text for block in blocks if block.element.region in content_regions
        )

    @arrow_udf("string")
    def extract_marked_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_marked_text(html.as_py()) for html in html_batch), pa.string()
        )

    return pages.select(
        "html",
        extract_marked_text_udf.asNondeterministic()(sanitize_text("html")).alias(
            "text"
        ),
    ).where("text != ''")


def _build_training_examples(max_page_blocks: int, batches: Batches) -> Batches:
    for batch in batches:
        examples = []
        for page in batch.to_pylist():
            blocks = extract_leaf_blocks(page["html"])
            if len(blocks) > max_page_blocks:
                continue
            lines = [" ".join(line.split()) for line in page["text"].split("\n")]
            labels = [False] * len(blocks)
            for start, _, count in SequenceMatcher(
                None, [block.text for block in blocks], lines
            ).get_matching_blocks():
                labels[start : start + count] = [True] * count
            features = [" ".join(names) for names in extract_block_features(blocks)]
            examples.append(
                {
                    "draw": page["draw"],
                    "size": len(blocks),
                    "features": features,
                    "labels": labels,
                }
            )
        yield pa.RecordBatch.from_pylist(examples, _EXAMPLE_SCHEMA)
