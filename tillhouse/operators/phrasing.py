"""Text generation from computed facts, using a language model if one is configured.

Models are unreliable at arithmetic, so all numbers are precomputed and the model only writes the prose. Its
output is used only if it passes validation; otherwise the text falls back to a template.
"""

import pkgutil
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    concat_ws,
    lit,
    pandas_udf,
    regexp_count,
    transform,
    when,
)

from tillhouse.functions.numbers import magnitude_text, extract_numbers

# Returns one completion per prompt in a batch. It runs on the executors, so it must be picklable.
LanguageModel = Callable[[list[str]], list[str | None]]

MODEL_CONFIG_KEY = "spark.tillhouse.languageModel"

# Matches a full stop, question mark or exclamation mark followed by whitespace and more text.
SENTENCE_BOUNDARY_PATTERN = r"[.!?]\s+(?=\S)"


@dataclass(frozen=True)
class TextGenerator:
    """A language model with its batching settings and an optional override of the job's default instruction."""

    model: LanguageModel
    instruction: str | None = None
    prompts_per_call: int = 16
    parallel_calls: int = 8


def get_configured_text_generator(spark: SparkSession) -> TextGenerator | None:
    """Return a generator for the ``package.module:callable`` set under ``MODEL_CONFIG_KEY``, or None if unset."""
    import_path = spark.conf.get(MODEL_CONFIG_KEY, None)
    return TextGenerator(pkgutil.resolve_name(import_path)) if import_path else None


def generate_text(
    df: DataFrame,
    generator: TextGenerator | None,
    instruction: str,
    facts: Column,
    is_valid: Callable[[Column], Column],
    fallback: Column,
) -> DataFrame:
    """Add ``text``, generated from each row's ``facts``, and ``phrased_by`` (``model`` or ``template``).

    Uses ``fallback`` when there is no model or its output fails ``is_valid``. Materialize the result
    before reusing it, since every evaluation calls the model.
    """
    if generator is None:
        return df.withColumns({"text": fallback, "phrased_by": lit("template")})
    model = generator.model
    prompts_per_call = generator.prompts_per_call

    def complete_prompts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            prompts = batch.tolist()
            responses = (
                model(prompts[start : start + prompts_per_call])
                for start in range(0, len(prompts), prompts_per_call)
            )
            yield pd.Series(
                [
                    text and text.strip()
                    for completions in responses
                    for text in completions
                ],
                dtype=object,
            )

    completion_udf = pandas_udf(complete_prompts, "string").asNondeterministic()
    prompt = concat_ws("\n\n", lit(generator.instruction or instruction), facts)
    draft = col("_draft")
    is_draft_valid = is_valid(draft)
    return (
        df.repartition(generator.parallel_calls)
        .withColumn("_draft", completion_udf(prompt))
        .withColumn("text", when(is_draft_valid, draft).otherwise(fallback))
        .withColumn("phrased_by", when(is_draft_valid, "model").otherwise("template"))
        .drop("_draft")
    )


def count_sentences(text: Column) -> Column:
    """Count the sentences in ``text``."""
    return regexp_count(text, lit(SENTENCE_BOUNDARY_PATTERN)) + 1


def extract_absolute_values(text: Column) -> Column:
    """Extract the absolute value of each number in ``text`` as a canonical string."""
    return transform(extract_numbers(text), magnitude_text)


def contains_only_allowed_numbers(text: Column, allowed_values: Column) -> Column:
    """Check whether the absolute value of every number in ``text`` is in ``allowed_values``."""
    return array_size(array_except(extract_absolute_values(text), allowed_values)) == 0
