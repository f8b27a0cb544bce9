"""Helpers for building and checking small test corpora. All text is synthetic, generated from random letters."""

import random
import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tillhouse.sources.inline import create_inline_df

# Names that collide with the operators' intermediate columns, plus some that need quoting.
COLLIDING_COLUMNS = (
    "key KEY_ result cell before number copy member times uses salt salts draw digest node bucket size start length "
    "label weight origin document chunk a.b `odd`"
).split()


def prose(seed: Hashable, num_words: int) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return create_inline_df(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id long, text string, source string",
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    extra_columns = [lit(f"mine: {name}").alias(name) for name in COLLIDING_COLUMNS]
    return df.select(
        "*",
        *extra_columns,
        create_map(lit("a"), lit(None).cast("int")).alias("attributes"),
    )


def assert_colliding_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == f"mine: {name}" for row in rows for name in COLLIDING_COLUMNS
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(rows: Iterable[dict], *columns: str) -> Counter:
    return Counter(tuple(row[column] for column in columns) for row in rows)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def brute_force_components(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict[Hashable, set]:
    """Map each node to its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
