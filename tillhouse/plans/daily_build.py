"""The daily build: silver views, the fact table and its data quality tests, then the aggregate and the narrative."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import Refused
from tillhouse.feeds import FEEDS
from tillhouse.operators.deliveries import build_silver_layer
from tillhouse.operators.phrasing import TextGenerator
from tillhouse.operators.quality import count_key_violations
from tillhouse.plans.gold import (
    publish_silver,
    update_narrative,
    write_daily_sales,
    write_sales_fact,
    write_semantic_model,
)
from tillhouse.sales_model import SALES
from tillhouse.sources.inline import create_inline_df
from tillhouse.sources.warehouse import (
    DAILY_SALES,
    FACT,
    NARRATIVE,
    SEMANTIC_MODEL,
    Warehouse,
)

_SILVER_MODELS = tuple(f"silver_{feed.name}" for feed in FEEDS)

# Models in build order, each mapped to its direct and transitive dependencies.
MODEL_DEPENDENCIES = {
    **dict.fromkeys(_SILVER_MODELS, ()),
    FACT: _SILVER_MODELS,
    DAILY_SALES: (*_SILVER_MODELS, FACT),
    NARRATIVE: (*_SILVER_MODELS, FACT),
}


class UnknownModelError(Refused):
    """Raised when a selector does not match any model."""


class BuildStep(NamedTuple):
    """The result of one model (``success`` or ``skipped``) or one test (``pass`` or ``fail``)."""

    node: str
    status: str
    row_count: int | None


@dataclass(frozen=True)
class BuildReport:
    """The per-step results of a build. For a test, ``row_count`` is the number of violations found."""

    steps: list[BuildStep]

    @property
    def failed(self) -> bool:
        return any(step.status == "fail" for step in self.steps)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_inline_df(
            spark, self.steps, "node string, status string, row_count bigint"
        )


def build_gold(
    warehouse: Warehouse,
    selectors: Collection[str] = (),
    full_refresh: bool = False,
    text_generator: TextGenerator | None = None,
    bronze: dict[str, str] | None = None,
) -> BuildReport:
    """Build the selected models (all by default) and publish the semantic model if the fact table passes its tests.

    ``selectors`` takes model names; ``+name`` adds upstream dependencies and ``name+`` adds downstream models.
    ``bronze`` maps each feed to a SQL relation to read instead of the warehouse's own tables, whose silver is
    served by ``open_warehouse``. If the fact table has null or duplicate transaction ids, it is not rolled back,
    but downstream models are skipped and keep their previous tables.
    """
    spark = warehouse.spark
    selected_models = select_models(selectors)
    steps = []
    if selected_models & {*_SILVER_MODELS, FACT}:
        silver = build_silver_layer(_read_bronze(warehouse, bronze))
        for feed, model in zip(FEEDS, _SILVER_MODELS):
            if model in selected_models and bronze:
                publish_silver(spark, feed, bronze[feed.name])
            if model in selected_models:
                steps.append(BuildStep(model, "success", silver.row_counts[feed.name]))
        if FACT in selected_models:
            write_sales_fact(warehouse.gold(FACT), silver)
    if selected_models <= set(_SILVER_MODELS):
        return BuildReport(steps)

    fact_df = warehouse.gold(FACT).read()
    key_stats = count_key_violations(fact_df, SALES.key).first()
    if FACT in selected_models:
        steps.append(BuildStep(FACT, "success", key_stats.row_count))
    for test_name, violation_count in (
        ("not_null", key_stats.null_keys),
        ("unique", key_stats.repeated_keys),
    ):
        steps.append(
            BuildStep(
                f"{test_name}_{SALES.key}",
                "fail" if violation_count else "pass",
                violation_count,
            )
        )
    if BuildReport(steps).failed:
        skipped = [
            BuildStep(model, "skipped", None)
            for model in (DAILY_SALES, NARRATIVE)
            if model in selected_models
        ]
        return BuildReport(steps + skipped)

    if DAILY_SALES in selected_models:
        table = write_daily_sales(warehouse.gold(DAILY_SALES), fact_df)
        steps.append(BuildStep(DAILY_SALES, "success", table.read().count()))
    if NARRATIVE in selected_models:
        table = update_narrative(
            warehouse.gold(NARRATIVE), fact_df, text_generator, full_refresh
        ).table
        steps.append(BuildStep(NARRATIVE, "success", table.read().count()))
    write_semantic_model(warehouse.gold(SEMANTIC_MODEL), SALES)
    return BuildReport(steps)


def _read_bronze(
    warehouse: Warehouse, relations: dict[str, str] | None
) -> dict[str, DataFrame]:
    if relations:
        return {
            feed.name: warehouse.spark.sql(f"SELECT * FROM {relations[feed.name]}")
            for feed in FEEDS
        }
    warehouse.require_one_environment()
    return {feed.name: warehouse.bronze(feed.name).rows() for feed in FEEDS}


def select_models(selectors: Collection[str]) -> set[str]:
    """Resolve ``selectors`` to model names, returning every model if none are given."""
    selected_models = set() if selectors else set(MODEL_DEPENDENCIES)
    for selector in selectors:
        model = selector.strip("+")
        if model not in MODEL_DEPENDENCIES:
            raise UnknownModelError(
                f"Unknown model {model!r}; the models are {', '.join(MODEL_DEPENDENCIES)}"
            )
        selected_models.add(model)
        if selector.startswith("+"):
            selected_models.update(MODEL_DEPENDENCIES[model])
        if selector.endswith("+"):
            selected_models.update(
                name
                for name, dependencies in MODEL_DEPENDENCIES.items()
                if model in dependencies
            )
    return selected_models
