"""Process multiple environments (shops) in a single job.

Ids can overlap between environments, so ``env`` is part of every key to keep them isolated. There is no
per-environment loop, so a thousand small shops cost no more than one large one.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.operators.deliveries import Silver, build_silver_per_environment
from tillhouse.operators.phrasing import TextGenerator
from tillhouse.operators.quality import count_key_violations
from tillhouse.operators.sales import aggregate_daily_sales
from tillhouse.plans.daily_build import select_models
from tillhouse.plans.gold import (
    update_narrative,
    write_sales_fact,
    write_semantic_model,
)
from tillhouse.plans.loading import load_new_files
from tillhouse.sales_model import SALES
from tillhouse.sources.inline import create_inline_df
from tillhouse.sources.landing import LandingStore
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import (
    DAILY_SALES,
    FACT,
    NARRATIVE,
    SEMANTIC_MODEL,
    Warehouse,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildRequest:
    """Build options. By default, every model is built for every environment.

    ``select`` takes model names; ``+name`` adds upstream dependencies and ``name+`` adds downstream models.
    """

    environments: Collection[str] | None = None
    select: Collection[str] = ()
    full_refresh: bool = False
    phraser: TextGenerator | None = None


def run_environments(
    warehouse: Warehouse, landing: LandingStore, request: BuildRequest = BuildRequest()
) -> DataFrame:
    """Load new landing files, then run ``build_environments``. Rerunning an interrupted job creates no duplicates."""
    load_new_files(warehouse, landing)
    return build_environments(warehouse, request)


def build_environments(
    warehouse: Warehouse, request: BuildRequest = BuildRequest()
) -> DataFrame:
    """Build the requested models and environments, and return key violation counts for each ``env`` that failed.

    Downstream models read the persisted fact table, and unselected tables are left unchanged. The fact table is
    tested whenever it is built. A failing environment gets its new fact rows but keeps its existing aggregate and
    summaries for that run. Environments that were not requested keep their existing rows.
    """
    selected_models = select_models(request.select)
    is_requested = (
        lit(True)
        if request.environments is None
        else col("env").isin(list(request.environments))
    )
    failed_envs_df = create_inline_df(
        warehouse.spark,
        [],
        "env string, row_count bigint, null_keys bigint, repeated_keys bigint",
    )

    def read_retained_rows(model: str) -> DataFrame | None:
        table = warehouse.gold(model)
        if not table.exists or "env" not in table.schema.names:
            return None
        return (
            table.read()
            .where(~is_requested)
            .unionByName(table.read().join(failed_envs_df, "env", "left_semi"))
        )

    def read_valid_facts() -> DataFrame:
        return (
            warehouse.gold(FACT)
            .read()
            .where(is_requested)
            .join(failed_envs_df, "env", "left_anti")
        )

    if FACT in selected_models:
        silver = build_silver_per_environment(
            warehouse.bronze_layer(request.environments)
        )
        fact_df = (
            write_sales_fact(warehouse.gold(FACT), silver, read_retained_rows(FACT))
            .read()
            .where(is_requested)
        )
        write_semantic_model(warehouse.gold(SEMANTIC_MODEL), SALES)
        failed_envs_df = materialize(
            count_key_violations(fact_df, SALES.key, ["env"]).where(
                "null_keys + repeated_keys > 0"
            )
        )
        if first_failure := failed_envs_df.first():
            log.warning(
                "Some environments have null or repeated transaction ids, such as %s",
                first_failure.env,
            )
    if DAILY_SALES in selected_models:
        daily_df = aggregate_daily_sales(read_valid_facts(), ["env"])
        retained_df = read_retained_rows(DAILY_SALES)
        warehouse.gold(DAILY_SALES).overwrite(
            daily_df if retained_df is None else daily_df.unionByName(retained_df)
        )
    if NARRATIVE in selected_models:
        narrative = warehouse.gold(NARRATIVE)
        update_narrative(
            narrative,
            read_valid_facts(),
            request.phraser,
            request.full_refresh,
            ["env"],
            read_retained_rows(NARRATIVE),
        )
    return failed_envs_df


def rebuild_sales(warehouse: Warehouse, silver: Silver) -> DataFrame:
    """Overwrite the fact table and daily aggregate without tests, e.g. after a correction, and return the aggregate."""
    fact_df = write_sales_fact(warehouse.gold(FACT), silver).read()
    return (
        warehouse.gold(DAILY_SALES)
        .overwrite(aggregate_daily_sales(fact_df, silver.scope))
        .read()
    )
