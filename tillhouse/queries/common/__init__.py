"""What the ready-made jobs share: their inputs, their scratch tables and the text of their plain SQL."""

import inspect
import re
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import FEEDS, SNAPSHOT_FEEDS, TRANSACTION, Feed
from tillhouse.operators.deliveries import Silver, build_silver_layer
from tillhouse.operators.sales import fact_columns, sales_fact
from tillhouse.sources.export import Export
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

# The build that jobs which look back compare with, unless they are given another.
EARLIER_BUILD = datetime(2026, 1, 20, 20, tzinfo=UTC)


def read_silver(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> Silver:
    """The current rows of the exported bronze tables."""
    return build_silver_layer(
        Export(spark, data_dir).bronze([feed.name for feed in feeds])
    )


def read_snapshots(spark: SparkSession, data_dir: str) -> Silver:
    """The current customers, products and campaigns."""
    return read_silver(spark, data_dir, SNAPSHOT_FEEDS)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current transactions."""
    return read_silver(spark, data_dir, [TRANSACTION])[TRANSACTION.name]


def read_fact(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    """The sales fact, unwritten, with only the named snapshot ``attributes``."""
    return sales_fact(read_silver(spark, data_dir), fact_columns(*attributes))


def restore_landing(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> LandingFolder:
    """A new landing folder with the files that the exported store holds now."""
    archive = Export(spark, data_dir).archive()
    return archive.restore(
        create_scratch_folder(spark, "landing"), archive.objects(feeds)
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse in scratch space."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def create_scratch_table(spark: SparkSession, name: str) -> Table:
    """A table in scratch space that does not exist yet."""
    return Table.open(spark, create_scratch_folder(spark, name))


def read_reference_sql(job: Callable) -> str:
    """The DuckDB statement beside a job, preceded by the shared relations in this folder that it reads."""
    shared = {file.stem: file for file in Path(__file__).parent.glob("*.sql")}
    relations: dict[str, str] = {}

    def read(file: Path) -> str:
        text = file.read_text(encoding="utf-8")
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
            if name in shared and name not in relations:
                relations[name] = read(shared[name])
        return text

    statement = read(Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql"))
    if not relations:
        return statement
    definitions = ",\n".join(
        f"{name} AS (\n{text})" for name, text in relations.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"
