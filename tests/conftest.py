"""Shared fixtures: the Spark session, the sample tables, and an empty landing zone and warehouse."""

import os
from pathlib import Path

import pytest

from tests.support import LocalLandingZone
from tillhouse.session import build_session
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Thousands of tiny jobs run faster with low parallelism, cached codegen and no optimizing JIT compiler.
        "spark.default.parallelism": "3",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a half-hour offset with daylight saving to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    # Allow one retry per task so that tests can inject task failures.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def shop(spark, tmp_path) -> LocalLandingZone:
    return LocalLandingZone(spark, tmp_path / "landing")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table.open(spark, tmp_path / "table")
