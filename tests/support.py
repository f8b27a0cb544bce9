"""Helpers for building small test inputs and inspecting results. All rows and files are synthetic."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.feeds import CAMPAIGN, CUSTOMER, FEEDS, PRODUCT, TRANSACTION, Feed
from tillhouse.operators.deliveries import Silver, build_silver_layer
from tillhouse.operators.sales import sales_fact
from tillhouse.queries.common import read_reference_sql
from tillhouse.sources.export import SCHEMAS
from tillhouse.sources.inline import create_inline_df
from tillhouse.sources.landing import LandingArchive, LandingFolder
from tillhouse.sources.storage import Folder


def jan(day: int) -> date:
    return date(2026, 1, day)


def at(day: int, hour: int = 0) -> datetime:
    """Return a naive datetime in January 2026."""
    return datetime(2026, 1, day, hour)


def make_landing_path(
    feed: str, day: int | None, name: str = "a.csv", env: str = "shop"
) -> str:
    return f"{env}/ecommerce/{feed}/{jan(day) if day else 'manual'}/{name}"


def make_provenance(
    feed: str, day: int | None = 1, file: str = "a.csv", loaded: int | None = None
) -> dict:
    """Build the provenance columns for a bronze row. The load time defaults to the start of the next day."""
    loaded_at = at(loaded or (day or 1) + 1)
    return {
        "_src_file": make_landing_path(feed, day, file),
        "_src_file_checksum": "made-up",
        "_src_file_modified": loaded_at,
        "_loaded_at": loaded_at.replace(tzinfo=UTC),
    }


def sale(
    transaction_id="t", net="10.00", day=1, file="a.csv", loaded=None, **columns
) -> dict:
    """Build a bronze transaction row, defaulting to a completed web sale at noon on the file date."""
    return {
        "transaction_id": transaction_id,
        "event_ts": at(day or 1, 12),
        "net_amount": net and Decimal(net),
        "margin_amount": Decimal("1.00"),
        "quantity": 1,
        "channel": "web",
        "status": "completed",
        **make_provenance("transaction", day, file, loaded),
        **columns,
    }


def customer(customer_id, day=1, file="a.csv", loaded=None, **columns) -> dict:
    return {
        "customer_id": customer_id,
        **make_provenance("customer", day, file, loaded),
        **columns,
    }


def product(product_id, **columns) -> dict:
    return {"product_id": product_id, **make_provenance("product"), **columns}


def make_bronze_df(spark: SparkSession, feed: Feed, rows: Iterable[dict]) -> DataFrame:
    schema = feed.bronze_schema
    numbered_rows = [
        {"_src_row_number": row_number, **row} for row_number, row in enumerate(rows, 1)
    ]
    return create_inline_df(
        spark,
        [[row.get(name) for name in schema.names] for row in numbered_rows],
        schema,
    )


def make_silver(spark: SparkSession, sales=(), customers=(), products=()) -> Silver:
    rows_by_feed = {
        TRANSACTION: sales,
        CUSTOMER: customers,
        PRODUCT: products,
        CAMPAIGN: (),
    }
    return build_silver_layer(
        {
            feed.name: make_bronze_df(spark, feed, rows)
            for feed, rows in rows_by_feed.items()
        }
    )


def make_fact_df(spark: SparkSession, sales=(), customers=(), products=()) -> DataFrame:
    return sales_fact(make_silver(spark, sales, customers, products))


def make_transaction_line(transaction_id: str, net: str = "10.00", day: int = 1) -> str:
    """Build one CSV record for a transaction file."""
    return f"{transaction_id},{at(day, 12)},1,1,,1,10.00,6.00,0,10.00,{net},4.00,AUD,paypal,web,completed"


def make_landing_archive(
    spark: SparkSession, versions: dict[tuple[str, datetime], Sequence[str]], **options
) -> LandingArchive:
    rows = [
        (*version, line_number, line)
        for version, lines in versions.items()
        for line_number, line in enumerate(lines, 1)
    ]
    return LandingArchive(
        create_inline_df(spark, rows, SCHEMAS["landing_lines"]), **options
    )


def write_test_export(
    output_dir: Path,
    sales=(),
    customers=(),
    products=(),
    versions=None,
    **tables: Sequence[tuple],
) -> str:
    """Write a full export from bronze rows, landing ``versions`` and other ``tables``. Omitted tables are empty."""
    schemas = {name: StructType.fromDDL(columns) for name, columns in SCHEMAS.items()}
    tables["landing_lines"] = [
        (*version, line_number, line)
        for version, lines in (versions or {}).items()
        for line_number, line in enumerate(lines, 1)
    ]
    records = {
        name: [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        for name, schema in schemas.items()
    }
    for feed, rows in {
        TRANSACTION: sales,
        CUSTOMER: customers,
        PRODUCT: products,
        CAMPAIGN: (),
    }.items():
        schemas[f"bronze_{feed.name}"] = feed.bronze_schema
        records[f"bronze_{feed.name}"] = [
            {"_src_row_number": row_number, **row}
            for row_number, row in enumerate(rows, 1)
        ]
    for name, schema in schemas.items():
        pq.write_table(
            pa.Table.from_pylist(records[name], to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class LocalLandingZone:
    """A landing zone on the local filesystem that tests write input files to."""

    def __init__(self, spark: SparkSession, root: Path):
        root.mkdir(parents=True)
        self.root = root
        self.landing = LandingFolder(spark, str(root))

    def write(self, path: str, content: bytes) -> str:
        file = self.root / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        return path

    def deliver(
        self,
        feed: str,
        day: int | None,
        *records: str,
        name: str = "a.csv",
        env: str = "shop",
    ) -> str:
        text = "".join(f"{line}\n" for line in ("header", *records))
        return self.write(make_landing_path(feed, day, name, env), text.encode())


def collect_rows(data: DataFrame | pa.Table, *columns: str) -> list:
    """Collect rows in their existing order as tuples, or as scalars if there is only one column."""
    if isinstance(data, DataFrame):
        data = (data.select(*columns) if columns else data).toArrow()
    values = [data[name].to_pylist() for name in columns or data.column_names]
    return values[0] if len(values) == 1 else list(zip(*values))


def collect_sorted_rows(data: DataFrame | pa.Table, *columns: str) -> list:
    """Return the result of ``collect_rows``, sorted with nulls first."""

    def nulls_first_key(row):
        return [
            (value is not None, value)
            for value in (row if isinstance(row, tuple) else [row])
        ]

    return sorted(collect_rows(data, *columns), key=nulls_first_key)


def run_reference_sql(job, data_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in [*SCHEMAS, *(f"bronze_{feed.name}" for feed in FEEDS)]:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(read_reference_sql(job)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert multiset equality on the columns of ``expected``, rounding doubles to nine decimal places."""

    def to_multiset(table: pa.Table) -> Counter:
        rows = zip(*[table[name].to_pylist() for name in expected.column_names])
        return Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark configuration values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at_commit(path_suffix: str = "", after: bool = False) -> Iterator[None]:
    """Simulate a crash just before (or ``after``) any commit to a table whose path ends with ``path_suffix``."""
    create_text = Folder.create_text

    def commit(self: Folder, name: str, text: str) -> None:
        should_crash = self.uri.endswith(path_suffix)
        if after or not should_crash:
            create_text(self, name, text)
        if should_crash:
            raise Stopped

    with mock.patch.object(Folder, "create_text", commit):
        yield
