"""Feed definitions. Each definition configures a feed's bronze table, ingestion and reloads."""

import re
from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

# Provenance metadata appended after the feed's columns in every bronze table.
PROVENANCE_COLUMNS = (
    ("_src_file", "string"),
    ("_src_row_number", "bigint"),
    ("_src_file_checksum", "string"),
    ("_src_file_modified", "timestamp_ntz"),
    ("_loaded_at", "timestamp_ltz"),
)

# Composite key that identifies a single load of a source file in bronze.
LOAD_KEY_COLUMNS = ("_src_file", "_loaded_at")

_NAME_PATTERN = re.compile("[a-z][a-z0-9_]*")
_TYPE_PATTERN = re.compile(
    r"string|bigint|boolean|date|timestamp_ntz|decimal\(\d+,\d+\)"
)


@dataclass(frozen=True)
class Feed:
    """A named series of CSV files whose fields map to ``columns`` by position.

    ``columns`` holds (name, Spark SQL type) pairs. If ``member_id`` is set, each file is a full snapshot
    keyed by that column; otherwise, each file contains the events for one business day.
    """

    name: str
    columns: tuple[tuple[str, str], ...]
    member_id: str | None = None

    def __post_init__(self) -> None:
        for name in (self.name, *self.column_names):
            if not _NAME_PATTERN.fullmatch(name):
                raise ValueError(
                    f"{name!r} is not a name of lower-case letters, digits and underscores"
                )
        for name, dtype in self.columns:
            if not _TYPE_PATTERN.fullmatch(dtype):
                raise ValueError(
                    f"{name} cannot be of type {dtype}; the types are {_TYPE_PATTERN.pattern}"
                )
        if len(set(self.column_names)) < len(self.columns):
            raise ValueError(f"The feed {self.name} names a column twice")

    @property
    def is_snapshot(self) -> bool:
        return self.member_id is not None

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def bronze_schema(self) -> StructType:
        return StructType.fromDDL(
            ", ".join(
                f"`{name}` {dtype}" for name, dtype in self.columns + PROVENANCE_COLUMNS
            )
        )

    def with_column(self, name: str, dtype: str) -> "Feed":
        """Return a copy of the feed with the column appended, or the same feed if it already has that column."""
        if (name, dtype) in self.columns:
            return self
        return replace(self, columns=(*self.columns, (name, dtype)))


TRANSACTION = Feed(
    "transaction",
    (
        ("transaction_id", "string"),
        ("event_ts", "timestamp_ntz"),
        ("customer_id", "bigint"),
        ("product_id", "bigint"),
        ("campaign_id", "bigint"),
        ("quantity", "bigint"),
        ("unit_price", "decimal(12,2)"),
        ("unit_cost", "decimal(12,2)"),
        ("discount_pct", "decimal(5,4)"),
        ("gross_amount", "decimal(12,2)"),
        ("net_amount", "decimal(12,2)"),
        ("margin_amount", "decimal(12,2)"),
        ("currency", "string"),
        ("payment_method", "string"),
        ("channel", "string"),
        ("status", "string"),
    ),
)

CUSTOMER = Feed(
    "customer",
    (
        ("customer_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("tier", "string"),
        ("credit_limit", "decimal(12,2)"),
        ("state", "string"),
        ("city", "string"),
        ("postal_code", "string"),
        ("signup_date", "date"),
        ("marketing_opt_in", "boolean"),
        ("is_active", "boolean"),
        ("snapshot_date", "date"),
    ),
    member_id="customer_id",
)

PRODUCT = Feed(
    "product",
    (
        ("product_id", "bigint"),
        ("sku", "string"),
        ("brand", "string"),
        ("category", "string"),
        ("subcategory", "string"),
        ("product_name", "string"),
        ("unit_price", "decimal(12,2)"),
        ("unit_cost", "decimal(12,2)"),
        ("weight_kg", "decimal(10,3)"),
        ("launch_date", "date"),
        ("is_available", "boolean"),
        ("snapshot_date", "date"),
    ),
    member_id="product_id",
)

CAMPAIGN = Feed(
    "campaign",
    (
        ("campaign_id", "bigint"),
        ("campaign_code", "string"),
        ("campaign_name", "string"),
        ("channel", "string"),
        ("budget_aud", "decimal(14,2)"),
        ("discount_pct", "decimal(5,4)"),
        ("start_date", "date"),
        ("is_running", "boolean"),
        ("snapshot_date", "date"),
    ),
    member_id="campaign_id",
)

FEEDS = (TRANSACTION, CUSTOMER, PRODUCT, CAMPAIGN)
SNAPSHOT_FEEDS = (CUSTOMER, PRODUCT, CAMPAIGN)

# Single-record control file delivered alongside each data file. It uses the feed format but is never loaded.
MANIFEST = Feed(
    "manifest",
    (
        ("file_name", "string"),
        ("record_count", "bigint"),
        ("md5", "string"),
        ("business_date", "date"),
        ("feed", "string"),
        ("domain", "string"),
    ),
)
