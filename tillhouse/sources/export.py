"""Reader for the folder of exported ``<name>.parquet`` tables used by the named queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.feeds import FEEDS
from tillhouse.sources.inline import create_inline_df
from tillhouse.sources.landing import LandingArchive
from tillhouse.sources.storage import Folder, escape_glob

# Schemas of the exported tables other than ``bronze_<feed>``.
SCHEMAS = {
    "landing_lines": "object_path string, modified_at timestamp_ntz, line_no bigint, line_text string",
    "landing_notices": (
        "notice_id bigint, object_path string, modified_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "stored_summaries": "order_date date, summary string, generated_at timestamp_ltz",
    "metric_requests": (
        "request_id bigint, metric_term string, group_term string, filter_term string, filter_value string, "
        "question string"
    ),
    "chat_statements": "statement_id bigint, submitted_at timestamp_ntz, sql_text string",
    "chat_questions": "question_id bigint, conversation_id bigint, asked_at timestamp_ntz, question string",
    "folder_arrivals": (
        "arrival_id bigint, arrived_at timestamp_ntz, file_path string, object_path string, modified_at timestamp_ntz"
    ),
}


class Export:
    """Reads each table with its declared schema, from either a single file or a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def path(self, name: str) -> str:
        """Return a table's path, with the folder glob-escaped for Spark readers."""
        return f"{escape_glob(self.folder)}/{name}.parquet"

    def table(self, name: str, missing_ok: bool = False) -> DataFrame:
        """Read a table. With ``missing_ok``, return an empty DataFrame if it was not exported."""
        if missing_ok and not Folder(self.spark, self.folder).exists(f"{name}.parquet"):
            return create_inline_df(self.spark, [], _get_schema(name))
        return self.spark.read.schema(_get_schema(name)).parquet(self.path(name))

    def relation(self, name: str) -> str:
        """Return a table's SQL identifier. Every query re-lists its files, so a view over it stays current."""
        return f"parquet.`{self.path(name).replace('`', '``')}`"

    def stream(self, name: str, bytes_per_batch: int = 64 << 30) -> DataFrame:
        """Read a table as a file stream. Row order is not guaranteed."""
        reader = self.spark.readStream.schema(_get_schema(name)).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        if Folder(self.spark, self.folder).is_folder(f"{name}.parquet"):
            return reader.parquet(self.path(name))
        # The file stream source accepts a directory or a glob pattern, but not a plain file path.
        return reader.parquet(f"{escape_glob(self.folder)}/{{{name}.parquet}}")

    def bronze(
        self, feed_names: Sequence[str] = tuple(feed.name for feed in FEEDS)
    ) -> dict[str, DataFrame]:
        """Return the bronze tables keyed by feed name."""
        return {name: self.table(f"bronze_{name}") for name in feed_names}

    def archive(self) -> LandingArchive:
        """Return the landing archive, which contains every version of each object."""
        return LandingArchive(self.table("landing_lines"))


def _get_schema(name: str) -> StructType | str:
    for feed in FEEDS:
        if name == f"bronze_{feed.name}":
            return feed.bronze_schema
    return SCHEMAS[name]
