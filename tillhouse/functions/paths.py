"""Column expressions for parsing landing paths.

The layout is ``<env>/ecommerce/<feed>/<yyyy-mm-dd>/<name>``. A data file ends in ``.csv`` and may be nested at any
depth under its feed folder. Its manifest has the same path but ends in ``.ctrl``. All matching is case-sensitive.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace, substring_index

from tillhouse.feeds import FEEDS, Feed

DOMAIN = "ecommerce"
DATA_SUFFIX = ".csv"
MANIFEST_SUFFIX = ".ctrl"
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def extract_environment(path: str = "object_path") -> Column:
    """Extract the environment (shop or stage) from the first path segment."""
    return substring_index(path, "/", 1)


def extract_feed_name(
    path: str = "object_path", feeds: Iterable[Feed] = FEEDS
) -> Column:
    """Extract the feed name from the path, or null if it matches none of ``feeds``."""
    return expr(f"nullif(regexp_extract(`{path}`, {_feed_folder_sql(feeds)}), '')")


def is_data_file(path: str = "object_path", feeds: Iterable[Feed] = FEEDS) -> Column:
    """Check whether the object is a data file for one of ``feeds``."""
    return expr(
        f"endswith(`{path}`, '{DATA_SUFFIX}') AND `{path}` RLIKE {_feed_folder_sql(feeds)}"
    )


def is_manifest(path: str = "object_path", feeds: Iterable[Feed] = FEEDS) -> Column:
    """Check whether the object is a manifest (control file) for one of ``feeds``."""
    return expr(
        f"endswith(`{path}`, '{MANIFEST_SUFFIX}') AND `{path}` RLIKE {_feed_folder_sql(feeds)}"
    )


def _feed_folder_sql(feeds: Iterable[Feed]) -> str:
    return f"'^[^/]+/{DOMAIN}/({'|'.join(feed.name for feed in feeds)})/'"


def data_path(path: str = "object_path") -> Column:
    """Return the data file path, which is the join key between a data file and its manifest."""
    return regexp_replace(path, rf"\Q{MANIFEST_SUFFIX}\E\z", DATA_SUFFIX)


def _calendar_date_sql(text_sql: str) -> str:
    # Reject year 0000, which Spark accepts even though it is not a valid calendar year.
    return f"try_cast(regexp_substr({text_sql}, '^(?!0000){DATE_PATTERN}') AS DATE)"


def path_date_sql(path: str = "_src_file") -> str:
    """Return the ``path_date`` expression as a Spark SQL string for use in view definitions."""
    return _calendar_date_sql(f"regexp_substr(`{path}`, '{DATE_PATTERN}')")


def path_date(path: str = "_src_file") -> Column:
    """Parse the first ``yyyy-mm-dd`` anywhere in the path, returning null if it is missing or invalid."""
    return expr(path_date_sql(path))


def extract_folder_date(path: str = "object_path") -> Column:
    """Extract the business date from the folder directly under the feed folder, or null if missing or invalid."""
    folder_sql = (
        f"regexp_extract(`{path}`, '^[^/]+/{DOMAIN}/[^/]+/({DATE_PATTERN})/', 1)"
    )
    return expr(_calendar_date_sql(folder_sql))
