"""Publish the files for a range of business days to a landing folder."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.errors import Refused
from tillhouse.feeds import FEEDS, Feed
from tillhouse.functions.paths import extract_folder_date, extract_feed_name
from tillhouse.sources.landing import LandingArchive, LandingFolder
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """The published ``files`` as read back from the folder, and the ``skipped`` (feed, day) pairs with no files."""

    files: DataFrame
    skipped: list[tuple[str, date]]


def publish_days(
    archive: LandingArchive,
    root: str,
    first_day: date,
    last_day: date | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> PublishResult:
    """Copy all files in the date folders from ``first_day`` through ``last_day`` to ``root``, byte for byte.

    Manifests are copied with their data files, and nothing is validated. Republishing a day overwrites it.
    """
    last_day = last_day or first_day
    if last_day < first_day:
        raise Refused(f"The range ends on {last_day}, before it starts on {first_day}")
    key_cols = [
        extract_feed_name(feeds=feeds).alias("feed"),
        extract_folder_date().alias("business_date"),
    ]
    files_df = materialize(
        archive.objects(feeds).where(
            extract_folder_date().between(lit(first_day), lit(last_day))
        )
    )

    folder = LandingFolder(archive.spark, root)
    folder.put(archive.chunks(files_df))

    published_keys = {
        tuple(row) for row in files_df.select(*key_cols).distinct().collect()
    }
    days = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    skipped = [
        (feed.name, day)
        for day in days
        for feed in feeds
        if (feed.name, day) not in published_keys
    ]
    for feed_name, day in skipped:
        log.warning("No %s files for %s; skipped", feed_name, day)
    return PublishResult(
        folder.digests(files_df).select("object_path", *key_cols, "size_bytes", "md5"),
        skipped,
    )
