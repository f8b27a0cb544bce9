"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations."""

import string
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftrightunsigned,
    translate,
    xxhash64,
)

from tillhouse.llm.documents import document_key, select_documents_by_key
from tillhouse.llm.frames import (
    salted_join,
    get_shuffle_partitions,
    stage,
    staged,
    with_approx_membership,
)


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicates documents with identical text, retaining the smallest or largest id according to ``keep``.

    Each document becomes an entry with a 64-bit digest, a verification value (``witness``) and an id. Entries are
    hash-partitioned into ``lanes`` and sorted into runs. At each level of a binomial tree, every ``fan_in`` lanes are
    merged into the first of them, retaining one id per text. Each digest partition has its own tree, so the root
    level is as parallel as the leaves. A text takes one entry per run, however many duplicates it has.

    To guard against hash collisions, entries merge only if ``witness`` also matches, at every level. By default it is
    the full text, included only for entries that share a digest. With ``verify="sha256"`` it is the SHA-256 hash
    instead, and no text is shuffled.

    ``fold_case`` ignores ASCII case. Null text equals the empty string, and there is no length limit. A null id is
    retained only if its group has no non-null id. Identical rows are reduced to one. Other columns are ignored,
    regardless of their names. Empty input produces empty output.
    """

    keep: Literal["smallest", "largest"] = "smallest"
    fold_case: bool = False
    verify: Literal["text", "sha256"] = "text"
    lanes: int = 8
    fan_in: int = 2
    digest_bits: int = 64

    def __post_init__(self):
        if self.keep not in ("smallest", "largest") or self.verify not in (
            "text",
            "sha256",
        ):
            raise ValueError(
                "Keep the 'smallest' or 'largest' id, and verify by 'text' or 'sha256'"
            )
        if self.lanes < 1 or self.fan_in < 2 or not 1 <= self.digest_bits <= 64:
            raise ValueError(
                "A tree needs a lane, a fan-in of two or more, and digests of 1 to 64 bits"
            )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``kept`` and ``text_sha256``, with its group's ``keep_id`` and ``group_size``."""
        # A materialised row id distinguishes identical rows, so the tree can pick one without gathering them all.
        unique_key = col("key").withField("row", monotonically_increasing_id())
        entries = stage(self._entries(documents).withColumn("key", unique_key))
        roots = stage(self.merge_runs(entries))
        members = salted_join(entries, roots, "digest", ["key"], also=["witness"])
        return members.select(
            "key.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            col("uses").alias("group_size"),
            (col("key") == col("keeper")).alias("kept"),
            "text_sha256",
        )

    def drop_copies(self, documents: DataFrame) -> DataFrame:
        """Drop duplicates and return the retained documents unchanged."""

        @staged
        def find_retained_keys(df: DataFrame) -> DataFrame:
            return self.merge_runs(self._entries(df)).select(col("keeper").alias("key"))

        return select_documents_by_key(documents, find_retained_keys(documents))

    def merge_runs(self, entries: DataFrame) -> DataFrame:
        """Tree-merge entries into a retained key (``keeper``) and count (``uses``) per ``digest`` and ``witness``."""
        leaves = entries.select(
            pmod("digest", lit(8 * get_shuffle_partitions(entries))).alias("tree"),
            pmod(xxhash64("key"), lit(self.lanes)).alias("lane"),
            "digest",
            "witness",
            col("key").alias("keeper"),
            lit(1).alias("uses"),
        )
        runs, stride = self._merge(leaves), 1
        while stride < self.lanes:
            stride *= self.fan_in
            target_lane = col("lane") - col("lane") % stride
            runs = self._merge(
                runs.withColumn("lane", target_lane).repartition("tree", "lane")
            )
        return runs.drop("tree", "lane")

    def _merge(self, runs: DataFrame) -> DataFrame:
        """Merge duplicate entries within each tree and lane.

        Spark uses sort-based aggregation for structs, so this is one streaming, spillable pass producing a sorted run.
        """
        retained_key = F.min("keeper")
        if self.keep == "largest":
            retained_key = max_by("keeper", col("keeper").dropFields("anonymous"))
        grouped = runs.groupBy("tree", "lane", "digest", "witness")
        return grouped.agg(retained_key.alias("keeper"), F.sum("uses").alias("uses"))

    def _entries(self, documents: DataFrame) -> DataFrame:
        texts = documents.select(
            document_key().alias("key"), self._normalised().alias("text")
        )
        texts = texts.withColumn(
            "digest", shiftrightunsigned(xxhash64("text"), 64 - self.digest_bits)
        )
        sha256 = sha2("text", 256).alias("text_sha256")
        if self.verify == "sha256":
            return texts.select("key", "digest", sha256.alias("witness"), sha256)

        duplicate_digests = stage(
            texts.groupBy("digest").agg(count("*").alias("uses")).where("uses > 1")
        )
        candidate_text = expr("if(maybe_listed, text, '') AS text")
        pruned_df = with_approx_membership(texts, duplicate_digests, "digest").select(
            "key", "digest", candidate_text, sha256
        )
        entries = salted_join(pruned_df, duplicate_digests, "digest", ["key"], "left")
        return entries.selectExpr(
            "key", "digest", "nvl2(uses, text, '') AS witness", "text_sha256"
        )

    def _normalised(self) -> Column:
        text = coalesce("text", lit(""))
        return (
            translate(text, string.ascii_uppercase, string.ascii_lowercase)
            if self.fold_case
            else text
        )
