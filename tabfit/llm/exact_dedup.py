"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A batch of new
documents is reduced to one row per digest, an anti-join against the index
(merge join on the shared bucketing, so the index is neither shuffled nor
sorted) finds the texts not seen before, and those are appended.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.llm.common import BLANKS, saved, text_of
from tabfit.sources import store


@dataclass
class DigestIndex:
    """The digests of all texts accepted so far, kept under ``path``.

    ``buckets`` counts for a new index only and defaults to the session's
    shuffle partitions; an existing index keeps the number it was made with.
    """

    spark: SparkSession
    path: str
    id_type: str = "bigint"
    buckets: int | None = None

    def __post_init__(self) -> None:
        fs, root, _ = store._fs(self.spark, self.path)
        found = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        made_with = [int(n.removesuffix("-buckets")) for n in found if n.endswith("-buckets")]
        self.buckets = (made_with or [self.buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))])[0]
        self.name = "digest_index_" + hashlib.sha1(self.path.encode()).hexdigest()[:16]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id {self.id_type}, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{self.path.rstrip('/')}/{self.buckets}-buckets'")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        (rows.select("digest", "keep_id", "batch").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name))


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text",
                row_col: str | None = None, batch: str | None = None) -> DataFrame:
    """Decide for every row of ``docs`` whether its text is new, and record the new ones in ``index``.

    Texts are equal when they are identical without their blanks (null counts
    as empty).  Of equal texts in the batch the longest original stays, then
    the smallest id (null ids last), then the first of repeated rows.  Texts
    that the index already holds are all dropped in favour of the document
    recorded there.

    ``batch`` names this batch in the index.  A job that may be stopped and
    repeated gives the same name each time: texts that an earlier attempt has
    recorded then still count as this batch's own and are kept.  Without a
    name every call is a batch of its own.

    Returns one row per input row: ``row`` (``row_col``, or a number given
    here), ``id``, ``keep_id`` (id of the document that stays), ``group_size``
    (rows of this batch with the text), ``kept`` and ``digest``.  No rows in,
    no rows out.  Other columns of ``docs`` are not read.
    """
    text = text_of(text_col)
    rows = saved(docs.select(
        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
        F.col(id_col).alias("id"),
        F.unhex(F.sha2(F.translate(text, BLANKS, ""), 256)).alias("digest"),
        F.length(text).alias("n_chars"),
    ), "text-digests")
    batch = batch or uuid.uuid4().hex
    # saved, since Spark would otherwise move the joins below the grouping, where copies are still many rows
    elected = saved(rows.groupBy("digest").agg(
        F.min(F.struct((-F.col("n_chars")).alias("rank"), F.col("id").isNull().alias("no_id"), "id", "row")).alias("best"),
        F.count("*").alias("group_size")), "elected-texts")
    index.append(elected.join(index.read().hint("merge"), "digest", "left_anti")
                 .select("digest", F.col("best.id").alias("keep_id"), F.lit(batch).alias("batch")))
    # saved, so that a text with very many copies is joined as two plain shuffles, which Spark can split
    groups = saved(elected.join(index.read().hint("merge"), "digest").select(
        "digest", "keep_id", "group_size", F.when(F.col("batch") == F.lit(batch), F.col("best.row")).alias("kept_row")), "text-groups")
    return rows.join(groups, "digest").select(
        "row", "id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("kept_row"), F.lit(False)).alias("kept"), "digest")
