"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns they came with; the last one adds how often each document
goes into the mix.  Between stages the documents are written as Parquet, so a
stage can be run again from its predecessor's table.

Stages accept null and empty texts, repeated rows, repeated ids and empty
tables; columns that an operator adds for its own use don't touch columns of
the same name in the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit import session
from tabfit.llm import decontamination, exact_dedup, mixing, quality, simhash
from tabfit.llm.common import numbered, saved
from tabfit.sources.tables import read


def _numbered(docs: DataFrame, name: str) -> DataFrame:
    """A row number and the whole row as ``document``, so that no column of it can clash with the number."""
    return numbered(docs.select(F.struct("*").alias("document")), name)


def _chosen(rows: DataFrame, decided: DataFrame) -> DataFrame:
    """The documents of the numbered ``rows`` that are marked as kept."""
    return rows.join(decided.where("kept").select("row"), "row", "left_semi").select("document.*")


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    plain = docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("document"))
    return quality.classify(plain, read(spark, data_dir, "labels")).where("accepted").select("document.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    index = exact_dedup.DigestIndex(spark, session.output_path(spark, "digest-index", run_scoped=True))
    rows = _numbered(docs, "distinct-texts")
    return _chosen(rows, exact_dedup.deduplicate(rows.select("row", "document.doc_id", "document.text"), index, row_col="row"))


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    rows = _numbered(docs, "distinct-fingerprints")
    texts = rows.select("row", "document.doc_id", "document.text")
    return _chosen(rows, simhash.near_duplicates(texts, shingle_words=4, radius=4, row_col="row"))


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    plain = docs.select("text", F.struct("*").alias("document"))
    return decontamination.mark_overlaps(plain, read(spark, data_dir, "benchmark")).where("size(overlaps) = 0").select("document.*")


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, with their words (size) and the words taken, repeats counted."""
    return mixing.mix(docs).where("taken > 0")


STAGES = [
    ("quality", good_documents),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_fingerprints),
    ("decontamination", clean_documents),
    ("mixing", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"after-{name}")
    return docs
