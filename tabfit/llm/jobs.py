"""The corpus operators applied to the tables of a data folder, one function per job.

Each takes (spark, data_dir) and returns a DataFrame over all rows and whole
texts of its table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfit import session
from tabfit.llm import decontamination, exact_dedup, license_scan, mixing, personal_data, prefix_trie, quality, repeated_passages, simhash, small_world, warc
from tabfit.llm.common import saved
from tabfit.sources.tables import read


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text: doc_id, keep_id, group_size, kept, text_sha256."""
    index = exact_dedup.DigestIndex(spark, session.output_path(spark, "digest-index", run_scoped=True))
    found = exact_dedup.deduplicate(read(spark, data_dir, "documents"), index)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.mix(read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=4, radius=4)
    return found.select(F.col("id").alias("doc_id"), "fingerprint", "component_id", "kept")


def license_finds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licence texts and notices in the documents."""
    return license_scan.scan(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document from its text and its site, here source and language."""
    found = quality.classify(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return found.select("doc_id", "evidence", "site_rate", "quality", "accepted")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item found in each document."""
    found = decontamination.mark_overlaps(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("overlaps").alias("o")).select(
        "doc_id", F.col("o.item").alias("item_id"), "o.tokens", "o.equal", "o.at")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC and read the archives back.

    Of pages with equal content of at least 1,000 bytes the one with the
    largest id is stored and the others are revisits of it.  Rows that repeat
    a page id get record ids of their own.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = read(spark, data_dir, "pages").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("none")).alias("page"), "page_id", F.col("url").alias("uri"),
        html.alias("payload"), F.sha1(html).alias("digest"))
    # saved, so that a payload with very many copies is joined as two plain shuffles, which Spark can split
    stored = saved(pages.where(F.octet_length("payload") >= 1000).groupBy("digest")
                   .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1"), "stored-pages")
    repeated = saved(pages.select("page", "digest").join(stored, "digest")
                     .select("page", "digest", F.coalesce(F.col("stored").cast("string"), F.lit("none")).alias("stored")).distinct(), "repeated-pages")
    name = lambda page, copy: F.concat_ws(":", F.lit("urn:page"), page, "digest", copy.cast("string"))
    copy = F.row_number().over(Window.partitionBy("page", "digest").orderBy("uri"))
    captures = pages.join(repeated, ["page", "digest"], "left").withColumn("copy", copy).withColumn("record_id", name(F.col("page"), F.col("copy")))
    original = name(F.col("stored"), F.lit(1))
    folder = session.output_path(spark, "page-archives", run_scoped=True)
    warc.write_archives(captures.withColumn("refers_to", F.when(F.col("stored").isNotNull() & (original != F.col("record_id")), original)), folder)

    page_of = lambda record: F.get(F.split(record, ":"), F.lit(2)).try_cast("bigint")
    return warc.read_archives(spark, folder).select(
        page_of(F.col("record_id")).alias("page_id"), F.col("length").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"), F.col("type").alias("record_type"),
        page_of(F.col("refers_to")).alias("refers_to"), "complete")


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, the rules' spans as a digest, and all spans."""
    found = personal_data.find(read(spark, data_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    by_rule = F.filter("spans", lambda s: s["rule"])
    count = lambda kind: F.size(F.filter(by_rule, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(F.col("id").alias("doc_id"), *map(count, personal_data.RULES), F.sha2(written(by_rule), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier documents have."""
    found = repeated_passages.remove_repeats(read(spark, data_dir, "documents"), size=50)
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the conversations' prefix trie, each with a digest of the conversations that end in it.

    The digest reads their ids in ascending order, joined by commas.  A node
    with very many of them passes one task as a stream of rows with 10,000
    ids, since SHA-256 cannot be added up from parts.
    """
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, sha = None, hashlib.sha256()
        for b in batches:
            done = []
            for node, ids in zip(zip(b["conv_id"].to_pylist(), b["depth"].to_pylist()), b["conv_ids"].to_pylist()):
                if node != at:
                    if at is not None:
                        done.append({"conv_id": at[0], "depth": at[1], "ends_sha256": sha.hexdigest()})
                    at, sha = node, hashlib.sha256()
                else:
                    sha.update(b",")
                sha.update(",".join(map(str, ids)).encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if at is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": at[0], "depth": at[1], "ends_sha256": sha.hexdigest()}], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("ends_sha256", pa.string())])
    found = (ends.withColumn("first", F.get("conv_ids", F.lit(0))).repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "first")
             .mapInArrow(digests, "conv_id long, depth int, ends_sha256 string"))
    none = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(found, ["conv_id", "depth"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", none).alias("ends_sha256"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    found = small_world.neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
    return found.select(F.col("id").alias("query_id"), "rank", F.col("near_id").alias("vec_id"), F.col("distance").alias("score"))
