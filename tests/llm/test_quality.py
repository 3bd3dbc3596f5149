"""Quality classifier: accuracy on documents left out of the fit, and shrinkage of sparse sites."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabfit.llm import quality


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    fit_on, held_out = labels.where("doc_id % 4 != 0"), labels.where("doc_id % 4 = 0")
    found = quality.classify(docs, fit_on).join(held_out.select("doc_id", F.col("quality").alias("label")), "doc_id")
    right = {r["label"]: r["right"] for r in found.groupBy("label").agg(F.avg((F.col("accepted").cast("int") == F.col("label")).cast("double")).alias("right")).collect()}
    assert right[1] >= 0.99 and right[0] >= 0.9, right


def test_sparse_sites_stay_near_the_global_rate(spark):
    """Made-up sites: a large bad one, a large good one and one with a single bad document besides the one scored."""
    good, bad = "Plain words in a row make a text that reads well enough. " * 4, "### %%% *** | | $$$ X!! " * 9
    sites = [("bad", bad)] * 300 + [("bad", good)] * 5 + [("good", good)] * 600 + [("tiny", bad), ("tiny", good)]
    docs = spark.createDataFrame([(i, t, s, "p") for i, (s, t) in enumerate(sites)], "doc_id long, text string, source string, lang string")
    labels = docs.select("doc_id", (F.col("text") == good).cast("int").alias("quality"))
    rates = {r["source"]: r["rate"] for r in quality.classify(docs, labels).where(F.col("text") == good).groupBy("source").agg(F.avg("site_rate").alias("rate")).collect()}
    assert rates["bad"] < 0.15 and rates["good"] > 0.95 and rates["bad"] < rates["tiny"] < rates["good"]


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, None), (2, 0), (2, 1), (None, 0)]])
def test_odd_rows(spark, labels):
    docs = spark.createDataFrame([(1, None, None, None, 0), (1, "", "a", None, 0), (None, "x " * 5000, None, "b", 0), (2, "fine", "a", "b", 0), (2, "fine", "a", "b", 0)],
                                 "doc_id long, text string, source string, lang string, quality int")
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    out = quality.classify(docs, labels)
    assert out.count() == 5 and out.where("quality is null or accepted is null").count() == 0
    assert quality.classify(docs.where("false"), labels).count() == 0


def test_two_documents_and_clashing_columns(spark):
    """Few, mostly zero features make Spark keep the fitted weights as a sparse vector."""
    names = ["_p", "_host", "_path", "_n", "_good", "_document", "_own_host", "p"]
    docs = spark.createDataFrame([(1, "a", "s", "en"), (2, "b", "s", "en")], "doc_id long, text string, source string, lang string") \
        .select("*", *[F.lit(n).alias(n) for n in names])
    out = quality.classify(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"))
    assert out.columns == [*docs.columns, "evidence", "site_rate", "quality", "accepted"]
    assert sorted(out.select(docs.columns).collect()) == sorted(docs.collect())
