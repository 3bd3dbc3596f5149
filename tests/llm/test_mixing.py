"""Source mixing: targets against an iterative allocation, sampled words against the targets."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from tabfit.llm import mixing


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, epochs=2):
    """Share by weight, cut off at the limits, and share the excess again until nothing is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, capped = share * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        part = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if part[s] > epochs * sizes[s]]
        if not over:
            return capped | part
        for s in over:
            capped[s] = epochs * sizes[s]
            left -= capped[s]


def check(rows, docs):
    sizes = {}
    for source, text in docs:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = plain_targets(sizes)
    taken, largest = dict.fromkeys(sizes, 0), dict.fromkeys(sizes, 0)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source"]] += r["taken"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= largest[s] / 2 + 1e-6, s


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_targets_and_taken_words(spark, data_root, which):
    docs = spark.read.parquet(os.path.join(data_root, which, "documents.parquet"))
    rows = mixing.mix(docs).select("doc_id", "source", "size", "source_size", "target", "taken").collect()
    texts = [(r["source"], r["text"]) for r in docs.select("source", "text").collect()]
    assert len(rows) == len(texts)
    # full repeats are taken or left together, so only distinct rows must come within half a document
    if docs.count() == docs.distinct().count():
        check(rows, texts)
    again = mixing.mix(docs.repartition(5)).select("doc_id", "source", "size", "source_size", "target", "taken").collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a", 5), (2, "", None, 5), (3, "x y z", "a", 5), (3, "w " * 4000, None, 5), (None, "q r", "b", 5)],
                                 "doc_id long, text string, source string, target int")
    rows = mixing.mix(docs).collect()
    assert len(rows) == 5
    check([r.asDict() for r in rows], [(r["source"], r["text"]) for r in docs.collect()])
    assert mixing.mix(docs.where("false")).count() == 0
    empty = mixing.mix(docs.where("doc_id < 3")).collect()
    assert [r["taken"] for r in empty] == [0, 0]


def test_better_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.lit("s").alias("source"), (F.col("id") % 2).alias("good"))
    rows = mixing.mix(docs, share=0.5, quality=F.when(F.col("good") == 1, 3.0).otherwise(1.0)).groupBy("good").agg(F.sum("taken").alias("n")).collect()
    taken = {r["good"]: r["n"] for r in rows}
    assert taken[1] > 1.6 * taken[0] and sum(taken.values()) == pytest.approx(4000, abs=2)


@pytest.mark.parametrize("weight", [1.0, 0.1, 1e-6])
def test_slices_stay_small_for_light_documents(spark, weight):
    keys = spark.range(200_000).select((-F.log((F.col("id") + 0.5) / 200_000) / weight).alias("key"))
    slices = keys.groupBy(mixing.key_slice(F.col("key")).alias("slice")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy("slice").collect()
    assert max(s["n"] for s in slices) <= 200_000 / 2.71 / mixing.SLICES + 2
    assert all(a["high"] < b["low"] for a, b in zip(slices, slices[1:]))


def test_clashing_columns(spark):
    names = ["_key", "_source", "_size", "_cut", "_slice", "_document", "key", "whole"]
    docs = spark.createDataFrame([(1, "a b", "s"), (2, "c", None)], "doc_id long, text string, source string").select("*", *[F.lit(n).alias(n) for n in names])
    assert sorted(mixing.mix(docs).select(docs.columns).collect(), key=str) == sorted(docs.collect(), key=str)
