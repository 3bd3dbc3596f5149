"""The stages one after another over documents with planted copies, junk and benchmark passages."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from pyspark.sql import functions as F

RNG = random.Random(4)


def words(n):
    return " ".join("".join(RNG.choice("abcdefghijkl") for _ in range(RNG.randint(2, 8))) for _ in range(n)) + "."


def test_decisions_take_effect(spark, tmp_path):
    item = words(40)
    fine = {i: words(120) for i in range(60)}
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in fine.items()]
    rows += [(100, fine[1], "en", "s1", 1), (1, fine[1], "en", "s1", len(fine[1]))]
    rows += [(101, fine[2].replace(" ", "  "), "en", "s1", 1)]
    rows += [(102, fine[3] + " Tail", "en", "s0", 1), (103, words(60) + " " + item + " " + words(60), "en", "s0", 1)]
    rows += [(200 + i, "### %%% *** | | $$$ X!! " * 9, "en", "s0", 1) for i in range(20)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    names = ["_row", "row", "document", "_document", "_key", "_p", "id"]
    spark.createDataFrame(rows, schema).select("*", *[F.lit(n).alias(n) for n in names]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 200)) for i, *_ in rows], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), "test-stage")
        kept[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
        assert docs.columns[:len(before)] == before
    everything = list(range(60))
    assert kept["quality"] == sorted(everything + [1, 100, 101, 102, 103])
    assert kept["exact_dedup"] == sorted(set(everything) - {2} | {101, 102, 103})
    assert kept["near_dedup"] == sorted(set(everything) - {2} | {101, 103})
    assert kept["decontamination"] == sorted(set(everything) - {2} | {101})
    assert kept["mixing"] and set(kept["mixing"]) <= set(kept["decontamination"])


def test_odd_and_empty_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert corpus_pipeline.run(spark, folder).count() > 100
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).where("false").withColumn("size", corpus_pipeline.F.lit(1))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
