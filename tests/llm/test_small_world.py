"""Neighbours found in small-world graphs against exact search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tabfit.llm import small_world

DDL = "vec_id long, embedding array<float>, row int, shard string"


def exact(rows, asked, k):
    """{query row: [(distance, id)]} of the k nearest other rows of the same length."""
    ok = [(i, np.array(v, np.float32).astype(float)) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    out = []
    for a, (i, v) in enumerate(ok):
        if asked(i):
            near = sorted((float(np.sqrt(((v - w) ** 2).sum())), j is None, j or 0) for b, (j, w) in enumerate(ok) if a != b and len(w) == len(v))
            out.append((i, [(round(d, 9), None if no_id else j) for d, no_id, j in near[:k]]))
    return sorted(out, key=str)


def found(df, k=10, **options):
    out = {}
    rows = small_world.neighbours(df, k=k, **options).collect()
    for r in sorted(rows, key=lambda r: r["rank"]):
        assert r["rank"] == len(out.setdefault((r["id"], r["row"]), [])) + 1
        out[r["id"], r["row"]].append((round(r["distance"], 9), r["near_id"]))
    return sorted(((i, near) for (i, _), near in out.items()), key=str)


def test_copies_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(6, 8)).round(1).tolist()
    rows = [(i, base[0 if i % 3 else i % 6], i, "x") for i in range(90)]  # two thirds are copies of one vector
    rows += [(5, base[1], 0, None), (None, base[1], 0, None), (None, base[2], 0, None), (100, None, 0, ""), (101, [], 0, ""), (102, [0.0] * 8, 0, ""),
             (103, [float("nan")] * 8, 0, ""), (104, [float("inf")] + [1.0] * 7, 0, ""), (105, [None] + [1.0] * 7, 0, ""),
             (106, [1.0, 2.0], 0, ""), (107, [1.0, 2.5], 0, ""), (108, [3.0], 0, "")]
    want = exact(rows, lambda i: True, 10)
    assert found(spark.createDataFrame(rows, DDL)) == [w for w in want if w[1]]


def test_recall_against_exact_search(spark, monkeypatch):
    """Shards of some 1,500 vectors with two layers above the lowest."""
    monkeypatch.setattr(small_world, "FEWEST", 2)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(10, 32))
    vectors = (centres[rng.integers(0, 10, 3000)] + rng.normal(size=(3000, 32))).astype(np.float32)
    rows = [(i, v.tolist(), 0, "") for i, v in enumerate(vectors)]
    got = dict(found(spark.createDataFrame(rows, DDL), queries=F.col("vec_id") % 30 == 0))
    want = dict(exact(rows, lambda i: i % 30 == 0, 10))
    assert got.keys() == want.keys() and len(got) == 100
    assert np.mean([len(set(got[i]) & set(want[i])) / 10 for i in want]) > 0.95


def test_no_vectors(spark):
    assert small_world.neighbours(spark.createDataFrame([], DDL)).count() == 0
