"""Cross-validation and bootstrap decompositions against brute-force NumPy
versions that fit and score every fold or replicate row by row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.operators import sampling


@pytest.fixture(scope="module")
def curve(spark):
    # a made-up noisy curve: 150 rows in two series with different shapes, uneven x
    rng = np.random.default_rng(7)
    rows = []
    for sid, n in ((1, 90), (2, 60)):
        x = rng.uniform(-1, 1, n)
        y = (1 / (1 + 25 * x ** 2) if sid == 1 else x ** 3) + rng.normal(0, 0.1, n)
        rows += [(sid, sid * 1000 + i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "series_id bigint, sample_id bigint, x double, y double").repartition(5)


def _design(x, p, mean=None, scale=None):
    X = np.power.outer(x, np.arange(1, p + 1, dtype=float))
    if mean is None:
        mean, scale = X.mean(0), X.std(0)
        scale = np.where(scale > 0, scale, 1.0)
    return (X - mean) / scale, mean, scale


def _weights(spark, train, B):
    ranked = sampling.ranked(train, ["series_id"], "sample_id", "boot_order")
    counts = train.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"))
    w = sampling.bootstrap_rank_counts(spark, counts, ["series_id"], B)
    return w.join(ranked, ["series_id", "rank"]).select("series_id", "replicate", "sample_id", "weight").toPandas()


def _plan_as_run(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_many_tasks_make_the_draws(spark):
    counts = spark.createDataFrame([(1, 50)], "series_id bigint, n bigint")
    draws = sampling.bootstrap_draws(counts, ["series_id"], 40)
    assert draws.count() == 40 * 50
    assert draws.select(F.spark_partition_id()).distinct().count() > 1
