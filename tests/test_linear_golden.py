"""Closed-form polynomial fits on the 100-point noiseless Runge curve.

x runs over 100 even steps on [-1, 1], y = 1/(1+25x^2), and a fixed 20-row
test set.  Expected test MSE values are the published ridge and lasso grids
for that split (6 decimals).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabfit.operators.fitting import Spec
from tabfit.plans import linear_models as lm

TEST_IDS = [0, 2, 9, 14, 16, 17, 18, 22, 23, 24, 29, 31, 34, 37, 42, 48, 55, 94, 98, 99]
LAMS = [0.0, 1e-5, 1e-4, 1e-3, 1e-2, 1e-1, 1.0, 10.0]

# test MSE by degree, one value per lambda in LAMS (lambda 0 is least squares)
RIDGE = {
    1: [0.075721, 0.075721, 0.075721, 0.075721, 0.075721, 0.075717, 0.075676, 0.075315],
    2: [0.043860, 0.043860, 0.043860, 0.043860, 0.043855, 0.043805, 0.043322, 0.039817],
    4: [0.022971, 0.022971, 0.022969, 0.022957, 0.022837, 0.021738, 0.017231, 0.032731],
    8: [0.010641, 0.010574, 0.009999, 0.006150, 0.006508, 0.011765, 0.016286, 0.026630],
    10: [0.011100, 0.009108, 0.002035, 0.007739, 0.005414, 0.012817, 0.013800, 0.027698],
    13: [0.012414, 0.001846, 0.009382, 0.002417, 0.010112, 0.010003, 0.014160, 0.028663],
    15: [0.012915, 0.005622, 0.006749, 0.005030, 0.011223, 0.007807, 0.016040, 0.029020],
}

LASSO_LAMS = LAMS[1:]
LASSO = {
    1: [0.075719, 0.075700, 0.075512, 0.073769, 0.072478, 0.072478, 0.072478],
    2: [0.043856, 0.043819, 0.043454, 0.040080, 0.037244, 0.072478, 0.072478],
    4: [0.022947, 0.022732, 0.020734, 0.016442, 0.037244, 0.072478, 0.072478],
    8: [0.009453, 0.003526, 0.010362, 0.019969, 0.037244, 0.072478, 0.072478],
    10: [0.002783, 0.006515, 0.010568, 0.019969, 0.037244, 0.072478, 0.072478],
    13: [0.007620, 0.007773, 0.010854, 0.019969, 0.037244, 0.072478, 0.072478],
    15: [0.008173, 0.005797, 0.010993, 0.019969, 0.037244, 0.072478, 0.072478],
}


@pytest.fixture(scope="module")
def runge(spark):
    df = spark.range(100).select(
        F.lit(1).cast("bigint").alias("series_id"),
        F.col("id").alias("sample_id"),
        (F.lit(-1.0) + 2.0 * F.col("id") / 99.0).alias("x"),
    ).withColumn("y", 1.0 / (1.0 + 25.0 * F.col("x") * F.col("x")))
    df = df.withColumn("split", F.when(F.col("sample_id").isin(TEST_IDS), "test").otherwise("train"))
    # several partitions, so that moment merging is exercised
    return df.repartition(7)


def _grid(runge, kind, lams):
    degrees = sorted(RIDGE)
    specs = [Spec(kind, p, float(l)) for p in degrees for l in lams]
    pack = lm.fit_grid(runge, ["series_id"], specs)
    rows = lm.split_metrics(runge, pack, ["series_id"], specs).collect()
    return {(specs[r["model"]].degree, specs[r["model"]].lam): r for r in rows}


def test_ridge_grid_matches_published_table(runge):
    got = _grid(runge, "ridge", LAMS)
    for p, vals in RIDGE.items():
        for lam, want in zip(LAMS, vals):
            r = got[(p, lam)]
            assert r["n_train"] == 80 and r["n_test"] == 20
            assert r["test_mse"] == pytest.approx(want, abs=1e-6), (p, lam)


def test_lasso_grid_matches_published_table(runge):
    got = _grid(runge, "lasso", LASSO_LAMS)
    for p, vals in LASSO.items():
        for lam, want in zip(LASSO_LAMS, vals):
            tol = 1e-6 if lam >= 0.1 else 5e-4
            assert got[(p, lam)]["test_mse"] == pytest.approx(want, abs=tol), (p, lam)


def test_ridge_at_zero_equals_ols(runge):
    specs = [Spec("ols", 6), Spec("ridge", 6, 0.0)]
    pack = lm.fit_grid(runge, ["series_id"], specs)
    rows = {r["model"]: r for r in lm.split_metrics(runge, pack, ["series_id"], specs).collect()}
    assert rows[0]["test_mse"] == pytest.approx(rows[1]["test_mse"], rel=1e-9)


def test_partitioning_does_not_change_fits(runge):
    specs = [Spec("ols", p) for p in range(1, 9)]
    one = lm.split_metrics(runge.coalesce(1), lm.fit_grid(runge.coalesce(1), ["series_id"], specs), ["series_id"], specs)
    many = lm.split_metrics(runge, lm.fit_grid(runge, ["series_id"], specs), ["series_id"], specs)
    a = {r["model"]: r["test_mse"] for r in one.collect()}
    b = {r["model"]: r["test_mse"] for r in many.collect()}
    for m in a:
        assert a[m] == pytest.approx(b[m], rel=1e-9, abs=1e-12)
