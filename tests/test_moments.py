"""Moments: constants are exact, and training error never rises with degree."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabfit.operators.fitting import Spec
from tabfit.operators.moments import power_moments, summaries, unpack_root
from tabfit.plans import linear_models as lm


def test_constant_columns_have_no_variance(spark):
    rows = [(1, 0.1, 0.3)] * 7 + [(2, 0.1 * i, 0.7) for i in range(9)]
    out = {r["g"]: r for r in power_moments(spark.createDataFrame(rows, "g int, x double, y double").repartition(3), ["g"], 3).collect()}
    assert not unpack_root(out[1]["root"], 4).any() and out[1]["mean"][0] == 0.1
    assert not unpack_root(out[2]["root"], 4)[:, 3].any() and unpack_root(out[2]["root"], 4)[:, 0].any()


def test_moments_match_numpy(spark):
    x = np.random.default_rng(3).uniform(-2, 3, 200)
    rows = [(1, float(v), float(np.sin(v))) for v in x]
    r = power_moments(spark.createDataFrame(rows, "g int, x double, y double").repartition(5), ["g"], 4).first()
    V = np.column_stack([x, x**2, x**3, x**4, np.sin(x)])
    root = unpack_root(r["root"], 5)
    assert r["n"] == 200 and np.allclose(r["mean"], V.mean(0))
    assert np.allclose(root.T @ root, np.cov(V.T, bias=True))


def test_a_task_hands_on_every_group_once_it_is_complete():
    sizes, read = {1: 3, 2: 7, 3: 2, 4: 4}, []
    g = np.repeat(list(sizes), list(sizes.values()))
    rows = pd.DataFrame({"g": g, "_x": np.linspace(-1, 1, len(g)), "_y": np.cos(g)})

    def batches():
        for start in range(0, len(rows), 4):
            read.append(start)
            yield rows[start:start + 4]

    found = [(int(r.g), int(r.n), len(read)) for part in summaries(batches(), ["g"], 2) for r in part.itertuples()]
    # group, its rows, and the batches read by then
    assert found == [(1, 3, 1), (2, 7, 3), (3, 2, 4), (4, 4, 4)]


def _training_errors(spark, low, high):
    """Rows with a jump in y, and the training error of degrees 1 to 15 on them."""
    x = np.random.default_rng(5).uniform(low, high, 400)
    y = np.where(x > (low + high) / 2, 1.0, 0.0) + 0.1 * np.cos(50 * x)
    d = spark.createDataFrame(list(zip([1] * 400, x.tolist(), y.tolist())), "series_id int, x double, y double").withColumn("split", F.lit("train"))
    specs = [Spec("ols", p) for p in range(1, 16)]
    found = lm.split_metrics(d, lm.fit_grid(d, ["series_id"], specs), ["series_id"], specs).orderBy("model").collect()
    return x, y, np.array([r["train_mse"] for r in found])


@pytest.mark.parametrize("low, high", [(-1, 1), (0, 1), (0, 6.3), (2, 5)])
def test_training_error_never_rises_with_degree(spark, low, high):
    _, y, errors = _training_errors(spark, low, high)
    assert len(errors) == 15 and (np.diff(errors) <= 1e-9 * y.var()).all()


@pytest.mark.parametrize("low, high", [(-1, 1), (0, 1), (0, 6.3)])
def test_training_error_equals_that_of_an_orthogonal_basis(spark, low, high):
    x, y, errors = _training_errors(spark, low, high)
    for p, error in enumerate(errors, 1):
        basis = np.polynomial.chebyshev.chebvander(2 * (x - low) / (high - low) - 1, p)
        left = y - basis @ np.linalg.lstsq(basis, y, rcond=None)[0]
        assert error == pytest.approx((left**2).mean(), rel=1e-5)
