"""Errors scored from moments equal errors scored row by row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabfit.plans import linear_models as lm


def test_moment_scores_equal_row_scores(spark, small):
    rows = {(r["series_id"], r["split"]): r for r in lm.regression_metrics(spark, small, degree=5).collect()}
    sweep = lm.degree_sweep(spark, small, max_degree=5).filter(F.col("degree") == 5).collect()
    assert sweep
    for r in sweep:
        tr = rows[(r["series_id"], "train")]
        assert r["n_train"] == tr["n"]
        assert r["train_mse"] == pytest.approx(tr["mse"], rel=1e-7, abs=1e-12)
        if r["n_test"]:
            te = rows[(r["series_id"], "test")]
            assert r["test_mse"] == pytest.approx(te["mse"], rel=1e-7, abs=1e-12)
            assert r["test_r2"] == pytest.approx(te["r2"], rel=1e-6, abs=1e-9)
