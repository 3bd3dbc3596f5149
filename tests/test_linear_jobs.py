"""Linear jobs against NumPy on all rows of a series: features, fits, gradient rules, sweeps, comparisons and draws."""

from __future__ import annotations

import numpy as np
import pytest

from tabfit.plans import linear_models, prep

SERIES = (1000, 1001)


@pytest.fixture(scope="module")
def samples(spark, small):
    return prep.split_clean(spark, small).toPandas().sort_values("sample_id")


def standardised(rows, degree, target="y"):
    """z of all rows, and z, centred target and mean target of the training rows."""
    X = np.stack([rows["x"].to_numpy() ** k for k in range(1, degree + 1)], axis=1)
    train = (rows["split"] == "train").to_numpy()
    Z = (X - X[train].mean(0)) / X[train].std(0)
    y = rows[target].to_numpy()
    return Z, Z[train], y[train] - y[train].mean(), y[train].mean()


def test_features_and_predictions(spark, small, samples):
    z = prep.scaler_transform(spark, small, 5).toPandas().set_index("sample_id")["z"]
    back = prep.scaler_inverse(spark, small, 5).toPandas().set_index("sample_id")["features"]
    pred = linear_models.linear_predict(spark, small).toPandas().set_index("sample_id")["pred"]
    diff = linear_models.prediction_diff(spark, small).toPandas().set_index("series_id")
    assert len(z) == len(back) == len(pred) == len(samples) and len(diff) == samples["series_id"].nunique()
    for series in SERIES:
        rows = samples[samples["series_id"] == series]
        Z, Zt, yt, offset = standardised(rows, 5)
        np.testing.assert_allclose(np.stack(z[rows["sample_id"]]), Z, atol=1e-9)
        np.testing.assert_allclose(np.stack(back[rows["sample_id"]]), np.stack([rows["x"] ** k for k in range(1, 6)], 1), atol=1e-9)
        ols = offset + Z @ np.linalg.lstsq(Zt, yt, rcond=None)[0]
        ridge = offset + Z @ np.linalg.solve(Zt.T @ Zt + 1e-3 * np.eye(5), Zt.T @ yt)
        np.testing.assert_allclose(pred[rows["sample_id"]], ols, atol=1e-7)
        gap = np.abs(ols - ridge)
        np.testing.assert_allclose(diff.loc[series, ["n", "l2", "max_abs", "mean_abs"]].astype(float), [len(rows), np.sqrt((gap ** 2).sum()), gap.max(), gap.mean()], rtol=1e-4)


RATES = {"plain": 0.01, "momentum": 0.01, "adagrad": 0.01, "rmsprop": 0.001, "adam": 0.01}


def descend(gradient, rule, steps, lasso=0.0):
    """``steps`` steps of one update rule from zero, without stopping early."""
    eta, theta = RATES[rule], np.zeros(5)
    s = m = v = np.zeros(5)
    for t in range(1, steps + 1):
        g = gradient(theta)
        if rule in ("plain", "momentum"):
            s = eta * g + (0.3 * s if rule == "momentum" else 0)
            move, rate = s, eta
        elif rule == "adagrad":
            v = v + g * g
            rate = eta / (np.sqrt(v) + 1e-7)
            move = rate * g
        elif rule == "rmsprop":
            v = 0.99 * v + 0.01 * g * g
            rate = eta / (np.sqrt(v) + 1e-8)
            move = rate * g
        else:
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            rate = eta / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
            move = rate * m / (1 - 0.9 ** t)
        theta = theta - move
        if lasso:
            theta = np.sign(theta) * np.maximum(np.abs(theta) - rate * lasso, 0)
    return theta


@pytest.mark.parametrize("kind", ["ols", "ridge", "lasso"])
def test_gradient_rules_take_the_same_steps(spark, small, samples, kind):
    found = getattr(linear_models, f"gd_{kind}")(spark, small).toPandas()
    assert len(found) == 5 * samples["series_id"].nunique()
    for series in SERIES:
        Z, Zt, yt, offset = standardised(samples[samples["series_id"] == series], 5)
        n = len(yt)
        gradient = {"ols": lambda t: 2 / n * Zt.T @ (Zt @ t - yt), "ridge": lambda t: 2 * (Zt.T @ (Zt @ t - yt) + t),
                    "lasso": lambda t: Zt.T @ (Zt @ t - yt) / n}[kind]
        for r in found[found["series_id"] == series].itertuples():
            if r.coef is None:
                assert kind == "ridge" and r.status == "diverged"
                continue
            assert 0 < r.iterations <= (50_000 if r.rule == "rmsprop" else 1000)
            # a stop may fall before or after the step that triggers it
            close = [np.abs(descend(gradient, r.rule, r.iterations - k, 1.0 if kind == "lasso" else 0.0) - r.coef).max() for k in (0, 1)]
            # adam divides by the size of the gradient, which magnifies what rounding leaves of a vanishing one
            assert min(close) < (2e-4 if r.rule == "adam" else 1e-5), (series, r.rule, r.iterations, close)
            assert r.train_mse == pytest.approx(((Zt @ r.coef - yt) ** 2).mean(), rel=1e-6)


def test_parameter_differences(spark, small):
    a = linear_models.gd_ols(spark, small).where("rule = 'adam'").toPandas().set_index("series_id")["coef"]
    b = linear_models.ols_fit(spark, small).toPandas().sort_values("term").groupby("series_id")["coef"].apply(np.array)
    got = linear_models.parameter_diff(spark, small).toPandas().set_index("series_id")
    assert set(got.index) == set(a.index) | set(b.index)
    for series, r in got.iterrows():
        gap = np.abs(np.asarray(a[series]) - b[series])
        assert r["n_terms"] == 5 and r["all_close"] == bool((gap <= 1e-3 + 1e-3 * np.abs(b[series])).all())
        np.testing.assert_allclose([r["l2"], r["linf"]], [np.sqrt((gap ** 2).sum()), gap.max()], rtol=1e-5, atol=1e-8)


def test_paths_and_sweeps(spark, small, samples):
    path = linear_models.coefficient_path(spark, small).toPandas()
    rows = samples[samples["series_id"] == 1000]
    for degree in (1, 3, 5):
        _, Zt, yt, _ = standardised(rows, degree)
        coef = path[(path["model"] == "ols") & (path["degree"] == degree)].sort_values("term")["coef"]
        np.testing.assert_allclose(coef, np.linalg.lstsq(Zt, yt, rcond=None)[0], rtol=1e-6, atol=1e-8)
    _, Zt, yt, _ = standardised(rows, 8)
    ridge = path[path["model"] == "ridge"]
    assert ridge["lam"].nunique() == 20
    for lam, fit in ridge.groupby("lam"):
        np.testing.assert_allclose(fit.sort_values("term")["coef"], np.linalg.solve(Zt.T @ Zt + lam * np.eye(8), Zt.T @ yt), rtol=1e-4, atol=1e-6)

    sweep = linear_models.noise_sweep(spark, small).toPandas().set_index(["series_id", "sigma", "degree"])
    assert len(sweep) == 2 * 2 * 15
    rows = samples[samples["series_id"] == 1001]
    Z, Zt, yt, offset = standardised(rows, 4, "y_true")
    error = (offset + Z @ np.linalg.lstsq(Zt, yt, rcond=None)[0] - rows["y_true"]) ** 2
    want = error.groupby(rows["split"]).mean()
    np.testing.assert_allclose(sweep.loc[(1001, 0.0, 4), ["train_mse", "test_mse"]].astype(float), [want["train"], want["test"]], rtol=1e-6)

    grid = linear_models.ridge_grid(spark, small).toPandas().dropna(subset=["test_mse"])
    best = grid.sort_values(["test_mse", "lam", "degree"]).groupby("series_id").first()
    got = linear_models.best_config(spark, small).toPandas().set_index("series_id").sort_index()
    assert got.index.tolist() == best.index.tolist()
    np.testing.assert_allclose(got["test_mse"], best["test_mse"], rtol=1e-9)


def test_draws(spark, small, samples):
    train = set(samples[(samples["series_id"] == 1000) & (samples["split"] == "train")]["sample_id"])
    n = len(train)
    weights = prep.bootstrap_resample(spark, small).toPandas()
    per_replicate = weights.groupby("replicate")["weight"].agg(["sum", "size"])
    assert len(per_replicate) == 100 and (per_replicate["sum"] == n).all() and set(weights["sample_id"]) <= train
    assert per_replicate["size"].mean() / n == pytest.approx(1 - 1 / np.e, abs=0.02)
    # a row's mean weight over 100 replicates scatters by 0.1 around 1
    assert (weights.groupby("sample_id")["weight"].sum() / 100).between(0.5, 1.6).all()
    assert weights.groupby("sample_id")["weight"].sum().var() / 100 == pytest.approx(1, abs=0.4)

    batches = prep.sampled_batches(spark, small).toPandas()
    steps = batches.groupby(["epoch", "step"])["sample_id"].agg(["size", "nunique"])
    assert len(steps) == 10 * (n // 5) and (steps == 5).all(axis=None) and set(batches["sample_id"]) <= train
    again = prep.sampled_batches(spark, small).toPandas()
    assert sorted(map(tuple, again.to_numpy())) == sorted(map(tuple, batches.to_numpy()))
