"""Jobs on stored networks against a plain network written out in NumPy."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tabfit.plans import networks

FUNCTIONS = {"sigmoid": lambda z: 1 / (1 + np.exp(-z)), "relu": lambda z: np.maximum(z, 0), "leaky_relu": lambda z: np.where(z > 0, z, 0.01 * z),
             "linear": lambda z: z, "tanh": np.tanh}


def layers(folder, model):
    rows = pd.read_parquet(os.path.join(folder, "net_layers.parquet"))
    rows = rows[rows["model_id"] == model].drop_duplicates("layer").sort_values("layer")
    return [(np.reshape(r.w, (r.fan_in, r.fan_out)).copy(), np.array(r.b, float), r.activation) for r in rows.itertuples()]


def output(net, X):
    for W, b, act in net:
        X = FUNCTIONS[act](X @ W + b)
    return X


def squares(out, Y):
    return ((out - Y) ** 2).mean()


@pytest.fixture(scope="module")
def points(spark, small):
    rows = networks.set_rows(spark, small, "multi_out").toPandas().sort_values("row_id")
    return rows["row_id"].to_numpy(), np.stack(rows["x"]), np.stack(rows["y"])


def slopes(net, X, Y, loss):
    """The gradient by central differences: (layer, kind, i, j) -> slope, where i is 0 for a bias."""
    out = {}
    for k, (W, b, _) in enumerate(net):
        for kind, values in (("w", W), ("b", b)):
            for at in np.ndindex(values.shape):
                old, ends = values[at], []
                for h in (1e-5, -1e-5):
                    values[at] = old + h
                    ends.append(loss(output(net, X), Y))
                values[at] = old
                out[(k, kind, *((0,) * (2 - len(at))), *at)] = (ends[0] - ends[1]) / 2e-5
    return out


def same_slopes(frame, want):
    got = {(r.layer, r.kind, r.i, r.j): r.grad for r in frame.itertuples()}
    assert set(got) == set(want)
    for at, slope in want.items():
        assert got[at] == pytest.approx(slope, abs=3e-5, rel=3e-4), at


def test_predictions_and_cost(spark, small, points):
    ids, X, Y = points
    net = layers(small, 7004)
    pred = networks.mlp_predict(spark, small).where("model_id = 7004").toPandas().set_index("row_id")["output"]
    assert len(pred) == len(ids)
    np.testing.assert_allclose(np.stack(pred[ids]), output(net, X), atol=1e-9)
    plain = networks.mlp_cost(spark, small).where("model_id = 7004").first()
    assert plain.n == len(ids) and plain.loss == plain.cost == pytest.approx(squares(output(net, X), Y), rel=1e-9)


def test_own_activation_and_loss(spark, small, points):
    _, X, Y = points
    net = layers(small, 7004)
    huber = lambda out, Y: np.where(np.abs(out - Y) <= 1, 0.5 * (out - Y) ** 2, np.abs(out - Y) - 0.5).mean()
    found = networks.custom_loss(spark, small).toPandas()
    assert found[found["layer"].isna()]["grad"].tolist() == pytest.approx([huber(output(net, X), Y)])
    same_slopes(found[found["layer"].notna()], slopes(net, X, Y, huber))
    curved = [(W, b, act if k == len(net) - 1 else "tanh") for k, (W, b, act) in enumerate(net)]
    same_slopes(networks.custom_activation(spark, small).toPandas(), slopes(curved, X, Y, squares))


def gradient(net, X, Y):
    """Back-propagation of the mean squared error through sigmoid or linear layers, as [(dW, db)]."""
    seen = [X]
    for layer in net:
        seen.append(output([layer], seen[-1]))
    error, out = 2 * (seen[-1] - Y) / Y.size, []
    for (W, _, act), before, after in reversed(list(zip(net, seen, seen[1:]))):
        error = error * {"sigmoid": after * (1 - after), "linear": 1.0, "relu": after > 0}[act]
        out.append((before.T @ error, error.sum(0)))
        error = error @ W.T
    return out[::-1]


def test_penalties(spark, small, points):
    _, X, Y = points
    B, steps = len(X), 12
    found = networks.mlp_fit_penalized(spark, small, steps=steps).toPandas()
    assert len(found) == 6 * steps
    for (l1, l2, on_bias), costs in found.groupby(["l1", "l2", "on_bias"]):
        net, want = layers(small, 7004), []
        pull = lambda p: (2 * l2 * p + l1 * np.sign(p)) / B
        size = lambda p: l2 * (p ** 2).sum() + l1 * np.abs(p).sum()
        for _ in range(steps):
            net = [(W - 0.1 * (dW + pull(W)), b - 0.1 * (db + on_bias * pull(b)), act) for (W, b, act), (dW, db) in zip(net, gradient(net, X, Y))]
            want.append(squares(output(net, X), Y) + sum(size(W) + on_bias * size(b) for W, b, _ in net) / B)
        np.testing.assert_allclose(costs.sort_values("step")["cost"], want, rtol=1e-8)


def test_update_rules(spark, small, points):
    _, X, Y = points
    steps = 12
    found = networks.mlp_fit_optimizers(spark, small, steps=steps).toPandas()
    assert len(found) == 10 * steps
    for (rule, clip), costs in found.groupby(["rule", "clip"], dropna=False):
        net, want = layers(small, 7004), []
        m = v = 0.0
        for t in range(1, steps + 1):
            g = np.concatenate([np.concatenate([dW.ravel(), db]) for dW, db in gradient(net, X, Y)])
            norm = np.sqrt((g ** 2).sum()) + 1e-12
            g = g * clip / norm if clip == clip and norm > clip else g
            if rule == "sgd":
                move = 0.01 * g
            elif rule == "momentum":
                m = 0.9 * m + 0.01 * g
                move = m
            elif rule == "adagrad":
                v = v + g * g
                move = 0.01 * g / (np.sqrt(v) + 1e-10)
            elif rule == "rmsprop":
                v = 0.9 * v + 0.1 * g * g
                move = 0.001 * g / (np.sqrt(v) + 1e-8)
            else:
                m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
                move = 0.001 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
            at, moved = 0, []
            for W, b, act in net:
                dW, db = move[at:at + W.size].reshape(W.shape), move[at + W.size:at + W.size + b.size]
                moved.append((W - dW, b - db, act))
                at += W.size + b.size
            net = moved
            want.append(squares(output(net, X), Y))
        np.testing.assert_allclose(costs.sort_values("step")["cost"], want, rtol=1e-6)
