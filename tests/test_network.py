"""Network gradients and training through Spark: central differences,
metamorphic checks, and learning separated blobs."""

from __future__ import annotations

import numpy as np
import pytest

from tabfit.operators import training
from tabfit.operators import network as nn
from tabfit.operators.training import Config


def _frame(spark, X, Y, parts=3):
    rows = [(i, X[i].tolist(), Y[i].tolist()) for i in range(len(X))]
    return spark.createDataFrame(rows, "row_id bigint, x array<double>, y array<double>").repartition(parts)


def _numeric(net, X, Y, loss, h=1e-6):
    p = net.flat()
    g = np.zeros_like(p)
    for k in range(len(p)):
        up, dn = p.copy(), p.copy()
        up[k] += h
        dn[k] -= h
        lu, _ = nn.loss_sum(loss, nn.forward(net.with_flat(up), X), Y)
        ld, _ = nn.loss_sum(loss, nn.forward(net.with_flat(dn), X), Y)
        g[k] = (lu - ld) / (2 * h)
    return g / len(X)


@pytest.mark.parametrize("sizes,acts,loss,k", [
    ([3, 5, 2], ["sigmoid", "linear"], "mse", None),
    ([4, 6, 1], ["relu", "linear"], "bce_logits", 2),
    ([5, 7, 4], ["leaky_relu", "linear"], "ce_logits", 4),
])
def test_whole_gradient_matches_central_differences(spark, sizes, acts, loss, k):
    rng = np.random.default_rng(11)
    n = 9
    X = rng.normal(size=(n, sizes[0]))
    if loss == "mse":
        Y = rng.normal(size=(n, sizes[-1]))
    elif loss == "bce_logits":
        Y = rng.integers(0, 2, size=(n, 1)).astype(float)
    else:
        Y = np.eye(k)[rng.integers(0, k, size=n)]
    net = nn.init_net(sizes, acts, 3, sd=0.5)
    (cnt, _ls, g), = training.whole_gradient(_frame(spark, X, Y), [net], loss)
    assert cnt == n
    want = _numeric(net, X, Y, loss)
    np.testing.assert_allclose(g / n, want, atol=3e-5, rtol=3e-4)


def test_duplicated_row_leaves_mean_gradient_unchanged(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(1, 3))
    Y = np.eye(4)[[2]]
    net = nn.init_net([3, 6, 4], ["sigmoid", "linear"], 1, sd=0.5)
    (n1, _, g1), = training.whole_gradient(_frame(spark, X, Y, 1), [net], "ce_logits")
    (n2, _, g2), = training.whole_gradient(_frame(spark, np.vstack([X, X]), np.vstack([Y, Y]), 2), [net], "ce_logits")
    np.testing.assert_allclose(g1 / n1, g2 / n2, atol=1e-10)


def test_blobs_are_learnt(spark):
    # made-up data for the test: three separated Gaussian blobs in the plane
    rng = np.random.default_rng(0)
    centres = np.array([[-1.5, -1.5], [1.5, -1.0], [0.0, 1.6]])
    lab = rng.integers(0, 3, size=300)
    X = centres[lab] + rng.normal(0, 0.3, size=(300, 2))
    Y = np.eye(3)[lab]
    net0 = nn.init_net([2, 32, 3], ["relu", "linear"], 6114)
    res = training.train(_frame(spark, X, Y), [net0], [Config("adam", {"lr": 0.01})], "ce_logits", epochs=400, batch_size=300)
    out = nn.forward(res.nets[0], X)
    acc = float((out.argmax(1) == lab).mean())
    loss = nn.loss_sum("ce_logits", out, Y)[0] / len(X)
    assert acc >= 0.97 and loss < 0.05


def test_full_batch_over_many_shards_equals_one_shard(spark):
    rng = np.random.default_rng(2)
    X = rng.normal(size=(60, 3))
    Y = np.column_stack([np.sin(X[:, 0]), X[:, 1] * X[:, 2]])
    net0 = nn.init_net([3, 5, 2], ["sigmoid", "linear"], 4, sd=0.3)
    df = _frame(spark, X, Y, 4)
    cfg = [Config("adam", {"lr": 0.05})]
    one = training.train(df, [net0], cfg, "mse", epochs=6, batch_size=None)
    many = training.train(df, [net0], cfg, "mse", epochs=6, batch_size=None, shards=9)
    np.testing.assert_allclose(one.nets[0].flat(), many.nets[0].flat(), rtol=1e-9, atol=1e-12)
    in_one_task = training.train(df.coalesce(1), [net0], cfg, "mse", epochs=6, batch_size=None)
    np.testing.assert_allclose(one.nets[0].flat(), in_one_task.nets[0].flat(), rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose(one.history["train_cost"], in_one_task.history["train_cost"], rtol=1e-9)


@pytest.mark.parametrize("shards", [1, 3])
def test_last_history_row_is_the_cost_of_the_returned_model(spark, shards):
    rng = np.random.default_rng(4)
    X = rng.normal(size=(90, 3))
    Y = np.column_stack([np.sin(X[:, 0]), X[:, 1] * X[:, 2]])
    net0 = nn.init_net([3, 5, 2], ["sigmoid", "linear"], 4, sd=0.3)
    cfg = Config("adam", {"lr": 0.05}, l2=0.1)
    res = training.train(_frame(spark, X, Y), [net0, net0], [cfg, Config("sgd")], "mse", epochs=4, batch_size=8, shards=shards)
    assert [tuple(r) for r in res.history[["config", "epoch"]].to_numpy()] == [(c, e) for c in (0, 1) for e in range(4)]
    for c, l2 in ((0, 0.1), (1, 0.0)):
        net = res.nets[c]
        want = (nn.loss_sum("mse", nn.forward(net, X), Y)[0] + l2 * sum((w * w).sum() for w in net.W)) / len(X)
        np.testing.assert_allclose(res.history.query("config == @c")["train_cost"].iloc[-1], want, rtol=1e-9)


def test_shards_stay_bounded_as_the_table_grows():
    for rows, width in ((100, 2), (1_000_000, 2), (1_000_000, 794)):
        share = rows / training._shards_for(rows, width)
        assert share <= training.SHARD_ROWS and share * width <= training.SHARD_NUMBERS


def test_many_shards_are_averaged_like_few(spark, monkeypatch):
    rng = np.random.default_rng(5)
    X, Y = rng.normal(size=(120, 2)), rng.normal(size=(120, 1))
    net0 = nn.init_net([2, 4, 1], ["sigmoid", "linear"], 1, sd=0.5)
    df, cfgs = _frame(spark, X, Y), [Config("adam", {"lr": 0.05}), Config("sgd")]
    monkeypatch.setattr(training, "SHARD_ROWS", 20)
    many = training.train(df, [net0, net0], cfgs, "mse", epochs=4, batch_size=8, every=2)
    monkeypatch.setattr(training, "SHARDS", 6)
    few = training.train(df, [net0, net0], cfgs, "mse", epochs=4, batch_size=8, every=2)
    for a, b in zip(many.nets, few.nets):
        np.testing.assert_allclose(a.flat(), b.flat(), rtol=1e-9, atol=1e-12)
    assert many.states[0]["t"] == few.states[0]["t"]
    np.testing.assert_allclose(many.history["train_cost"], few.history["train_cost"], rtol=1e-9)


def test_batches_do_not_depend_on_how_rows_arrive(spark):
    rng = np.random.default_rng(6)
    X, Y = rng.normal(size=(50, 2)), rng.normal(size=(50, 1))
    net0 = nn.init_net([2, 4, 1], ["tanh", "linear"], 1, sd=0.5)
    fit = lambda: training.train(_frame(spark, X, Y), [net0], [Config("sgd", {"lr": 0.1})], "mse", epochs=3, batch_size=12, shuffle=False, shards=1).nets[0].flat()
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    whole = fit()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        cut = fit()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)
    p = net0
    for _ in range(3):
        for at in range(0, 50, 12):
            g = nn.batch_grad(p, X[at:at + 12], Y[at:at + 12], "mse")[1] / len(X[at:at + 12])
            p = p.with_flat(p.flat() - 0.1 * g)
    np.testing.assert_allclose(whole, p.flat(), rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose(cut, p.flat(), rtol=1e-9, atol=1e-12)


def test_stopped_and_resumed_training_equals_one_run(spark):
    rng = np.random.default_rng(7)
    X, Y = rng.normal(size=(40, 2)), rng.normal(size=(40, 1))
    net0 = nn.init_net([2, 4, 1], ["tanh", "linear"], 1, sd=0.5)
    df, cfg = _frame(spark, X, Y), [Config("adam", {"lr": 0.01})]
    whole = training.train(df, [net0], cfg, "mse", epochs=5, batch_size=8)
    half = training.train(df, [net0], cfg, "mse", epochs=2, batch_size=8)
    rest = training.train(df, half.nets, cfg, "mse", epochs=3, batch_size=8, states0=half.states, epoch0=2)
    np.testing.assert_allclose(rest.nets[0].flat(), whole.nets[0].flat(), rtol=1e-12)
    np.testing.assert_allclose(rest.history["train_cost"], whole.history["train_cost"].iloc[2:], rtol=1e-9)


def test_rows_read_again_or_kept_train_the_same(spark, monkeypatch):
    rng = np.random.default_rng(8)
    X, Y = rng.normal(size=(300, 2)), rng.normal(size=(300, 1))
    net0 = nn.init_net([2, 4, 1], ["tanh", "linear"], 1, sd=0.5)
    fit = lambda: training.train(_frame(spark, X, Y), [net0], [Config("adam", {"lr": 0.01})], "mse", epochs=6, batch_size=8, every=3)
    monkeypatch.setattr(training, "HELD", 20)  # several stretches a shard
    kept = fit()
    monkeypatch.setattr(training, "KEPT", 0)
    again = fit()
    np.testing.assert_allclose(kept.nets[0].flat(), again.nets[0].flat(), rtol=1e-12)
    np.testing.assert_allclose(kept.history["train_cost"], again.history["train_cost"], rtol=1e-9)


def test_configurations_trained_together_equal_each_alone(spark, monkeypatch):
    rng = np.random.default_rng(9)
    X, Y = rng.normal(size=(60, 2)), rng.normal(size=(60, 1))
    nets = [nn.init_net([2, k, 1], ["tanh", "linear"], k, sd=0.5) for k in (2, 3, 4, 5, 6)]
    cfgs = [Config(rule) for rule in ("adam", "sgd", "rmsprop", "momentum", "adagrad")]
    monkeypatch.setattr(training, "AT_ONCE", 60)  # groups of one and two, more of them than run at the same time
    fit = lambda own_nets, own_cfgs: training.train(_frame(spark, X, Y), own_nets, own_cfgs, "mse", epochs=3, batch_size=8, every=2)
    together = fit(nets, cfgs)
    for c, (net, cfg) in enumerate(zip(nets, cfgs)):
        alone = fit([net], [cfg])
        np.testing.assert_allclose(together.nets[c].flat(), alone.nets[0].flat(), rtol=1e-12)
        np.testing.assert_allclose(together.history.query("config == @c")["train_cost"], alone.history["train_cost"], rtol=1e-9)
