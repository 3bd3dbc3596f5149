"""Image, feature-vector and neural-network jobs."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from tabfit import session
from tabfit.functions import activations as act
from tabfit.functions import hashing, losses
from tabfit.operators import metrics, training
from tabfit.operators import network as nn
from tabfit.operators.training import Config
from tabfit.plans import common
from tabfit.sources import features, images, networks, store, tables

# Stored models and the data each one scores.
IMAGE_MODEL = 7001
SET_MODELS = {7002: "blobs", 7003: "parabola", 7004: "multi_out", 7005: "wide", 7006: "binary"}
SET_LOSS = {"blobs": "ce_logits", "parabola": "mse", "multi_out": "mse", "wide": "ce_logits", "binary": "bce_logits"}
N_CLASSES = 10
SEED = 6114


# ------------------------------------------------------------------ inputs

def image_rows(spark: SparkSession, data_dir: str, also: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    imgs = tables.read(spark, data_dir, "image_samples", ["image_id", "image", "label", "split", "upload_batch", *also])
    names = tables.read(spark, data_dir, "class_names")
    return images.ingest(imgs, names, also)


def image_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate images and write the feature table and the quarantine table."""
    feats, bad = image_rows(spark, data_dir)
    base = out_dir or common.results_path(spark, "images", data_dir)
    store.write_version(bad, f"{base}/image_quarantine")
    store.write_version(feats, f"{base}/image_features")
    return store.read_current(spark, f"{base}/image_features")


def image_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rejected images with their reasons to the quarantine table and return it."""
    return common.keep(image_rows(spark, data_dir)[1], "image_quarantine", data_dir, out_dir)


def points(spark: SparkSession, data_dir: str, set_name: str | None = None) -> DataFrame:
    p = features.clean_points(tables.read(spark, data_dir, "feature_points"))
    return p if set_name is None else p.filter(F.col("set_name") == set_name)


def feature_points_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return points(spark, data_dir)


def stored_net(spark: SparkSession, data_dir: str, model_id: int) -> nn.Net:
    return networks.load_net(tables.read(spark, data_dir, "net_layers"), model_id)


def set_rows(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    """Training rows (row_id, x, y, label) of a feature set; y one-hot for class sets."""
    p = points(spark, data_dir, set_name)
    k = {"blobs": 3, "wide": N_CLASSES, "binary": None}.get(set_name)
    if set_name in ("parabola", "multi_out"):
        y = F.col("target")
    elif set_name == "binary":
        y = F.array(F.col("label").cast("double"))
    else:
        y = act.one_hot(F.col("label"), k)
    return p.select(F.col("point_id").alias("row_id"), F.col("features").alias("x"), y.alias("y"), "label")


def image_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, _bad = image_rows(spark, data_dir)
    return feats.select(F.col("image_id").alias("row_id"), F.col("features").alias("x"),
                        act.one_hot(F.col("label"), N_CLASSES).alias("y"), "label", "split")


# ------------------------------------------------------------------ element-wise functions

def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, _ = image_rows(spark, data_dir)
    return feats.select("image_id", "label", act.one_hot(F.col("label"), N_CLASSES).alias("one_hot"))


def argmax_class(spark: SparkSession, data_dir: str) -> DataFrame:
    p = points(spark, data_dir, "wide")
    return p.select("point_id", "label", act.argmax(F.slice("features", 1, N_CLASSES)).alias("pred"))


def softmax_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = points(spark, data_dir, "wide")
    return p.select("point_id", act.softmax(F.slice("features", 1, N_CLASSES)).alias("probs"))


def activation_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    p = points(spark, data_dir).select("point_id", F.posexplode("features").alias("pos", "z"))
    z = F.col("z")
    return p.select(
        "point_id", F.col("pos").cast("int").alias("pos"), "z",
        act.relu(z).alias("relu"), act.relu_d(z).alias("relu_d"),
        act.leaky_relu(z).alias("leaky"), act.leaky_relu_d(z).alias("leaky_d"),
        act.sigmoid(z).alias("sigmoid"), act.sigmoid_d(z).alias("sigmoid_d"),
        act.soft_threshold(z, 0.5).alias("soft"),
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, _ = image_rows(spark, data_dir)
    names = tables.read(spark, data_dir, "class_names")
    return metrics.class_counts(feats, names, ["train", "test"], N_CLASSES)


def first_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, _ = image_rows(spark, data_dir)
    tr = feats.filter(F.col("split") == "train")
    g = tr.groupBy("label").agg(F.min_by(F.struct("image_id", "name", "features"), F.col("image_id")).alias("r"))
    return g.select("label", "r.name", "r.image_id", "r.features")


# ------------------------------------------------------------------ scoring with stored weights

def _scored_set(spark, data_dir, model_id, set_name):
    net = stored_net(spark, data_dir, model_id)
    p = points(spark, data_dir, set_name).select(F.col("point_id").alias("row_id"), F.col("features").alias("x"), "label", "target")
    return training.score(p, net)


def _scored_images(spark, data_dir, split: str | None = "test"):
    net = stored_net(spark, data_dir, IMAGE_MODEL)
    feats, _ = image_rows(spark, data_dir)
    if split:
        feats = feats.filter(F.col("split") == split)
    rows = feats.select(F.col("image_id").alias("row_id"), F.col("features").alias("x"), "label", "split")
    return training.score(rows, net)


def mlp_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored model scores its data, layer by layer."""
    parts = [_scored_images(spark, data_dir, None).select(F.lit(IMAGE_MODEL).cast("bigint").alias("model_id"), "row_id", "output")]
    for mid, set_name in SET_MODELS.items():
        parts.append(_scored_set(spark, data_dir, mid, set_name).select(F.lit(mid).cast("bigint").alias("model_id"), "row_id", "output"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("output").isNotNull())


def binary_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored_set(spark, data_dir, 7006, "binary").filter(F.col("output").isNotNull())
    z = F.element_at("output", 1)
    y = F.col("label").cast("double")
    return s.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(losses.bce_logits(z, y)).alias("bce_logits"),
        F.avg(losses.bce_prob(act.sigmoid(z), y)).alias("bce"),
        F.avg(((z > 0) == (F.col("label") == 1)).cast("double")).alias("accuracy"),
    )


def multiclass_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored_set(spark, data_dir, 7005, "wide").filter(F.col("output").isNotNull())
    o, c = F.col("output"), F.col("label")
    return s.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(losses.ce_logits(o, c)).alias("ce_logits"),
        F.avg(losses.ce_prob(o, c)).alias("ce"),
        F.avg((act.argmax(o) == c).cast("double")).alias("accuracy"),
    )


def _image_preds(spark, data_dir):
    s = _scored_images(spark, data_dir, "test").filter(F.col("output").isNotNull())
    return s.select("row_id", "label", act.argmax(F.col("output")).alias("pred"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion(_image_preds(spark, data_dir), N_CLASSES)


def confusion_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_shares(confusion_matrix(spark, data_dir))


def macro_prf(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.macro_prf(_image_preds(spark, data_dir))


# ------------------------------------------------------------------ cost and gradient of stored weights

def _grad_rows(spark: SparkSession, net: nn.Net, g: np.ndarray, model_id: int | None):
    rows = []
    o = 0
    for k, (w, b) in enumerate(zip(net.W, net.b)):
        fi, fo = w.shape
        gw = g[o:o + w.size].reshape(fi, fo); o += w.size
        gb = g[o:o + b.size]; o += b.size
        for i in range(fi):
            for j in range(fo):
                rows.append((model_id, k, "w", i, j, float(gw[i, j])))
        for j in range(fo):
            rows.append((model_id, k, "b", 0, j, float(gb[j])))
    return rows


GRAD_SCHEMA = "model_id bigint, layer int, kind string, i int, j int, grad double"


def _model_rows(spark, data_dir, model_id):
    set_name = SET_MODELS[model_id]
    return set_rows(spark, data_dir, set_name), SET_LOSS[set_name]


def _cost_and_grad(spark, data_dir, model_id, l1, l2, on_bias, want_grad=True, net=None, loss=None):
    net = net or stored_net(spark, data_dir, model_id)
    rows, default_loss = _model_rows(spark, data_dir, model_id)
    loss = loss or default_loss
    rows = rows.filter(F.size("x") == net.W[0].shape[0])
    (n, ls, g), = training.whole_gradient(rows, [net], loss, want_grad)
    mask = net.weight_mask(on_bias)
    pen_v, pen_g = nn.penalty(net.flat(), mask, l1, l2, max(n, 1))
    return net, n, ls / max(n, 1), ls / max(n, 1) + pen_v, (g / max(n, 1) + pen_g) if want_grad else None


def mlp_cost(spark: SparkSession, data_dir: str, l1: float = 0.0, l2: float = 0.0, on_bias: bool = False) -> DataFrame:
    """Loss and penalised cost of each stored model over its whole data set."""
    out = []
    for mid in SET_MODELS:
        _net, n, loss_v, cost, _g = _cost_and_grad(spark, data_dir, mid, l1, l2, on_bias, want_grad=False)
        out.append((mid, n, float(loss_v), float(cost)))
    return spark.createDataFrame(out, "model_id bigint, n bigint, loss double, cost double")


def mlp_gradient(spark: SparkSession, data_dir: str, l1: float = 0.0, l2: float = 0.0, on_bias: bool = False) -> DataFrame:
    """Exact gradient of each stored model's whole-data cost, one row per parameter."""
    rows = []
    for mid in SET_MODELS:
        net, _n, _l, _c, g = _cost_and_grad(spark, data_dir, mid, l1, l2, on_bias)
        rows += _grad_rows(spark, net, g, mid)
    return spark.createDataFrame(rows, GRAD_SCHEMA)


def custom_activation(spark: SparkSession, data_dir: str, funcs=None) -> DataFrame:
    """Gradient of model 7004 whose hidden layers use caller-supplied (f, f') pairs (default tanh)."""
    base = stored_net(spark, data_dir, 7004)
    funcs = funcs or [(np.tanh, lambda z: 1.0 - np.tanh(z) ** 2)]
    acts = list(base.acts)
    for k in range(len(acts) - 1):
        acts[k] = funcs[min(k, len(funcs) - 1)]
    net = nn.Net(base.W, base.b, acts)
    net, _n, _l, _c, g = _cost_and_grad(spark, data_dir, 7004, 0.0, 0.0, False, net=net)
    rows = [r[1:] for r in _grad_rows(spark, net, g, None)]
    return spark.createDataFrame(rows, "layer int, kind string, i int, j int, grad double")


def huber(delta: float = 1.0):
    """Huber loss (mean over elements) and its derivative."""
    def f(out, y):
        d = out - y
        a = np.abs(d)
        return float(np.where(a <= delta, 0.5 * d * d, delta * (a - 0.5 * delta)).mean())

    def df(out, y):
        d = out - y
        return np.where(np.abs(d) <= delta, d, delta * np.sign(d)) / d.size
    return f, df


def custom_loss(spark: SparkSession, data_dir: str, loss=None) -> DataFrame:
    """Loss (row with layer null) and gradient of model 7004 under a caller-supplied loss (default Huber 1)."""
    loss = loss or huber(1.0)
    net, _n, loss_v, _c, g = _cost_and_grad(spark, data_dir, 7004, 0.0, 0.0, False, loss=loss)
    rows = [(None, None, None, None, float(loss_v))] + [r[1:] for r in _grad_rows(spark, net, g, None)]
    return spark.createDataFrame(rows, "layer int, kind string, i int, j int, grad double")


# ------------------------------------------------------------------ full-batch training of stored weights

def _full_batch(spark, data_dir, cfgs, steps, model_id=7004, states0=None, nets0=None, epoch0=0):
    rows, loss = _model_rows(spark, data_dir, model_id)
    base = stored_net(spark, data_dir, model_id)
    rows = rows.filter(F.size("x") == base.W[0].shape[0])
    nets0 = nets0 or [base] * len(cfgs)
    return training.train(rows, nets0, cfgs, loss, epochs=steps, batch_size=None, states0=states0, epoch0=epoch0)


def mlp_fit_full_batch(spark: SparkSession, data_dir: str, steps: int = 200, lr: float = 0.1, grad_tol: float = 1e-8,
                       out_dir: str | None = None) -> DataFrame:
    res = _full_batch(spark, data_dir, [Config("sgd", {"lr": lr}, grad_tol=grad_tol)], steps)
    path = out_dir or common.results_path(spark, "mlp_full_batch_model", data_dir)
    store.write_version(spark.createDataFrame(networks.net_rows(res.nets[0], 7004), networks.LAYER_SCHEMA), path)
    h = res.history
    return spark.createDataFrame([(int(e) + 1, float(c)) for e, c in zip(h["epoch"], h["train_cost"])], "step bigint, cost double")


PENALTY_GRID = [(0.0, 0.01), (0.01, 0.0), (0.01, 0.01)]


def mlp_fit_penalized(spark: SparkSession, data_dir: str, steps: int = 200, lr: float = 0.1) -> DataFrame:
    combos = [(l1, l2, ob) for (l1, l2) in PENALTY_GRID for ob in (False, True)]
    cfgs = [Config("sgd", {"lr": lr}, l1=l1, l2=l2, on_bias=ob) for l1, l2, ob in combos]
    h = _full_batch(spark, data_dir, cfgs, steps).history
    rows = [(combos[int(c)][0], combos[int(c)][1], combos[int(c)][2], int(e) + 1, float(v))
            for c, e, v in zip(h["config"], h["epoch"], h["train_cost"])]
    return spark.createDataFrame(rows, "l1 double, l2 double, on_bias boolean, step bigint, cost double")


OPTIMIZER_LR = {"sgd": 0.01, "momentum": 0.01, "adagrad": 0.01, "rmsprop": 0.001, "adam": 0.001}


def mlp_fit_optimizers(spark: SparkSession, data_dir: str, steps: int = 200) -> DataFrame:
    combos = [(r, c) for r in OPTIMIZER_LR for c in (None, 1.0)]
    cfgs = [Config(r, {"lr": OPTIMIZER_LR[r]}, clip=c) for r, c in combos]
    h = _full_batch(spark, data_dir, cfgs, steps).history
    rows = [(combos[int(c)][0], combos[int(c)][1], int(e) + 1, float(v)) for c, e, v in zip(h["config"], h["epoch"], h["train_cost"])]
    return spark.createDataFrame(rows, "rule string, clip double, step bigint, cost double")


def sign_descent(lr: float = 0.001):
    """Update rule p -= lr * sign(g), with no state."""
    def rule(params, grad, state):
        return lr * np.sign(grad), state
    return rule


def custom_optimizer(spark: SparkSession, data_dir: str, rule=None, steps: int = 200) -> DataFrame:
    rule = rule or sign_descent(0.001)
    h = _full_batch(spark, data_dir, [Config(rule)], steps).history
    return spark.createDataFrame([(int(e) + 1, float(v)) for e, v in zip(h["epoch"], h["train_cost"])], "step bigint, cost double")


def save_checkpoint(spark, path: str, net: nn.Net, state: dict, model_id: int, epoch: int):
    """Store weights (one row per layer) and optimizer state (t, m, v) as one version."""
    rows = [r + (int(epoch), int(state.get("t", 0)), None, None) for r in networks.net_rows(net, model_id)]
    rows.append((int(model_id), -1, 0, 0, "state", [], [], int(epoch), int(state.get("t", 0)),
                 np.asarray(state.get("m", []), float).tolist(), np.asarray(state.get("v", []), float).tolist()))
    schema = networks.LAYER_SCHEMA + ", epoch bigint, t bigint, m array<double>, v array<double>"
    store.write_version(spark.createDataFrame(rows, schema), path)


def load_checkpoint(spark, path: str, expect: nn.Net | None = None):
    """(net, state, epoch) from the latest stored version; the layer count and shapes are checked."""
    rows = store.read_current(spark, path).collect()
    layers = [r for r in rows if r["layer"] >= 0]
    st = [r for r in rows if r["layer"] == -1]
    net = networks.net_from_rows(layers)
    if expect is not None:
        if len(net.W) != len(expect.W) or any(a.shape != b.shape for a, b in zip(net.W, expect.W)):
            raise ValueError("stored network does not match the expected layer count and shapes")
    state = {"t": int(st[0]["t"]), "m": np.asarray(st[0]["m"], float), "v": np.asarray(st[0]["v"], float)} if st else None
    return net, state, int(layers[0]["epoch"])


def mlp_resume(spark: SparkSession, data_dir: str, steps: int = 200, out_dir: str | None = None) -> DataFrame:
    """Runs A (stop, store, resume), B (one run) and C (resume with cleared state)."""
    half = steps // 2
    cfg = Config("adam", {"lr": OPTIMIZER_LR["adam"]})
    base = stored_net(spark, data_dir, 7004)
    b = _full_batch(spark, data_dir, [cfg], steps).history
    first = _full_batch(spark, data_dir, [cfg], half)
    path = out_dir or session.output_path(spark, "mlp_resume_store", run_scoped=True)
    save_checkpoint(spark, path, first.nets[0], first.states[0], 7004, half)
    net, state, ep = load_checkpoint(spark, path, expect=base)
    a2 = _full_batch(spark, data_dir, [cfg], steps - half, nets0=[net], states0=[state], epoch0=ep).history
    c2 = _full_batch(spark, data_dir, [cfg], steps - half, nets0=[net], states0=None, epoch0=ep).history
    fh = first.history
    rows = []
    for run, parts in (("A", [fh, a2]), ("B", [b]), ("C", [fh, c2])):
        for h in parts:
            rows += [(run, int(e) + 1, float(v)) for e, v in zip(h["epoch"], h["train_cost"])]
    return spark.createDataFrame(rows, "run string, step bigint, cost double")


# ------------------------------------------------------------------ mini-batch training

def _split_points(spark, data_dir, set_name):
    r = set_rows(spark, data_dir, set_name)
    u = hashing.uniform("row_id", "split")
    return r.withColumn("split", F.when(u < 0.2, "test").otherwise("train"))


def mlp_fit_regression(spark: SparkSession, data_dir: str, epochs: int = 300, out_dir: str | None = None) -> DataFrame:
    rows = _split_points(spark, data_dir, "parabola")
    net = nn.init_net([1, 10, 10, 1], ["sigmoid", "sigmoid", "linear"], SEED)
    res = training.train(rows, [net], [Config("adam", {"lr": 0.01})], "mse", epochs=epochs, batch_size=32)
    path = out_dir or common.results_path(spark, "mlp_regression_model", data_dir)
    store.write_version(spark.createDataFrame(networks.net_rows(res.nets[0], 1), networks.LAYER_SCHEMA), path)
    h = res.history
    return spark.createDataFrame([(int(e) + 1, float(c), None if t is None or t != t else float(t))
                                  for e, c, t in zip(h["epoch"], h["train_cost"], h["test_mse"])],
                                 "epoch bigint, train_cost double, test_mse double")


def mlp_fit_regression_sharded(spark: SparkSession, data_dir: str, shard_counts: tuple[int, ...] = (1, 2, 4, 8), epochs: int = 300,
                               out_dir: str | None = None) -> DataFrame:
    """Train the parabola network on several data shards, to see what averaging the shards costs.

    All runs start from the same weights, and their shards meet after every
    epoch.  Returns the training cost, the test error and the gap to one
    sequential run (mean squared difference of the predictions on test rows)
    per shard count and epoch.  The final weights of each run are a model
    table of their own, ``shards-<count>``.
    """
    rows = _split_points(spark, data_dir, "parabola").select("row_id", "x", "y", "split")
    net = nn.init_net([1, 10, 10, 1], ["sigmoid", "sigmoid", "linear"], SEED)
    base = out_dir or common.results_path(spark, "mlp_regression_sharded", data_dir)

    def fit(shards: int) -> training.Result:
        res = training.train(rows, [net], [Config("adam", {"lr": 0.01})], "mse", epochs=epochs, batch_size=32, shards=shards, every=1, trail=True)
        store.write_version(spark.createDataFrame(networks.net_rows(res.nets[0], shards), networks.LAYER_SCHEMA), f"{base}/shards-{shards}")
        return res

    counts = sorted({1, *shard_counts})
    with ThreadPoolExecutor(len(counts)) as pool:  # each run is a long row of small jobs
        runs = list(pool.map(inheritable_thread_target(spark)(fit), counts))
    trails = [[nets[0] for nets in run.trail] for run in runs]
    gaps = training.output_gaps(rows.where("split = 'test'"), trails, trails[0])
    measured = spark.createDataFrame(
        [(run, shards, int(e), float(c), None if t is None or t != t else float(t)) for run, shards in enumerate(counts) if shards in shard_counts
         for e, c, t in runs[run].history[["epoch", "train_cost", "test_mse"]].itertuples(index=False)],
        "run int, shards int, epoch int, train_cost double, test_mse double")
    return measured.join(gaps, ["run", "epoch"], "left").select("shards", (F.col("epoch") + 1).cast("bigint").alias("epoch"), "train_cost", "test_mse", "gap")


def mlp_fit_binary(spark: SparkSession, data_dir: str, epochs: int = 50) -> DataFrame:
    rows = _split_points(spark, data_dir, "binary")
    net = nn.init_net([4, 6, 1], ["relu", "linear"], SEED)
    res = training.train(rows, [net], [Config("adam", {"lr": 0.01})], "bce_logits", epochs=epochs, batch_size=32, history=False)
    s = training.score(rows.filter(F.col("split") == "test").select("row_id", "x", "label"), res.nets[0])
    z = F.element_at("output", 1)
    return s.select(F.col("row_id").alias("point_id"), "label", z.alias("logit"), F.when(z > 0, 1).otherwise(0).cast("bigint").alias("pred"))


def mlp_fit_multiclass(spark: SparkSession, data_dir: str, epochs: int = 400) -> DataFrame:
    rows = set_rows(spark, data_dir, "blobs")
    net = nn.init_net([2, 32, 3], ["relu", "linear"], SEED)
    res = training.train(rows, [net], [Config("adam", {"lr": 0.01})], "ce_logits", epochs=epochs, batch_size=32, history=False)
    s = training.score(rows.select("row_id", "x", "label"), res.nets[0])
    return s.select(F.col("row_id").alias("point_id"), "label", act.argmax(F.col("output")).alias("pred"),
                    act.softmax(F.col("output")).alias("probs"))


def _image_net(hidden: list[int], acts: list[str], seed: int = SEED) -> nn.Net:
    return nn.init_net([784, *hidden, N_CLASSES], [*acts, "linear"], seed)


def mlp_learning_curve(spark: SparkSession, data_dir: str, epochs: int = 20) -> DataFrame:
    rows = image_train_rows(spark, data_dir)
    res = training.train(rows, [_image_net([64], ["relu"])], [Config("adam", {"lr": 1e-3})], "ce_logits", epochs=epochs, batch_size=128, joint=True)
    h = res.history
    return spark.createDataFrame([(int(e) + 1, float(a), float(b), None if c is None or c != c else float(c))
                                  for e, a, b, c in zip(h["epoch"], h["train_loss"], h["train_acc"], h["test_acc"])],
                                 "epoch bigint, train_loss double, train_acc double, test_acc double")
