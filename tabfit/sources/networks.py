"""Stored network weights (one row per layer) to in-memory models.

The weight table is model-sized, so reading one model to the driver is
reading parameters, not data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.operators.network import Net


def load_net(layers: DataFrame, model_id: int) -> Net:
    rows = layers.filter(F.col("model_id") == model_id).dropDuplicates(["model_id", "layer"]).orderBy("layer").collect()
    if not rows:
        raise ValueError(f"model {model_id} has no layers")
    return net_from_rows(rows)


def net_from_rows(rows) -> Net:
    rows = sorted(rows, key=lambda r: r["layer"])
    W, b, acts = [], [], []
    for i, r in enumerate(rows):
        if r["layer"] != i:
            raise ValueError(f"layers must run 0..{len(rows) - 1}; found {r['layer']} at position {i}")
        fi, fo = int(r["fan_in"]), int(r["fan_out"])
        w = np.asarray(r["w"], float)
        bb = np.asarray(r["b"], float)
        if w.size != fi * fo or bb.size != fo:
            raise ValueError(f"layer {i}: weights {w.size} / biases {bb.size} do not fit {fi}x{fo}")
        if W and W[-1].shape[1] != fi:
            raise ValueError(f"layer {i}: fan_in {fi} does not match the previous fan_out {W[-1].shape[1]}")
        W.append(w.reshape(fi, fo))
        b.append(bb)
        acts.append(r["activation"])
    return Net(W, b, acts)


def net_rows(net: Net, model_id: int) -> list[tuple]:
    """Rows (model_id, layer, fan_in, fan_out, activation, w, b) of a model."""
    out = []
    for i, (w, bb, a) in enumerate(zip(net.W, net.b, net.acts)):
        out.append((int(model_id), i, int(w.shape[0]), int(w.shape[1]), a if isinstance(a, str) else "custom",
                    w.ravel().tolist(), bb.tolist()))
    return out


LAYER_SCHEMA = "model_id bigint, layer int, fan_in int, fan_out int, activation string, w array<double>, b array<double>"
