"""Dense feed-forward networks on numpy batches (runs inside tasks).

A network is a list of layers ``(W, b, act)`` with W of shape (fan_in,
fan_out); a layer computes act(a W + b).  Losses are means over rows (or over
all output elements), so partial sums from many tasks merge by count.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache
from typing import Callable

import numpy as np

# ---------------------------------------------------------------- activations


def _sigmoid(z):
    e = np.exp(-np.abs(z))
    return np.where(z >= 0, 1.0, e) / (1.0 + e)


@cache
def activation(name: str, alpha: float = 0.01) -> tuple[Callable, Callable]:
    """(f, f') for relu, sigmoid, leaky_relu (slope alpha), linear, tanh."""
    if name == "relu":
        return (lambda z: np.where(z > 0, z, 0.0)), (lambda z: np.where(z > 0, 1.0, 0.0))
    if name == "sigmoid":
        def d_sig(z):
            s = _sigmoid(z)
            return s * (1 - s)
        return _sigmoid, d_sig
    if name == "leaky_relu":
        return (lambda z: np.where(z > 0, z, alpha * z)), (lambda z: np.where(z > 0, 1.0, alpha))
    if name == "linear":
        return (lambda z: z), (lambda z: np.ones_like(z))
    if name == "tanh":
        return np.tanh, (lambda z: 1.0 - np.tanh(z) ** 2)
    raise ValueError(f"unknown activation {name!r}")


@dataclass
class Net:
    """Weights, biases and per-layer activations (names or (f, f') pairs)."""

    W: list[np.ndarray]
    b: list[np.ndarray]
    acts: list = field(default_factory=list)

    def funcs(self):
        out = []
        for a in self.acts:
            if isinstance(a, str):
                if a.startswith("leaky_relu_"):
                    out.append(activation("leaky_relu", float(a.split("_")[-1])))
                else:
                    out.append(activation(a))
            else:
                out.append(a)
        return out

    def flat(self) -> np.ndarray:
        return np.concatenate([np.concatenate([w.ravel(), bb.ravel()]) for w, bb in zip(self.W, self.b)])

    def with_flat(self, v: np.ndarray) -> "Net":
        W, b, o = [], [], 0
        for w, bb in zip(self.W, self.b):
            W.append(v[o:o + w.size].reshape(w.shape)); o += w.size
            b.append(v[o:o + bb.size].reshape(bb.shape)); o += bb.size
        return Net(W, b, list(self.acts))

    def weight_mask(self, on_bias: bool) -> np.ndarray:
        """1 where a flat parameter is penalised (weights; biases with on_bias)."""
        parts = []
        for w, bb in zip(self.W, self.b):
            parts.append(np.ones(w.size))
            parts.append(np.full(bb.size, 1.0 if on_bias else 0.0))
        return np.concatenate(parts)

    @property
    def sizes(self):
        return [self.W[0].shape[0]] + [w.shape[1] for w in self.W]


def init_net(sizes: list[int], acts: list, seed: int, sd: float = 0.01) -> Net:
    """Weights N(0, sd^2), biases 0, from a seeded generator."""
    rng = np.random.default_rng(seed)
    W = [rng.normal(0.0, sd, size=(sizes[i], sizes[i + 1])) for i in range(len(sizes) - 1)]
    b = [np.zeros(sizes[i + 1]) for i in range(len(sizes) - 1)]
    return Net(W, b, list(acts))


def forward(net: Net, X: np.ndarray, keep: bool = False):
    fs = net.funcs()
    a = X
    cache = []
    for (W, b), (f, _df) in zip(zip(net.W, net.b), fs):
        z = a @ W + b
        if keep:
            cache.append((a, z))
        a = f(z)
    return (a, cache) if keep else a


# ---------------------------------------------------------------- losses
# Each returns (sum of per-row losses, d(sum)/d(output)); the mean is taken
# by the caller once partial sums from all tasks are combined.


def loss_sum(kind, out: np.ndarray, Y: np.ndarray):
    B = out.shape[0]
    if kind == "mse":
        d = out - Y
        D = out.shape[1]
        # mean over B*D elements: per-row loss is the row mean of squares
        return float((d * d).sum() / D), 2.0 * d / D
    if kind == "bce_logits":
        z = out
        D = out.shape[1]
        per = np.maximum(z, 0) - z * Y + np.log1p(np.exp(-np.abs(z)))
        return float(per.sum() / D), (_sigmoid(z) - Y) / D
    if kind == "ce_logits":
        m = out.max(1, keepdims=True)
        e = np.exp(out - m)
        s = e.sum(1, keepdims=True)
        lse = m[:, 0] + np.log(s[:, 0])
        per = lse - (out * Y).sum(1)
        return float(per.sum()), e / s - Y
    if callable(kind) or isinstance(kind, tuple):
        f, df = kind
        D = out.shape[1]
        # caller's loss is a mean over the B*D elements of this batch
        return float(f(out, Y)) * B, np.asarray(df(out, Y)) * B
    raise ValueError(f"unknown loss {kind!r}")


def batch_grad(net: Net, X: np.ndarray, Y: np.ndarray, kind, into: np.ndarray | None = None):
    """(loss sum, flat gradient of the loss sum) over the rows of a batch; the gradient is written to ``into`` if given."""
    out, cached = forward(net, X, keep=True)
    total, da = loss_sum(kind, out, Y)
    fs = net.funcs()
    flat = np.empty(sum(w.size + b.size for w, b in zip(net.W, net.b))) if into is None else into
    grads = net.with_flat(flat)
    for k in range(len(net.W) - 1, -1, -1):
        a_in, z = cached[k]
        if net.acts[k] == "sigmoid":
            a_out = out if k == len(net.W) - 1 else cached[k + 1][0]
            dz = da * (a_out * (1 - a_out))
        else:
            dz = da * fs[k][1](z)
        np.matmul(a_in.T, dz, out=grads.W[k])
        np.sum(dz, axis=0, out=grads.b[k])
        if k > 0:
            da = dz @ net.W[k].T
    return total, flat


def penalty(flat_params: np.ndarray, mask: np.ndarray, l1: float, l2: float, B: float):
    """(penalty value, penalty gradient) = ((l2 sum p^2 + l1 sum |p|) / B, (2 l2 p + l1 sign p) / B)."""
    p = flat_params * mask
    val = (l2 * (p * p).sum() + l1 * np.abs(p).sum()) / B
    grad = (2 * l2 * p + l1 * np.sign(p)) / B
    return val, grad


# ---------------------------------------------------------------- update rules

NETWORK_DEFAULTS = {
    "sgd": {"lr": 1e-2},
    "momentum": {"lr": 1e-2, "momentum": 0.9},
    "adagrad": {"lr": 1e-2, "eps": 1e-10},
    "rmsprop": {"lr": 1e-3, "rho": 0.9, "eps": 1e-8},
    "adam": {"lr": 1e-3, "beta1": 0.9, "beta2": 0.999, "eps": 1e-8},
}


def clip(g: np.ndarray, max_norm) -> np.ndarray:
    """Scale g down to max_norm when its global norm (+1e-12) exceeds it; off for None or <= 0."""
    if max_norm is None or max_norm <= 0:
        return g
    nrm = float(np.sqrt((g * g).sum())) + 1e-12
    return g * (max_norm / nrm) if nrm > max_norm else g


def new_state(rule, size: int) -> dict:
    return {"t": 0, "m": np.zeros(size), "v": np.zeros(size)}


def step(rule, params: np.ndarray, g: np.ndarray, state: dict, opts: dict):
    """One update; returns (new params, new state).  ``rule`` may be a callable
    (params, grad, state) -> (update, state), applied as params - update."""
    if callable(rule):
        upd, st = rule(params, g, state)
        return params - upd, st
    o = {**NETWORK_DEFAULTS[rule], **(opts or {})}
    lr = o["lr"]
    st = dict(state)
    if rule == "sgd":
        return params - lr * g, st
    if rule == "momentum":
        st["v"] = o["momentum"] * st["v"] - lr * g
        return params + st["v"], st
    if rule == "adagrad":
        st["v"] = st["v"] + g * g
        return params - lr * g / (np.sqrt(st["v"]) + o["eps"]), st
    if rule == "rmsprop":
        st["v"] = o["rho"] * st["v"] + (1 - o["rho"]) * g * g
        return params - lr * g / (np.sqrt(st["v"]) + o["eps"]), st
    if rule == "adam":
        params = params.copy()
        st |= {"m": st["m"].copy(), "v": st["v"].copy()}
        adam_in_place(params, g, st, opts, np.empty((2, params.size)))
        return params, st
    raise ValueError(f"unknown rule {rule!r}")


def adam_in_place(params: np.ndarray, g: np.ndarray, state: dict, opts: dict, work: np.ndarray) -> None:
    """One Adam update that changes ``params`` and the arrays of ``state``; ``work`` has room for two more of them.

    New arrays for every term would take longer than the arithmetic.
    """
    o = {**NETWORK_DEFAULTS["adam"], **(opts or {})}
    state["t"] += 1
    m, v, (change, root) = state["m"], state["v"], work
    m *= o["beta1"]
    m += np.multiply(1 - o["beta1"], g, out=change)
    np.multiply(1 - o["beta2"], g, out=change)
    change *= g
    v *= o["beta2"]
    v += change
    np.divide(m, 1 - o["beta1"] ** state["t"], out=change)
    change *= o["lr"]
    np.sqrt(np.divide(v, 1 - o["beta2"] ** state["t"], out=root), out=root)
    root += o["eps"]
    change /= root
    params -= change
