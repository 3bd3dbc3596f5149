"""Network scoring, whole-data gradients and training over DataFrames.

Rows carry ``row_id``, ``x`` (array<double> features), ``y`` (array<double>
targets, one-hot for classes) and optionally ``split``.

* ``score`` runs the network on Arrow batches; weights travel in the closure
  (model-sized) and other columns pass through.
* ``whole_gradient`` adds up gradients batch by batch, task by task and then
  over a few merging tasks; only model-sized arrays reach the driver.
* ``train`` stores the rows once and lets several tasks learn from them, each
  from its own shard of bounded size; their results are averaged.  Full-batch
  training adds up exact gradients over all tasks in every step.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from tabfit import session
from tabfit.operators import network as nn

#: Tasks that add up the gradients of all others.
MERGERS = 16


def _matrix(column: pa.Array) -> np.ndarray:
    """An array column of equally long rows as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(len(column), -1)


# ---------------------------------------------------------------- scoring

def score(df: DataFrame, net: nn.Net, x_col: str = "x", out_col: str = "output", keep: list[str] | None = None) -> DataFrame:
    """Add ``out_col`` = network output per row (rows of the wrong width get null)."""
    session.ship_package(df.sparkSession)
    keep = keep if keep is not None else [c for c in df.columns if c != x_col]
    fields = [df.schema[c] for c in keep] + [T.StructField(out_col, T.ArrayType(T.DoubleType()))]
    schema = T.StructType(fields)
    width = net.W[0].shape[0]

    def run(batches):
        for pdf in batches:
            out = pdf[keep].copy()
            xs = pdf[x_col].tolist()
            ok = [v is not None and len(v) == width for v in xs]
            res = [None] * len(xs)
            idx = [i for i, good in enumerate(ok) if good]
            if idx:
                X = np.stack([np.asarray(xs[i], float) for i in idx])
                Y = nn.forward(net, X)
                for k, i in enumerate(idx):
                    res[i] = Y[k].tolist()
            out[out_col] = res
            yield out

    return df.select(*keep, x_col).mapInPandas(run, schema)


def output_gaps(df: DataFrame, runs: list[list[nn.Net]], reference: list[nn.Net]) -> DataFrame:
    """How far the outputs of other runs are from a reference run's, as (run, epoch, gap).

    Each run is given by its networks after every epoch; ``gap`` is the mean
    squared difference over the rows of ``df``.  Without rows there are no gaps.
    """
    session.ship_package(df.sparkSession)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros((len(runs), len(reference)))
        for b in batches:
            if b.num_rows:
                X = _matrix(b["x"])
                n += len(X)
                for epoch, net in enumerate(reference):
                    want = nn.forward(net, X)
                    total[:, epoch] += [((nn.forward(nets[epoch], X) - want) ** 2).mean(1).sum() for nets in runs]
        if n:
            run, epoch = np.indices(total.shape, dtype=np.int32)
            yield pa.RecordBatch.from_pydict({"run": run.ravel(), "epoch": epoch.ravel(), "n": np.full(total.size, n), "sq": total.ravel()})

    return df.select("x").mapInArrow(summed, "run int, epoch int, n long, sq double").groupBy("run", "epoch").agg(
        (F.sum("sq") / F.sum("n")).alias("gap"))


# ---------------------------------------------------------------- whole-data gradient

def whole_gradient(df: DataFrame, nets: list[nn.Net], loss, want_grad: bool = True) -> list[tuple[int, float, np.ndarray]]:
    """For each net: (n rows, loss sum, gradient sum) over all rows of ``df``."""
    session.ship_package(df.sparkSession)
    schema = pa.schema([("net", pa.int32()), ("n", pa.int64()), ("loss", pa.float64()), ("grad", pa.list_(pa.float64()))])

    def added(parts: Iterator[tuple[int, int, float, np.ndarray]]) -> dict[int, tuple[int, float, np.ndarray]]:
        total = {}
        for i, n, ls, g in parts:
            n0, l0, g0 = total.get(i, (0, 0.0, 0.0))
            total[i] = (n0 + n, l0 + ls, g0 + g)
        return total

    def rows(total) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"net": i, "n": n, "loss": ls, "grad": g} for i, (n, ls, g) in total.items()], schema)

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for b in batches:
                if b.num_rows:
                    X, Y = _matrix(b["x"]), _matrix(b["y"])
                    for i, net in enumerate(nets):
                        yield i, len(X), *(nn.batch_grad(net, X, Y, loss) if want_grad else (nn.loss_sum(loss, nn.forward(net, X), Y)[0], np.zeros(0)))
        yield rows(added(parts()))

    def of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield rows(added((r["net"], r["n"], r["loss"], np.asarray(r["grad"], float)) for b in batches for r in b.to_pylist()))

    ddl = "net int, n long, loss double, grad array<double>"
    merged = df.select("x", "y").mapInArrow(of_rows, ddl).repartition(MERGERS).mapInArrow(of_parts, ddl).collect()
    total = added((r["net"], r["n"], r["loss"], np.asarray(r["grad"], float)) for r in merged)
    return [total.get(i, (0, 0.0, np.zeros(net.flat().size if want_grad else 0))) for i, net in enumerate(nets)]


# ---------------------------------------------------------------- training

#: Shards of mini-batch training at least, and how often they average what they have learnt, at every data size.
SHARDS, MEETINGS = 4, 20
#: Rows of a shard, and numbers in them, beyond which there are more shards.
SHARD_ROWS, SHARD_NUMBERS = 25_000, 8_000_000
#: Rows that a task holds while it puts them into a fresh order.
HELD = 8192
#: Passes over the rows in one job at most, and numbers of a shard up to which a task keeps them for its next pass instead of reading them again.
PASSES, KEPT = 50, 16_000_000
#: The batch size that stands for all rows.
FULL = 1 << 60
#: Parameters that one job returns from each task, and jobs that train different configurations at the same time.
AT_ONCE, TOGETHER = 1_000_000, 4


@dataclass
class Config:
    """One training run: update rule (name or callable), options, clipping, penalties.

    A run doesn't learn from the rows whose ``fold`` is ``skip``.
    """

    rule: object = "adam"
    opts: dict = field(default_factory=dict)
    clip: float | None = None
    l1: float = 0.0
    l2: float = 0.0
    on_bias: bool = False
    grad_tol: float | None = None
    batch_size: int | None = None
    skip: int | None = None


@dataclass
class Result:
    nets: list[nn.Net]
    states: list[dict]
    history: pd.DataFrame  # config, epoch, train_loss, train_cost, train_acc, test_loss, test_mse, test_acc, train_n, test_n
    trail: list[list[nn.Net]] = field(default_factory=list)  # the networks after each epoch, if asked for


#: What a pass over the rows measures, summed over them.
SUMS = ("n", "loss", "sq", "correct")
#: Folds of rows that no run skips, and of rows that none learns from.
ALL, NONE = -1, -2


def _sums(net: nn.Net, X: np.ndarray, Y: np.ndarray, loss) -> np.ndarray:
    if len(X) == 0:
        return np.zeros(len(SUMS))
    out = nn.forward(net, X)
    correct = 0
    if loss == "ce_logits":
        correct = (out.argmax(1) == Y.argmax(1)).sum()
    elif loss == "bce_logits":
        correct = ((out[:, 0] > 0) == (Y[:, 0] == 1)).sum()
    return np.array([len(X), nn.loss_sum(loss, out, Y)[0], ((out - Y) ** 2).sum(), correct], float)


class _Learner:
    """One configuration of mini-batch training while the rows of a shard pass it, epoch after epoch."""

    def __init__(self, index: int, net: nn.Net, state: dict, cfg: Config, loss, batch_size: int):
        self.index, self.cfg, self.loss, self.size = index, cfg, loss, batch_size
        self.state = {k: v.copy() if isinstance(v, np.ndarray) else v for k, v in state.items()}
        self.params = net.flat()
        self.net = net.with_flat(self.params)  # its weights are parts of ``params`` and change with them
        self.mask = net.weight_mask(cfg.on_bias)
        self.rows, self.grad, self.seen, self.settled = 0, np.zeros_like(self.params), 0, False
        self.work = np.empty((2, self.params.size))

    def feed(self, X: np.ndarray, Y: np.ndarray, fold: np.ndarray) -> None:
        if self.settled:
            return
        keep = ~_held_out(fold, self.cfg)
        X, Y, done = X[keep], Y[keep], 0
        while done < len(X):
            end = min(len(X), done + self.size - self.rows)
            if self.rows:
                self.grad += nn.batch_grad(self.net, X[done:end], Y[done:end], self.loss, self.work[0])[1]
            else:
                nn.batch_grad(self.net, X[done:end], Y[done:end], self.loss, self.grad)
            self.rows += end - done
            done = end
            if self.rows == self.size:
                self.step()

    def step(self) -> None:
        self.seen += self.rows
        self.grad /= self.rows
        if self.size == FULL and _settled(self.grad + nn.penalty(self.params, self.mask, self.cfg.l1, self.cfg.l2, self.rows)[1], self.cfg):
            self.settled = True
            return
        g = _penalised(self.params, self.cfg, self.grad, self.rows, self.mask)
        if self.cfg.rule == "adam":
            nn.adam_in_place(self.params, g, self.state, self.cfg.opts, self.work)
        else:
            self.params[:], self.state = nn.step(self.cfg.rule, self.params, g, self.state, self.cfg.opts)
        self.rows = 0

    def after_epoch(self, epoch: int, last: bool) -> dict:
        if self.rows and not self.settled:
            self.step()  # the last, shorter batch
        out = {"config": self.index, "epoch": epoch, "n": 0 if self.settled else self.seen, "params": self.params.tobytes()}
        return out | {"t": int(self.state.get("t", 0)), **{k: np.asarray(self.state.get(k, []), float).tobytes() for k in ("m", "v")}} if last else out


def _held_out(fold: np.ndarray, cfg: Config) -> np.ndarray:
    return fold == NONE if cfg.skip is None else (fold == NONE) | (fold == cfg.skip)


def _penalised(params: np.ndarray, cfg: Config, g: np.ndarray, n: int, mask: np.ndarray) -> np.ndarray:
    """The gradient that a step follows: with penalties, and clipped."""
    if cfg.l1 or cfg.l2:
        g = g + nn.penalty(params, mask, cfg.l1, cfg.l2, n)[1]
    return nn.clip(g, cfg.clip)


def _stepped(net: nn.Net, state: dict, cfg: Config, g: np.ndarray, n: int, mask: np.ndarray) -> tuple[nn.Net, dict]:
    p = net.flat()
    p, state = nn.step(cfg.rule, p, _penalised(p, cfg, g, n, mask), state, cfg.opts)
    return net.with_flat(p), state


def _settled(g: np.ndarray, cfg: Config) -> bool:
    norm = float(np.sqrt((g * g).sum()))
    return not np.isfinite(norm) or (cfg.grad_tol is not None and norm < cfg.grad_tol)


PASSED = "config int, epoch int, n long, sums array<double>, params binary, m binary, v binary, t long"
_PASSED = pa.schema([(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}.get(t, pa.list_(pa.float64()))) for n, t in map(str.split, PASSED.split(", "))])


def _mean(rows: list, name: str) -> np.ndarray:
    """What the shards have learnt, weighted by the rows they learnt from."""
    n = sum(r["n"] for r in rows)
    return sum(r["n"] / n * np.frombuffer(r[name]) for r in rows)


def _history(measured: dict[tuple[int, int], tuple[np.ndarray, float]], widths: list[int]) -> pd.DataFrame:
    """One row per (config, epoch) from the sums over all rows and the penalty of the model."""
    out = []
    share = lambda a, n: a / n if n else None
    for (c, epoch), (sums, penalty) in sorted(measured.items()):
        (n, ls, _, right), (test_n, test_ls, test_sq, test_right) = sums[:len(SUMS)], sums[len(SUMS):]
        out.append({"config": c, "epoch": epoch, "train_loss": share(ls, n), "train_cost": share(ls + penalty, n),
                    "train_acc": share(right, n), "test_loss": share(test_ls, test_n), "test_mse": share(test_sq, test_n * widths[c]),
                    "test_acc": share(test_right, test_n), "train_n": int(n), "test_n": int(test_n)})
    return pd.DataFrame(out)


def _averaging(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Averages what several shards have learnt, weighted by the rows they learnt from."""
    total: dict[tuple[int, int], dict] = {}
    for r in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
        at = total.setdefault((r["config"], r["epoch"]), {"config": r["config"], "epoch": r["epoch"], "n": 0, "t": r["t"]})
        at["n"] += r["n"]
        at["t"] = max(r["t"], at["t"]) if r["t"] is not None else None
        for name in ("params", "m", "v"):
            if r[name] is not None:
                at[name] = at.get(name, 0.0) + r["n"] * np.frombuffer(r[name])
    if total:
        yield pa.RecordBatch.from_pylist([at | {k: (at[k] / at["n"]).tobytes() for k in ("params", "m", "v") if k in at} for at in total.values()], _PASSED)


def _met(learnt: DataFrame, shards: int) -> DataFrame:
    """What the shards have learnt; of many shards the average, so that the driver gets no more of them than of few.

    It is taken over some shards first and then over these averages, as no task should read the networks of all.
    """
    if shards <= SHARDS:
        return learnt
    some = learnt.where("n > 0").withColumn("some", F.spark_partition_id() % math.isqrt(shards))
    some = some.repartition(MERGERS, "config", "epoch", "some").drop("some").mapInArrow(_averaging, PASSED)
    return some.repartition(MERGERS, "config", "epoch").mapInArrow(_averaging, PASSED)


def _shards_for(rows: int, width: int) -> int:
    """Shards for so many rows of ``width`` numbers: a task's share is bounded, whatever the size of the table."""
    return max(SHARDS, -(-rows // SHARD_ROWS), -(-rows * width // SHARD_NUMBERS))


def _stored(df: DataFrame, shards: int | None, shuffle: bool, seed: int, width: int = 0) -> DataFrame:
    """The rows as all passes read them.  With ``shards`` each partition is one, in an order that depends only on the rows.

    With ``shards`` 0 their number follows from the rows and their ``width``.

    They are checkpointed, so a lost executor costs no more than reading them
    again, and plans of many passes don't repeat how the rows were made.
    """
    session.shared_dir(df.sparkSession)
    fold = F.coalesce("fold", F.lit(ALL)) if "fold" in df.columns else F.lit(ALL)
    test = F.col("split").eqNullSafe("test") if "split" in df.columns else F.lit(False)
    rows = df.select("row_id", "x", "y", F.when(test, NONE).otherwise(fold).cast("int").alias("fold")).checkpoint()
    if shards is not None:
        order = F.xxhash64(F.lit(seed), "row_id") if shuffle else F.col("row_id")
        rows = rows.repartition(shards or _shards_for(rows.count(), width), "row_id").sortWithinPartitions(order, "row_id")
    return rows.withColumn("place", F.monotonically_increasing_id()).persist()


def _passes(rows: DataFrame, n: int) -> DataFrame:
    """``n`` passes over the stored rows, one after the other within each partition.

    Spark joins equally partitioned inputs partition by partition, so each
    task reads its stored partition ``n`` times and nothing is copied.  A pass
    ends where ``place`` stops rising.
    """
    return reduce(DataFrame.unionAll, [rows] * n)


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Stretches of at most ``HELD`` rows as (pass, x, y, fold)."""
    held: list[pa.RecordBatch] = []
    number, before = 0, -1
    for b in batches:
        place = b["place"].to_numpy()
        starts = np.flatnonzero(np.diff(place, prepend=before) <= 0).tolist()
        for start, end in zip([0, *starts], [*starts, len(place)]):
            if start in starts and end > start:
                if held:
                    yield number, *_joined(held)
                held, number = [], number + 1
            for part in (b.slice(i, min(HELD, end - i)) for i in range(start, end, HELD)):
                if held and sum(map(len, held)) + len(part) > HELD:
                    yield number, *_joined(held)
                    held = []
                held.append(part)
        before = int(place[-1]) if len(place) else before
    if held:
        yield number, *_joined(held)


def _joined(held: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    join = lambda name, read: np.concatenate([read(b[name]) for b in held])
    return join("x", _matrix), join("y", _matrix), join("fold", lambda c: c.to_numpy())


def _learning(learners: list[tuple], epochs: range, order: int | None, trail: bool, keep: bool):
    """The function that trains on a shard for ``epochs``, in a fresh order each time if ``order`` is given.

    The shard's rows arrive once for each epoch, or once in all if ``keep``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, at = [_Learner(*args) for args in learners], None

        def ended(last: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([learner.after_epoch(epochs[at], last) for learner in own], _PASSED)

        passes = _rows_of(batches)
        if keep:
            kept = [rows for _, *rows in passes]
            passes = ((i, *rows) for i in range(len(epochs)) for rows in kept)
        for i, X, Y, fold in passes:
            if i != at:
                if at is not None and trail:
                    yield ended(False)
                elif at is not None:
                    for learner in own:
                        learner.after_epoch(epochs[at], False)
                at = i
                rng = None if order is None else np.random.default_rng([order, epochs[i], TaskContext.get().partitionId()])
            mixed = slice(None) if rng is None else rng.permutation(len(X))
            for learner in own:
                learner.feed(X[mixed], Y[mixed], fold[mixed])
        if at is not None:
            yield ended(True)

    return run


def _measuring(nets: list[tuple[int, int, nn.Net, Config]], loss, gradient: bool):
    """The function that adds up losses and metrics, or the gradient, of the networks (config, epoch, net, cfg) over a partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [{"config": c, "epoch": epoch, "n": 0, "sums": np.zeros(2 * len(SUMS)), "params": np.zeros(0)} for c, epoch, *_ in nets]
        for _, X, Y, fold in _rows_of(batches):
            for out, (_, _, net, cfg) in zip(total, nets):
                no = _held_out(fold, cfg)
                out["sums"] += np.concatenate([_sums(net, X[~no], Y[~no], loss), _sums(net, X[no], Y[no], loss)])
                if gradient and not no.all():
                    out["params"] = nn.batch_grad(net, X[~no], Y[~no], loss)[1] + (out["params"] if out["n"] else 0.0)
                    out["n"] += int((~no).sum())
        yield _packed(total)

    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up what several tasks have measured."""
    yield _packed(_totals(r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()))


def _packed(totals: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([t | {"params": t["params"].tobytes()} for t in totals], _PASSED)


def _totals(rows: Iterable) -> list[dict]:
    total: dict[tuple[int, int], dict] = {}
    for r in rows:
        at = total.setdefault((r["config"], r["epoch"]), {"config": r["config"], "epoch": r["epoch"], "n": 0, "sums": 0.0, "params": np.zeros(0)})
        at["sums"] = at["sums"] + np.asarray(r["sums"])
        if r["n"]:
            at["params"] = np.frombuffer(r["params"]) + (at["params"] if at["n"] else 0.0)
            at["n"] += r["n"]
    return list(total.values())


def _fetched(found: DataFrame) -> list[dict]:
    """The rows as Arrow brings them, which costs a fraction of ``collect`` where they carry whole networks."""
    return found.toArrow().to_pylist()


def _measured(rows: DataFrame, nets: list[tuple[int, int, nn.Net, Config]], loss, gradient: bool = False, merge: bool = False) -> list[dict]:
    found = _passes(rows, 1).mapInArrow(_measuring(nets, loss, gradient), PASSED)
    return _totals(_fetched(found.repartition(MERGERS).mapInArrow(_merged, PASSED) if merge else found))


def _in_turns(items: list, size, most: int = AT_ONCE) -> Iterator[list]:
    """The items in groups of at most ``most`` parameters, or of one."""
    group, total = [], 0
    for item in items:
        if group and total + size(item) > most:
            yield group
            group, total = [], 0
        group.append(item)
        total += size(item)
    if group:
        yield group


def train(df: DataFrame, nets0: list[nn.Net], cfgs: list[Config], loss, *, epochs: int = 1, batch_size: int | None = None,
          shuffle: bool = True, seed: int = 6114, shards: int | None = None, every: int | None = None, joint: bool = False,
          states0: list[dict] | None = None, epoch0: int = 0, history: bool | str = True,
          trail: bool = False) -> Result:
    """Train one network per config on the train rows of ``df``.

    ``batch_size`` None means full batch; then ``epochs`` counts steps.  The
    history has, for the model after each epoch, the cost over all training
    rows and the metrics of held-out rows; with ``history="last"`` only for
    the last one, without ``history`` no time is spent on it.  ``trail`` asks
    for the networks after each epoch.  ``states0`` / ``epoch0`` resume a
    stopped run (the order of the rows in epoch e follows from ``seed`` and e,
    so resuming where the shards meet equals one run).

    The rows are stored once.  In mini-batch training ``shards`` tasks each
    train on their own rows, read in a fresh order in every epoch.  By default
    there are ``SHARDS``, and more for tables that would make a shard large.  They take
    whole batches, so each takes a fraction of the steps; ``joint`` shards
    share the rows of a batch and take as many steps as one task would, which
    tables of few batches need (those of more than ``SHARDS`` shards have many).  After ``every`` epochs (by default, so that
    they meet 20 times) their parameters
    and optimizer states are averaged by row count; between meetings the model
    after an epoch is the average at that point.  One shard is the exact
    sequential algorithm.  Full-batch training adds up the gradient over all
    tasks in every step.  A task holds the models and a few thousand rows.
    """
    session.ship_package(df.sparkSession)
    nets = list(nets0)
    states = [dict(s) for s in states0] if states0 else [nn.new_state(c.rule, n.flat().size) for c, n in zip(cfgs, nets0)]
    if epochs < 1:
        return Result(nets, states, pd.DataFrame())
    sizes = [c.batch_size or batch_size or FULL for c in cfgs]
    width = nets0[0].W[0].shape[0] + nets0[0].W[-1].shape[1]
    if sizes == [FULL] * len(cfgs):
        rows = _stored(df, None, False, seed)
        if rows.rdd.getNumPartitions() > 1:
            return _train_in_step(rows, nets, states, cfgs, loss, range(epoch0, epoch0 + epochs), history, trail)
        shards, every = 1, PASSES  # no other task has a part of the gradient, so steps can follow each other in one job
    else:
        rows = _stored(df, shards or 0, shuffle, seed, width)
        shards = rows.rdd.getNumPartitions()
        every = min(PASSES, every or max(1, epochs // MEETINGS))
    largest = rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] or 0
    keep = largest * width <= KEPT
    if not keep and every > 1 and _passes(rows, 2).rdd.getNumPartitions() != shards:
        every = 1  # Spark has put the passes into tasks of their own
    sums: dict[tuple[int, int], tuple[np.ndarray, float]] = {}
    after: list[list[nn.Net]] = [list(nets) for _ in range(epochs)]
    stretches = [range(e, min(e + every, epoch0 + epochs)) for e in range(epoch0, epoch0 + epochs, every)]
    each = trail or history is True

    def learn(group: list[int]) -> dict[tuple[int, int], tuple[np.ndarray, float]]:
        waiting: list[tuple[int, int, nn.Net, Config]] = []
        for stretch in stretches:
            learners = [(c, nets[c], states[c], cfgs[c], loss, max(1, sizes[c] // (shards if joint and shards <= SHARDS else 1))) for c in group]
            learning = _learning(learners, stretch, seed if shuffle else None, each, keep)
            found = _fetched(_met(_passes(rows, 1 if keep else len(stretch)).mapInArrow(learning, PASSED), shards))
            learnt: dict[tuple[int, int], list] = {}
            for row in found:
                if row["n"]:
                    learnt.setdefault((row["config"], row["epoch"]), []).append(row)
            for c in group:
                for epoch in stretch if each else stretch[-1:]:
                    own = learnt.get((c, epoch))
                    if own:
                        nets[c] = nets[c].with_flat(_mean(own, "params"))
                    if own and epoch == stretch[-1]:
                        states[c] = {"t": max(r["t"] for r in own), "m": _mean(own, "m"), "v": _mean(own, "v")}
                    if each:
                        after[epoch - epoch0][c] = nets[c]
                    if history is True or history and epoch == epoch0 + epochs - 1:
                        waiting.append((c, epoch, nets[c], cfgs[c]))
        measured: dict[tuple[int, int], tuple[np.ndarray, float]] = {}
        for some in _in_turns(waiting, lambda w: w[2].flat().size):
            measured |= _with_penalties(_measured(rows, some, loss), some)
        return measured

    returned = [n.flat().size * (every + 2 if each else 3) for n in nets0]
    groups = _in_turns(list(range(len(cfgs))), returned.__getitem__, min(AT_ONCE, -(-sum(returned) // TOGETHER)))
    with ThreadPoolExecutor(TOGETHER) as pool:
        for measured in pool.map(inheritable_thread_target(df.sparkSession)(learn), list(groups)):
            sums |= measured
    rows.unpersist()
    return Result(nets, states, _history(sums, [n.W[-1].shape[1] for n in nets0]), after if trail else [])


def _with_penalties(found: list[dict], nets: list[tuple[int, int, nn.Net, Config]]) -> dict[tuple[int, int], tuple[np.ndarray, float]]:
    values = {(c, epoch): float(nn.penalty(net.flat(), net.weight_mask(cfg.on_bias), cfg.l1, cfg.l2, 1.0)[0]) for c, epoch, net, cfg in nets}
    return {(r["config"], r["epoch"]): (r["sums"], values[r["config"], r["epoch"]]) for r in found if np.any(r["sums"])}


def _train_in_step(rows: DataFrame, nets: list[nn.Net], states: list[dict], cfgs: list[Config], loss, epochs: range,
                   history: bool | str, trail: bool) -> Result:
    """Full-batch training: every step adds up the gradients of all tasks, and measures what the step before has reached."""
    merge = rows.rdd.getNumPartitions() > MERGERS
    live, sums, after = list(range(len(cfgs))), {}, []
    for epoch in [*epochs, epochs.stop] if history else epochs:
        learn = epoch < epochs.stop
        now = [(c, epoch - 1, nets[c], cfgs[c]) for c in live]
        found = _measured(rows, now, loss, learn, merge) if now else []
        if epoch > epochs.start and (history is True or not learn):
            sums |= _with_penalties(found, now)
        for r in found if learn else []:
            c, cfg = r["config"], cfgs[r["config"]]
            if r["n"]:
                g, mask = r["params"] / r["n"], nets[c].weight_mask(cfg.on_bias)
                if _settled(g + nn.penalty(nets[c].flat(), mask, cfg.l1, cfg.l2, r["n"])[1], cfg):
                    live.remove(c)
                else:
                    nets[c], states[c] = _stepped(nets[c], states[c], cfg, g, r["n"], mask)
        if learn and trail:
            after.append(list(nets))
    rows.unpersist()
    return Result(nets, states, _history(sums, [n.W[-1].shape[1] for n in nets]), after)
