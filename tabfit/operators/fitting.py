"""Grids of polynomial fits from one moment pass, and their scoring.

``fit_pack`` turns one moment row per group into one *pack* row per group:
the shared training scaler (mean_k, scale_k for k = 1..P), the offset (the
training mean of y) and the coefficients of every model of a grid, flattened
in grid order.  The solve runs in ``mapInPandas`` on those model-sized rows,
so its cost does not grow with the number of samples.

``score_pack`` joins the rows to their group's pack and evaluates every
model of the grid as native Column arithmetic, aggregating the squared error
per (group, split, model) with partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabfit.operators import linear
from tabfit.operators.moments import Summary, unpack_root, unpacked


@dataclass(frozen=True)
class Spec:
    """One model of a grid: kind in ols, ridge, lasso, gd_ols, gd_ridge, gd_lasso."""

    kind: str
    degree: int
    lam: float | None = None
    rule: str | None = None
    eta: float | None = None  # gradient fits: learning rate (None: the rule's default)
    max_iter: int | None = None  # gradient fits: step limit (None: the rule's default)


#: Groups whose models a task holds at the same time.
GROUPS_AT_ONCE = 1000


def max_degree(specs: list[Spec]) -> int:
    return max(s.degree for s in specs)


def offsets(specs: list[Spec]) -> list[int]:
    out, acc = [], 0
    for s in specs:
        out.append(acc)
        acc += s.degree
    return out


def _solve_rows(rows: list[Summary], specs: list[Spec]):
    """Coefficients (flat per row), iterations and status for every spec."""
    nrow = len(rows)
    coefs = [[None] * len(specs) for _ in range(nrow)]
    iters = [[None] * len(specs) for _ in range(nrow)]
    status = [[None] * len(specs) for _ in range(nrow)]
    products = {}

    def st(r, d):
        """Products of the standardised powers with each other and with y, per row."""
        if (r, d) not in products:
            Z, y = linear.standardised(rows[r][2], d)
            products[r, d] = Z.T @ Z, Z.T @ y
        return products[r, d]

    lasso_groups: dict[int, list[int]] = {}
    gd_groups: dict[tuple, list[int]] = {}
    for i, s in enumerate(specs):
        if s.kind in ("ols", "ridge"):
            for r in range(nrow):
                n, _mean, root = rows[r]
                coefs[r][i] = linear.ridge(*linear.standardised(root, s.degree), n, s.lam or 0.0 if s.kind == "ridge" else 0.0)
        elif s.kind == "lasso":
            lasso_groups.setdefault(s.degree, []).append(i)
        else:
            gd_groups.setdefault((s.kind[3:], s.rule, s.max_iter), []).append(i)
    for d, idxs in lasso_groups.items():
        lams = [specs[i].lam for i in idxs]
        for r in range(nrow):
            G, c = st(r, d)
            path = linear.lasso_path(G, c, lams)
            for i in idxs:
                coefs[r][i] = path[float(specs[i].lam)]
    for (fam, rule, max_iter), idxs in gd_groups.items():
        dmax = max(specs[i].degree for i in idxs)
        probs = [(r, i) for r in range(nrow) for i in idxs]
        B = len(probs)
        Gs = np.zeros((B, dmax, dmax))
        cs = np.zeros((B, dmax))
        ns, lams, vys, mys = np.zeros(B), np.zeros(B), np.zeros(B), np.zeros(B)
        for b, (r, i) in enumerate(probs):
            d = specs[i].degree
            G, c = st(r, d)
            Gs[b, :d, :d] = G
            cs[b, :d] = c
            ns[b], mean, root = rows[r]
            lams[b] = specs[i].lam or 0.0
            vys[b], mys[b] = (root[:, -1] ** 2).sum(), mean[-1]
        default_eta = linear.LINEAR_DEFAULTS[rule]["eta"]
        etas = np.array([specs[i].eta if specs[i].eta is not None else default_eta for (_r, i) in probs])
        th, it, stt = linear.gradient_fit(fam, rule, Gs, cs, ns, lams, vys, mys, eta=etas, max_iter=max_iter)
        for b, (r, i) in enumerate(probs):
            d = specs[i].degree
            v = th[b, :d]
            if stt[b] == "diverged":
                v = np.full(d, np.nan)
            coefs[r][i] = v
            iters[r][i] = int(it[b])
            status[r][i] = str(stt[b])
    return coefs, iters, status


def pack_schema(group_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(
        group_fields
        + [
            T.StructField("n_train", T.LongType()),
            T.StructField("mean", T.ArrayType(T.DoubleType())),
            T.StructField("scale", T.ArrayType(T.DoubleType())),
            T.StructField("offset", T.DoubleType()),
            T.StructField("cf", T.ArrayType(T.DoubleType())),
            T.StructField("iters", T.ArrayType(T.LongType())),
            T.StructField("status", T.ArrayType(T.StringType())),
        ]
    )


def _positions(rows: list[tuple[int, ...]]) -> Column:
    """Positions per model as one literal, so that the generated code does not grow with the grid."""
    return F.array(*[F.array(*map(F.lit, r)) for r in rows])


def _chunk_of(s: Spec) -> tuple:
    return ("closed",) if not s.kind.startswith("gd_") else (s.kind, s.rule)


def fit_pack(moments: DataFrame, group_cols: list[str], specs: list[Spec], P: int | None = None) -> DataFrame:
    """One pack row per group of ``moments`` (from ``power_moments`` at degree P).

    Solves are spread over tasks: moment rows are repartitioned by group, and
    iterative (gradient-rule) problems are cut into chunks per rule that are
    solved by separate tasks and reassembled in grid order.
    """
    P = P or max_degree(specs)
    specs = list(specs)
    parts = moments.sparkSession.sparkContext.defaultParallelism
    keys = []
    for s in specs:
        k = _chunk_of(s)
        if k not in keys:
            keys.append(k)
    if len(keys) == 1:
        return _fit_pack_chunk(moments.repartition(parts, *group_cols), group_cols, specs, P)
    chunk_specs = [[s for s in specs if _chunk_of(s) == k] for k in keys]
    exploded = moments.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(len(keys) - 1))))
    exploded = exploded.repartition(parts, *group_cols, "_chunk")
    solved = _fit_pack_chunk(exploded, [*group_cols, "_chunk"], chunk_specs, P)
    # reassemble: chunk order -> original grid order
    order = [s for cs in chunk_specs for s in cs]
    pos_in_order = {}
    used = set()
    for i, s in enumerate(specs):
        for j, t in enumerate(order):
            if j not in used and t == s:
                pos_in_order[i] = j
                used.add(j)
                break
    offs_order = offsets(order)
    g = solved.groupBy(*group_cols).agg(
        F.first("n_train").alias("n_train"), F.first("mean").alias("mean"), F.first("scale").alias("scale"),
        F.first("offset").alias("offset"),
        F.sort_array(F.collect_list(F.struct("_chunk", "cf", "iters", "status"))).alias("_parts"),
    )
    cat_cf = F.flatten(F.transform("_parts", lambda r: r["cf"]))
    cat_it = F.flatten(F.transform("_parts", lambda r: r["iters"]))
    cat_st = F.flatten(F.transform("_parts", lambda r: r["status"]))
    g = g.select(*group_cols, "n_train", "mean", "scale", "offset", cat_cf.alias("_cf"), cat_it.alias("_it"), cat_st.alias("_st"))
    places = _positions([(offs_order[pos_in_order[i]] + 1, s.degree, pos_in_order[i] + 1) for i, s in enumerate(specs)])
    cf = F.flatten(F.transform(places, lambda p: F.slice("_cf", p[0], p[1])))
    it = F.transform(places, lambda p: F.element_at("_it", p[2]))
    st = F.transform(places, lambda p: F.element_at("_st", p[2]))
    return g.select(*group_cols, "n_train", "mean", "scale", "offset", cf.alias("cf"), it.alias("iters"), st.alias("status"))


def _fit_pack_chunk(moments: DataFrame, group_cols: list[str], specs, P: int) -> DataFrame:
    """Solve per moment row; ``specs`` is one list, or a list of lists picked by ``_chunk``."""
    fields = [moments.schema[c] for c in group_cols]
    schema = pack_schema(fields)
    chunked = bool(specs) and isinstance(specs[0], list)

    def solve(batches):
        for pdf in (whole[i:i + GROUPS_AT_ONCE] for whole in batches for i in range(0, len(whole), GROUPS_AT_ONCE)):
            if chunked:
                for ch, sub in pdf.groupby("_chunk", sort=False):
                    yield from solve_one(sub, specs[int(ch)])
            else:
                yield from solve_one(pdf, specs)

    def solve_one(pdf, specs):
        rows = unpacked(pdf)
        coefs, iters, status = _solve_rows(rows, specs)
        out = {c: pdf[c].values for c in group_cols}
        means, scales, offs, cfs = [], [], [], []
        for r, (_n, m, root) in enumerate(rows):
            means.append(m[:P].tolist())
            scales.append(linear.scales(root, P).tolist())
            offs.append(float(m[-1]))
            cfs.append((np.concatenate([np.asarray(v, float) for v in coefs[r]]) + 0.0).tolist() if specs else [])
        out["n_train"] = pdf["n"].astype("int64").values
        out["mean"] = means
        out["scale"] = scales
        out["offset"] = offs
        out["cf"] = cfs
        out["iters"] = [[None if v is None else int(v) for v in row] for row in iters]
        out["status"] = [list(row) for row in status]
        yield pd.DataFrame(out)

    return moments.mapInPandas(solve, schema)


def _z_cols(P: int, x: Column) -> list[Column]:
    return [
        (F.pow(x, F.lit(float(k))) - F.element_at("mean", k)) / F.element_at("scale", k)
        for k in range(1, P + 1)
    ]


def prediction(spec_index: int, specs: list[Spec], zs: list[Column]) -> Column:
    """offset + sum_k coef_k z_k for one model of the pack (needs pack columns)."""
    base = offsets(specs)[spec_index]
    d = specs[spec_index].degree
    acc = None
    for k in range(1, d + 1):
        term = F.element_at("cf", base + k) * zs[k - 1]
        acc = term if acc is None else acc + term
    return F.col("offset") + acc


def with_z(rows: DataFrame, P: int, x_col: str = "x") -> DataFrame:
    """Add scalar columns _z1.._zP (standardised powers); needs pack columns."""
    return rows.select("*", *[z.alias(f"_z{k}") for k, z in enumerate(_z_cols(P, F.col(x_col)), start=1)])


def coef_matrix(cf: np.ndarray, specs: list[Spec], P: int) -> np.ndarray:
    """(P, M) matrix whose column m holds model m's coefficients, zero-padded."""
    M = len(specs)
    theta = np.zeros((P, M))
    o = 0
    for m, s in enumerate(specs):
        theta[: s.degree, m] = cf[o:o + s.degree]
        o += s.degree
    return theta


def score_pack(
    rows: DataFrame,
    pack: DataFrame,
    group_cols: list[str],
    specs: list[Spec],
    y_col: str = "y",
    x_col: str = "x",
    split_col: str = "split",
    rows_per_task: int = 200_000,
) -> DataFrame:
    """Per (group, split, model index): n, sse, y_var; only groups with a pack.

    Rows are salted within their group (more salts for larger groups) and
    cogrouped with their group's pack, replicated once per salt, so no task
    holds more than about ``rows_per_task`` rows even for a heavy group.  Each
    task scores every model of the grid with one matrix product.
    """
    P = max_degree(specs)
    M = len(specs)
    r = rows.select(*group_cols, F.col(x_col).alias("_x"), F.col(y_col).alias("_y"), F.col(split_col).alias("_split"))
    counts = r.groupBy(*group_cols).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_task))).cast("long").alias("_ns"))

    def fresh():
        # re-aliased copy, so that joining it back to rows is not an ambiguous self-join
        return counts.select(*[F.col(c).alias(c) for c in group_cols], F.col("_ns").alias("_ns"))

    r = r.join(fresh(), group_cols).withColumn("_salt", F.pmod(F.xxhash64("_x", "_y", "_split"), F.col("_ns")))
    pk = pack.select(*group_cols, "mean", "scale", "offset", "cf").join(fresh(), group_cols)
    pk = pk.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_ns") - 1)))
    fields = [rows.schema[c] for c in group_cols]
    schema = T.StructType(fields + [
        T.StructField("split", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("sse", T.ArrayType(T.DoubleType())),
    ])

    def score(key, rpdf, ppdf):
        if rpdf.empty or ppdf.empty:
            return pd.DataFrame({f.name: [] for f in schema.fields})
        mean = np.asarray(ppdf["mean"].iloc[0], float)[:P]
        scale = np.asarray(ppdf["scale"].iloc[0], float)[:P]
        off = float(ppdf["offset"].iloc[0])
        theta = coef_matrix(np.asarray(ppdf["cf"].iloc[0], float), specs, P)
        x = rpdf["_x"].to_numpy(float)
        y = rpdf["_y"].to_numpy(float)
        Z = (np.power.outer(x, np.arange(1, P + 1, dtype=float)) - mean) / scale
        res = (Z @ theta + off) - y[:, None]
        out = []
        for sp, idx in rpdf.groupby("_split").indices.items():
            rr = res[idx]
            out.append((sp, len(idx), (rr * rr).sum(0).tolist()))
        d = {c: [rpdf[c].iloc[0]] * len(out) for c in group_cols}
        d["split"] = [o[0] for o in out]
        d["n"] = [o[1] for o in out]
        d["sse"] = [o[2] for o in out]
        return pd.DataFrame(d)

    part = r.groupBy(*group_cols, "_salt").cogroup(pk.groupBy(*group_cols, "_salt")).applyInPandas(score, schema)
    yv = rows.groupBy(*group_cols, F.col(split_col).alias("split")).agg(F.var_pop(y_col).alias("y_var"))
    e = part.select(*group_cols, "split", "n", F.posexplode("sse").alias("model", "sse"))
    agg = e.groupBy(*group_cols, "split", "model").agg(F.sum("n").cast("bigint").alias("n"), F.sum("sse").alias("sse"))
    return agg.join(yv, [*group_cols, "split"]).select(*group_cols, F.col("split").alias(split_col), "n", "y_var", "model", "sse")


def metric_columns(n: Column, sse: Column, y_var: Column) -> tuple[Column, Column]:
    """(mse, r2) from the count, the squared-error sum and the target's population variance.

    r2 = 1 - SSE/SST about the rows' own mean; when SST is 0, r2 is 1 for a
    perfect fit and 0 otherwise.
    """
    sst = n * y_var
    mse = sse / n
    r2 = F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(F.lit(1.0) - sse / sst)
    return mse, r2


def spec_table(spark, specs: list[Spec]) -> DataFrame:
    """Small literal table (model index -> kind, degree, lam, rule) to join on ``model``."""
    rows = [(i, s.kind, s.degree, None if s.lam is None else float(s.lam), s.rule) for i, s in enumerate(specs)]
    schema = "model int, kind string, degree int, lam double, rule string"
    return spark.createDataFrame(rows, schema)


def pack_models(pack: DataFrame, group_cols: list[str], specs: list[Spec]) -> DataFrame:
    """Long model table: group cols, model index, coef array, iterations, status + scaler."""
    offs = offsets(specs)
    places = _positions([(i, offs[i] + 1, s.degree) for i, s in enumerate(specs)])
    arrs = F.transform(places, lambda p: F.struct(
        p[0].alias("model"), F.slice("cf", p[1], p[2]).alias("coef"),
        F.element_at("iters", p[0] + 1).alias("iterations"), F.element_at("status", p[0] + 1).alias("status")))
    return pack.select(*group_cols, "n_train", "mean", "scale", "offset", F.explode(arrs).alias("m")).select(
        *group_cols, "n_train", "mean", "scale", "offset", "m.model", "m.coef", "m.iterations", "m.status"
    )


def score_from_moments(test_moments: DataFrame, pack: DataFrame, keys: list[str], specs: list[Spec],
                       split_col: str | None = "split") -> DataFrame:
    """Per (keys, split, model index): n, sse, y_var computed from moments, with no pass over rows.

    ``test_moments`` holds one ``power_moments`` row (degree >= the grid's
    top degree) per key and split.  With z_k = (x^k - mean_k)/scale_k (the
    pack's training scaler) and residual r = offset + theta.z - y,
    sse / n = (offset + theta.E[z] - E[y])^2 + |R_z theta - R_y|^2,
    where R is the root of the scored rows' covariance.
    """
    P = max_degree(specs)
    group_fields = [test_moments.schema[c] for c in keys]
    split_fields = [test_moments.schema[split_col]] if split_col else []
    schema = T.StructType(group_fields + split_fields + [
        T.StructField("n", T.LongType()),
        T.StructField("y_var", T.DoubleType()),
        T.StructField("sse", T.ArrayType(T.DoubleType())),
    ])
    j = test_moments.join(pack.select(*keys, F.col("mean").alias("pk_mean"), F.col("scale").alias("pk_scale"),
                                      F.col("offset").alias("pk_offset"), F.col("cf").alias("pk_cf")), keys)
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            out = {f.name: [] for f in schema.fields}
            for r in pdf.itertuples(index=False):
                rd = r._asdict()
                mean = np.asarray(rd["mean"], float)
                root = unpack_root(rd["root"], len(mean))
                mu, sc = (np.asarray(rd[c], float)[:P] for c in ("pk_mean", "pk_scale"))
                theta = coef_matrix(np.asarray(rd["pk_cf"], float), specs, P) / sc[:, None]
                bias = float(rd["pk_offset"]) + (mean[:P] - mu) @ theta - mean[-1]
                spread = ((root[:, :P] @ theta - root[:, -1:]) ** 2).sum(0)
                for c in keys:
                    out[c].append(rd[c])
                if split_col:
                    out[split_col].append(rd[split_col])
                out["n"].append(int(rd["n"]))
                out["y_var"].append(float((root[:, -1] ** 2).sum()))
                out["sse"].append((rd["n"] * (bias ** 2 + spread)).tolist())
            yield pd.DataFrame(out, columns=schema.fieldNames())

    scored = j.mapInPandas(run, schema)
    cols = [*keys] + ([split_col] if split_col else [])
    return scored.select(*cols, "n", "y_var", F.posexplode("sse").alias("model", "sse"))
