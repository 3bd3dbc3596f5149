"""Polynomial linear-model jobs over the clean curve samples.

Every job makes one moment pass over the training rows (grouped by series
and any other key), solves all models of its grid per group from those
moments, and scores rows in one more native pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit import session
from tabfit.operators import fitting, linear
from tabfit.operators import moments as mom
from tabfit.operators.fitting import Spec
from tabfit.plans import common, prep
from tabfit.sources import store, tables

RIDGE_LAMBDAS = [0.0, 1e-5, 1e-4, 1e-3, 1e-2, 1e-1, 1.0, 10.0]
LASSO_LAMBDAS = [1e-5, 1e-4, 1e-3, 1e-2, 1e-1, 1.0, 10.0]
G = ["series_id"]


def grid_moments(d: DataFrame, group_cols: list[str], P: int, y_col: str = "y") -> DataFrame:
    """Moments per group and split at degree P: one pass over the rows feeds
    both the fits (training rows) and the scores (every split).  Model-sized,
    so it is kept in memory for the branches that read it."""
    return mom.power_moments(d, [*group_cols, "split"], P, "x", y_col).persist()


def fit_grid(d: DataFrame, group_cols: list[str], specs: list[Spec], y_col: str = "y",
             moments: DataFrame | None = None) -> DataFrame:
    """Pack rows per group fitted on the training rows of ``d`` (or on the
    training rows of ``moments`` from ``grid_moments``)."""
    session.ship_package(d.sparkSession)
    P = fitting.max_degree(specs)
    if moments is not None:
        m = moments.filter(F.col("split") == "train").drop("split")
    else:
        m = mom.power_moments(d.filter(F.col("split") == "train"), group_cols, P, "x", y_col)
    # The pack is model-sized and feeds several branches (scoring, model
    # tables); persisting it keeps the solve from running once per branch.
    return fitting.fit_pack(m, group_cols, specs, P).persist()


def split_metrics(d: DataFrame, pack: DataFrame, group_cols: list[str], specs: list[Spec], y_col: str = "y",
                  moments: DataFrame | None = None) -> DataFrame:
    """One row per group and model: n_train, n_test, train/test mse and r2.

    Errors come from per-(group, split) moments, one more pass over the rows
    whatever the size of the grid.
    """
    mo = moments if moments is not None else mom.power_moments(d, [*group_cols, "split"], fitting.max_degree(specs), "x", y_col)
    sc = fitting.score_from_moments(mo, pack, group_cols, specs, "split")
    mse, r2 = fitting.metric_columns(F.col("n"), F.col("sse"), F.col("y_var"))
    sc = sc.select(*group_cols, "split", "model", "n", mse.alias("mse"), r2.alias("r2"))
    # one pass over the scored (group, split, model) rows puts both splits side by side
    tr, te = F.col("split") == "train", F.col("split") == "test"
    out = sc.groupBy(*group_cols, "model").agg(
        F.max(F.when(tr, F.col("n"))).alias("n_train"), F.max(F.when(te, F.col("n"))).alias("n_test"),
        F.max(F.when(tr, F.col("mse"))).alias("train_mse"), F.max(F.when(te, F.col("mse"))).alias("test_mse"),
        F.max(F.when(tr, F.col("r2"))).alias("train_r2"), F.max(F.when(te, F.col("r2"))).alias("test_r2"))
    return out.withColumn("n_test", F.coalesce("n_test", F.lit(0)).cast("bigint")).withColumn(
        "n_train", F.coalesce("n_train", F.lit(0)).cast("bigint"))


def _spec_cols(specs: list[Spec]):
    """Columns mapping the model index to degree / lam / rule / kind."""
    idx = F.col("model") + 1
    deg = F.element_at(F.array(*[F.lit(s.degree) for s in specs]), idx).cast("int")
    lam = F.element_at(F.array(*[F.lit(s.lam).cast("double") for s in specs]), idx)
    rule = F.element_at(F.array(*[F.lit(s.rule).cast("string") for s in specs]), idx)
    kind = F.element_at(F.array(*[F.lit(s.kind) for s in specs]), idx)
    return deg, lam, rule, kind


# ------------------------------------------------------------------ degree sweep

def degree_sweep(spark: SparkSession, data_dir: str, max_degree: int = 15, out_dir: str | None = None) -> DataFrame:
    """Per series and degree 1..max_degree: least-squares train/test MSE and R2."""
    d = prep.split_clean(spark, data_dir)
    specs = [Spec("ols", p) for p in range(1, max_degree + 1)]
    mo = grid_moments(d, G, fitting.max_degree(specs))
    pack = fit_grid(d, G, specs, moments=mo)
    deg, *_ = _spec_cols(specs)
    out = split_metrics(d, pack, G, specs, moments=mo).select(
        "series_id", deg.alias("degree"), "n_train", "n_test", "train_mse", "test_mse", "train_r2", "test_r2")
    return common.keep(out, "degree_sweep", data_dir, out_dir)


def noise_sweep(spark: SparkSession, data_dir: str, sigmas=(0.0, 0.1), max_degree: int = 15) -> DataFrame:
    """Degree sweep on noiseless and noise-added targets for series 1000 and 1001."""
    from tabfit.functions import hashing

    d = prep.split_clean(spark, data_dir, [prep.REFERENCE_SERIES, prep.GRID_SERIES])
    d = d.withColumn("sigma", F.explode(F.array(*[F.lit(float(s)) for s in sigmas])))
    z = hashing.normal("sample_id", "noise")
    d = d.withColumn("y_noisy", F.when(F.col("sigma") == 0, F.col("y_true")).otherwise(F.col("y_true") + F.col("sigma") * z))
    specs = [Spec("ols", p) for p in range(1, max_degree + 1)]
    keys = ["series_id", "sigma"]
    mo = grid_moments(d, keys, fitting.max_degree(specs), "y_noisy")
    pack = fit_grid(d, keys, specs, "y_noisy", moments=mo)
    deg, *_ = _spec_cols(specs)
    return split_metrics(d, pack, keys, specs, "y_noisy", moments=mo).select(
        "series_id", "sigma", deg.alias("degree"), "train_mse", "test_mse", "train_r2", "test_r2")


def ridge_grid(spark: SparkSession, data_dir: str, max_degree: int = 15, lams=tuple(RIDGE_LAMBDAS)) -> DataFrame:
    """Per series, ridge test MSE and R2 over degree x lambda (lambda 0 is OLS)."""
    d = prep.split_clean(spark, data_dir)
    specs = [Spec("ridge", p, float(l)) for p in range(1, max_degree + 1) for l in lams]
    mo = grid_moments(d, G, fitting.max_degree(specs))
    pack = fit_grid(d, G, specs, moments=mo)
    deg, lam, *_ = _spec_cols(specs)
    return split_metrics(d, pack, G, specs, moments=mo).select("series_id", deg.alias("degree"), lam.alias("lam"), "test_mse", "test_r2")


def penalty_column(lam: float) -> str:
    """The name of a penalty's column in ``grid_pivot``: lam_0, lam_1e_5, ..., lam_10."""
    return "lam_" + (f"{lam:g}" if lam == 0 or lam >= 1 else f"1e_{round(-math.log10(lam))}")


def grid_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test errors of ``ridge_grid`` as a matrix: one row per series and degree, one column per penalty.

    The columns follow from the list of penalties and not from the data, so
    Spark needs no pass to find them and they are the same for every table.
    """
    cells = ridge_grid(spark, data_dir)
    # each cell holds one row, so max only carries it over
    columns = [F.max(F.when(F.col("lam") == lam, F.col("test_mse"))).alias(penalty_column(lam)) for lam in RIDGE_LAMBDAS]
    return cells.groupBy("series_id", "degree").agg(*columns)


def lasso_grid(spark: SparkSession, data_dir: str, max_degree: int = 15, lams=tuple(LASSO_LAMBDAS)) -> DataFrame:
    """Per series, lasso test MSE and the count of non-zero coefficients over degree x lambda."""
    d = prep.split_clean(spark, data_dir)
    specs = [Spec("lasso", p, float(l)) for p in range(1, max_degree + 1) for l in lams]
    mo = grid_moments(d, G, fitting.max_degree(specs))
    pack = fit_grid(d, G, specs, moments=mo)
    deg, lam, *_ = _spec_cols(specs)
    met = split_metrics(d, pack, G, specs, moments=mo)
    nz = fitting.pack_models(pack, G, specs).select(
        *G, "model", F.size(F.filter("coef", lambda v: v != 0)).cast("bigint").alias("n_nonzero"))
    return met.join(nz, [*G, "model"]).select("series_id", deg.alias("degree"), lam.alias("lam"), "test_mse", "n_nonzero")


def best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the ridge-grid cell with the lowest test MSE (ties: smaller lam, then degree)."""
    g = ridge_grid(spark, data_dir).filter(F.col("test_mse").isNotNull())
    best = g.groupBy("series_id").agg(F.min_by(F.struct("degree", "lam", "test_mse"), F.struct("test_mse", "lam", "degree")).alias("b"))
    return best.select("series_id", "b.degree", "b.lam", "b.test_mse")


def coefficient_path(spark: SparkSession, data_dir: str, series_id: int = prep.REFERENCE_SERIES) -> DataFrame:
    """OLS coefficients by degree 1..10 and ridge coefficients at degree 8 over 20 lambdas."""
    d = prep.split_clean(spark, data_dir, [series_id])
    lams = [10 ** (-6 + 7 * i / 19) for i in range(20)]
    specs = [Spec("ols", p) for p in range(1, 11)] + [Spec("ridge", 8, l) for l in lams]
    pack = fit_grid(d, G, specs)
    deg, lam, _rule, kind = _spec_cols(specs)
    mdl = fitting.pack_models(pack, G, specs)
    return mdl.select(kind.alias("model"), deg.alias("degree"), F.when(kind == "ridge", lam).alias("lam"),
                      F.posexplode("coef").alias("pos", "coef")).select(
        "model", "degree", "lam", (F.col("pos") + 1).cast("int").alias("term"), "coef")


# ------------------------------------------------------------------ single fits

def _long_model(pack: DataFrame, specs: list[Spec], with_lam: bool) -> DataFrame:
    mdl = fitting.pack_models(pack, G, specs)
    e = mdl.select("series_id", "n_train", "offset", F.posexplode(F.arrays_zip("coef", "mean", "scale")).alias("pos", "t"))
    cols = ["series_id", (F.col("pos") + 1).cast("int").alias("term")]
    if with_lam:
        cols.append(F.lit(specs[0].lam).cast("double").alias("lam"))
    cols += [F.col("t.coef").alias("coef"), F.col("t.mean").alias("mean"), F.col("t.scale").alias("scale"),
             "offset", F.col("n_train").cast("bigint").alias("n_train")]
    return e.select(*cols)


def ols_fit(spark: SparkSession, data_dir: str, degree: int = 5) -> DataFrame:
    """Per-series least-squares model: one row per term with coef, mean, scale, offset, n_train."""
    d = prep.split_clean(spark, data_dir)
    specs = [Spec("ols", degree)]
    return _long_model(fit_grid(d, G, specs), specs, False)


def ridge_fit(spark: SparkSession, data_dir: str, degree: int = 5, lam: float = 1.0) -> DataFrame:
    d = prep.split_clean(spark, data_dir)
    specs = [Spec("ridge", degree, float(lam))]
    return _long_model(fit_grid(d, G, specs), specs, True)


def lasso_fit(spark: SparkSession, data_dir: str, degree: int = 5, lam: float = 0.001) -> DataFrame:
    d = prep.split_clean(spark, data_dir)
    specs = [Spec("lasso", degree, float(lam))]
    return _long_model(fit_grid(d, G, specs), specs, True)


def _predictions(d: DataFrame, pack: DataFrame, specs: list[Spec]) -> DataFrame:
    P = fitting.max_degree(specs)
    j = d.join(pack.select(*G, "mean", "scale", "offset", "cf"), G)
    j = fitting.with_z(j, P)
    zs = [F.col(f"_z{k}") for k in range(1, P + 1)]
    preds = [fitting.prediction(i, specs, zs).alias(f"pred{i}") for i in range(len(specs))]
    return j.select("sample_id", "series_id", "split", "x", "y", *preds)


def linear_predict(spark: SparkSession, data_dir: str, degree: int = 5) -> DataFrame:
    """Score every clean sample with its series' least-squares model."""
    d = prep.split_clean(spark, data_dir)
    specs = [Spec("ols", degree)]
    pack = fit_grid(d, G, specs)
    return _predictions(d, pack, specs).select("sample_id", "series_id", "split", "y", F.col("pred0").alias("pred"))


def regression_metrics(spark: SparkSession, data_dir: str, degree: int = 5) -> DataFrame:
    """MSE and R2 of the least-squares predictions per series and split."""
    d = prep.split_clean(spark, data_dir)
    specs = [Spec("ols", degree)]
    pack = fit_grid(d, G, specs)
    sc = fitting.score_pack(d, pack, G, specs)
    mse, r2 = fitting.metric_columns(F.col("n"), F.col("sse"), F.col("y_var"))
    return sc.select("series_id", "split", "n", mse.alias("mse"), r2.alias("r2"))


def prediction_diff(spark: SparkSession, data_dir: str, degree: int = 5, lam: float = 1e-3) -> DataFrame:
    """Per series: L2 norm, max and mean of |OLS pred - ridge pred| over paired samples."""
    d = prep.split_clean(spark, data_dir)
    specs = [Spec("ols", degree), Spec("ridge", degree, float(lam))]
    pack = fit_grid(d, G, specs)
    p = _predictions(d, pack, specs).filter(F.col("pred0").isNotNull() & F.col("pred1").isNotNull())
    diff = F.abs(F.col("pred0") - F.col("pred1"))
    return p.groupBy("series_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sqrt(F.sum(diff * diff)).alias("l2"),
        F.max(diff).alias("max_abs"),
        F.avg(diff).alias("mean_abs"),
    )


# ------------------------------------------------------------------ gradient fits

def _gd(spark: SparkSession, data_dir: str, family: str, degree: int, lam: float | None, with_status: bool) -> DataFrame:
    d = prep.split_clean(spark, data_dir)
    specs = [Spec(f"gd_{family}", degree, lam, r) for r in linear.RULES]
    mo = grid_moments(d, G, fitting.max_degree(specs))
    pack = fit_grid(d, G, specs, moments=mo)
    met = split_metrics(d, pack, G, specs, moments=mo)
    mdl = fitting.pack_models(pack, G, specs).select(*G, "model", "coef", "iterations", "status")
    _deg, _lam, rule, _kind = _spec_cols(specs)
    out = mdl.join(met, [*G, "model"])
    ok = F.col("status") != "diverged"
    cols = ["series_id", rule.alias("rule"), F.when(ok, F.col("coef")).alias("coef"), F.col("iterations").cast("bigint").alias("iterations")]
    if with_status:
        cols.append("status")
    cols += [F.when(ok, F.col("train_mse")).alias("train_mse"), F.when(ok, F.col("test_mse")).alias("test_mse")]
    return out.select(*cols)


def gd_ols(spark: SparkSession, data_dir: str, degree: int = 5) -> DataFrame:
    """Full-batch gradient least squares under the five update rules, per series."""
    return _gd(spark, data_dir, "ols", degree, None, False)


def gd_ridge(spark: SparkSession, data_dir: str, degree: int = 5, lam: float = 1.0) -> DataFrame:
    """Full-batch gradient ridge (gradient not divided by n) under the five rules."""
    return _gd(spark, data_dir, "ridge", degree, float(lam), True)


def gd_lasso(spark: SparkSession, data_dir: str, degree: int = 5, lam: float = 1.0) -> DataFrame:
    """Full-batch proximal gradient lasso under the five rules."""
    return _gd(spark, data_dir, "lasso", degree, float(lam), False)


def gd_solver_sweep(spark: SparkSession, data_dir: str, series_id: int = prep.REFERENCE_SERIES) -> DataFrame:
    """Gradient rules beside the exact fits: OLS by degree, ridge and lasso by lambda."""
    d = prep.split_clean(spark, data_dir, [series_id])
    lams = [10 ** (-5 + 5 * i / 19) for i in range(20)]
    specs: list[Spec] = []
    for p in range(1, 16):
        specs.append(Spec("ols", p))
        specs += [Spec("gd_ols", p, None, r) for r in linear.RULES]
    for fam in ("ridge", "lasso"):
        for l in lams:
            specs.append(Spec(fam, 5, l))
            specs += [Spec(f"gd_{fam}", 5, l, r) for r in linear.RULES]
    mo = grid_moments(d, G, fitting.max_degree(specs))
    pack = fit_grid(d, G, specs, moments=mo)
    met = split_metrics(d, pack, G, specs, moments=mo)
    mdl = fitting.pack_models(pack, G, specs).select(*G, "model", "iterations", "status")
    deg, lam, rule, kind = _spec_cols(specs)
    fam = F.regexp_replace(kind, "^gd_", "")
    exact = ~kind.startswith("gd_")
    ok = exact | (F.col("status") != "diverged")
    return mdl.join(met, [*G, "model"]).select(
        fam.alias("family"), deg.alias("degree"), F.when(fam != "ols", lam).alias("lam"),
        F.when(exact, F.lit("exact")).otherwise(rule).alias("rule"),
        F.when(~exact, F.col("iterations")).cast("bigint").alias("iterations"),
        F.when(~exact, F.col("status")).alias("status"),
        F.when(ok, F.col("test_mse")).alias("test_mse"), F.when(ok, F.col("test_r2")).alias("test_r2"))


def parameter_diff(spark: SparkSession, data_dir: str, degree: int = 5, tol: float = 1e-3) -> DataFrame:
    """Compare gd_ols (adam) and ols_fit coefficients term by term per series."""
    d = prep.split_clean(spark, data_dir)
    specs = [Spec("gd_ols", degree, None, "adam"), Spec("ols", degree)]
    pack = fit_grid(d, G, specs)
    mdl = fitting.pack_models(pack, G, specs).select(*G, "model", F.when(~F.col("status").eqNullSafe("diverged"), F.col("coef")).alias("coef"))
    terms = mdl.select(*G, "model", F.posexplode("coef").alias("pos", "v"))
    a = terms.filter(F.col("model") == 0).select(*G, "pos", F.col("v").alias("a"), F.lit(True).alias("_ha"))
    b = terms.filter(F.col("model") == 1).select(*G, "pos", F.col("v").alias("b"), F.lit(True).alias("_hb"))
    return paired_diff(a, b, G, tol)


def paired_diff(a: DataFrame, b: DataFrame, keys: list[str], tol: float) -> DataFrame:
    """Full outer join of two coefficient tables on keys + pos; closeness and norms per key."""
    j = a.join(b, [*keys, "pos"], "full")
    both = F.col("_ha").isNotNull() & F.col("_hb").isNotNull()
    diff = F.abs(F.col("a") - F.col("b"))
    close = both & F.col("a").isNotNull() & F.col("b").isNotNull() & (diff <= F.lit(tol) + F.lit(tol) * F.abs(F.col("b")))
    return j.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_terms"),
        F.bool_and(F.coalesce(close, F.lit(False))).alias("all_close"),
        F.sqrt(F.sum(F.when(both, diff * diff))).alias("l2"),
        F.max(F.when(both, diff)).alias("linf"),
    )


# ------------------------------------------------------------------ stores and config runs

def model_store(spark: SparkSession, data_dir: str, degree: int = 5, out_dir: str | None = None) -> DataFrame:
    """Write the least-squares model table in place of an earlier one and read it back."""
    models = ols_fit(spark, data_dir, degree)
    return store.replace_models(models, out_dir or common.results_path(spark, "linear-model-table", data_dir))


CLOSED_FORM = ("ols", "ridge", "lasso")


def config_grid_run(spark: SparkSession, data_dir: str, series_id: int = prep.REFERENCE_SERIES,
                    chunk: int = 64, out_dir: str | None = None) -> DataFrame:
    """Run every closed-form configuration of run_configs on one series.

    Results are kept in a versioned table; a rerun computes only the configs
    missing from it, ``chunk`` configs per committed version.
    """
    cfg = tables.read(spark, data_dir, "run_configs", ["config_id", "family", "degree", "lam"])
    cfg = cfg.filter(F.col("family").isin(*CLOSED_FORM) & F.col("degree").isNotNull())
    path = out_dir or common.results_path(spark, "config_grid_run", data_dir)
    done = set()
    if store.exists(spark, path):
        done = {r[0] for r in store.read_current(spark, path).select("config_id").collect()}
    # The configuration grid is a small parameter table, not data.
    todo = [r for r in cfg.orderBy("config_id").collect() if r["config_id"] not in done]
    d = prep.split_clean(spark, data_dir, [series_id])
    for start in range(0, len(todo), chunk):
        part = todo[start:start + chunk]
        specs = [Spec(r["family"], int(r["degree"]), None if r["family"] == "ols" else float(r["lam"] or 0.0)) for r in part]
        mo = grid_moments(d, G, fitting.max_degree(specs))
        pack = fit_grid(d, G, specs, moments=mo)
        met = split_metrics(d, pack, G, specs, moments=mo)
        ids = F.element_at(F.array(*[F.lit(int(r["config_id"])).cast("bigint") for r in part]), F.col("model") + 1)
        deg, lam, _rule, kind = _spec_cols(specs)
        new = met.select(ids.alias("config_id"), kind.alias("family"), deg.alias("degree"),
                         F.when(kind != "ols", lam).alias("lam"), "n_train", "n_test", "train_mse", "test_mse")
        if store.exists(spark, path):
            new = store.read_current(spark, path).unionByName(new)
        store.write_version(new, path)
    if not store.exists(spark, path):
        empty = spark.createDataFrame([], "config_id bigint, family string, degree int, lam double, n_train bigint, n_test bigint, train_mse double, test_mse double")
        store.write_version(empty, path)
    return store.read_current(spark, path)
