"""Curve preparation jobs: cleaning, quarantine, profile, merge, split,
noise, features, scalers, folds and batch plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit import session
from tabfit.functions import poly
from tabfit.operators import moments as mom
from tabfit.operators import sampling
from tabfit.plans import common
from tabfit.sources import curves, store, tables

REFERENCE_SERIES = 1000
GRID_SERIES = 1001


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    points = tables.read(spark, data_dir, "curve_points", curves.DELIVERY_COLUMNS)
    series = tables.read(spark, data_dir, "curve_series")
    return points, series


FIT_COLUMNS = ["sample_id", "series_id", "x", "y", "y_true"]


def clean(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Clean samples (lazy; not written), optionally with only some columns."""
    return curves.load_clean(spark, data_dir, keep)


def split_clean(spark: SparkSession, data_dir: str, series_ids: list[int] | None = None,
                keep: list[str] | None = FIT_COLUMNS) -> DataFrame:
    """Clean samples with u and split; optionally restricted to some series."""
    c = clean(spark, data_dir, keep)
    if series_ids is not None:
        c = c.filter(F.col("series_id").isin(series_ids))
    return sampling.with_split(c)


def curve_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every latest delivery; write the clean and quarantine tables.

    Returns the clean table as read back from its folder.
    """
    points, series = _raw(spark, data_dir)
    checked = curves.with_reason(curves.latest_deliveries(points), series.select(*curves.SERIES_RANGE_COLUMNS))
    checked = checked.select(*curves.DELIVERY_COLUMNS, "reason")
    base = out_dir or common.results_path(spark, "curves", data_dir)
    # One validation pass feeds both outputs.
    stage = store.write_version(checked, f"{base}/_validated")
    validated = spark.read.parquet(stage)
    good = validated.filter(F.col("reason").isNull()).select(
        *[c for c in curves.CLEAN_COLUMNS if c != "source"], curves.normalise_label(F.col("source")).alias("source")
    )
    bad = validated.filter(F.col("reason").isNotNull()).select("sample_id", "series_id", "ingested_at", "reason")
    store.write_version(good, f"{base}/curve_clean")
    store.write_version(bad, f"{base}/curve_quarantine")
    return store.read_current(spark, f"{base}/curve_clean")


def curve_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Samples whose latest delivery fails validation, with the first failed rule."""
    points, series = _raw(spark, data_dir)
    _clean, rejects = curves.clean_and_rejects(points, series.select(*curves.SERIES_RANGE_COLUMNS))
    base = out_dir or common.results_path(spark, "curves", data_dir)
    store.write_version(rejects, f"{base}/curve_quarantine")
    return store.read_current(spark, f"{base}/curve_quarantine")


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    points, series = _raw(spark, data_dir)
    good, bad = curves.clean_and_rejects(points, series.select(*curves.SERIES_RANGE_COLUMNS))
    return curves.series_profile(series, good, bad)


DEFAULT_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def curve_merge(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Build the clean table from deliveries before ``cutoff``, then upsert the rest.

    The merged table is written as a new version of the same table folder.
    """
    points, series = _raw(spark, data_dir)
    rng = series.select(*curves.SERIES_RANGE_COLUMNS)
    ts = F.lit(cutoff)
    before = points.filter(F.col("ingested_at") < ts)
    batch = points.filter(F.col("ingested_at") >= ts)
    path = (out_dir or session.output_path(spark, "curves_merge", run_scoped=True)) + "/curve_clean"
    store.write_version(curves.clean_samples(before, rng), path)
    stored = store.read_current(spark, path)
    merged = curves.merge_batch(stored, batch, rng)
    store.write_version(merged, path)
    return store.read_current(spark, path)


def curve_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history of all clean samples; ``curves.clean_at`` rebuilds any past clean table from it."""
    points, series = _raw(spark, data_dir)
    return common.keep(curves.history(points, series), "curve-history", data_dir, out_dir)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_clean(spark, data_dir).select("sample_id", "series_id", "u", "split")


def add_noise(spark: SparkSession, data_dir: str, sigma: float = 0.1, train_only: bool = False) -> DataFrame:
    d = sampling.with_noise(split_clean(spark, data_dir), sigma, train_only)
    return d.select("sample_id", "split", "y_true", "y_noisy")


def poly_features(spark: SparkSession, data_dir: str, p: int = 15, intercept: bool = False) -> DataFrame:
    c = clean(spark, data_dir)
    return c.select("sample_id", "series_id", poly.powers(F.col("x"), p, intercept).alias("features"))


def _train_scaler(d: DataFrame, p: int) -> DataFrame:
    """Per series: n_train, mean array (p), scale array (p) of the training powers."""
    m = mom.power_moments(d.filter(F.col("split") == "train"), ["series_id"], p)
    deviations = F.array(*[mom.deviation(k, p + 1) for k in range(1, p + 1)])
    scale = F.transform(deviations, lambda s: F.when(s > 0, s).otherwise(F.lit(1.0)))
    return m.select("series_id", F.col("n").alias("n_train"), F.slice("mean", 1, p).alias("mean"), scale.alias("scale"))


def scaler_fit(spark: SparkSession, data_dir: str, p: int = 15) -> DataFrame:
    s = _train_scaler(split_clean(spark, data_dir), p)
    return s.select(
        "series_id",
        F.posexplode(F.arrays_zip("mean", "scale")).alias("pos", "ms"),
        "n_train",
    ).select(
        "series_id",
        (F.col("pos") + 1).cast("int").alias("term"),
        F.col("ms.mean").alias("mean"),
        F.col("ms.scale").alias("scale"),
        "n_train",
    )


def _transformed(spark: SparkSession, data_dir: str, p: int) -> DataFrame:
    d = split_clean(spark, data_dir)
    s = _train_scaler(d, p)
    j = d.join(s, "series_id")
    z = F.array(*[(F.pow(F.col("x"), F.lit(float(k))) - F.element_at("mean", k)) / F.element_at("scale", k) for k in range(1, p + 1)])
    return j.select("sample_id", "series_id", "split", "y", z.alias("z"), "mean", "scale")


def scaler_transform(spark: SparkSession, data_dir: str, p: int = 15) -> DataFrame:
    return _transformed(spark, data_dir, p).select("sample_id", "series_id", "split", "y", "z")


def scaler_inverse(spark: SparkSession, data_dir: str, p: int = 15) -> DataFrame:
    t = _transformed(spark, data_dir, p)
    back = F.array(*[F.element_at("z", k) * F.element_at("scale", k) + F.element_at("mean", k) for k in range(1, p + 1)])
    return t.select("sample_id", back.alias("features"))


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    c = clean(spark, data_dir)
    return sampling.with_folds(c, k, ["series_id"]).select("sample_id", "series_id", "fold")


def _reference_train(spark: SparkSession, data_dir: str, series_id: int = REFERENCE_SERIES) -> DataFrame:
    return split_clean(spark, data_dir, [series_id]).filter(F.col("split") == "train")


def epoch_batches(spark: SparkSession, data_dir: str, epochs: int = 3, size: int = 32) -> DataFrame:
    tr = _reference_train(spark, data_dir)
    out = sampling.epoch_batches(tr.select("series_id", "sample_id"), epochs, size, ["series_id"])
    return out.select("epoch", "sample_id", "batch", "pos")


def sampled_batches(spark: SparkSession, data_dir: str, epochs: int = 10, m: int = 5) -> DataFrame:
    tr = _reference_train(spark, data_dir).select("series_id", "sample_id")
    ranked = sampling.ranked(tr, ["series_id"], "sample_id", "order")
    counts = tr.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"))
    draws = sampling.sampled_batch_ranks(spark, counts, ["series_id"], epochs, m)
    return sampling.drawn_rows(draws, ranked, ["series_id"]).select("epoch", "step", "sample_id")


def bootstrap_resample(spark: SparkSession, data_dir: str, replicates: int = 100) -> DataFrame:
    tr = _reference_train(spark, data_dir).select("series_id", "sample_id")
    ranked = sampling.ranked(tr, ["series_id"], "sample_id", "order")
    counts = tr.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"))
    w = sampling.bootstrap_rank_counts(spark, counts, ["series_id"], replicates)
    return sampling.drawn_rows(w, ranked, ["series_id"]).select("replicate", "sample_id", "weight")
