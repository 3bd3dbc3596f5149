"""Nightly upkeep of stored curve models: after a batch of deliveries, refit only the series that it changed.

Two tables are kept: the clean samples, and one model per series.  A delivery
of the batch is later than all stored ones, so it alone decides what becomes
of its sample, and samples without one stay as they are.  The batch is small
beside the stored samples; joins against its sample ids leave the large table
where it lies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit import session
from tabfit.operators import fitting, sampling
from tabfit.operators.fitting import Spec
from tabfit.plans import linear_models, prep
from tabfit.sources import curves, store

DEFAULT_CUTOFF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
MODEL_COLUMNS = ["series_id", "coef", "mean", "scale", "offset", "n_train"]


def fit_models(samples: DataFrame, degree: int) -> DataFrame:
    """One least-squares model per series from its training samples."""
    specs = [Spec("ols", degree)]
    pack = linear_models.fit_grid(sampling.with_split(samples), ["series_id"], specs)
    return fitting.pack_models(pack, ["series_id"], specs).withColumn("n_train", F.col("n_train").cast("bigint")).select(MODEL_COLUMNS)


def changed_series(before: DataFrame, after: DataFrame) -> DataFrame:
    """Series that gain, lose or see changed training samples between two states of the same samples."""
    state = lambda df, name: sampling.with_split(df).where("split = 'train'").select("sample_id", F.struct("series_id", "x", "y").alias(name))
    both = state(before, "old").join(state(after, "new"), "sample_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.select(F.explode(F.array("old.series_id", "new.series_id")).alias("series_id")).where("series_id is not null").distinct()


def refresh(spark: SparkSession, folder: str, batch: DataFrame, series: DataFrame, degree: int = 5) -> DataFrame:
    """Bring the tables ``samples`` and ``models`` of ``folder`` up to date with a batch of later deliveries.

    Returns the models with their action: new (the series had none), refit or
    kept, and those are the stored values bit for bit.  A series left without
    training samples loses its model.  The models are replaced before the
    samples, so a run that stopped in between finds the same changes again;
    applying a batch twice changes nothing.
    """
    samples, models = store.read_current(spark, f"{folder}/samples"), store.read_current(spark, f"{folder}/models")
    touched = batch.select("sample_id").distinct()
    arrived = curves.clean_samples(batch, series).select(samples.columns)
    changed = changed_series(samples.join(touched, "sample_id", "left_semi"), arrived).persist()
    current = samples.join(touched, "sample_id", "left_anti").unionByName(arrived)
    fresh = fit_models(current.join(changed, "series_id", "left_semi"), degree)
    had = models.select("series_id", F.lit("refit").alias("action"))
    refitted = fresh.join(had, "series_id", "left").withColumn("action", F.coalesce("action", F.lit("new")))
    kept = models.select(MODEL_COLUMNS).join(changed, "series_id", "left_anti").withColumn("action", F.lit("kept"))
    store.write_version(kept.unionByName(refitted), f"{folder}/models")
    store.write_version(current, f"{folder}/samples")
    changed.unpersist()
    return store.read_current(spark, f"{folder}/models")


def series_model_refresh(spark: SparkSession, data_dir: str, degree: int = 5, cutoff: dt.datetime = DEFAULT_CUTOFF,
                         out_dir: str | None = None) -> DataFrame:
    """Store samples and models from the deliveries before ``cutoff``, then refresh them with all others."""
    points, series = prep._raw(spark, data_dir)
    series = series.select(*curves.SERIES_RANGE_COLUMNS)
    folder = out_dir or session.output_path(spark, "model-upkeep", run_scoped=True)
    earlier = F.col("ingested_at") < F.lit(cutoff)
    store.write_version(curves.clean_samples(points.where(earlier), series, ["x", "y"]), f"{folder}/samples")
    first = fit_models(store.read_current(spark, f"{folder}/samples"), degree)
    store.write_version(first.withColumn("action", F.lit("new")), f"{folder}/models")
    return refresh(spark, folder, points.where(~earlier), series, degree)
