"""Refreshed models against fits over all deliveries, and refits against training sets compared in plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tabfit.operators import sampling
from tabfit.plans import linear_models, model_upkeep, prep
from tabfit.sources import curves, store


def training_sets(points, series):
    sets = {}
    for r in sampling.with_split(curves.clean_samples(points, series)).where("split = 'train'").collect():
        sets.setdefault(r.series_id, set()).add((r.sample_id, r.x, r.y))
    return sets


def test_refits_exactly_the_changed_series(spark, small, tmp_path):
    folder = str(tmp_path)
    # the last few deliveries are the batch, so that most series stay as they are
    cutoff = prep._raw(spark, small)[0].select("ingested_at").distinct().orderBy(F.desc("ingested_at")).limit(30).agg(F.min("ingested_at")).first()[0]
    cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    got = {r.series_id: r for r in model_upkeep.series_model_refresh(spark, small, cutoff=cutoff, out_dir=folder).collect()}
    stored = {r.series_id: r for r in spark.read.parquet(f"{folder}/models/v=0").collect()}
    points, series = prep._raw(spark, small)
    before, after = training_sets(points.where(F.col("ingested_at") < F.lit(cutoff)), series), training_sets(points, series)
    want = {s: "new" if s not in before else "kept" if before[s] == after[s] else "refit" for s in after}
    assert {s: r.action for s, r in got.items()} == want
    assert {"kept", "refit"} <= set(want.values())
    for s, r in got.items():
        if r.action == "kept":
            assert r[:6] == stored[s][:6]

    fits = linear_models.ols_fit(spark, small).toPandas().sort_values("term").groupby("series_id")
    assert set(fits.groups) == set(got)
    for s, rows in fits:
        assert got[s].n_train == rows["n_train"].iloc[0] == len(after[s])
        if len(after[s]) >= 10:
            np.testing.assert_allclose(got[s].coef, rows["coef"], rtol=1e-6, atol=1e-9)

    again = model_upkeep.refresh(spark, folder, points.where(F.col("ingested_at") >= F.lit(cutoff)), series)
    assert {r.series_id: r[:6] for r in again.collect()} == {s: r[:6] for s, r in got.items()}
    assert again.where("action != 'kept'").isEmpty() and store.read_current(spark, f"{folder}/samples").count() == prep.clean(spark, small).count()
