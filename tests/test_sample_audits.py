"""Audits of clean samples against fits of plain NumPy, and the sample history against tables cleaned at past moments."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from numpy.polynomial import chebyshev
from pyspark.sql import functions as F

from tabfit.plans import prep
from tabfit.sources import curves

UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_history_rebuilds_past_clean_tables(spark, request, tmp_path, folder):
    folder = request.getfixturevalue(folder)
    periods = prep.curve_history(spark, folder, str(tmp_path))
    points, series = prep._raw(spark, folder)
    for moment in (dt.datetime(2026, 2, 3, tzinfo=UTC), dt.datetime(2026, 5, 20, 7, tzinfo=UTC), dt.datetime(2027, 1, 1, tzinfo=UTC)):
        want = curves.clean_samples(points.where(F.col("ingested_at") <= F.lit(moment)), series).drop("ingested_at")
        assert sorted(curves.clean_at(periods, moment).select(want.columns).collect()) == sorted(want.collect())


def test_periods_of_one_sample(spark):
    """Made-up deliveries: a copy, one that changes only the label's case, a correction, an invalid one and the same values again."""
    day = lambda n: dt.datetime(2026, 1, n)
    sent = [(1, 2.0, "lab-a"), (1, 2.0, "lab-a"), (2, 2.0, " LAB-A"), (3, 5.0, "lab-a"), (4, None, "lab-a"), (5, 5.0, "lab-a")]
    points = spark.createDataFrame([(7, 1, 0.5, y, 0.0, day(1), day(n), source) for n, y, source in sent],
                                   "sample_id long, series_id long, x double, y double, y_true double, recorded_at timestamp, ingested_at timestamp, source string")
    series = spark.createDataFrame([(1, 0.0, 1.0)], "series_id long, x_min double, x_max double")
    got = curves.history(points, series).orderBy("valid_from").collect()
    assert [(r.y, r.valid_from, r.valid_to) for r in got] == [(2.0, day(1), day(3)), (5.0, day(3), day(4)), (5.0, day(5), None)]
    assert curves.history(points.where("false"), series).count() == 0
