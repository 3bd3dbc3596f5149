"""Replaced model tables as any Spark reader finds them."""

from __future__ import annotations

from tabfit.plans import linear_models
from tabfit.sources import store


def test_second_write_replaces_the_models(spark, small, tmp_path):
    folder = str(tmp_path / "models")
    first = linear_models.model_store(spark, small, out_dir=folder)
    fitted = sorted(linear_models.ols_fit(spark, small).collect())
    assert sorted(first.collect()) == sorted(spark.read.parquet(folder).collect()) == fitted
    second = linear_models.model_store(spark, small, degree=2, out_dir=folder)
    plain = spark.read.parquet(folder)
    assert plain.schema == second.schema and sorted(plain.collect()) == sorted(second.collect())
    assert 0 < plain.count() < len(fitted)
    assert sorted(first.collect()) == fitted  # read before the replacement


def test_replaced_by_an_empty_table(spark, tmp_path):
    for n in (3, 0, 2):
        store.replace_models(spark.range(n), str(tmp_path))
        assert spark.read.parquet(str(tmp_path)).count() == n
