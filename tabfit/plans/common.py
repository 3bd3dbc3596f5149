"""Small helpers shared by jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tabfit import session
from tabfit.sources import store


def keep(df: DataFrame, name: str, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as the next version of the named results table and read it back."""
    spark = df.sparkSession
    path = out_dir or results_path(spark, name, data_dir)
    store.write_version(df, path)
    return store.read_current(spark, path)


def results_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Stable results folder for a job over one data folder (restarts find it again)."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return session.output_path(spark, f"{name}/{tag}")
