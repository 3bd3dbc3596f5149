"""Reading the input tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` (one parquet dataset) from ``data_dir``.

    Selecting ``columns`` here keeps the scan's ReadSchema narrow.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if columns:
        df = df.select(*columns)
    return df
