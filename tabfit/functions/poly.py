"""Polynomial features as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def power(x: Column, k: int) -> Column:
    """x^k; 0^0 is 1."""
    if k == 0:
        return F.when(x.isNotNull(), F.lit(1.0))
    if k == 1:
        return x.cast("double")
    return F.pow(x, F.lit(float(k)))


def powers(x: Column, p: int, intercept: bool = False) -> Column:
    """array(x^1, ..., x^p), with a leading 1 when ``intercept``."""
    start = 0 if intercept else 1
    return F.array(*[power(x, k) for k in range(start, p + 1)])
