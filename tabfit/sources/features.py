"""Validated, de-duplicated training vectors of the five feature sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Feature width per set, and the label range or target width it needs.
WIDTHS = {"blobs": 2, "parabola": 1, "multi_out": 3, "binary": 4, "wide": 16}
LABEL_MAX = {"blobs": 2, "binary": 1, "wide": 9}
TARGET_WIDTH = {"parabola": 1, "multi_out": 2}


def _finite_array(a: Column) -> Column:
    return F.forall(a, lambda v: v.isNotNull() & ~F.isnan(v) & (v != float("inf")) & (v != float("-inf")))


def clean_points(points: DataFrame) -> DataFrame:
    """One row per kept point with its columns unchanged."""
    d = points.groupBy("point_id").agg(*[F.first(c).alias(c) for c in ("set_name", "features", "target", "label")])
    s = F.col("set_name")
    width = F.element_at(F.create_map(*[x for k, v in WIDTHS.items() for x in (F.lit(k), F.lit(v))]), s)
    ok = F.col("features").isNotNull() & (F.size("features") == width) & _finite_array(F.col("features"))
    tw = F.element_at(F.create_map(*[x for k, v in TARGET_WIDTH.items() for x in (F.lit(k), F.lit(v))]), s)
    lm = F.element_at(F.create_map(*[x for k, v in LABEL_MAX.items() for x in (F.lit(k), F.lit(v))]), s)
    target_ok = F.col("target").isNotNull() & (F.size("target") == tw) & _finite_array(F.col("target"))
    label_ok = F.col("label").isNotNull() & (F.col("label") >= 0) & (F.col("label") <= lm)
    need = F.when(tw.isNotNull(), target_ok).when(lm.isNotNull(), label_ok).otherwise(F.lit(False))
    return d.filter(s.isin(*WIDTHS) & ok & need).select("point_id", "set_name", "features", "target", "label")
