"""Labelled 28x28 images to feature rows of 784 values in [0, 1].

Rows with equal image_id are copies, so each image counts once.  Validation
runs as native higher-order array functions; the first failing rule names
the quarantine reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.sources.curves import normalise_label

SIDE = 28
N_CLASSES = 10
# Quarantine reasons, in the order the rules are tested.
REASONS = ["missing_image", "bad_shape", "bad_value", "missing_label", "bad_label", "bad_split"]


def distinct_images(images: DataFrame) -> DataFrame:
    """One row per image_id (copies are equal, so any one stands for all)."""
    cols = [c for c in images.columns if c != "image_id"]
    return images.groupBy("image_id").agg(*[F.first(c).alias(c) for c in cols])


def shape_ok(img: Column) -> Column:
    return (F.size(img) == SIDE) & F.forall(
        img, lambda r: r.isNotNull() & (F.size(r) == SIDE) & F.forall(r, lambda v: v.isNotNull())
    )


def values_ok(img: Column) -> Column:
    return F.forall(img, lambda r: F.forall(r, lambda v: (v >= 0) & (v <= 255)))


def image_reason(img: Column, label: Column | None, split: Column | None) -> Column:
    r = F.when(img.isNull(), "missing_image").when(~shape_ok(img), "bad_shape").when(~values_ok(img), "bad_value")
    if label is not None:
        r = r.when(label.isNull(), "missing_label").when((label < 0) | (label > N_CLASSES - 1), "bad_label")
    if split is not None:
        r = r.when(~split.isin("train", "test"), "bad_split")
    return r


def pixels(img: Column) -> Column:
    """Row-major flatten, divided by 255, as 784 doubles."""
    return F.transform(F.flatten(img), lambda v: v.cast("double") / F.lit(255.0))


def checked(images: DataFrame, need_label: bool = True) -> DataFrame:
    d = distinct_images(images).withColumn("split", normalise_label(F.col("split")))
    return d.withColumn("reason", image_reason(F.col("image"), F.col("label") if need_label else None,
                                               F.col("split") if need_label else None))


def ingest(images: DataFrame, class_names: DataFrame, also: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(feature rows, quarantine rows); the features also carry the columns ``also`` of the images."""
    c = checked(images)
    good = c.filter(F.col("reason").isNull()).join(F.broadcast(class_names.select("label", "name")), "label", "left")
    feats = good.select("image_id", "label", "name", "split", pixels(F.col("image")).alias("features"), *also)
    bad = c.filter(F.col("reason").isNotNull()).select("image_id", "reason", "upload_batch")
    return feats, bad
