"""Curve deliveries to a clean sample table.

``curve_points`` holds one row per delivery of a sample; re-deliveries and
corrections share the ``sample_id``.  The current state of a sample is its
delivery with the latest ``ingested_at``.  That delivery is validated against
``curve_series``; a sample whose latest delivery fails is quarantined with the
first failing rule and never falls back to an older delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfit.sources import tables

CLEAN_COLUMNS = ["sample_id", "series_id", "x", "y", "y_true", "recorded_at", "ingested_at", "source"]
DELIVERY_COLUMNS = ["sample_id", "series_id", "x", "y", "y_true", "recorded_at", "ingested_at", "source"]
SERIES_RANGE_COLUMNS = ["series_id", "x_min", "x_max"]

# Rejection reasons, in the order the rules are tested.
REASONS = ["missing_x", "missing_y", "non_finite", "unknown_series", "x_out_of_range"]


def normalise_label(c: Column) -> Column:
    """Trim white space, lower-case, and replace the Unicode hyphen U+2010 by '-'."""
    c = F.regexp_replace(c, "‐", "-")
    c = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.lower(c)


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf")))


def latest_deliveries(points: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per sample_id: its delivery with the latest ingested_at.

    Rows equal in (sample_id, ingested_at) are copies, so any of them is the
    answer.  ``max_by`` is a partial aggregate: each task reduces its rows per
    sample before the shuffle on sample_id, a key with no heavy hitters.
    """
    wanted = DELIVERY_COLUMNS if keep is None else [c for c in DELIVERY_COLUMNS if c in set(keep) | {"sample_id", "series_id", "x", "y", "ingested_at"}]
    cols = [c for c in wanted if c != "sample_id"]
    return (
        points.select(*wanted)
        .groupBy("sample_id")
        .agg(F.max_by(F.struct(*cols), F.col("ingested_at")).alias("d"))
        .select("sample_id", *[F.col(f"d.{c}").alias(c) for c in cols])
    )


def with_reason(latest: DataFrame, series: DataFrame) -> DataFrame:
    """Attach ``reason`` (null when valid) to each latest delivery."""
    rng = series.select(*SERIES_RANGE_COLUMNS).withColumn("_known", F.lit(True))
    j = latest.join(rng, "series_id", "left")
    x, y = F.col("x"), F.col("y")
    reason = (
        F.when(x.isNull(), "missing_x")
        .when(y.isNull(), "missing_y")
        .when(~(_finite(x) & _finite(y)), "non_finite")
        .when(F.col("_known").isNull(), "unknown_series")
        .when((x < F.col("x_min")) | (x > F.col("x_max")), "x_out_of_range")
    )
    return j.withColumn("reason", reason)


def clean_and_rejects(points: DataFrame, series: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) from raw deliveries; both derive from one validated set.

    ``keep`` limits the clean table to some of its columns, which keeps the
    scan narrow for jobs that need only x and y.
    """
    checked = with_reason(latest_deliveries(points, keep), series)
    out_cols = CLEAN_COLUMNS if keep is None else [c for c in CLEAN_COLUMNS if c in set(keep) | {"sample_id", "series_id"}]
    clean = checked.filter(F.col("reason").isNull()).select(
        *[c if c != "source" else normalise_label(F.col("source")).alias("source") for c in out_cols]
    )
    rejects = checked.filter(F.col("reason").isNotNull()).select("sample_id", "series_id", "ingested_at", "reason")
    return clean, rejects


def clean_samples(points: DataFrame, series: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return clean_and_rejects(points, series, keep)[0]


def load_clean(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Clean samples computed from the raw tables in ``data_dir``."""
    points = tables.read(spark, data_dir, "curve_points", DELIVERY_COLUMNS)
    series = tables.read(spark, data_dir, "curve_series", SERIES_RANGE_COLUMNS)
    return clean_samples(points, series, keep)


def series_profile(series: DataFrame, clean: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per-series catalogue: owner, clean / rejected counts, x range, target moments, noise."""
    stats = clean.groupBy("series_id").agg(
        F.count("*").alias("n_clean"),
        F.min("x").alias("x_lo"),
        F.max("x").alias("x_hi"),
        F.avg("y").alias("y_mean"),
        F.var_pop("y").alias("y_var"),
        F.avg(F.pow(F.col("y") - F.col("y_true"), 2)).alias("noise_mse"),
        F.min("recorded_at").alias("first_recorded"),
        F.max("recorded_at").alias("last_recorded"),
    )
    rej = rejects.groupBy("series_id").agg(F.count("*").alias("n_rejected"))
    return (
        series.select("series_id", "func", normalise_label(F.col("owner")).alias("owner"))
        .join(stats, "series_id", "left")
        .join(rej, "series_id", "left")
        .select(
            "series_id",
            "func",
            "owner",
            F.coalesce("n_clean", F.lit(0)).cast("bigint").alias("n_clean"),
            F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
            "x_lo",
            "x_hi",
            "y_mean",
            "y_var",
            "noise_mse",
            "first_recorded",
            "last_recorded",
        )
    )


def merge_batch(stored_clean: DataFrame, batch: DataFrame, series: DataFrame) -> DataFrame:
    """Upsert a batch of deliveries into a clean table keyed by sample_id.

    A batch row replaces the stored row when its ingested_at is later; the
    winner is validated again, so an invalid latest delivery removes the
    sample.  Stored rows already passed validation and their labels are
    already normalised (normalising is idempotent), so the result equals
    cleaning all deliveries at once.  Merging the same batch twice changes
    nothing, because the winner per sample is a max.
    """
    both = stored_clean.select(*DELIVERY_COLUMNS).unionByName(batch.select(*DELIVERY_COLUMNS))
    return clean_samples(both, series)


STATE_COLUMNS = [c for c in CLEAN_COLUMNS if c not in ("sample_id", "ingested_at")]


def history(points: DataFrame, series: DataFrame) -> DataFrame:
    """Every period in which a sample had one clean state: the state with valid_from and valid_to (null: it lasts).

    A delivery that changes nothing, as a copy does, starts no period, and an
    invalid one ends the period before it.
    """
    state = F.struct(*[c if c != "source" else normalise_label(F.col("source")).alias("source") for c in STATE_COLUMNS])
    states = with_reason(points.select(*DELIVERY_COLUMNS), series).select("sample_id", "ingested_at", F.when(F.col("reason").isNull(), state).alias("state"))
    in_order = Window.partitionBy("sample_id").orderBy("ingested_at")
    changes = states.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    periods = changes.withColumn("valid_to", F.lead("ingested_at").over(in_order)).where("state is not null")
    return periods.select("sample_id", "state.*", F.col("ingested_at").alias("valid_from"), "valid_to")


def clean_at(periods: DataFrame, moment: dt.datetime) -> DataFrame:
    """The clean samples as they were at ``moment``, from their history."""
    t = F.lit(moment)
    return periods.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))).drop("valid_from", "valid_to")
