"""Monthly retraining of the image classifier, with a test of each new model against the one in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions import activations as act
from tabfit.operators import network as nn
from tabfit.operators import training
from tabfit.operators.training import Config
from tabfit.plans import common, networks
from tabfit.sources import networks as network_tables
from tabfit.sources import store

REPORT = ("month date, n_train bigint, n_test bigint, challenger_acc double, champion_acc double, champion_month date, promoted boolean")


def _accuracy(images: DataFrame, net: nn.Net) -> float:
    """The share of images that the network classifies as labelled."""
    right = act.argmax(F.col("output")) == F.col("label")
    return training.score(images.select("label", "x"), net).agg(F.avg(right.cast("double"))).first()[0]


def image_model_rollout(spark: SparkSession, data_dir: str, epochs: int = 20, out_dir: str | None = None) -> DataFrame:
    """Each month's newly trained classifier against the one in use, on the images of that month.

    The challenger learns from all images of earlier months, so no model is
    tested on what it has seen, and later images change nothing before them.
    The first challenger goes into use unopposed, a later one if it classifies
    more of the month's images as labelled than the champion does.

    Every challenger is a version of the table ``challengers``, with its month
    (yyyymm) as model number; ``in_use`` lists which version was promoted when,
    and its last month is the model in use.  One month of images gives no rows.
    """
    base = out_dir or common.results_path(spark, "image_model_rollout", data_dir)
    feats, _ = networks.image_rows(spark, data_dir, also=("ingested_at",))
    store.write_version(feats.select(F.col("image_id").alias("row_id"), F.col("features").alias("x"), act.one_hot(F.col("label"), networks.N_CLASSES).alias("y"),
                                     "label", F.trunc(F.to_utc_timestamp("ingested_at", F.current_timezone()), "month").alias("month")), f"{base}/images")
    images = store.read_current(spark, f"{base}/images")
    months = [(r["month"], r["count"]) for r in images.groupBy("month").count().orderBy("month").collect()]  # one row a month
    start = nn.init_net([784, 128, networks.N_CLASSES], ["relu", "linear"], networks.SEED)
    report, in_use, champion, n_train = [], [], None, 0
    for (_, n_before), (month, n_test) in zip(months, months[1:]):
        n_train += n_before
        challenger = training.train(images.where(F.col("month") < month), [start], [Config("adam", {"lr": 1e-3})], "ce_logits",
                                    epochs=epochs, batch_size=128, joint=True, history=False).nets[0]
        version = store.write_version(spark.createDataFrame(network_tables.net_rows(challenger, month.year * 100 + month.month),
                                                            network_tables.LAYER_SCHEMA), f"{base}/challengers")
        new = images.where(F.col("month") == month)
        reached = _accuracy(new, challenger)
        to_beat = _accuracy(new, champion) if champion else None
        promoted = champion is None or reached > to_beat
        report.append((month, n_train, n_test, reached, to_beat, in_use[-1][0] if in_use else None, promoted))
        if promoted:
            champion = challenger
            in_use.append((month, version))
            store.write_version(spark.createDataFrame(in_use, "month date, model string"), f"{base}/in_use")
    return spark.createDataFrame(report, REPORT)
