"""Monthly model rollout and training on shards."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.operators import network as nn
from tabfit.operators import training
from tabfit.plans import model_rollout, networks
from tabfit.sources import networks as network_tables
from tabfit.sources import store


def test_rollout_promotes_the_better_and_ignores_later_images(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    run = lambda data, out: model_rollout.image_model_rollout(spark, data, epochs=3, out_dir=str(tmp_path / out)).orderBy("month").collect()
    rows = run(folder, "all")
    first, champion, since = rows[0], None, None
    assert len(rows) > 2 and first.champion_acc is None and first.champion_month is None
    for before, row in zip([None, *rows], rows):
        assert before is None or row.n_train == before.n_train + before.n_test
        assert row.champion_month == since and row.promoted == (row.champion_acc is None or row.challenger_acc > row.champion_acc)
        since = row.month if row.promoted else since
    assert len(store.committed_versions(spark, str(tmp_path / "all" / "challengers"))) == len(rows)
    in_use = store.read_current(spark, str(tmp_path / "all" / "in_use")).orderBy("month").collect()
    assert [r.month for r in in_use] == [r.month for r in rows if r.promoted]
    assert network_tables.load_net(spark.read.parquet(in_use[-1].model), since.year * 100 + since.month).sizes == [784, 128, 10]

    earlier = tmp_path / "earlier"
    earlier.mkdir()
    shutil.copy(os.path.join(folder, "class_names.parquet"), earlier)
    images = spark.read.parquet(os.path.join(folder, "image_samples.parquet"))
    images.where(F.col("ingested_at") < F.lit(str(rows[2].month)).cast("timestamp")).write.parquet(str(earlier / "image_samples.parquet"))
    assert run(str(earlier), "part") == rows[:2]


def test_gaps_between_runs(spark):
    X = np.random.default_rng(1).normal(size=(40, 2))
    nets = [nn.init_net([2, 3, 2], ["tanh", "linear"], k, sd=0.5) for k in range(4)]
    df = spark.createDataFrame([(x.tolist(),) for x in X], "x array<double>").repartition(3)
    got = {(r.run, r.epoch): r.gap for r in training.output_gaps(df, [nets[:2], nets[2:]], nets[:2]).collect()}
    want = {(run, epoch): ((nn.forward(nets[2 * run + epoch], X) - nn.forward(nets[epoch], X)) ** 2).mean() for run in (0, 1) for epoch in (0, 1)}
    assert got == pytest.approx(want)
    assert training.output_gaps(df.where("false"), [nets], nets).count() == 0


def test_sharded_runs_beside_the_sequential_one(spark, small, tmp_path):
    rows = networks.mlp_fit_regression_sharded(spark, small, shard_counts=(1, 2), epochs=4, out_dir=str(tmp_path)).collect()
    assert sorted((r.shards, r.epoch) for r in rows) == [(s, e) for s in (1, 2) for e in range(1, 5)]
    assert all(r.gap == 0 for r in rows if r.shards == 1) and all(r.gap > 0 for r in rows if r.shards == 2)
    points = networks._split_points(spark, small, "parabola").where("split = 'train'").toPandas()
    for shards in (1, 2):
        net = network_tables.load_net(store.read_current(spark, str(tmp_path / f"shards-{shards}")), shards)
        cost = ((nn.forward(net, np.stack(points["x"])) - np.stack(points["y"])) ** 2).mean()
        assert cost == pytest.approx(next(r.train_cost for r in rows if (r.shards, r.epoch) == (shards, 4)))
