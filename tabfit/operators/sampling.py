"""Seeded sampling: train/test split, Gaussian noise, k folds, epoch batches,
sampled mini-batches and bootstrap weights.

Every draw is a hash of (seed, purpose, row id), so results never depend on
partitioning, input order or the cluster size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions import hashing
from tabfit.operators.ranking import rank_within

SEED = hashing.DEFAULT_SEED
TEST_FRACTION = 0.2
DRAW_CHUNK = 100_000


def with_split(df: DataFrame, id_col: str = "sample_id", seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add u (salt 'split') and split = 'test' when u < test_fraction, else 'train'."""
    u = hashing.uniform(id_col, "split", seed)
    return df.withColumn("u", u).withColumn("split", F.when(F.col("u") < test_fraction, "test").otherwise("train"))


def with_noise(
    df: DataFrame, sigma: float, train_only: bool = False, id_col: str = "sample_id", base_col: str = "y_true", seed: int = SEED
) -> DataFrame:
    """Add y_noisy = base + sigma * z, z standard normal from salts noise1 / noise2.

    With ``train_only`` a test row keeps y_noisy = base.  Needs a split column
    when ``train_only``.
    """
    z = hashing.normal(id_col, "noise", seed)
    noisy = F.col(base_col) + F.lit(float(sigma)) * z
    if sigma == 0:
        noisy = F.col(base_col)
    if train_only:
        noisy = F.when(F.col("split") == "test", F.col(base_col)).otherwise(noisy)
    return df.withColumn("y_noisy", noisy)


def with_folds(df: DataFrame, k: int, group_cols: list[str], id_col: str = "sample_id", seed: int = SEED) -> DataFrame:
    """fold = (r - 1) mod k, r the rank by (v, id) within the group, v from salt 'fold'."""
    d = df.withColumn("_v", hashing.uniform(id_col, "fold", seed))
    d = rank_within(d, group_cols, "_v", id_col, "_r")
    return d.withColumn("fold", F.pmod(F.col("_r") - 1, F.lit(k)).cast("int")).drop("_v", "_r")


def epoch_batches(
    df: DataFrame, epochs: int, size: int, group_cols: list[str], id_col: str = "sample_id", seed: int = SEED
) -> DataFrame:
    """One row per epoch and row: batch = floor((r-1)/size), pos = (r-1) mod size.

    r is the rank by (v, id) within (group, epoch), v from salt 'epoch<e>'.
    """
    d = df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    salt = F.concat(F.lit("epoch"), F.col("epoch").cast("string"))
    d = d.withColumn("_v", hashing.uniform(id_col, salt, seed))
    d = rank_within(d, [*group_cols, "epoch"], "_v", id_col, "_r")
    return d.select(
        *group_cols,
        "epoch",
        id_col,
        F.floor((F.col("_r") - 1) / F.lit(size)).cast("bigint").alias("batch"),
        F.pmod(F.col("_r") - 1, F.lit(size)).cast("int").alias("pos"),
    )


def ranked(df: DataFrame, group_cols: list[str], id_col: str, salt: str, seed: int = SEED) -> DataFrame:
    """Rows with a dense rank 1..n per group, by a hashed key (salt) then id."""
    d = df.withColumn("_v", hashing.uniform(id_col, salt, seed))
    return rank_within(d, group_cols, "_v", id_col, "rank").drop("_v")


def _spread(chunks: DataFrame, *cols: str) -> DataFrame:
    """Rows that stand for many draws each, dealt over all shuffle partitions.

    The number is given, as Spark would otherwise join such a small table's
    partitions into one, and a single task would make all draws.
    """
    return chunks.repartition(int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)


def drawn_rows(draws: DataFrame, ranked: DataFrame, group_cols: list[str]) -> DataFrame:
    """Every draw with the row of its rank.

    Draws come from a count, so Spark takes them for a tiny table; the hint
    keeps it from broadcasting them.
    """
    return draws.hint("merge").join(ranked, [*group_cols, "rank"])


def sampled_batch_ranks(spark: SparkSession, counts: DataFrame, group_cols: list[str], epochs: int, m: int, seed: int = SEED) -> DataFrame:
    """Per group with n rows: for each epoch and step (floor(n/M) steps, M
    clamped to n) M distinct ranks in 1..n, uniform without replacement and
    independent across steps.

    Each step row runs Robert Floyd's sampling algorithm over M hashed draws
    as a native array ``aggregate``; no step ever looks at other steps.
    Output columns: group cols, epoch, step, rank.
    """
    g = counts.select(*group_cols, F.col("n").cast("long").alias("n"))
    g = g.withColumn("m", F.least(F.lit(m).cast("long"), F.col("n"))).filter(F.col("m") > 0)
    g = g.withColumn("steps", F.floor(F.col("n") / F.col("m")).cast("long"))
    s = g.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    c = F.lit(DRAW_CHUNK).cast("long")
    s = s.select(*group_cols, "epoch", "n", "m", "steps",
                 F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("steps") - 1) / c))).alias("chunk"))
    s = _spread(s, *group_cols, "epoch", "chunk")
    s = s.select(*group_cols, "epoch", "n", "m",
                 F.explode(F.sequence(F.col("chunk") * c, F.least(F.col("steps"), (F.col("chunk") + 1) * c) - 1)).alias("step"))
    key = F.concat_ws(":", *[F.col(c).cast("string") for c in group_cols], F.col("epoch").cast("string"), F.col("step").cast("string"))

    def floyd(acc, j):
        # j runs n-m+1 .. n; t uniform on 1..j
        u = hashing.uniform_of_text(F.concat(F.lit(f"{seed}:draw:"), key, F.lit(":"), j.cast("string")))
        t = F.least(F.floor(u * j).cast("long") + 1, j)
        return F.when(F.array_contains(acc, t), F.concat(acc, F.array(j))).otherwise(F.concat(acc, F.array(t)))

    draws = F.aggregate(
        F.sequence(F.col("n") - F.col("m") + 1, F.col("n")),
        F.array().cast("array<bigint>"),
        floyd,
    )
    return s.select(*group_cols, "epoch", "step", F.explode(draws).alias("rank"))


def bootstrap_draws(counts: DataFrame, group_cols: list[str], replicates: int, seed: int = SEED) -> DataFrame:
    """Per group with n rows and replicate b: n draws with replacement of a
    rank in 1..n.  Output, one row per draw: group cols, replicate, rank.

    Draw j of replicate b is a hash of (group, b, j).
    """
    g = counts.select(*group_cols, F.col("n").cast("long").alias("n")).filter(F.col("n") > 0)
    s = g.withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
    # Draw indices are cut into chunks that are spread over tasks before they
    # are expanded, so a very large group is drawn by many tasks.
    c = F.lit(DRAW_CHUNK).cast("long")
    s = s.select(*group_cols, "replicate", "n",
                 F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / c))).alias("chunk"))
    s = _spread(s, *group_cols, "replicate", "chunk")
    s = s.select(*group_cols, "replicate", "n",
                 F.explode(F.sequence(F.col("chunk") * c, F.least(F.col("n"), (F.col("chunk") + 1) * c) - 1)).alias("j"))
    key = F.concat_ws(":", F.lit(str(seed)), F.lit("boot"), *[F.col(c).cast("string") for c in group_cols],
                      F.col("replicate").cast("string"), F.col("j").cast("string"))
    u = hashing.uniform_of_text(key)
    return s.select(*group_cols, "replicate", F.least(F.floor(u * F.col("n")).cast("long") + 1, F.col("n")).alias("rank"))


def bootstrap_rank_counts(spark: SparkSession, counts: DataFrame, group_cols: list[str], replicates: int, seed: int = SEED) -> DataFrame:
    """The draws of ``bootstrap_draws``, counted.  Output: group cols, replicate, rank, weight.

    Draws are dealt by rank, so the join with the ranked rows needs no second shuffle of them.
    """
    draws = _spread(bootstrap_draws(counts, group_cols, replicates, seed), *group_cols, "rank")
    return draws.groupBy(*group_cols, "replicate", "rank").agg(F.count(F.lit(1)).cast("bigint").alias("weight"))
