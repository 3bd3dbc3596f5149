"""Quality classifier with hierarchical empirical Bayes priors for sites.

A logistic regression on surface features of the text gives each document's
own evidence.  How often a site yields good documents is a second source:
the rate of a section (host and path) is shrunk toward its host's, and the
host's toward the global rate, the more so the fewer documents there are.
Evidence and site rate combine as log odds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.llm.common import BLANKS, saved, text_of

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÄÖÜÀÂÇÈÉÊËÎÏÔÙÛÑÁÍÓÚ"
SYMBOLS = "*%$&#|!<>{}[]=~^_\\"


def features(text: Column) -> list[Column]:
    """Surface features: length, brevity, shares of symbols, capitals and distinct words, word length."""
    text = text_of(text)
    length = F.greatest(F.length(text), F.lit(1))
    count = lambda characters: F.length(text) - F.length(F.translate(text, characters, ""))
    n = count(BLANKS) + 1
    symbols = count(SYMBOLS) / length
    return [F.log(n), 1 / n, 5 / (n + 5), symbols, F.sqrt(symbols), F.sqrt(count("|") / length), count(CAPITALS) / length,
            F.size(F.array_distinct(F.split(text, " "))) / n, F.log1p(length / n)]


@dataclass
class Evidence:
    """A fitted document classifier: logistic weights and the share of good documents it was fitted on."""

    weights: list[float]
    intercept: float
    base_rate: float

    def probability(self, text: Column) -> Column:
        if not self.weights:
            return F.lit(self.base_rate)
        # a plain sum, in which Spark computes what the features share only once
        score = sum((x * w for x, w in zip(features(text), self.weights)), F.lit(self.intercept))
        return F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), 1 / (1 + F.exp(-score))))


def fit_evidence(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, max_labels: int) -> Evidence:
    """Fit on at most about ``max_labels`` labelled documents, drawn by a hash of their id.

    Null labels are ignored, and documents with several labels count by their
    mean.  Without labels of both kinds there is no evidence either way.
    """
    known = labels.where("quality is not null").groupBy(F.col(id_col).alias("_id")).agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
    share = min(1.0, max_labels / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64(F.lit(5), "_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = saved(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
                 .join(F.broadcast(drawn), "_id").select("label", F.array(*features(F.col("_text"))).alias("x")), "quality-sample")
    good, n = rows.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if not 0 < good < n:
        return Evidence([], 0.0, 0.5)
    model = LogisticRegression(labelCol="label", regParam=1e-4, maxIter=60).fit(rows.select("label", array_to_vector("x").alias("features")))
    return Evidence(model.coefficients.toArray().tolist(), float(model.intercept), good / n)


def _concentration(groups: DataFrame, mean: float) -> float:
    """How many documents a prior counts for, from how much the groups' rates vary (method of moments).

    ``groups`` has n and good (expected number of good documents) per group.
    """
    n, k, spread = groups.agg(F.sum("n"), F.count("*"), F.sum(F.col("n") * (F.col("good") / F.col("n") - mean) ** 2)).first()
    noise = mean * (1 - mean)
    between = spread / n - noise * k / n
    return min(1e4, max(1.0, noise / between - 1)) if between > 0 else 1e4


def classify(docs: DataFrame, labels: DataFrame, host_col: str = "source", path_col: str = "lang", id_col: str = "doc_id",
             text_col: str = "text", max_labels: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``evidence``, ``site_rate``, ``quality`` and ``accepted``.

    ``evidence`` is the classifier's probability that the text is good,
    ``site_rate`` the shrunken share of good documents among the others of its
    site section, ``quality`` the posterior from both, and ``accepted`` says
    whether it reaches ``threshold``.

    ``labels`` holds ``id_col`` and ``quality`` (1 good, 0 bad).  Null hosts and
    paths are groups like any other; null texts count as empty; repeated rows
    get the same answer.  No rows in, no rows out.  Input columns called like
    one of the four results are replaced.
    """
    model = fit_evidence(docs, labels, id_col, text_col, max_labels)
    evidence = model.probability(F.col(text_col))
    paths = saved(docs.select(F.col(host_col).alias("_host"), F.col(path_col).alias("_path"), evidence.alias("p"))
                  .groupBy("_host", "_path").agg(F.count("*").alias("n"), F.sum("p").alias("good")), "site-sections")
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    n, good = paths.agg(F.sum("n"), F.sum("good")).first()
    mean = min(1 - 1e-6, max(1e-6, good / n)) if n else 0.5
    per_host, per_path = (_concentration(hosts, mean), _concentration(paths, mean)) if n else (1.0, 1.0)

    hosts = hosts.select(F.col("_host").alias("_host_"), F.col("n").alias("_host_n"), F.col("good").alias("_host_good"))
    sites = saved(paths.join(hosts, F.col("_host").eqNullSafe(F.col("_host_"))).select(
        "_host", "_path", F.col("n").alias("_n"), F.col("good").alias("_good"), "_host_n", "_host_good"), "sites")
    results = ["evidence", "site_rate", "quality", "accepted"]
    rows = docs.select(F.struct("*").alias("_document"), evidence.alias("_p"), F.col(host_col).alias("_own_host"), F.col(path_col).alias("_own_path"))
    out = rows.join(sites, F.col("_own_host").eqNullSafe(F.col("_host")) & F.col("_own_path").eqNullSafe(F.col("_path")))
    host_rate = (F.col("_host_good") - F.col("_p") + per_host * mean) / (F.col("_host_n") - 1 + per_host)
    rate = (F.col("_good") - F.col("_p") + per_path * host_rate) / (F.col("_n") - 1 + per_path)
    rate = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), rate))
    odds = lambda p: F.log(p / (1 - p))
    posterior = 1 / (1 + F.exp(-(odds(F.col("_p")) - odds(F.lit(model.base_rate)) + odds(rate))))
    return out.select(*[F.col("_document")[c].alias(c) for c in docs.columns if c not in results], F.col("_p").alias("evidence"), rate.alias("site_rate"),
                      posterior.alias("quality"), (posterior >= threshold).alias("accepted"))
