"""One distributed pass for linear work: per group, the count, the means and
a triangular root of the covariance of [x^1, ..., x^p, y].

The root R (R'R is the covariance) comes from QR factorisations of the
centred rows, merged by factorising stacked roots.  Powers of x are close to
collinear at high degrees; R keeps twice the digits that sums of their
products would.  Where x stays away from zero (2 to 5, say) even that is not
enough for the highest degrees, whose fits then fall short of the best
polynomial; shift such an x toward zero first.

Every group is dealt over a few tasks as parts, whose summaries are merged
with a numerically stable formula, so a group holding a third of the rows is
summarised by many tasks and no task sees more than its rows.  A lower
degree's statistics are a leading sub-matrix, so one pass serves every degree
and every penalty of a grid.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabfit import session

#: Parts of a group that different tasks summarise.
PARTS = 8


def power_moments(df: DataFrame, group_cols: list[str], p: int, x_col: str = "x", y_col: str = "y") -> DataFrame:
    """Group cols + n bigint, mean array<double> (p+1), root array<double>.

    ``root`` is the upper triangle, row by row, of the (p+1)x(p+1) root of the
    population covariance of [x^1..x^P, y].  Rows with a null x or y are left out.

    Rows come to a task sorted by group, so it holds one batch and the summary
    of the group that the batch ends with, however many groups there are.  A
    group has at most ``PARTS`` model-sized summaries to merge.
    """
    spark = df.sparkSession
    session.ship_package(spark)
    q = p + 1
    proj = df.select(*group_cols, F.col(x_col).cast("double").alias("_x"), F.col(y_col).cast("double").alias("_y"))
    proj = proj.filter(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    key_fields = [df.schema[c] for c in group_cols]
    schema = T.StructType(key_fields + [
        T.StructField("n", T.LongType()),
        T.StructField("mean", T.ArrayType(T.DoubleType())),
        T.StructField("root", T.ArrayType(T.DoubleType())),
    ])
    def combine(key, pdf):
        row = {c: [v] for c, v in zip(group_cols, key)}
        return pd.DataFrame(row | packed([merge(unpacked(pdf))]), columns=schema.fieldNames())

    dealt = proj.repartition(*group_cols, F.pmod(F.xxhash64("_x", "_y"), F.lit(PARTS)))
    # sorted by value too, so that repeated runs round alike
    dealt = dealt.sortWithinPartitions(*group_cols, "_x", "_y")
    parts = dealt.mapInPandas(lambda batches: summaries(batches, group_cols, p), schema)
    if not group_cols:
        return parts.groupBy(F.lit(0).alias("_g")).applyInPandas(lambda pdf: combine((), pdf), schema)
    return parts.groupBy(*group_cols).applyInPandas(combine, schema)


def summaries(batches: Iterable[pd.DataFrame], group_cols: list[str], p: int) -> Iterator[pd.DataFrame]:
    """Summaries of the groups in batches sorted by group, handed on as soon as a group is complete."""
    powers = np.arange(1, p + 1, dtype=float)
    acc: dict = {}

    def emitted():
        out = {c: [key[i] for key in acc] for i, c in enumerate(group_cols)}
        return pd.DataFrame(out | packed(acc.values()), columns=[*group_cols, "n", "mean", "root"])

    for pdf in batches:
        if pdf.empty:
            continue
        x = pdf["_x"].to_numpy(float)
        V = np.column_stack([np.power.outer(x, powers), pdf["_y"].to_numpy(float)])
        groups = pdf.groupby(group_cols, sort=False, dropna=False).indices if group_cols else {(): np.arange(len(pdf))}
        for key, idx in groups.items():
            key = key if isinstance(key, tuple) else (key,)
            part = summarise(V[idx])
            acc[key] = merge([acc.pop(key), part]) if key in acc else part
        last = acc.popitem()  # may go on in the next batch
        if acc:
            yield emitted()
        acc = dict([last])
    if acc:
        yield emitted()


Summary = tuple[float, np.ndarray, np.ndarray]  # rows, means, root of the covariance


def _root(rows: np.ndarray) -> np.ndarray:
    """Square upper triangle R with R'R = rows'rows."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((r.shape[1] - r.shape[0], r.shape[1]))])


def summarise(rows: np.ndarray) -> Summary:
    mean = rows[0] + (rows - rows[0]).mean(0)  # exact where a column is constant
    return float(len(rows)), mean, _root(rows - mean) / np.sqrt(len(rows))


def merge(parts: list[Summary]) -> Summary:
    """The summary of all rows from those of disjoint parts."""
    total = sum(n for n, _, _ in parts)
    first = parts[0][1]
    mean = first + sum(n / total * (m - first) for n, m, _ in parts)
    stacked = [np.sqrt(n / total) * np.vstack([root, m - mean]) for n, m, root in parts]
    return total, mean, _root(np.vstack(stacked))


def packed(parts) -> dict[str, list]:
    """Summaries as the columns n, mean and root."""
    parts = list(parts)
    return {"n": [int(n) for n, _, _ in parts], "mean": [m.tolist() for _, m, _ in parts],
            "root": [r[np.triu_indices(len(r))].tolist() for _, _, r in parts]}


def unpacked(pdf: pd.DataFrame) -> list[Summary]:
    return [(float(n), np.asarray(m, float), unpack_root(r, len(m))) for n, m, r in zip(pdf["n"], pdf["mean"], pdf["root"])]


def unpack_root(tri, q: int) -> np.ndarray:
    """Upper triangular q x q matrix from its triangle, row by row."""
    m = np.zeros((q, q))
    m[np.triu_indices(q)] = np.asarray(tri, dtype=float)
    return m


def unpack_symmetric(tri, q: int) -> np.ndarray:
    """Full symmetric q x q matrix from its upper triangle, row by row."""
    m = unpack_root(tri, q)
    return m + np.triu(m, 1).T


def deviation(k: int, q: int) -> Column:
    """Population standard deviation of entry ``k`` (from 1) of q, from the column ``root``."""
    places = [i * q - i * (i - 1) // 2 + k - i for i in range(k)]
    return F.sqrt(sum((F.element_at("root", p) * F.element_at("root", p) for p in places), F.lit(0.0)))
