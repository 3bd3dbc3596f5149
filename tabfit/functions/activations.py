"""Element-wise activations, their derivatives, soft threshold, softmax and
argmax as native Column expressions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def relu(z: Column) -> Column:
    return F.when(z > 0, z).when(z <= 0, F.lit(0.0))


def relu_d(z: Column) -> Column:
    """Derivative of relu; 0 at z = 0."""
    return F.when(z > 0, F.lit(1.0)).when(z <= 0, F.lit(0.0))


def leaky_relu(z: Column, alpha: float = 0.01) -> Column:
    return F.when(z > 0, z).when(z <= 0, F.lit(alpha) * z)


def leaky_relu_d(z: Column, alpha: float = 0.01) -> Column:
    return F.when(z > 0, F.lit(1.0)).when(z <= 0, F.lit(alpha))


def sigmoid(z: Column) -> Column:
    """Logistic function, branched on the sign so that exp never overflows."""
    ez = F.exp(-F.abs(z))
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + ez)).when(z < 0, ez / (F.lit(1.0) + ez))


def sigmoid_d(z: Column) -> Column:
    s = sigmoid(z)
    return s * (F.lit(1.0) - s)


def soft_threshold(z: Column, alpha: Column | float) -> Column:
    """sign(z) * max(|z| - alpha, 0)."""
    a = alpha if isinstance(alpha, Column) else F.lit(float(alpha))
    return F.signum(z) * F.greatest(F.abs(z) - a, F.lit(0.0))


def softmax(s: Column) -> Column:
    """Row softmax of an array column, shifted by the row maximum."""
    m = F.array_max(s)
    e = F.transform(s, lambda v: F.exp(v - m))
    tot = F.aggregate(e, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(e, lambda v: v / tot)


def argmax(s: Column) -> Column:
    """0-based position of the largest element; the first one wins on ties."""
    return (F.array_position(s, F.array_max(s)) - 1).cast("bigint")


def one_hot(label: Column, k: int) -> Column:
    """Dense indicator vector of length k (no category dropped)."""
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.when(i == label, 1.0).otherwise(0.0))
