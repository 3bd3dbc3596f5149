"""Per-row loss terms as Column expressions; average them with ``avg``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabfit.functions.activations import sigmoid

EPS = 1e-12


def bce_logits(z: Column, y: Column) -> Column:
    """max(z, 0) - z*y + log(1 + exp(-|z|))."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def bce_prob(p: Column, y: Column, eps: float = EPS) -> Column:
    """-(y log p + (1-y) log(1-p)) with p clipped to [eps, 1-eps]."""
    pc = F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps)))
    return -(y * F.log(pc) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - pc))


def bce_from_logits_via_prob(z: Column, y: Column, eps: float = EPS) -> Column:
    return bce_prob(sigmoid(z), y, eps)


def logsumexp(s: Column) -> Column:
    m = F.array_max(s)
    return m + F.log(F.aggregate(s, F.lit(0.0), lambda acc, v: acc + F.exp(v - m)))


def ce_logits(s: Column, c: Column) -> Column:
    """log(sum_j exp(s_j)) - s_c, c a 0-based class index."""
    return logsumexp(s) - F.element_at(s, (c + 1).cast("int"))


def ce_prob(s: Column, c: Column, eps: float = EPS) -> Column:
    """-log(max(p_c, eps)) with p = softmax(s)."""
    m = F.array_max(s)
    tot = F.aggregate(s, F.lit(0.0), lambda acc, v: acc + F.exp(v - m))
    pc = F.exp(F.element_at(s, (c + 1).cast("int")) - m) / tot
    return -F.log(F.greatest(pc, F.lit(eps)))
