"""Seeded pseudo-random numbers that do not depend on partitioning or order.

A draw is a pure function of a text key: u = (H + 0.5) / 2^32, with H the
integer value of the first 8 hex digits of the lower-case hex md5 of the key.
The key is ``"<seed>:<salt>:<id>"``; the salt names the purpose (split, fold,
epoch, noise, ...) and may carry an epoch or replicate number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 6114
TWO_32 = float(2**32)


def uniform_of_text(text: Column) -> Column:
    """u in (0, 1) from the md5 of ``text``."""
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(TWO_32)


def uniform(id_col: Column | str, salt: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """u for key ``"<seed>:<salt>:<id>"``; ``salt`` may be a Column (e.g. with an epoch)."""
    idc = F.col(id_col) if isinstance(id_col, str) else id_col
    salt_c = salt if isinstance(salt, Column) else F.lit(str(salt))
    return uniform_of_text(F.concat(F.lit(f"{seed}:"), salt_c, F.lit(":"), idc.cast("string")))


def normal(id_col: Column | str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Standard normal draw by Box-Muller on the uniforms of salts ``<salt>1`` and ``<salt>2``."""
    u1 = uniform(id_col, f"{salt}1", seed)
    u2 = uniform(id_col, f"{salt}2", seed)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def uniform_py(key: str) -> float:
    """The same draw computed in Python, for helpers that run inside tasks."""
    import hashlib

    h = int(hashlib.md5(key.encode()).hexdigest()[:8], 16)
    return (h + 0.5) / TWO_32
