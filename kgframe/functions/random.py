"""Repeatable random draws as column expressions.

``rand(seed)`` depends on how rows are partitioned.  These draws hash the
seed, a purpose label and the row's own key with ``xxhash64``, so a draw is a
pure function of its inputs: the same seed gives the same sample on any
cluster, partition count, retry or resumed run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOW63 = (1 << 63) - 1
_TWO53 = float(1 << 53)


def bits(seed: int, purpose: str, *keys: Column | str) -> Column:
    """63 uniformly distributed non-negative bits."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols).bitwiseAND(F.lit(_LOW63))


def uniform_int(seed: int, purpose: str, n: Column | int, *keys: Column | str) -> Column:
    """An integer in [0, n); the bias of the modulo is below n / 2^63."""
    return F.pmod(bits(seed, purpose, *keys), n if isinstance(n, Column) else F.lit(int(n)))


def uniform_double(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A double in [0, 1) with 53 random bits."""
    return F.shiftright(bits(seed, purpose, *keys), 10).cast("double") / F.lit(_TWO53)


def standard_normal(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A standard normal draw by the Box-Muller transform of two independent uniforms."""
    u1 = (F.shiftright(bits(seed, purpose + ":u1", *keys), 10).cast("double") + F.lit(1.0)) / F.lit(_TWO53)
    u2 = uniform_double(seed, purpose + ":u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
