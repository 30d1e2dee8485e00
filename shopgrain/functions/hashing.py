"""Seeded, reproducible randomness as a pure function of (seed, slot, key).

The value is the first 32 bits of ``md5("<seed>:<slot>:<key>")`` read as an unsigned integer.
It depends on nothing but its three inputs, so reruns, retries and repartitioning give the
same draws, and copies of a key always agree. The same expression is easy to state in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2 ** 32)


def _as_col(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def seeded_hash(key, slot: str, seed: int = 42) -> Column:
    """Unsigned 32-bit draw for ``key`` in the named ``slot``, as a bigint in [0, 2^32)."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(slot), _as_col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_uniform(key, slot: str, seed: int = 42) -> Column:
    """Uniform double in [0, 1) for ``key`` in ``slot``."""
    return seeded_hash(key, slot, seed) / F.lit(TWO_POW_32)


def seeded_index(key, slot: str, n: int, seed: int = 42) -> Column:
    """Uniform integer in [0, n) for ``key`` in ``slot``."""
    if n <= 0:
        raise ValueError("n must be positive")
    return F.pmod(seeded_hash(key, slot, seed), F.lit(n)).cast("int")


def seeded_choice(options: Sequence, key, slot: str, seed: int = 42) -> Column:
    """Pick one of ``options`` (strings or Columns) uniformly for ``key`` in ``slot``."""
    opts = [o if isinstance(o, Column) else F.lit(o) for o in options]
    if not opts:
        raise ValueError("options must not be empty")
    if len(opts) == 1:
        return opts[0]
    idx = seeded_index(key, slot, len(opts), seed)
    return F.element_at(F.array(*opts), idx + 1)
