"""Repeatable random draws keyed by row identity.

``rand(seed)`` depends on how rows are split into partitions, so headers and
lines drawn in different stages could disagree. Every draw here is instead a
pure function of (seed, tag, key...): Spark's 64-bit xxHash of those values,
reduced to the wanted range. Reruns, retries after a lost executor and any
partitioning give the same values, and the hash runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_BACK = 60 * 24 * 60  # whole minutes in the 60-day window
_UNIT = float(1 << 53)


def keyed_hash(seed: int, tag: str, *keys: Column) -> Column:
    """A 64-bit integer determined by (seed, tag, keys). Keys must be non-null."""
    return F.xxhash64(F.lit(seed).cast("bigint"), F.lit(tag), *keys)


def uniform_int(seed: int, tag: str, keys: list[Column], lo: int | Column, hi: int | Column) -> Column:
    """A uniform integer in [lo, hi] (both bounds inclusive)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    span = (hi_c - lo_c + 1).cast("bigint")
    return (lo_c + F.pmod(keyed_hash(seed, tag, *keys), span)).cast("bigint")


def uniform_unit(seed: int, keys: list[Column], tag: str = "sample") -> Column:
    """A uniform double in [0, 1) for Bernoulli sampling (53 bits of the hash)."""
    return F.shiftrightunsigned(keyed_hash(seed, tag, *keys), 11).cast("double") / _UNIT


def trailing_timestamp(anchor: str, minutes_back: Column) -> Column:
    """The naive anchor minus a whole number of minutes; the anchor's seconds are kept."""
    return F.lit(anchor).cast("timestamp_ntz") - F.make_dt_interval(
        F.lit(0), F.lit(0), minutes_back.cast("int"), F.lit(0))
