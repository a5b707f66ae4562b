"""De-duplication operators.

``distinct_by_key`` removes re-sent copies: in every raw table, rows that share
their copy key are identical, so de-duplicating on that one column equals a
full-row distinct while hashing one column instead of wide rows.

``keep_first`` keeps the first whole row per key in an explicit order. It is
an aggregate of ``min(struct(order..., values...))``: Spark combines it
map-side before the shuffle, so a key that holds a large share of the rows
still sends one partial row per task, and null keys form one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct row, for tables whose rows with equal ``key`` are copies."""
    return df.dropDuplicates([key])


def keep_first(df: DataFrame, keys: list[str], order_by: list[str], values: list[str]) -> DataFrame:
    """The first row per ``keys`` in ``order_by`` order (ties broken by ``values``)."""
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                      *[F.col(c) for c in values])
    first = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in values],
                        *[F.col(f"_first._o{i}").alias(c) for i, c in enumerate(order_by)
                          if c not in values and c not in keys])


def last_by(df: DataFrame, keys: list[str], order_by: list[str], values: list[str]) -> DataFrame:
    """The last row per ``keys`` in ``order_by`` order, as ``keep_first`` mirrored."""
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                      *[F.col(c) for c in values])
    last = df.groupBy(*keys).agg(F.max(packed).alias("_last"))
    return last.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])
