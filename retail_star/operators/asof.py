"""As-of join: attach to each event the value in force at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_in_force(events: DataFrame, event_key: str, event_time: str, points: DataFrame, key: str,
                   order_by: list[str], value: str, default) -> DataFrame:
    """Every event with ``value`` of its key's last point at or before ``event_time``, else ``default``.

    ``order_by`` names the point's time, then what breaks ties. All points of a key
    travel in one sorted array, so the join is on the key alone and no interval is
    expanded. A key has as many points as its value had changes.
    """
    steps = points.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        F.sort_array(F.collect_list(F.struct(*order_by, F.col(value).alias("_value")))).alias("_steps"))
    past = F.filter("_steps", lambda p: p[order_by[0]] <= F.col(event_time))
    joined = events.join(steps, F.col(event_key) == F.col("_key"), "left")
    return joined.withColumn(value, F.coalesce(F.try_element_at(past, F.lit(-1))["_value"], F.lit(default))).drop("_key", "_steps")
