"""Gapless 1..N numbering in a global order without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead the rows are
range-partitioned on the order columns (Spark samples the bounds, so even a
key holding a third of the rows is split across tasks), sorted within
partitions and checkpointed, which fixes the partition layout. Each row's
position inside its partition comes from ``monotonically_increasing_id``
(partition index in the upper bits, row index in the lower 33), partition
sizes come from one small aggregate, and their running offsets from a window
over one row per partition, broadcast back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_star.session import cut_lineage

_ROW_BITS = 33


def dense_ids(df: DataFrame, order_by: list[Column | str], id_col: str, start: int = 1,
              num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows start, start+1, ... in ``order_by`` order.

    ``order_by`` must be a total order (ties would be numbered arbitrarily).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ordered = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    fixed = cut_lineage(ordered)
    tagged = (fixed.withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", _ROW_BITS))
              .withColumn("_row", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.withColumn("_offset", F.sum("_size").over(running) - F.col("_size")).select("_part", "_offset")
    # One row per partition: a bounded, tiny broadcast.
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (F.col("_offset") + F.col("_row") + F.lit(start)).cast("bigint"))
            .drop("_mid", "_part", "_row", "_offset"))
