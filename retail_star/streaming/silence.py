"""Stores that fall silent, found while sales stream in.

What is kept of a store are its spans of trade: first and last sale of every run of
sales with no long gap between them. Joining spans gives the same result in any
order and however often, so late, repeated and replayed headers need no special
care. A span that no header in time can still reach leaves the running state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_star.sources.changelog import Changelog
from retail_star.sources.tables import TICKETS, read_written
from retail_star.streaming import run_available

SPANS = "store_id string, first timestamp_ntz, last timestamp_ntz"


def _seconds(n: int) -> F.Column:
    return F.expr(f"INTERVAL '{int(n)}' SECOND")


def joined_spans(spans: DataFrame, gap: int) -> DataFrame:
    """Spans of one store that lie at most ``gap`` seconds apart, made one."""
    order = Window.partitionBy("store_id").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("new", F.coalesce(F.col("first") > reach + _seconds(gap), F.lit(True)).cast("int"))
    numbered = starts.withColumn("span", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("store_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span")


def _new_spans(headers: DataFrame, gap: int) -> DataFrame:
    """Spans of new headers. Sales within one stretch of ``gap`` seconds belong together, so a busy store shrinks before it is shuffled."""
    stretch = F.floor(F.timestamp_diff("SECOND", F.lit("2000-01-01").cast("timestamp_ntz"), F.col("sold_at")) / gap)
    return headers.groupBy("store_id", stretch.alias("stretch")).agg(F.min("sold_at").alias("first"), F.max("sold_at").alias("last")).drop("stretch")


def store_silence_stream(headers: DataFrame, path: str, checkpoint: str, gap: int = 24 * 3600, max_delay: int = 10 * 86400) -> None:
    """Follow ``headers`` and keep each store's spans of trade under ``path``.

    Headers that landed more than ``max_delay`` seconds after their sale change nothing
    and go to a table of their own, ``<path>/late``; those without a store are left out.
    """
    spark = headers.sparkSession
    late, running, settled = (Changelog(f"{path}/{name}") for name in ("late", "running", "settled"))

    def apply(batch: DataFrame, number: int) -> None:
        in_time = F.col("landed_at") <= F.col("sold_at") + _seconds(max_delay)
        late.write_batch(batch.where(~in_time), number)
        # a replayed batch starts from the state before it, so it ends in the same state
        before = running.read(spark, SPANS).where(F.col("batch_id") < number)
        newest = before.agg(F.max("batch_id")).first()[0]
        known = before.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")
        spans = joined_spans(known.unionByName(_new_spans(batch.where(in_time & F.col("store_id").isNotNull()), gap)), gap)
        landed = batch.agg(F.max("landed_at")).first()[0]
        final = F.coalesce(F.col("last") < F.lit(landed).cast("timestamp_ntz") - _seconds(max_delay + gap), F.lit(False))
        settled.write_batch(spans.where(final), number)
        running.write_batch(spans.where(~final), number)

    run_available(headers, checkpoint, "append", foreach_batch=apply)


def store_silences(spark: SparkSession, path: str, gap: int = 24 * 3600) -> DataFrame:
    """Every silence so far: from the sale before it to the sale after it, or to null while it lasts."""
    running = Changelog(f"{path}/running").read(spark, SPANS)
    newest = running.agg(F.max("batch_id")).first()[0]
    spans = running.where(F.col("batch_id") == F.lit(newest)).unionByName(Changelog(f"{path}/settled").read(spark, SPANS)).drop("batch_id")
    spans = joined_spans(spans, gap)
    latest = spans.agg(F.max("last")).first()[0]
    following = F.lead("first").over(Window.partitionBy("store_id").orderBy("first"))
    rows = spans.select("store_id", F.col("last").alias("silent_from"), following.alias("silent_until"))
    return rows.where(F.col("silent_until").isNotNull() | (F.col("silent_from") + _seconds(gap) < F.lit(latest).cast("timestamp_ntz")))


def late_headers(spark: SparkSession, path: str) -> DataFrame:
    """Headers that came too late to change anything."""
    return read_written(spark, f"{TICKETS}, batch_id bigint", f"{path}/late").drop("batch_id")
