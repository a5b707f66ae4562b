"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_star.llm.text import packed, saved, unpacked, word_count

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3.0
BUCKETS = 4096
MAX_PASSES = 3
PASSES = "array<struct<since: long, until: long, most: long>>"
FIRST, LAST = -(1 << 63), (1 << 63) - 1


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Target size of every source: source, source_size, target.

    Sources in code point order, null last, take ``weights`` in turn and share
    the size of all rows. No target exceeds ``max_epochs`` times its source; what
    a full source cannot take is shared by the others in proportion to weight.
    In order of size per weight, sources fill up one after another, so running
    sums give the water level at which the rest stand. Works on one row per
    source, already summed. Sources without words get target 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
             ) / F.sum("weight").over(onward)
    ranked = totals.withColumns({"weight": weight, "cap": F.col("source_size") * F.lit(max_epochs)})
    ranked = ranked.withColumn("level", level)
    # the first source that stays below its cap fixes the level for all that follow
    open_level = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct(
        F.col("cap") / F.col("weight"), F.col("level").alias("level")))).over(everything)["level"]
    return ranked.select("source", "source_size", F.least(
        F.col("cap"), F.coalesce(open_level * F.col("weight"), F.col("cap"))).alias("target"))


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.lit("extra copy"), "doc_id", "source")


def _filled(sizes: DataFrame, open_: DataFrame) -> DataFrame:
    """One pass of sampling: documents are taken in order of their draw until one no longer fits.

    ``open_`` has a row per source: of, and which documents may be taken, those from
    the draw ``since`` on with at most ``most`` words, for ``missing`` words in all. Adds
    ``until``, the draw that ends the pass, and ``gap``, the words still missing.

    The running size is taken over hash buckets first, then inside the one bucket where it
    crosses the missing amount, so no source is ever sorted in one task.
    """
    bucket = F.shiftright("draw", 64 - BUCKETS.bit_length() + 1)
    fits = F.col("source").eqNullSafe(F.col("of")) & (F.col("draw") >= F.col("since")) & (F.col("size") <= F.col("most"))
    mine = sizes.join(open_, fits).select("of", "missing", "draw", "size", bucket.alias("bucket"))
    running = Window.partitionBy("of").orderBy("bucket")
    summed = mine.groupBy("of", "missing", "bucket").agg(F.sum("size").alias("size")).withColumn("end", F.sum("size").over(running))
    summed = saved(summed.withColumn("start", F.col("end") - F.col("size")), "summed")
    crossing = summed.where("end > missing and start <= missing").select(F.col("of").alias("source"), F.col("bucket").alias("at"), "start")
    inside = mine.join(crossing, F.col("of").eqNullSafe(F.col("source")) & (F.col("bucket") == F.col("at")))
    inside = inside.groupBy("of", "draw", "start", "missing").agg(F.sum("size").alias("size"))
    inside = inside.withColumn("end", F.col("start") + F.sum("size").over(Window.partitionBy("of").orderBy("draw")))
    first = F.struct(F.col("draw").alias("until"), (F.col("missing") - F.col("end") + F.col("size")).alias("gap"))
    ends = inside.where("end > missing").groupBy(F.col("of").alias("source")).agg(F.min(first).alias("stop"))
    sums = summed.groupBy(F.col("of").alias("source")).agg(F.max("end").alias("all"))
    out = open_.join(ends, F.col("of").eqNullSafe(ends["source"]), "left").drop("source").join(sums, F.col("of").eqNullSafe(sums["source"]), "left")
    return saved(out.select(*open_.columns, F.coalesce("stop.until", F.lit(LAST)).alias("until"),
                            F.coalesce("stop.gap", F.col("missing") - F.coalesce("all", F.lit(0))).alias("gap")), "filled")


def _taken() -> Column:
    """Whether one of the passes takes a document once more."""
    return F.exists("passes", lambda p: (F.col("draw") >= p["since"]) & (F.col("draw") < p["until"]) & (F.col("size") <= p["most"]))


def _plan(sizes: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """What decides a document's copies, by source: of, source_size, target, whole, passes, filler.

    Every document is taken for the whole part of its source's epochs. The
    fractional part is sampled in passes: where a document is too large for what is
    missing, the next pass goes on behind it with smaller ones. What no pass can
    fill goes to the one ``filler`` whose size comes nearest.
    """
    targets = source_targets(sizes, weights, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = saved(targets.withColumn("whole", whole.cast("long")).select(
        F.col("source").alias("of"), "source_size", "target", "whole",
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("gap"), F.expr("array()").cast(PASSES).alias("passes")), "targets")
    since, most = F.lit(FIRST), F.lit(LAST)
    for _ in range(MAX_PASSES):
        open_ = plan.select("of", since.alias("since"), most.cast("long").alias("most"), F.col("gap").alias("missing"))
        done = _filled(sizes, open_).select(F.col("of").alias("source"), F.col("gap").alias("left"), F.struct("since", "until", "most").alias("pass"))
        plan = plan.join(done, F.col("of").eqNullSafe(F.col("source"))).select(
            "of", "source_size", "target", "whole", F.col("left").alias("gap"), F.concat("passes", F.array("pass")).alias("passes"))
        plan = saved(plan, "plan")
        since, most = F.element_at("passes", -1)["until"], F.col("gap")

    rest = sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).where(~_taken())
    error = F.abs(F.col("size") - F.col("gap"))
    filler = rest.where(error < F.col("gap")).groupBy(F.col("of").alias("source")).agg(F.min_by("draw", F.struct(error, "draw")).alias("filler"))
    return saved(plan.join(filler, F.col("of").eqNullSafe(F.col("source")), "left").drop("source", "gap"), "plan")


def _copies() -> Column:
    return F.col("whole") + (_taken() | F.coalesce(F.col("draw") == F.col("filler"), F.lit(False))).cast("long")


def _sizes(docs: DataFrame, seed: int) -> DataFrame:
    return saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _draw(seed).alias("draw")), "sizes")


def mix(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS,
        max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    Needs doc_id, source and text. Sizes count words; a null text has none. The
    same seed gives the same mix under any partitioning. Rows that repeat an id
    and source are taken alike; null is an id and a source like any other.
    """
    sizes = _sizes(docs, seed)
    plan = _plan(sizes, weights, max_epochs)
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", _copies().alias("copies"))


def mixed_documents(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS,
                    max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix`` takes it, numbered by ``copy`` from 1."""
    plan = _plan(_sizes(docs, seed), weights, max_epochs)
    own = packed(docs, "doc_id", "source", "text").withColumns({"draw": _draw(seed), "size": word_count(F.col("text"))})
    out = own.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", _copies()).where("copies > 0")
    out = out.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return unpacked(out, docs, ("doc_id", "source", "text"), ("copy",))
