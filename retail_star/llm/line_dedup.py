"""Line de-duplication that passes around digests and runs of kept lines, never text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_star.llm.text import SPACES, ascii_lower, packed, saved, unpacked

MIN_CHARS = 40
MIN_DOCS = 5


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per long line: doc, version, n_lines, pos and the line's digest h1, h2.

    The digest is two 64-bit hashes of the trimmed, lower-cased line. ``version``
    is a hash of the text, as an id may come with several texts.
    """
    split = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("doc"), F.xxhash64("text").alias("version"), _lines().alias("lines"))
    lines = split.select("doc", "version", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("pos", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(SPACES))).where(F.length("line") >= min_chars)
    key = ascii_lower(F.col("line"))
    return lines.select("doc", "version", "n_lines", "pos", F.xxhash64(key).alias("h1"),
                        F.xxhash64(F.lit(1), key).alias("h2"))


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Which lines stay, for each document that loses some: doc, version, n_dropped, keep.

    ``keep`` is a run-length compressed bitmap: (first, last) numbers of kept
    lines, from 0. A line goes when at least ``min_docs`` documents hold its key
    and its own is not the largest doc_id among them. Rows without doc_id keep
    all their lines and do not count.

    Digests are range-partitioned and sorted by document, largest first, and
    position. Streaming the first ``min_docs`` documents of each digest tells
    whether it repeats enough and who keeps it. A digest found everywhere spans
    several ranges, each of which passes on only its first documents.
    """
    order = ["h1", "h2", F.col("doc").desc(), "pos"]
    lines = saved(_long_lines(docs, min_chars).repartitionByRange(*order).sortWithinPartitions(*order), "lines")
    first = Window.partitionBy("h1", "h2").orderBy(F.col("doc").desc())
    firsts = lines.select("h1", "h2", "doc").withColumn("nth", F.dense_rank().over(first)).where(
        F.col("nth") <= min_docs)
    repeated = firsts.groupBy("h1", "h2").agg(F.max("nth").alias("docs"), F.max("doc").alias("keeper")).where(
        F.col("docs") >= min_docs).drop("docs")
    # written apart, so that the join sees how few they are and a very common line is not dealt to one task
    repeated = saved(repeated, "repeated")
    lost = lines.join(repeated, ["h1", "h2"]).where(F.col("doc") != F.col("keeper"))
    lost = lost.groupBy("doc", "version", "n_lines").agg(F.sort_array(F.collect_set("pos")).alias("gone"))
    # the kept runs are the gaps between dropped lines
    first_kept = F.concat(F.array(F.lit(0)), F.transform("gone", lambda p: p + 1))
    last_kept = F.concat(F.transform("gone", lambda p: p - 1), F.array(F.col("n_lines") - 1))
    runs = F.filter(F.zip_with(first_kept, last_kept, lambda a, b: F.struct(a.alias("first"), b.alias("last"))),
                    lambda r: r["first"] <= r["last"])
    return lost.select("doc", "version", F.size("gone").cast("long").alias("n_dropped"), runs.alias("keep"))


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Every row of ``docs`` with the kept lines as ``text``, plus n_lines and n_dropped.

    Needs doc_id and text. A null text stays null and counts as one empty line.
    A document that loses all lines gets an empty text.
    """
    kept = keep_bitmaps(docs, min_chars, min_docs)
    own = packed(docs, "doc_id", "text")
    out = own.join(kept, (F.col("doc_id") == F.col("doc")) & (F.xxhash64("text") == F.col("version")), "left")
    out = out.withColumn("lines", _lines())
    lines = F.flatten(F.transform("keep", lambda r: F.slice("lines", r["first"] + 1, r["last"] - r["first"] + 1)))
    out = out.withColumns({
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce("n_dropped", F.lit(0).cast("long")),
        "text": F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n")),
    })
    return unpacked(out, docs, ("doc_id", "text"), ("n_lines", "n_dropped"))
