"""Prepare documents for training: filter, de-duplicate, decontaminate and mix.

Every stage takes what its predecessor kept and, but for the last, returns the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.llm import decontamination, line_dedup, mixing, near_duplicates, quality_rules
from retail_star.llm.text import read, saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rules = quality_rules.rules_from_labels(docs, read(spark, sf_dir, "labels"))
    return quality_rules.keep(docs, rules)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long lines that many of them share; n_chars follows the text."""
    out = line_dedup.dedup_lines(docs)
    return out.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def _by_text(docs: DataFrame) -> DataFrame:
    """Each text under its hash in place of the document's id, which may be missing or repeated."""
    return docs.select(F.xxhash64("text").alias("doc_id"), "text")


def _same_row(docs: DataFrame, rows: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(rows["_id"]) & (F.xxhash64(docs["text"]) == rows["_text"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest id; a missing id counts as the largest.

    Only ids and hashes of texts are grouped and compared; whole documents are read, never copied.
    """
    groups = near_duplicates.near_duplicates(_by_text(docs)).where("n_shingles > 0").select(F.col("doc_id").alias("_text"), "component_id").distinct()
    rows = docs.groupBy(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text")).agg(F.count("*").alias("copies"))
    rows = saved(rows.join(groups, "_text"), "grouped")
    first = saved(rows.groupBy("component_id").agg(F.min(F.struct(F.col("_id").isNull().alias("missing"), "_id", "_text")).alias("first")), "firsts")
    rows = rows.join(first, "component_id").withColumn("is_first", F.col("_id").eqNullSafe(F.col("first._id")) & (F.col("_text") == F.col("first._text")))
    others = saved(rows.where("not is_first or copies > 1").select("_id", "_text", "is_first"), "others")
    repeated = others.where("is_first")
    left = docs.join(others, _same_row(docs, others), "left_anti")
    return left.unionByName(docs.join(repeated, _same_row(docs, repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = saved(decontamination.leaks(_by_text(docs), read(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["doc_id"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents repeated or left out to meet their source's target."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; each result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
