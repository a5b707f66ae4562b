"""One runnable function per corpus job: each takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.llm import (
    additive_model,
    class_model,
    decontamination,
    divergence,
    html_pages,
    line_dedup,
    main_text,
    mixing,
    near_duplicates,
    quality_rules,
    secrets,
    token_counts,
    url_filters,
)
from retail_star.llm.text import read

GOOD_FROM = 0.3  # a document is kept unless it is clearly poor


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether the learned rules keep it."""
    docs = read(spark, root, "documents")
    rules = quality_rules.rules_from_labels(docs, read(spark, root, "labels"))
    return quality_rules.apply_rules(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines every document loses to documents with larger ids, and a digest of what stays."""
    return line_dedup.dedup_lines(read(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words the training mix takes from every document under the sources' target weights."""
    return mixing.mix(read(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The rule that decides every page's url, and its verdict."""
    rules = spark.createDataFrame(url_filters.RULES, "verdict string, host string, path string")
    return url_filters.judge(read(spark, root, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of document and benchmark item whose shingles the document holds."""
    return decontamination.leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    model = main_text.train(html_pages.labelled_pages())
    return main_text.extract(read(spark, root, "pages"), model).withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds credentials, in plain or encoded form, with a digest of the plain ones."""
    found = secrets.secret_spans(read(spark, root, "documents"))
    plain = F.filter("secrets", lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda own: own == kind)).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(secrets.joined_spans(plain), 256).alias("base_sha256"),
                        secrets.joined_spans("secrets").alias("spans"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document's text is under word frequencies and under the class model."""
    return class_model.score(read(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, before and after personal data is masked."""
    return token_counts.token_counts(read(spark, root, "documents"), token_counts.load_ranks())


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is of good quality; a fifth of all documents is never learned from."""
    docs = read(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = additive_model.learn(docs.where(~held_out), read(spark, root, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), additive_model.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms each one overuses."""
    return divergence.source_divergence(read(spark, root, "documents"))
