"""URL filters: host and path rules matched by joining hashed expressions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.llm.text import ascii_lower, packed, unpacked


class UrlRule(NamedTuple):
    """``path`` may end anywhere; a host covers its subdomains."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
DEFAULT_VERDICT = "allow"
PREFIX_HEX = 8


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host (A-Z lower-cased) and path; both empty for a null url or one without ``://``."""
    u = F.coalesce("url", F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*).*$"
    return pages.withColumns({
        "host": ascii_lower(F.regexp_extract(u, pattern, 1)),
        "path": F.regexp_extract(u, pattern, 2),
    })


def judge(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Every row of ``pages`` with host, path, rule and verdict; needs a column url.

    ``rules`` has verdict, host and path, as many as one likes. A url meets a
    rule when its host is the rule's or a subdomain and its path starts with the
    rule's; the longest rule wins (host and path together, then the longer host),
    and of equal rules with different verdicts, block. No rule: ``rule`` is null
    and the verdict is ``default``.

    Each distinct host and path becomes one expression for every host suffix
    and every path length that rules use. Expressions and rules meet in an
    equi-join on a short prefix of their digest; the full digest confirms.
    """
    text = F.concat(F.col("host"), F.col("path"))
    key = F.concat_ws("\n", F.col("host"), F.col("path"))
    listed = rules.select("verdict", ascii_lower(F.col("host")).alias("host"), "path").where(
        F.col("host").isNotNull() & F.col("path").isNotNull())
    listed = listed.select(
        F.sha2(key, 256).alias("rule_digest"), F.length("path").alias("path_chars"),
        F.struct(F.length(text).alias("chars"), F.length("host").alias("host_chars"),
                 (F.col("verdict") == "block").alias("block"), text.alias("rule"), "verdict").alias("best"))
    listed = listed.groupBy("rule_digest", "path_chars").agg(F.max("best").alias("best")).withColumn(
        "prefix", F.substring("rule_digest", 1, PREFIX_HEX))
    # as many numbers as there are different path lengths among the rules
    lengths = F.array(*(F.lit(r[0]) for r in listed.select("path_chars").distinct().collect())).cast("array<int>")

    located = with_host_and_path(packed(pages, "url"))
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    expressions = located.select("host", "path").distinct().select(
        "host", "path", F.explode(suffixes).alias("suffix")).select(
        "host", "path", "suffix", F.explode(F.filter(lengths, lambda n: n <= F.length("path"))).alias("n"))
    expressions = expressions.select("host", "path", F.sha2(F.concat_ws(
        "\n", F.col("suffix"), F.expr("left(path, n)")), 256).alias("digest"))
    found = expressions.withColumn("prefix", F.substring("digest", 1, PREFIX_HEX)).join(listed, "prefix").where(
        F.col("digest") == F.col("rule_digest"))
    best = found.groupBy("host", "path").agg(F.max("best").alias("best"))
    out = located.join(best, ["host", "path"], "left").withColumns({
        "rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default))})
    return unpacked(out, pages, ("url",), ("host", "path", "rule", "verdict"))
