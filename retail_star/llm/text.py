"""Words, shingles and saved tables shared by the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Only A-Z are lower-cased, so results do not
depend on a locale or a Unicode version.
"""

from __future__ import annotations

import string

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.session import work_path

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back, which cuts its lineage."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, *needed: str) -> DataFrame:
    """``df`` with the columns an operator needs, all others in one struct where they clash with nothing."""
    return df.select(*needed, F.struct(*(F.col(f"`{c}`") for c in df.columns if c not in needed), F.lit(0).alias("_")).alias("_rest"))


def unpacked(df: DataFrame, like: DataFrame, needed: tuple[str, ...], added: tuple[str, ...] = ()) -> DataFrame:
    """The columns of ``like`` in their order, then the added ones, which replace others of their name."""
    own = [F.col(c) if c in needed else F.col(f"_rest.`{c}`") for c in like.columns if c not in added]
    return df.select(*own, *added)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; the built-in function serves texts that are all ASCII."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), lambda w: w != "")


def word_count(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, SPACE_RUN))).cast("long")


def lower_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8; ``bytes`` methods touch ASCII only."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def shingles(tokens: list[bytes], width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words.

    A shorter text is one shingle, its whole sequence; no words, no shingles.
    """
    n = len(tokens)
    if not n:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, n)
    span = min(n, width)
    out = np.full(n - span + 1, span, np.uint64)
    for i in range(span):
        out = _mix(out * np.uint64(0x9E3779B97F4A7C15) + hashed[i:n - span + 1 + i])
    return np.unique(out)
