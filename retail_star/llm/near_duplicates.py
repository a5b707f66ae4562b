"""N-gram Jaccard join: documents whose shingle sets overlap, and the groups they form.

A document's set holds the distinct five-word shingles of its text. Two sets
link when the intersection is at least ``percent`` of the union. The join is exact:

1. Every shingle gets a rank, rarest first, from hashed counts over all documents.
   Sets that link must share one of their first few shingles in that order.
2. Sets that share such a shingle meet first through one leader per shingle, which
   joins most groups of copies with few pairs.
3. What is still apart meets in tiles of one shingle and one size band; sets in
   bands further apart differ too much in size to link.
4. Bitmap signatures bound the overlap of each pair from above; pairs that could
   still link are decided on their sorted arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_star.llm.components import components
from retail_star.llm.text import lower_words, saved, shingles

PERCENT = 80
BUCKETS = 1 << 20
FLUSH = 1 << 20


def _set_id(hashes: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def _bitmap(hashes: np.ndarray) -> bytes:
    """A bit for each hash, in a power of two of at least two bits a hash."""
    width = max(64, 1 << (2 * len(hashes) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[(hashes % np.uint64(width)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row (doc_id, set_id, n, bits) for each document, then (bucket, n) for buckets crowded with shingles."""
    counts, waiting, size = np.zeros(BUCKETS, np.int64), [], 0

    def count() -> None:
        if waiting:
            np.add(counts, np.bincount((np.concatenate(waiting) % BUCKETS).astype(np.int64), minlength=BUCKETS), out=counts)
            waiting.clear()

    for batch in batches:
        ids, sizes, bits = [], [], []
        for text in batch["text"]:
            hashes = shingles(lower_words(text))
            ids.append(_set_id(hashes))
            sizes.append(len(hashes))
            bits.append(_bitmap(hashes))
            waiting.append(hashes)
            size += len(hashes)
            if size >= FLUSH:
                count()
                size = 0
        yield pd.DataFrame({"doc_id": batch["doc_id"], "set_id": ids, "n": sizes, "bits": bits,
                            "bucket": pd.array([None] * len(ids), "Int64")})
    count()
    crowded = np.flatnonzero(counts > 1 + 4 * counts.mean())
    yield pd.DataFrame({"doc_id": None, "set_id": 0, "n": counts[crowded], "bits": None, "bucket": crowded})


def _prefixes(crowds: np.ndarray, percent: int):
    """Rows (shingle, set_id, n, pos): the first shingles of each set, rarest first.

    A set that shares none of them with another cannot link to it.
    """
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            parts, size = [], 0
            for text in batch["text"]:
                hashes = shingles(lower_words(text))
                n, set_id = len(hashes), _set_id(hashes)
                if not n or set_id in seen:
                    continue
                seen.add(set_id)
                long = n + (-percent * n // 100) + 1
                crowd = crowds[(hashes % BUCKETS).astype(np.int64)]
                first = hashes[np.argsort(crowd, kind="stable")[:long]]
                parts.append((first, np.full(long, set_id), np.full(long, n), np.arange(long)))
                size += long
                if size >= FLUSH:
                    yield _rows(parts)
                    parts, size = [], 0
            if parts:
                yield _rows(parts)

    return emit


def _rows(parts: list[tuple]) -> pd.DataFrame:
    shingle, set_id, n, pos = map(np.concatenate, zip(*parts, strict=True))
    return pd.DataFrame({"shingle": shingle.view(np.int64), "set_id": set_id, "n": n, "pos": pos})


def _arrays(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (set_id, hashes): the sorted array of each text's set."""
    for batch in batches:
        sets = [shingles(lower_words(text)) for text in batch["text"]]
        yield pd.DataFrame({"set_id": [_set_id(x) for x in sets], "hashes": [x.tobytes() for x in sets]})


def _enough(shared: int, a: int, b: int, percent: int) -> bool:
    return 100 * shared >= percent * (a + b - shared)


def _may_link(percent: int):
    @F.pandas_udf("boolean")
    def may_link(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        out = []
        for x, y, n, m in zip(a, b, n_a, n_b, strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            while len(x) != len(y):  # a wider bitmap folds onto a narrower one
                if len(x) < len(y):
                    x, y, n, m = y, x, m, n
                x = x[:len(x) // 2] | x[len(x) // 2:]
            only_x, only_y = int(np.bitwise_count(x & ~y).sum()), int(np.bitwise_count(y & ~x).sum())
            out.append(_enough(min(n - only_x, m - only_y), n, m, percent))
        return pd.Series(out, dtype=bool)

    return may_link


def _do_link(percent: int):
    @F.pandas_udf("boolean")
    def do_link(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            out.append(_enough(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent))
        return pd.Series(out, dtype=bool)

    return do_link


def _links(pairs: DataFrame, members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets link."""
    side = lambda sets, name, *columns: sets.select(
        F.col("set_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))
    sets = members.dropDuplicates(["set_id"])
    near = pairs.join(side(sets, "a", "n", "bits"), "a").join(side(sets, "b", "n", "bits"), "b")
    near = saved(near.where(_may_link(percent)("bits_a", "bits_b", "n_a", "n_b")).select("a", "b"), "near")

    wanted = near.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = saved(members.join(wanted, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id"), "wanted")
    # a bitmap of fixed size over hashed ids spares most other texts the shuffle
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS))
    marked = np.zeros(BUCKETS, bool)
    marked[wanted.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True

    @F.pandas_udf("boolean")
    def is_marked(slots: pd.Series) -> pd.Series:
        return pd.Series(marked[slots.to_numpy(np.int64)])

    picked = texts.where(is_marked(slot))
    arrays = saved(picked.join(wanted, "doc_id", "left_semi").mapInPandas(_arrays, "set_id long, hashes binary"), "arrays")
    exact = near.join(side(arrays, "a", "hashes"), "a").join(side(arrays, "b", "hashes"), "b")
    return saved(exact.where(_do_link(percent)("hashes_a", "hashes_b")).select("a", "b").distinct(), "links")


def _apart(shared: DataFrame, label: str) -> DataFrame:
    """The rows of shingles whose sets carry different labels."""
    mixed = shared.groupBy("shingle").agg(F.min(label).alias("_low"), F.max(label).alias("_high")).where("_low < _high")
    return shared.join(mixed.select("shingle"), "shingle")


def _fits(n_a: Column, n_b: Column, pos_a: Column, pos_b: Column, percent: int) -> Column:
    """Whether two sets can link by size and by what follows their first common shingle."""
    common = F.least(n_a - pos_a, n_b - pos_b)
    return 100 * common >= percent * (n_a + n_b - common)


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The group of every document: doc_id, n_shingles, component_id. Needs doc_id and text.

    ``component_id`` is the smallest doc_id reachable over links, a document's
    own where it has none. A text of fewer than five words is one shingle, its
    whole sequence; a null text or one without words has no shingles and links
    to nothing. Copies need no pairs: equal sets share an id, a 64-bit hash. A
    row without doc_id is a copy or nothing: it joins the group of an equal text.
    """
    texts = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = saved(texts.mapInPandas(_describe, f"doc_id {id_type}, set_id long, n long, bits binary, bucket long"), "described")
    members = described.where("bucket is null").drop("bucket")
    crowds = np.zeros(BUCKETS, np.int64)
    crowded = described.where("bucket is not null").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    crowds[crowded["bucket"].to_numpy(np.int64)] = crowded["n"].to_numpy(np.int64)  # at most BUCKETS rows

    first = texts.select("text").mapInPandas(_prefixes(crowds, percent), "shingle long, set_id long, n int, pos int")
    shared = saved(_apart(saved(first, "prefixes"), "set_id").distinct(), "shared")

    # An original shares all its first shingles with its copies, while theirs hold their own changes.
    central = shared.groupBy("set_id").agg(F.count("*").alias("common"))
    leader = shared.join(central, "set_id").groupBy("shingle").agg(
        F.max(F.struct(F.col("common") / F.col("n"), "set_id", "n", "pos")).alias("leader"))
    led = shared.join(leader, "shingle").where(F.col("set_id") != F.col("leader.set_id"))
    led = led.where(_fits(F.col("n"), F.col("leader.n"), F.col("pos"), F.col("leader.pos"), percent))
    links = _links(led.select(F.col("leader.set_id").alias("a"), F.col("set_id").alias("b")).distinct(), members, texts, percent)
    labels = saved(components(links), "labels")

    labelled = shared.join(labels.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn(
        "label", F.coalesce("component", "set_id"))
    labelled = saved(_apart(labelled.select("shingle", "set_id", "n", "pos", "label"), "label"), "apart")
    # Sets of one band differ by less than the threshold in size, so only neighbouring bands can link.
    # The small addend keeps exact powers of the ratio in their own band.
    band = F.floor(F.log("n") / log(100 / percent) + 1e-9).cast("int")
    # The smaller set of a pair needs even fewer of its shingles.
    leads = F.col("pos") + F.ceil(2 * percent * F.col("n") / (100 + percent)) <= F.col("n")
    side = lambda name: [F.col("set_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("n", "pos", "label"))]
    small = labelled.where(leads).select("shingle", *side("a"), F.explode(F.array(band, band + 1)).alias("band"))
    tiles = small.join(labelled.select("shingle", *side("b"), band.alias("band")), ["shingle", "band"]).where(
        (F.col("label_a") != F.col("label_b")) & (F.col("n_a") <= F.col("n_b"))
        & _fits(F.col("n_a"), F.col("n_b"), F.col("pos_a"), F.col("pos_b"), percent))
    more = _links(tiles.select("a", "b").distinct(), members, texts, percent)

    groups = components(links.union(more)).select(F.col("id").alias("set_id"), "component")
    grouped = members.select("doc_id", "set_id", "n").join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    # written apart, so that the join can divide a very large group among tasks
    names = saved(grouped.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")), "names")
    return grouped.join(names, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
