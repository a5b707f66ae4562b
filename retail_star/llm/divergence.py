"""How far the wording of sources lies apart within a language, priced over shared segment trees.

The terms of a language are dealt into buckets. Within a bucket every source has
a segment tree over the terms, most frequent first, whose leaves are counts.
Subtrees with the same counts are one node, whichever source or position they
stand for; most of them are the empty ones of rare terms. Two trees are then
compared by walking down both at once, and a pair of nodes that comes up many
times is opened and priced once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_star.llm.text import saved

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
UNIT = 10**9  # shares are whole numbers of billionths
BUCKET_ROWS = 50_000  # counts in one bucket of terms, about
FLUSH = 300_000  # distinct terms a task holds before it hands on their counts

# Terms are runs of ASCII letters and non-ASCII characters; every other byte separates.
_SEPARATED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, A-Z lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_SEPARATED).split()


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per group and term: occurrences and documents. The empty term stands for the group itself."""
    counts: dict = defaultdict(Counter)
    documents: dict = defaultdict(Counter)

    def flush() -> pd.DataFrame:
        rows = [(*group, t.decode("utf-8", "replace"), counts[group][t], n) for group, own in documents.items() for t, n in own.items()]
        counts.clear()
        documents.clear()
        return pd.DataFrame(rows, columns=["lang", "source", "term", "count", "documents"])

    for batch in batches:
        for group_and_text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
            group, own = group_and_text[:2], Counter(terms(group_and_text[2]))
            own[b""] = 0
            counts[group].update(own)
            documents[group].update(own.keys())
        if sum(map(len, documents.values())) > FLUSH:
            yield flush()
    yield flush()


def _share(count: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of a term in whole billionths, from 1; exact at any count."""
    wide = lambda c: c.cast("decimal(20,0)")
    return 1 + F.call_function("div", wide(count + SMOOTHING) * F.lit(UNIT).cast("decimal(10,0)"), wide(total + SMOOTHING * kept))


def _shares(counts: np.ndarray, total: int, kept: int) -> np.ndarray:
    """The same as ``_share`` in whole numbers, three digits at a time so that nothing overflows."""
    size, rest, out = total + SMOOTHING * kept, counts + SMOOTHING, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // size, rest % size
    return out + 1


class SharedTrees:
    """Segment trees of equal height over positions 0 to ``width`` - 1, in which equal subtrees are one node.

    Node 0 of every level is the subtree without counts. ``levels`` holds each
    node's two children from the top down, ``leaves`` the counts at the bottom.
    """

    def __init__(self, owner: np.ndarray, position: np.ndarray, count: np.ndarray, owners: int, width: int):
        self.width = width
        self.leaves, node = np.unique(np.append(count, 0), return_inverse=True)
        node = node[:-1]
        self.levels: list[np.ndarray] = []
        for _ in range(max(width - 1, 0).bit_length()):
            span = (int(position.max(initial=0)) >> 1) + 1
            parents, at = np.unique(owner * span + (position >> 1), return_inverse=True)
            children = np.zeros((len(parents) + 1, 2), np.int64)  # the last row makes the empty node
            children[at, position & 1] = node
            nodes, node = np.unique(children, axis=0, return_inverse=True)
            node = node.reshape(-1)[:-1]
            owner, position = parents // span, parents % span
            self.levels.insert(0, nodes)
        self.roots = np.zeros(owners, np.int64)
        self.roots[owner] = node

    def leaf_pairs(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different pairs of counts that two owners have at one position, and how many positions have each."""
        pairs, times = np.array([[self.roots[a], self.roots[b]]]), np.ones(1, np.int64)
        for nodes in self.levels:
            below = nodes[pairs].transpose(0, 2, 1).reshape(-1, 2)
            codes, at = np.unique(below[:, 0] << 32 | below[:, 1], return_inverse=True)
            times = np.bincount(at, np.repeat(times, 2)).astype(np.int64)
            pairs = np.stack([codes >> 32, codes & 0xFFFFFFFF], axis=1)
        x, y = self.leaves[pairs[:, 0]], self.leaves[pairs[:, 1]]
        # positions past the last term are empty in every tree
        times[(x == 0) & (y == 0)] -= (1 << len(self.levels)) - self.width
        return x, y, times


def _compare(bucket: pd.DataFrame) -> pd.DataFrame:
    """Distances of all pairs of a language's sources over one bucket of terms."""
    heads, rows = bucket[bucket["term"] == ""].sort_values("source"), bucket[bucket["term"] != ""]
    names, totals, kept = heads["source"].tolist(), heads["total"].tolist(), int(heads["kept"].iloc[0])
    code, found = pd.factorize(rows["term"])
    usual = np.argsort(-np.bincount(code, rows["count"], len(found)), kind="stable")
    place = np.empty(len(found), np.int64)
    place[usual] = np.arange(len(found))
    distances = np.zeros((len(names), len(names)), np.int64)
    if len(found):
        owner = np.searchsorted(np.array(names, object), rows["source"].to_numpy(object))
        trees = SharedTrees(owner, place[code], rows["count"].to_numpy(np.int64), len(names), len(found))
        for a, b in combinations(range(len(names)), 2):
            x, y, times = trees.leaf_pairs(a, b)
            far = np.abs(_shares(x, totals[a], kept) - _shares(y, totals[b], kept))
            distances[a, b] = distances[b, a] = int((far * times).sum())
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": bucket["lang"].iloc[0], "source": [names[i] for i in a], "item": [names[i] for i in b], "value": distances[a, b]})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms each source overuses.

    Needs text, lang and source; null counts as an empty text. Returns lang,
    source, part, item, value and rank. Part ``pair`` has every other source of the
    language with the summed differences of term shares, in billionths. Part ``term``
    has the ``top`` terms whose share in the source most exceeds that in the language.
    Ranks run from 1 by falling value, then by item.

    Only terms in at least ``min_documents`` rows of a language count. Repeated rows
    count each time; sources without such terms stay, at the smoothed shares.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    partial = texts.mapInPandas(_count, "lang string, source string, term string, count long, documents long")
    # one exchange serves both sums, as all rows of a term come together
    sums = partial.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")
    counted = sums.select("lang", "source", "term", "count", F.sum("count").over(term).alias("lang_count"),
                          F.sum("documents").over(term).alias("documents"))
    counted = saved(counted.where((F.col("term") == "") | (F.col("documents") >= min_documents)).drop("documents"), "terms")

    kept = counted.where("term != ''")
    languages = kept.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.countDistinct("term").alias("kept"), F.count("*").alias("rows"))
    totals = counted.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = saved(totals.join(languages, "lang", "left").fillna(0, ["lang_total", "kept", "rows"]), "groups")

    buckets = F.ceil(F.col("rows") / BUCKET_ROWS).cast("int")
    heads = groups.select("lang", "source", F.lit("").alias("term"), F.lit(0).cast("long").alias("count"), "total", "kept",
                          F.explode(F.sequence(F.lit(0), F.greatest(buckets - 1, F.lit(0)))).alias("bucket"))
    described = kept.join(groups, ["lang", "source"])
    dealt = described.select("lang", "source", "term", "count", "total", "kept",
                             F.pmod(F.xxhash64("term"), F.greatest(buckets, F.lit(1))).cast("int").alias("bucket"))
    distances = heads.unionByName(dealt).groupBy("lang", "bucket").applyInPandas(
        _compare, "lang string, source string, item string, value long")
    pairs = distances.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    excess = _share(F.col("count"), F.col("total"), F.col("kept")) - _share(F.col("lang_count"), F.col("lang_total"), F.col("kept"))
    overused = described.where("count > 0").select("lang", "source", F.col("term").alias("item"), excess.alias("value")).where("value > 0")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(overused, "term").where(F.col("rank") <= top))
