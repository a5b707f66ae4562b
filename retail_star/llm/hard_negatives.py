"""Hard negatives: rows of another label that lie almost as close to an anchor as its own kind.

All vectors are written in blocks along a Hilbert curve, so that a block covers a
small box of the space. Each block's smallest and largest value per dimension
bound the score of any row in it. Only blocks that may still hold one of the best
rows of some anchor are read. Anchors are a stated query set; they pass over the
blocks in groups of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_star.session import work_path

SCALE = 256  # a component x is compared as floor(SCALE * x)
LARGEST = 1 << 26  # components are held to this size, so that scores fit a long
BLOCK_ROWS = 2048
BLOCKS_PER_FILE = 16
GROUP_ANCHORS = 4096
TILE = 256  # anchors scored against a block at once
CURVE_DIMENSIONS = 16
CURVE_BITS = 4
RANGES = 64  # stretches of blocks that one filter names
LEAST = -(1 << 62)

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_BLOCK = "number long, rows int, anchors int, low array<long>, high array<long>, ids binary, labels binary, is_anchor binary, vectors binary"


def _matrix(vectors: Iterable, width: int) -> np.ndarray:
    """Whole-number components; a shorter vector counts as zero in the dimensions it lacks."""
    out = np.zeros((len(vectors), width), np.int32)
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = np.clip(np.floor(SCALE * np.asarray(v, float)), -LARGEST, LARGEST)
    return out


def hilbert(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Position along the Hilbert curve of points whose coordinates are whole numbers below ``2 ** bits``.

    Reflections and exchanges of axes are undone from the coarsest bit down; the
    Gray code of what remains, read bit by bit across the axes, is the position.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in (1 << np.arange(bits - 1, 0, -1)):
        for axis in x:
            upper, low = (axis & bit) != 0, bit - 1
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for bit in (1 << np.arange(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= turn
    place = np.zeros(x.shape[1], np.uint64)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            place = place << np.uint64(1) | (axis >> b & 1).astype(np.uint64)
    return (place ^ np.uint64(1 << 63)).view(np.int64)  # signed order equals unsigned order


def _write_blocks(rows: DataFrame, width: int) -> DataFrame:
    """Save the rows in blocks along the curve through the dimensions in which anchors vary most."""
    spread = rows.where("anchor").select(F.posexplode("vector").alias("d", "x")).groupBy("d").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd")).orderBy(F.desc("sd"), "d").limit(CURVE_DIMENSIONS).toPandas()
    axes, middle = spread["d"].to_numpy(), SCALE * spread["mean"].to_numpy()
    step = np.maximum(SCALE * spread["sd"].to_numpy(), 1) * 4 / (1 << CURVE_BITS)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            vectors = _matrix(b["vector"], width)
            cells = np.clip((vectors[:, axes] - middle) / step + (1 << CURVE_BITS - 1), 0, (1 << CURVE_BITS) - 1)
            yield b.drop(columns="vector").assign(place=hilbert(cells), vector=[v.tobytes() for v in vectors])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = None, 0
        for b in batches:
            held = b if held is None else pd.concat([held, b])
            # copies of a row are neighbours, as their vectors and ids are equal
            held = held.drop_duplicates(["id", "label", "vector"])
            while len(held) > BLOCK_ROWS:
                yield block(held[:BLOCK_ROWS], count)
                held, count = held[BLOCK_ROWS:], count + 1
        if held is not None and len(held):
            yield block(held, count)

    def block(b: pd.DataFrame, count: int) -> pd.DataFrame:
        b = b.sort_values("id")
        vectors = np.frombuffer(b"".join(b["vector"]), np.int32).reshape(-1, width)
        packed = [b[c].to_numpy(t).tobytes() for c, t in (("id", np.int64), ("label", np.int64), ("anchor", bool))]
        return pd.DataFrame([[(int(b["part"].iloc[0]) << 32) + count, len(b), int(b["anchor"].sum()), vectors.min(axis=0).astype(np.int64),
                              vectors.max(axis=0).astype(np.int64), *packed, vectors.tobytes()]], columns=[c.split()[0] for c in _BLOCK.split(", ")])

    placed = rows.mapInPandas(place, "id long, label long, anchor boolean, place long, vector binary")
    ordered = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").withColumn("part", F.spark_partition_id())
    path = work_path(rows.sparkSession, "vector_blocks")
    ordered.mapInPandas(pack, _BLOCK).write.option("maxRecordsPerFile", BLOCKS_PER_FILE).parquet(path)
    return rows.sparkSession.read.schema(_BLOCK).parquet(path)


@dataclass
class Search:
    """What each anchor looks for: per window the ``k`` best rows with a score from ``low`` to ``high``.

    ``low`` and ``high`` have a row per anchor and a column per window.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int

    def reach(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which anchors may have a result in each box of vectors, by interval arithmetic: anchors x boxes."""
        up, down = np.maximum(self.vectors, 0).astype(float), np.minimum(self.vectors, 0).astype(float)
        best, worst = up @ high.T + down @ low.T, up @ low.T + down @ high.T
        # doubles hold these sums exactly below 2 ** 53; the slack covers larger ones
        slack = np.maximum(np.abs(best), np.abs(worst)) * 1e-12
        return (best + slack >= self.low.min(axis=1)[:, None]) & (worst - slack <= self.high.max(axis=1)[:, None])


class Found:
    """The best rows so far of every window, as rows of (window, score, id)."""

    def __init__(self, search: Search):
        self.search, self.low = search, search.low.copy()
        self.rows = np.empty((3, 0), np.int64)

    def read(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Score the named anchors against a block."""
        s, width = self.search, self.low.shape[1]
        size = np.linalg.norm(s.vectors.astype(float), axis=1).max(initial=0) * np.linalg.norm(vectors.astype(float), axis=1).max(initial=0)
        exact = np.float32 if size < 1 << 24 else np.float64 if size < 1 << 53 else np.int64  # holds every partial sum
        block = vectors.T.astype(exact)
        for start in range(0, len(anchors), TILE):
            some = anchors[start:start + TILE]
            scores = s.vectors[some].astype(exact) @ block
            fits = (s.labels[some, None] == labels) == s.same_label
            if s.same_label:
                fits &= s.ids[some, None] != ids
            new = []
            for w in range(width):
                hit = fits & (scores >= self.low[some, w, None]) & (scores <= s.high[some, w, None])
                if hit.sum() > 4 * s.k * len(some) and len(ids) > s.k:
                    best = np.partition(np.where(hit, scores, LEAST), len(ids) - s.k, axis=1)[:, len(ids) - s.k]
                    hit &= scores >= best[:, None]
                a, b = np.nonzero(hit)
                new.append(np.stack([some[a] * width + w, scores[a, b].astype(np.int64), ids[b]]))
            self._keep_best(np.concatenate(new, axis=1))

    def _keep_best(self, new: np.ndarray) -> None:
        if not new.shape[1]:
            return
        rows = np.concatenate([self.rows, new], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], rows[0])
        rank = np.arange(rows.shape[1]) - first
        self.rows = rows[:, rank < self.search.k]
        last = rows[:, rank == self.search.k - 1]
        self.low.reshape(-1)[last[0]] = np.maximum(self.low.reshape(-1)[last[0]], last[1])


def _unpack(b) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return (np.frombuffer(b.ids, np.int64), np.frombuffer(b.labels, np.int64), np.frombuffer(b.is_anchor, bool),
            np.frombuffer(b.vectors, np.int32).reshape(b.rows, -1))


def _stretches(wanted: set[int], numbers: list[int]) -> list[tuple[int, int]]:
    """First and last number of at most RANGES runs of blocks that cover the wanted ones."""
    at = [i for i, n in enumerate(numbers) if n in wanted]
    gaps = sorted((i for i in range(1, len(at)) if at[i] > at[i - 1] + 1), key=lambda i: at[i - 1] - at[i])
    cuts = [0, *sorted(gaps[:RANGES - 1]), len(at)]
    return [(numbers[at[a]], numbers[at[b - 1]]) for a, b in zip(cuts, cuts[1:], strict=False) if b > a]


def _best(blocks: DataFrame, numbers: list[int], search: Search) -> DataFrame:
    """The ``k`` best rows of every window over all blocks: window, rank, score, id."""
    spark = blocks.sparkSession
    # the anchors themselves are rows like all others, so what they offer each other bounds the best from below
    start = Found(search)
    start.read(np.arange(len(search.ids)), search.ids, search.labels, search.vectors)
    shared = spark.sparkContext.broadcast(replace(search, low=start.low))

    def needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            reach = shared.value.reach(np.stack(b["low"]).astype(float), np.stack(b["high"]).astype(float))
            yield b.loc[reach.any(axis=0), ["number"]]

    wanted = {r.number for r in blocks.select("number", "low", "high").mapInPandas(needed, "number long").collect()}
    within = F.lit(False)
    for first, last in _stretches(wanted, numbers):
        within = within | F.col("number").between(first, last)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Found(shared.value)
        for batch in batches:
            for b in batch.itertuples():
                reach = replace(shared.value, low=found.low).reach(np.array([b.low], float), np.array([b.high], float))
                ids, labels, _, vectors = _unpack(b)
                found.read(np.flatnonzero(reach[:, 0]), ids, labels, vectors)
        yield pd.DataFrame(dict(zip(("window", "score", "id"), found.rows, strict=True)))

    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    tops = blocks.where(within).mapInPandas(read, "window long, score long, id long")
    return tops.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.k)


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for b in batch.itertuples():
            ids, labels, chosen, vectors = _unpack(b)
            yield pd.DataFrame({"id": ids[chosen], "label": labels[chosen], "vector": [v.tobytes() for v in vectors[chosen]]})


def hard_negatives(rows: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its nearest positives, the nearest rows of other labels in a score window.

    ``rows`` needs id, label, vector and the boolean anchor. A score is the inner product of
    the vectors in whole numbers; higher scores come first, then smaller ids. An
    anchor's positives are its first other rows of the same label. A negative's score
    lies between ``low`` and ``high`` per cent of the positive's; a positive with a score
    below zero has none. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows with a null id, label or vector, or with a component that is null or not
    finite, take no part. Rows equal in id, label and vector count once. A null anchor is false.
    """
    spark = rows.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("id").cast("long"), F.col("label").cast("long"), F.coalesce("anchor", F.lit(False)).alias("anchor"),
        F.col("vector").cast("array<double>"))
    width = usable.agg(F.max(F.size("vector"))).first()[0] if not usable.where("anchor").isEmpty() else None
    path = work_path(spark, "hard_negatives")
    spark.createDataFrame([], RESULT).write.parquet(path)
    if not width:
        return spark.read.schema(RESULT).parquet(path)

    blocks = _write_blocks(usable, width)
    sizes = sorted((r.number, r.anchors) for r in blocks.select("number", "anchors").collect())
    numbers, groups, held = [n for n, _ in sizes], [], 0
    for number, count in sizes:
        if not groups or held + count > GROUP_ANCHORS:
            groups.append([number, number])
            held = 0
        groups[-1][1], held = number, held + count

    for first, last in groups:
        chosen = blocks.where(F.col("number").between(first, last) & (F.col("anchors") > 0))
        a = chosen.mapInPandas(_anchors, "id long, label long, vector binary").toPandas()
        if a.empty:
            continue
        vectors = np.frombuffer(b"".join(a["vector"]), np.int32).reshape(-1, width)
        every = np.full((len(a), 1), -LEAST)
        search = Search(a["id"].to_numpy(), a["label"].to_numpy(), vectors, -every, every, True, positives)
        near = _best(blocks, numbers, search).toPandas()

        ids, scores = np.zeros((2, len(a), positives), np.int64)
        scores -= 1  # stands for a positive that does not exist, and matches nothing as scores below zero do
        cell = near["window"].to_numpy(), near["rank"].to_numpy() - 1
        ids[cell], scores[cell] = near["id"], near["score"]
        floor, ceiling = -(-low * scores // 100), high * scores // 100
        floor[scores < 0], ceiling[scores < 0] = -LEAST, LEAST
        found = _best(blocks, numbers, replace(search, low=floor, high=ceiling, same_label=False, k=negatives))
        windows = spark.createDataFrame(pd.DataFrame({
            "window": np.arange(ids.size), "anchor_id": np.repeat(search.ids, positives), "positive_id": ids.ravel(), "positive_score": scores.ravel()}))
        # one row per window of this group of anchors: of bounded size
        found.join(F.broadcast(windows), "window").select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path)
