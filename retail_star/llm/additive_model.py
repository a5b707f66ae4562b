"""Text quality from a generalised additive model with pairwise interactions.

Every feature of a text falls into a bin, and the score of the text is the sum
of one table entry per feature and one per chosen pair of features. The tables
are learned by cyclic boosting: in each round every feature in turn gets one
shallow tree, fitted to what the others leave unexplained. They can be read,
plotted and edited, and scoring is nothing but lookups and additions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 20000  # labelled documents that are learned from, at most
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
PAIR_ROUNDS = 50
LEAVES = 4
RATE = 0.15
MIN_ROWS = 5

FEATURES = ("mean_word", "upper", "digits", "symbols", "marks", "stops", "other_scripts",
            "distinct_words", "same_as_previous", "repeated_triples", "repeated_lines", "words_a_line")

_CLASSES = {"upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
            "marks": "!?", "stops": ".,;:"}


def text_features(text: str | None) -> list[float]:
    """FEATURES of a whole text: shares, means and ratios that read alike at any length.

    Null, empty and blank texts give zeros.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, chars = len(words), sum(map(len, words))
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = [seen[np.frombuffer(c.encode(), np.uint8)].sum() / chars for c in _CLASSES.values()]
    lines = [x for x in raw.split(b"\n") if x.strip()]
    triples = max(n - 2, 1)
    return [chars / n, *shares, seen[128:].sum() / chars, len(set(words)) / n ** 0.75, sum(map(eq, words, words[1:])) / n,
            1 - min(len(set(zip(words, words[1:], words[2:], strict=False))), triples) / triples if n > 2 else 0.0,
            1 - len(set(lines)) / len(lines), n / len(lines)]


@dataclass
class AdditiveModel:
    """``edges[f]`` cut feature f into bins; ``tables[f]`` and ``pairs[f, g]`` hold what each bin adds to the log odds."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the better class for every row of features."""
        total = np.full(len(x), self.base)
        for f, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[f], x[:, f])]
        if self.pairs:
            coarse = _bins(x, self.pair_edges)
            for (f, g), table in self.pairs.items():
                total += table[coarse[f], coarse[g]]
        return 1 / (1 + np.exp(-total))


def _cuts(x: np.ndarray, bins: int) -> list[np.ndarray]:
    """Inner quantiles of every feature, without repeats."""
    return [np.unique(np.quantile(c, np.arange(1, bins) / bins)) for c in x.T]


def _bins(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)]


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _shallow_tree(sums: np.ndarray, leaves: int) -> np.ndarray:
    """The step each bin takes: a tree of a few leaves over ordered bins.

    ``sums`` has one row each for gradients, curvatures and numbers of rows.
    """
    run = np.concatenate([np.zeros((3, 1)), np.cumsum(sums, axis=1)], axis=1)
    bounds = [0, sums.shape[1]]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for lo, hi in zip(bounds, bounds[1:], strict=False):
            at = np.arange(lo + 1, hi)
            left, right = run[:, at] - run[:, [lo]], run[:, [hi]] - run[:, at]
            gain = _gain(*left[:2]) + _gain(*right[:2]) - _gain(*(run[:2, hi] - run[:2, lo]))
            gain[np.minimum(left[2], right[2]) < MIN_ROWS] = 0
            if len(at) and gain.max() > best[0]:
                best = (gain.max(), int(at[gain.argmax()]))
        if best[1] is None:
            break
        bounds = sorted([*bounds, best[1]])
    step = np.zeros(sums.shape[1])
    for lo, hi in zip(bounds, bounds[1:], strict=False):
        g, h, _ = run[:, hi] - run[:, lo]
        step[lo:hi] = g / (h + 1.0)
    return step


def _pair_tree(sums: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree of two levels over a pair's grid, one feature first and the other below it, and its gain."""
    best = (np.zeros(sums.shape[1:]), 0.0)
    for turned in (False, True):
        grid = sums.transpose(0, 2, 1) if turned else sums
        for cut in range(1, grid.shape[1]):
            step, gain = np.zeros(grid.shape[1:]), 0.0
            for part in (slice(0, cut), slice(cut, None)):
                below = grid[:, part].sum(axis=1)
                step[part] = leaf = _shallow_tree(below, 2)
                gain += float((leaf * below[0]).sum())
            if gain > best[1]:
                best = (step.T if turned else step, gain)
    return best


def fit(x: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Learn from rows of features and a boolean per row. Without rows every score is one half."""
    n, y = len(x), good.astype(float)
    base = float(np.log((y.sum() + 0.5) / (n - y.sum() + 0.5)))
    if not 0 < y.sum() < n:
        return AdditiveModel(base, [np.empty(0)] * x.shape[1], [np.zeros(1)] * x.shape[1])
    edges, pair_edges = _cuts(x, BINS), _cuts(x, PAIR_BINS)
    model = AdditiveModel(base, edges, [np.zeros(len(e) + 1) for e in edges], pair_edges)
    fine, coarse, total = _bins(x, edges), _bins(x, pair_edges), np.full(n, base)

    def sums(cells: np.ndarray, size: int) -> np.ndarray:
        p = 1 / (1 + np.exp(-total))
        return np.stack([np.bincount(cells, w, size) for w in (y - p, p * (1 - p), None)])

    for _ in range(ROUNDS):
        for f, table in enumerate(model.tables):
            step = RATE * _shallow_tree(sums(fine[f], len(table)), LEAVES)
            table += step
            total += step[fine[f]]

    shape = [len(e) + 1 for e in pair_edges]

    def grid(f: int, g: int) -> np.ndarray:
        return sums(coarse[f] * shape[g] + coarse[g], shape[f] * shape[g]).reshape(3, shape[f], shape[g])

    gains = {(f, g): _pair_tree(grid(f, g))[1] for f in range(len(edges)) for g in range(f)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pairs = {p: np.zeros((shape[p[0]], shape[p[1]])) for p in chosen}
    for _ in range(PAIR_ROUNDS):
        for (f, g), table in model.pairs.items():
            step = RATE * _pair_tree(grid(f, g))[0]
            table += step
            total += step[coarse[f], coarse[g]]
    return model


def _matrix(texts: Iterable[str | None]) -> np.ndarray:
    return np.array([text_features(t) for t in texts], float).reshape(-1, len(FEATURES))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel:
    """Learn what tells documents of quality 1 from those of quality 0.

    Both tables need doc_id, ``docs`` text and ``labels`` quality. At most
    ``sample`` labelled documents are used, those with the smallest hashed ids; only
    their features reach the driver. Null labels and ids count for nothing, and of
    several labels the lowest holds.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).groupBy("doc_id").agg(
        F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "quality", "text")

    def features(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "good": b["quality"] == 1, "features": list(_matrix(b["text"]))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInPandas(features, f"doc_id {id_type}, good boolean, features array<double>").toPandas()
    # a document may stand in the table twice; the order of rows must not change the sums
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
    x = np.stack(rows["features"]) if len(rows) else np.empty((0, len(FEATURES)))
    return fit(x, rows["good"].to_numpy(bool))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Probability, from 0 to 1, that a text is of quality 1; null and empty texts get one too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_matrix(texts)))

    return score(text)
