"""Language-model scores from Brown classes: class bigrams and word emissions.

Exchange clustering assigns words to classes so that the class of a word tells
most about the class of the next. The probability of a word is then that of its
class after the class before it, times that of the word within its class, mixed
with the word's plain frequency.

Every word of the training documents chooses its own class, by how often it
follows and precedes each class. Frequent words choose in several rounds and
are looked up in each task; the many rarer ones then choose among the settled
classes, and stay in a table with their counts. No rarer word holds more than a
small share of all tokens, so their joins have no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_star.llm.text import ascii_lower, lower_words, saved, words

KNOWN_WORDS = 50000  # the most words that travel to every task; fits the two bytes of a unit
CLASSES = 32
ROUNDS = 5
CLASS_SHARE = 0.95
FLUSH = 1 << 22


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that is not learned from; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 1, F.lit(False))


@dataclass
class Vocabulary:
    """Frequent words as units 1, 2, ...; unit 0 is the end of a text, the last unit any rarer word."""

    index: dict[bytes, int]
    logs: np.ndarray

    @property
    def rarer(self) -> int:
        return len(self.index) + 1


def _vocabulary(counts: DataFrame, end_log: float) -> Vocabulary:
    """The most frequent words, at most KNOWN_WORDS."""
    # Counts fall into a few hundred steps; the top steps that together hold few enough words are read whole.
    step = F.floor(F.log2("c") * 32)
    steps = sorted(((r.step, r["count"]) for r in counts.groupBy(step.alias("step")).count().collect()), reverse=True)
    held, lowest = 0, float("inf")
    for at, n in steps:
        held += n
        if held > KNOWN_WORDS:
            break
        lowest = at
    top = counts.where(step >= lowest).toPandas().sort_values(["c", "word"], ascending=[False, True])
    logs = np.log10(top["c"].to_numpy(np.int64) + 0.5)
    index = {w.encode("utf-8", "surrogatepass"): i for i, w in enumerate(top["word"], 1)}
    return Vocabulary(index, np.concatenate([[end_log], logs, [0.0]]))


def _encode(vocabulary):
    """Rows with the text as unit numbers, the summed log counts of frequent words, and hashes of the others."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = vocabulary.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tokens = lower_words(text)
                units = np.zeros(len(tokens) + 1, np.uint16)
                units[:-1] = [v.index.get(w, v.rarer) for w in tokens]
                rare = [tokens[i] for i in np.flatnonzero(units == v.rarer)]
                hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in rare), np.uint64, len(rare)).view(np.int64)
                rows.append((units.tobytes(), float(v.logs[units].sum()), len(units) - len(rare), hashes))
            part = pd.DataFrame(rows, columns=["units", "log_counts", "n_common", "rare"])
            yield pd.concat([batch[["doc_id", "held_out"]].reset_index(drop=True), part], axis=1)

    return encode


def _context_counts(classes: np.ndarray):
    """How often each unit follows (c0, c1, ...) and precedes (c32, ...) each class; rarer neighbours have none yet."""
    width = CLASSES + 1
    size = len(classes) * width

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, waiting, held = np.zeros((2, size), np.int64), [], 0

        def flush() -> None:
            if waiting:
                # every text starts after the end of another, so one long sequence has just the right neighbours
                units = np.concatenate([np.zeros(1, np.int64), *waiting])
                total[0] += np.bincount(units[1:] * width + classes[units[:-1]], minlength=size)
                total[1] += np.bincount(units[:-1] * width + classes[units[1:]], minlength=size)
                waiting.clear()

        for batch in batches:
            for units in batch["units"]:
                waiting.append(np.frombuffer(units, np.uint16).astype(np.int64))
                held += len(waiting[-1])
                if held >= FLUSH:
                    flush()
                    held = 0
        flush()
        both = np.concatenate(total.reshape(2, len(classes), width)[:, :, :CLASSES], axis=1)
        seen = np.flatnonzero(both[:-1].any(axis=1))
        for part in np.array_split(seen, len(seen) // 10000 + 1):
            yield pd.DataFrame(both[part], columns=[f"c{i}" for i in range(2 * CLASSES)]).assign(unit=part)

    return count


def _contexts(training: DataFrame, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts (unit, class before) and (unit, class after) over all training texts; of bounded size."""
    names = [f"c{i}" for i in range(2 * CLASSES)]
    schema = ", ".join(f"{c} long" for c in [*names, "unit"])
    # every task returns counts of all units, so few long tasks move less than many short ones
    held = training.select("units").coalesce(2 * training.sparkSession.sparkContext.defaultParallelism)
    summed = held.mapInPandas(_context_counts(classes), schema).groupBy("unit").agg(*(F.sum(c).alias(c) for c in names)).toArrow()
    both = np.zeros((len(classes), 2 * CLASSES))
    both[summed["unit"].to_numpy()] = np.stack([summed[c].to_numpy() for c in names], axis=1)
    return both[:, :CLASSES], both[:, CLASSES:]


def _transitions(before: np.ndarray, classes: np.ndarray) -> np.ndarray:
    moves = np.zeros((CLASSES, CLASSES))
    np.add.at(moves.T, classes[:-1], before[:-1])
    return moves


def exchange(before: np.ndarray, after: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """One round: each unit but the last, most frequent first, leaves its class for the one it fits best."""
    classes, moves = classes.copy(), _transitions(before, classes)
    logs = np.log(np.maximum(moves, 0.01))
    n_before, n_after = before.sum(axis=1), after.sum(axis=1)

    def shift(u: int, c: int, sign: int) -> None:
        moves[:, c] += sign * before[u]
        moves[c] += sign * after[u]
        logs[:, c] = np.log(np.maximum(moves[:, c], 0.01))
        logs[c] = np.log(np.maximum(moves[c], 0.01))

    for u in np.argsort(-n_before[:-1], kind="stable"):
        if n_before[u] + n_after[u]:
            shift(u, classes[u], -1)
            into, out = np.log(np.maximum(moves.sum(axis=0), 0.01)), np.log(np.maximum(moves.sum(axis=1), 0.01))
            classes[u] = np.argmax(before[u] @ logs + logs @ after[u] - n_before[u] * into - n_after[u] * out)
            shift(u, classes[u], 1)
    return classes


def _choose(training: DataFrame, classes: np.ndarray, moves: np.ndarray) -> DataFrame:
    """The class that each rarer word fits best, and the word's count: (hash, class, c)."""
    moves = moves + 0.01
    follows, precedes = np.log(moves / moves.sum(axis=0)), np.log(moves / moves.sum(axis=1, keepdims=True)).T
    # whole numbers, so that sums do not depend on the order of rows
    follows, precedes = (np.rint(1e6 * np.vstack([f, np.zeros(CLASSES)])).astype(np.int64) for f in (follows, precedes))
    fits = (follows[:, None] + precedes[None]).reshape(-1, CLASSES)
    table = training.sparkSession.createDataFrame([(i, f.tolist()) for i, f in enumerate(fits)], "context int, fit array<long>")
    rarer = len(classes) - 1

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # before the first word of a text stands the end of another, which is also this one's last unit
            path = np.concatenate([np.zeros(1, np.uint16), *(np.frombuffer(u, np.uint16) for u in batch["units"])])
            at = np.flatnonzero(path == rarer)
            yield pd.DataFrame({"hash": np.concatenate(batch["rare"].to_list()), "context": classes[path[at - 1]] * (CLASSES + 1) + classes[path[at + 1]]})

    found = training.where(F.size("rare") > 0).select("units", "rare").mapInPandas(contexts, "hash long, context int")
    # tokens are smaller than partial sums of their fits, and few of them share a word
    found = found.repartition("hash").join(F.broadcast(table), "context").groupBy("hash").agg(
        F.count("*").alias("c"), F.array(*(F.sum(F.col("fit")[i]) for i in range(CLASSES))).alias("fit"))
    return found.select("hash", (F.array_position("fit", F.array_max("fit")) - 1).cast("int").alias("class"), "c")


def _moves(paths: DataFrame, column: str, kind: type, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other one, from texts whose tokens are indexes into ``classes``."""
    width = CLASSES + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width * width, np.int64)
        for batch in batches:
            for path in batch[column]:
                path = classes[np.frombuffer(path, kind)]
                total += np.bincount(np.roll(path, 1) * width + path, minlength=len(total))
        yield pd.DataFrame({"move": np.arange(len(total)), "n": total})

    moves = np.zeros(width * width)
    for r in paths.select(column).mapInPandas(count, "move int, n long").groupBy("move").agg(F.sum("n").alias("n")).collect():
        moves[r.move] = r.n
    return moves.reshape(width, width)[:-1, :-1]


def score(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text, learned from those that are not held out. Needs doc_id and text.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (word
    frequencies alone), score (the class model) and perplexity. A text's end is a
    token, so a null or empty text has one. A word that no training document
    holds counts as one of the class that most often comes next. Without training
    documents all words are equally unknown.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", held_out().alias("held_out"))
    tokens = texts.where(~F.col("held_out")).select(F.explode(words(ascii_lower(F.col("text")))).alias("word"))
    counts = saved(tokens.groupBy("word").agg(F.count("*").alias("c")), "words")
    ends = texts.where(~F.col("held_out")).count()
    size = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    n, v = size.n + ends, size.v + (ends > 0)
    floor = n + 0.5 * (v + 1)

    vocabulary = _vocabulary(counts, float(np.log10(ends + 0.5)))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    encoded = saved(texts.mapInPandas(
        _encode(spark.sparkContext.broadcast(vocabulary)),
        f"doc_id {id_type}, held_out boolean, units binary, log_counts double, n_common long, rare array<long>",
    ).withColumn("row", F.monotonically_increasing_id()), "encoded")
    training = encoded.where(~F.col("held_out"))

    classes = np.arange(vocabulary.rarer + 1) % CLASSES
    classes[-1] = CLASSES
    for _ in range(ROUNDS):
        before, after = _contexts(training, classes)
        classes = exchange(before, after, classes)
    chosen = saved(_choose(training, classes, _moves(training, "units", np.uint16, classes)), "classes")
    kinds = np.bincount(classes[:-1], minlength=CLASSES)
    for r in chosen.groupBy("class").count().collect():
        kinds[r["class"]] += r["count"]

    rare = encoded.select("row", F.posexplode("rare").alias("at", "hash")).join(chosen, "hash", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("c").alias("n_rare"),
        F.array_sort(F.collect_list(F.struct("at", F.coalesce("class", F.lit(CLASSES)).alias("class"))))["class"].alias("rare_classes"))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = []
            for units, own in zip(batch["units"], batch["rare_classes"]):
                units = np.frombuffer(units, np.uint16)
                path = classes[units].astype(np.uint8)
                if own is not None:
                    path[units == len(classes) - 1] = own
                paths.append(path.tobytes())
            yield batch.drop(columns=["units", "rare_classes"]).assign(path=paths)

    common = F.col("n_common") - F.lit(int(ends == 0))
    joined = encoded.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "units", "rare_classes", (common + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))).alias("logs"))
    paths = saved(joined.mapInPandas(fill, f"doc_id {id_type}, held_out boolean, n_known long, logs double, path binary"), "paths")

    moves = _moves(paths.where(~F.col("held_out")), "path", np.uint8, np.arange(CLASSES + 1))
    # a class emits its words by count, with half a count for each and for an unseen one
    emitted = moves.sum(axis=0) + 0.5 * kinds + 0.5
    moves += 0.5
    next_class = moves.argmax(axis=1)
    step = np.log10(CLASS_SHARE * moves / moves.sum(axis=1, keepdims=True) / emitted + (1 - CLASS_SHARE) / floor)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for path in batch["path"]:
                path = np.frombuffer(path, np.uint8).copy()
                for i in np.flatnonzero(path == CLASSES):
                    path[i] = next_class[path[i - 1]]
                found.append(float(step[np.roll(path, 1), path].sum()))
            yield batch.drop(columns="path").assign(steps=found, n_tokens=[len(p) for p in batch["path"]])

    walked = paths.mapInPandas(walk, f"doc_id {id_type}, held_out boolean, n_known long, logs double, steps double, n_tokens long")
    return walked.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(floor))).alias("base_score"),
        (F.col("logs") + F.col("steps")).alias("score"),
    ).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
