"""The additive quality model on texts made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_star.llm import additive_model as A


def _texts(n, seed):
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghil", k=draw.randint(2, 9))) for _ in range(400)]
    out = []
    for i in range(n):
        text = [". ".join(" ".join(draw.choices(words, k=9)) for _ in range(draw.randint(1, 12)))]
        if i % 4 == 0:
            text = [" ".join(w + draw.choice("#$%&") for w in text[0].split()), text[0].upper() + "!!", "again and again " * 40][i // 4 % 3:][:1]
        out.append((i, text[0], int(i % 4 > 0)))
    return out


@pytest.fixture(scope="module")
def model(spark):
    rows = _texts(900, 1)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, "no id"), rows[0][:2]], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5, None)], "doc_id long, quality int")
    return A.learn(docs, labels)


def test_separates_texts_it_never_saw(spark, model):
    rows = _texts(400, 2)
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long")
    scored = docs.select(F.col("score").alias("good"), A.quality_score(F.col("text"), model).alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == bool(r.good) for r in scored]) > 0.97


def test_every_text_has_a_score(spark, model):
    odd = [None, "", " \n", "x", "word " * 300_000, "é世 " * 10]
    docs = spark.createDataFrame([(t,) for t in odd], "text string")
    scores = [r[0] for r in docs.select(A.quality_score(F.col("text"), model)).collect()]
    assert len(scores) == len(odd) and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2]
    assert docs.limit(0).select(A.quality_score(F.col("text"), model)).count() == 0


def test_without_labels_or_with_one_kind_of_them(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert A.learn(docs, labels.limit(0)).score(np.zeros((1, len(A.FEATURES)))) == 0.5
    assert A.learn(docs, labels).score(np.zeros((1, len(A.FEATURES)))) > 0.5


def test_pairs_learn_what_single_features_cannot():
    x = np.random.default_rng(1).random((4000, 3))
    good = (x[:, 0] > 0.5) != (x[:, 2] > 0.5)
    model = A.fit(x, good)
    assert (2, 0) in model.pairs and np.mean((model.score(x) > 0.5) == good) > 0.9


def test_score_is_the_sum_of_table_entries():
    x = np.random.default_rng(2).random((500, 2))
    model = A.fit(x, x[:, 0] + x[:, 1] > 1)
    row = x[7]
    total = model.base + sum(t[np.sum(e < v)] for t, e, v in zip(model.tables, model.edges, row, strict=True))
    total += sum(t[np.sum(model.pair_edges[f] < row[f]), np.sum(model.pair_edges[g] < row[g])] for (f, g), t in model.pairs.items())
    assert model.score(x)[7] == pytest.approx(1 / (1 + np.exp(-total)))
