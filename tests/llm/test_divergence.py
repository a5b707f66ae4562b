"""Source divergence against plain counting, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from retail_star.llm import divergence as D

SCHEMA = "text string, lang string, source string, value string, bucket string"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def _plain(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = set()
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= least]
        own = {s: c for (l, s), c in counts.items() if l == lang}

        def share(c, kept=kept):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        shares, whole = {s: share(c) for s, c in own.items()}, share(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum(abs(shares[s][t] - shares[o][t]) for t in kept), o.encode()) for o in own if o != s]
            terms = [(whole[t] - shares[s][t], t.encode()) for t in kept if own[s][t] and shares[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, i.decode(), -v, k + 1) for k, (v, i) in enumerate(items)}
    return out


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdéЖ", k=3)) for _ in range(150)]
    made = [(" ".join(draw.choices(words, [1 / (k + 1) for k in range(150)], k=draw.randint(0, 60))), draw.choice(["en", "fr", None]),
             draw.choice(["a", "b", "B", "é", "", None]), "v", "b") for _ in range(400)]
    odd = [(None, "en", "only null", "v", "b"), ("", "xx", "a", None, None), ("12 34", "xx", "b", "v", "b"), ("\U0001f600 x A1b", "en", "a", "v", "b")]
    return made + odd + made[:20] + [("Abc abc " * 50_000, "en", "a", "v", "b")]


@pytest.mark.parametrize("bucket_rows", [D.BUCKET_ROWS, 100])
def test_equals_plain_counting(spark, rows, monkeypatch, bucket_rows):
    monkeypatch.setattr(D, "BUCKET_ROWS", bucket_rows)
    got = [tuple(r) for r in D.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(4), 8, 6).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(rows, 8, 6)


def test_no_documents(spark):
    assert D.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_subtrees_are_one_node():
    owner, place = np.repeat([0, 1, 2], 8), np.tile(np.arange(8), 3)
    trees = D.SharedTrees(owner, place, np.array([1, 2] * 8 + [3] * 8), 3, 8)
    assert trees.roots[0] == trees.roots[1] != trees.roots[2]
    assert [len(nodes) for nodes in trees.levels] == [3, 3, 3]  # the empty node and two others
    x, y, times = trees.leaf_pairs(0, 2)
    assert {(a, b, n) for a, b, n in zip(x.tolist(), y.tolist(), times.tolist(), strict=True) if n} == {(1, 3, 4), (2, 3, 4)}


def test_shares_stay_exact_at_large_counts():
    counts = np.array([0, 10**14, 3 * 10**14 + 7])
    assert D._shares(counts, 4 * 10**14, 3).tolist() == [1 + 10**9 * (int(c) + 5) // (4 * 10**14 + 15) for c in counts]
