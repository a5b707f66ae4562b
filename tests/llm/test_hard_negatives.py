"""Hard-negative mining against a plain sort of all scores, on vectors made up for the test."""

import numpy as np
import pytest

from retail_star.llm import hard_negatives as H

SCHEMA = "id long, label int, vector array<double>, anchor boolean, rank string"


def _plain(rows, positives=5, negatives=10):
    usable = {(i, l, tuple(np.floor(256 * np.array(v)).astype(int)), bool(a)) for i, l, v, a, _ in rows
              if i is not None and l is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2], strict=False))
    out = set()
    for a in (r for r in usable if r[3]):
        near = sorted(usable, key=lambda r: (-score(a, r), r[0]))
        for p in [r for r in near if r[1] == a[1] and r[0] != a[0]][:positives]:
            s = score(a, p)
            fits = [r for r in near if r[1] != a[1] and 30 * s <= 100 * score(a, r) <= 90 * s][:negatives]
            out |= {(a[0], p[0], k + 1, n[0], s, score(a, n)) for k, n in enumerate(fits)}
    return out


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    made = [(i, int(i % 4), (centres[i % 6] + draw.normal(size=8) * 0.3).tolist(), i % 25 == 0, "x") for i in range(600)]
    common = [(1000 + i, i % 3, [0.5] * 8, i == 0, "x") for i in range(120)]
    odd = [(2000, None, [1.0] * 8, True, "x"), (2001, 1, None, True, "x"), (2002, 1, [1.0, None], True, "x"), (None, 1, [1.0] * 8, True, "x"),
           (2003, 1, [float("nan")] * 8, True, "x"), (2004, 1, [float("inf")] * 8, False, "x"), (2005, 2, [0.0] * 8, True, "x"),
           (2006, 2, [], None, None), (2007, 2, [1.0, 0.5], True, "x"), (2008, 9, [1.0] * 8, True, "x")]
    return made + common + odd + made[:30]


def test_equals_a_plain_search(spark, rows):
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(rows)


def test_many_blocks_and_groups_of_anchors(spark, rows, monkeypatch):
    monkeypatch.setattr(H, "BLOCK_ROWS", 16)
    monkeypatch.setattr(H, "BLOCKS_PER_FILE", 2)
    monkeypatch.setattr(H, "GROUP_ANCHORS", 8)
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), positives=2, negatives=3)
    assert {tuple(r) for r in found.collect()} == _plain(rows, 2, 3)


def test_anchors_only_in_the_last_blocks(spark, monkeypatch):
    monkeypatch.setattr(H, "BLOCK_ROWS", 4)
    some = [(i, i % 2, [float(i), 1.0], i == 39, "x") for i in range(40)]
    assert {tuple(r) for r in H.hard_negatives(spark.createDataFrame(some, SCHEMA)).collect()} == _plain(some)


def test_no_rows_or_no_anchors(spark, rows):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert H.hard_negatives(spark.createDataFrame([(1, 1, [1.0], False, "x")], SCHEMA)).count() == 0


def test_the_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    path = cells[np.argsort(H.hilbert(cells, 3))]
    assert len(np.unique(H.hilbert(cells, 3))) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_boxes_out_of_reach_are_left_out():
    one = np.array([[100, 0]])
    search = H.Search(np.array([1]), np.array([0]), one, np.array([[5000]]), np.array([[9000]]), False, 10)
    low, high = np.array([[60.0, -9], [95, 0], [0, 0], [40, 0]]), np.array([[70.0, 9], [99, 5], [40, 5], [99, 1]])
    assert search.reach(low, high).tolist() == [[True, False, False, True]]


def test_stretches_cover_what_is_wanted(monkeypatch):
    numbers = [0, 1, 2, 10, 11, 12, 20, 21]
    assert H._stretches({1, 2, 20}, numbers) == [(1, 2), (20, 20)]
    monkeypatch.setattr(H, "RANGES", 2)
    assert H._stretches({0, 2, 20, 21}, numbers) == [(0, 2), (20, 21)]
    assert H._stretches(set(), numbers) == []


def test_large_components_stay_exact():
    big = np.array([[1 << 26, 3]], np.int32)
    search = H.Search(np.array([1]), np.array([0]), big, np.array([[H.LEAST]]), np.array([[-H.LEAST]]), False, 2)
    found = H.Found(search)
    found.read(np.array([0]), np.array([7, 8]), np.array([1, 1]), np.array([[1 << 26, 1], [1 << 26, 2]], np.int32))
    assert found.rows.tolist() == [[0, 0], [(1 << 52) + 6, (1 << 52) + 3], [8, 7]]
