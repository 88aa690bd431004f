import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitlens.llm import negatives
from visitlens.llm.negatives import hard_negatives
from visitlens.llm.whitening import whiten

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label int, row string, n int, x string, key string"


def table(spark, rows):
    """Vectors with columns whose names the operators also use."""
    return spark.createDataFrame([(i, v, y, "r", 1, "x", "k") for i, v, y in rows], SCHEMA)


def units(vector):
    """Whole numbers of a vector; None if it takes no part."""
    if vector is None or any(c is None or not math.isfinite(c) for c in vector):
        return None
    return [math.floor(256 * float(np.float32(c))) for c in vector]


@pytest.fixture(scope="module")
def vectors():
    """Made up for the tests: four directions of different spread, copies, ties and faulty rows."""
    rng = random.Random(3)
    spread = [1, 0.5, 0.25, 0.12, 0.05, 0.02]
    rows = [(i, [round(rng.gauss(0.1, s), 2) for s in spread], rng.randrange(3)) for i in range(240)]
    rows += [(300 + i, rows[5][1], i % 3) for i in range(60)]
    return rows + [(400, None, 1), (401, [0.1, None, 0.0, 0.0, 0.0, 0.0], 1), (402, [NAN] * 6, 2), (403, [INF] * 6, 2),
                   (None, rows[7][1], 1), (404, rows[8][1], None), (7, rows[7][1], rows[7][2])]


def test_whitening_same_as_exact_covariance(spark, vectors):
    got = whiten(table(spark, vectors).repartition(3)).collect()
    whole = [(i, units(v)) for i, v, _ in vectors if units(v) is not None]
    fit = list({tuple(x) for _, x in whole})
    n, dims = len(fit), range(6)
    sums = [sum(x[d] for x in fit) for d in dims]
    centred = [[Fraction(n * x[d] - sums[d], n) for d in dims] for x in fit]
    cov = np.array([[float(sum(c[a] * c[b] for c in centred) / n) for a in dims] for b in dims])
    values, axes = np.linalg.eigh(cov)
    assert len(got) == 4 * len(whole)
    by_id = {}
    for r in got:
        by_id.setdefault((r.row.vec_id, r.component), r)
        assert r.n == n and r.identity_error < 1e-9 and r.row.x == "x"
    for i, x in whole:
        for k in range(1, 5):
            r = by_id[i, k]
            assert r.deviation == sum((n * x[d] - sums[d]) ** 2 for d in dims)
            assert r.explained == pytest.approx(values[-k] / np.trace(cov), rel=1e-9)
            want = sum(axes[d, -k] * (x[d] - sums[d] / n) for d in dims) / values[-k] ** 0.5
            assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-8)
    distinct = {tuple(x): i for i, x in whole}.values()
    scores = np.array([[by_id[i, k].whitened for k in range(1, 5)] for i in distinct])
    assert np.abs(np.cov(scores.T, bias=True) - np.eye(4)).max() < 1e-8


def test_whitening_of_large_numbers_stays_exact(spark):
    rows = [(i, [float(i % 5) * 2**21, float(i % 3) * 2**20], 0) for i in range(15)]
    got = whiten(table(spark, rows)).where("component = 1").collect()
    xs = [(256 * a, 256 * b) for _, (a, b), _ in rows]
    total = [sum(c) for c in zip(*xs)]
    want = {i: int(sum((15 * c - t) ** 2 for c, t in zip(x, total))) for i, x in enumerate(xs)}
    assert {r.row.vec_id: int(r.deviation) for r in got} == want


def test_whitening_without_variance(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [(1, [0.5, 1.0], 0), (2, [0.5, 1.0], 0), (3, None, 0)])).count() == 0
    short = whiten(table(spark, [(1, [0.5, 1.0], 0), (2, [], 0), (3, [0.25], 0)])).collect()
    assert {(r.row.vec_id, r.component) for r in short} == {(i, k) for i in (1, 2, 3) for k in (1, 2)}


def plain_negatives(rows, is_anchor):
    """Every anchor's rows sorted whole."""
    used = {(i, y, tuple(units(v))) for i, v, y in rows if None not in (i, y) and units(v) is not None}
    found = []
    for anchor, label, a in used:
        if not is_anchor(anchor):
            continue
        others = sorted((-sum(p * q for p, q in zip(a, x)), i, y) for i, y, x in used if i != anchor)
        for s, i, _ in [o for o in others if o[2] == label][:5]:
            below = [(t, j) for t, j, y in others if y != label and 80 * -s <= 100 * -t <= 100 * -s][:5]
            found += [(anchor, i, k, j, -s, -t) for k, (t, j) in enumerate(below, 1)]
    return sorted(found)


def test_negatives_same_as_whole_sort(spark, vectors, monkeypatch):
    want = plain_negatives(vectors, lambda i: i % 20 == 0)
    assert len(want) > 100
    df = table(spark, vectors).repartition(4)
    for rows, anchors, part in ((1 << 14, 1 << 12, 1 << 8), (50, 6, 4)):
        for name, size in (("ROWS", rows), ("ANCHORS", anchors), ("SLICE", part)):
            monkeypatch.setattr(negatives, name, size)
        assert sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 20 == 0).collect())) == want


def test_negatives_of_odd_tables(spark):
    every = F.lit(True)
    assert hard_negatives(table(spark, []), every).count() == 0
    assert hard_negatives(table(spark, [(1, [1.0], 0), (2, [1.0], 0)]), every).count() == 0
    assert hard_negatives(table(spark, [(1, [1.0], 0), (2, [1.0], 1)]), every).count() == 0
    rows = [(1, [1.0, 0.5], 0), (2, [1.0], 0), (3, [], 1), (4, [0.9, 0.1], 1), (4, [0.9, 0.1], 1)]
    padded = [(i, v + [0.0] * (2 - len(v)), y) for i, v, y in rows]
    assert sorted(map(tuple, hard_negatives(table(spark, rows), every).collect())) == plain_negatives(padded, lambda i: True)
