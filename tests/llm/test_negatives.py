"""Hard negatives against brute force, with odd vectors among the rows."""

import math

import numpy as np
import pytest

from encore.llm import negatives


def _vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 12))
    rows = [(i, [float(x) for x in centres[i % 4] + rng.normal(size=12) / 2], "abcd"[(i + (i % 6 == 0)) % 4]) for i in range(400)]
    rows += [(400 + i, rows[i][1], "b") for i in range(8)]  # copies: equal scores
    return rows + [(500, None, "a"), (501, [1.0] * 12, None), (502, [math.nan] * 12, "a"), (503, [None] * 12, "a"), (504, [math.inf] * 12, "a"), (505, [], "a"), (506, [3.0, 4.0], "a"), (None, [1.0] * 12, "a")]


def _expected(rows, anchors, positives, count):
    usable = [(i, [math.floor(16 * x) for x in v], k) for i, v, k in rows if i is not None and k is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, k in usable:
        if anchors(i):
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in usable if j != i and len(w) == len(v))
            for p, j, _ in [s for s in scored if s[2] == k][:positives]:
                near = [(-n, m) for n, m, other in scored if other != k and 80 * -p <= 100 * -n <= 100 * -p][:count]
                out += [(i, j, r + 1, m, -p, n) for r, (n, m) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("tree", [3, 1024])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, tree):
    monkeypatch.setattr(negatives, "TREE_ANCHORS", tree)
    rows = _vectors()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").selectExpr("*", "1 as id", "2 as kind").repartition(3)
    got = negatives.hard_negatives(df, df.where("vec_id % 5 = 0"), positives=3, negatives=4, scale=16)
    want = _expected(rows, lambda i: i % 5 == 0, 3, 4)
    assert len(want) > 300 and sorted(tuple(r) for r in got.collect()) == want


def test_no_anchors_or_rows(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    some = spark.createDataFrame([(1, [1.0], 1)], none.schema)
    assert negatives.hard_negatives(some, none).count() == negatives.hard_negatives(none, some).count() == 0


def test_bounds_spare_most_scores():
    """Anchors close to each other decide for one another."""
    rng = np.random.default_rng(2)
    near = rng.normal(size=(1, 8)) + rng.normal(size=(50, 8)) / 1000
    tree = negatives.AnchorTree(near)
    candidates = rng.normal(size=(200, 8))
    exact = near @ candidates.T
    least = np.quantile(exact, 0.95, axis=1)
    got = tree.scores(candidates, np.ones(exact.shape, bool), least, np.full(50, np.inf))
    assert np.array_equal(np.isnan(got), exact < least[:, None]) and np.allclose(got[~np.isnan(got)], exact[exact >= least[:, None]])
