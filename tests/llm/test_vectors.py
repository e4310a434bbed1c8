"""Whitening and hard negatives of small tables of vectors, compared with plain numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeline.llm import hard_negatives
from tapeline.llm.hard_negatives import mine
from tapeline.llm.whitening import eigen, fit, identity_error, with_whitened

#: Extra columns have names that operators use for their own results.
POINTS = "id long, point array<long>, row string, whitened string, deviation int"
LABELLED = "vec_id long, embedding array<float>, label int, id string, score string, search string, vector string"


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [2, 2, 2, 1, 1], [7, 0, 0, 0, 0], [3, 3, 3, 3, 3], [1, 1e-9, 0, 1e9, 1]])
def test_components_rebuild_the_matrix(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((5, 5)))[0]
    a = turn @ np.diag(values) @ turn.T
    a = (a + a.T) / 2
    found, axes = eigen(a)
    assert np.allclose(np.sort(found), np.sort(values), atol=1e-13 * max(values))
    assert np.allclose(axes.T @ axes, np.eye(5), atol=1e-13)
    assert np.allclose(axes * found @ axes.T, a, atol=1e-13 * max(values))


def points(spark, rows):
    return spark.createDataFrame([(i, x, "r", "w", 1) for i, x in enumerate(rows)], POINTS)


def test_whitening_agrees_with_numpy_far_from_zero(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * 500).astype(int) + 10_000_000
    x[10:60] = x[9]
    odd = [None, [], [1, 2], [None, *x[0, 1:].tolist()]]
    table = points(spark, [*x.tolist(), *odd]).repartition(7)
    model = fit(table, "point", components=4)
    rows = {r["row"]["id"]: r for r in with_whitened(table, "point", model).collect()}
    assert len(rows) == 304 and all(rows[i]["whitened"] is None and rows[i]["deviation"] is None for i in range(300, 304))
    assert rows[0]["row"]["whitened"] == "w"
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([rows[i]["whitened"] for i in range(300)])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert model.n == 300 and np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert identity_error(table, "point", model) < 1e-9
    total = x.sum(0).tolist()
    assert [int(rows[i]["deviation"]) for i in range(300)] == [sum((300 * a - s) ** 2 for a, s in zip(v, total)) for v in x.tolist()]


def test_deviations_stay_exact_beyond_64_bits(spark):
    x = [[3_000_000_001 * i, -(7**i), 5] for i in range(12)]
    model = fit(points(spark, x), "point")
    total = [sum(c) for c in zip(*x)]
    assert [int(d) for d in model.deviations(np.array(x))] == [sum((12 * a - s) ** 2 for a, s in zip(v, total)) for v in x]


@pytest.mark.parametrize("rows", [[], [None, None], [[4, 4]], [[4, 4]] * 5])
def test_without_variance_there_are_no_components(spark, rows):
    table = points(spark, rows)
    model = fit(table, "point")
    found = with_whitened(table, "point", model).collect()
    assert len(found) == len(rows) and all(not r["whitened"] for r in found)
    assert identity_error(table, "point", model) == 0


def brute_force(rows, anchors, positives=5, negatives=3, least=50, most=95, scale=256):
    used = [(i, y, np.floor(scale * np.array(v, np.float32).astype(float)).astype(int)) for i, v, y in rows if i is not None and y is not None and v and None not in v and np.isfinite(v).all()]
    found = []
    for a, label, x in used:
        if not anchors(a):
            continue
        ranked = sorted((-int(x @ z), i, y) for i, y, z in used)
        for p, i, _ in [r for r in ranked if r[2] == label and r[1] != a][:positives]:
            hard = [r for r in ranked if r[2] != label and least * -p <= 100 * -r[0] <= most * -p][:negatives]
            found += [(a, i, rank + 1, j, -p, -n) for rank, (n, j, _) in enumerate(hard)]
    return sorted(found)


def labelled(spark, rows):
    return spark.createDataFrame([(i, v, y, "i", "s", "q", "v") for i, v, y in rows], LABELLED)


def made_up_vectors(seed: int, size: int):
    """Clusters of near vectors, many exact copies, and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, 5))
    x = centres[rng.integers(0, 6, size)] + rng.standard_normal((size, 5)) * rng.choice([0, 0.05, 0.5], size)[:, None]
    rows = [(i, v, int(y)) for i, (v, y) in enumerate(zip(x.tolist(), rng.integers(0, 3, size)))]
    one = [1.0] * 5
    return [*rows, (size, None, 1), (size + 1, one, None), (size + 2, [None, *one[1:]], 1), (size + 3, [float("nan"), *one[1:]], 1), (None, one, 1), (size + 4, [0.0] * 5, 1), (size + 5, one, 99)]


@pytest.mark.parametrize("tree, block", [(512, 2048), (7, 16)])
def test_hard_negatives_agree_with_brute_force(spark, monkeypatch, tree, block):
    monkeypatch.setattr(hard_negatives, "TREE", tree)
    monkeypatch.setattr(hard_negatives, "SLICE", 3)
    rows = made_up_vectors(3, 400)
    found = mine(labelled(spark, rows).repartition(5), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 10 == 0)


def test_bounds_spare_most_scores_of_near_anchors():
    rng = np.random.default_rng(4)
    anchors = np.round(rng.standard_normal(5) * 100 + rng.standard_normal((50, 5)))
    x = np.round(rng.standard_normal((1000, 5)) * 100)
    tree = hard_negatives.span(np.arange(50), np.zeros(50, int), anchors)
    scores = anchors @ x.T
    low = np.sort(scores, 1)[:, -3]
    row, column, score = hard_negatives.scores_within(tree, x, low, np.full(50, np.inf), np.ones((50, 1000), bool))
    assert len(row) >= 150 and (score == scores[row, column]).all()
    assert (np.sort(scores, 1)[:, -3:] == np.array([np.sort(score[row == a])[-3:] for a in range(50)])).all()
    away = tree.edge[1:, None] * np.sqrt((x * x).sum(1)) * (1 + 1e-9)
    assert (np.abs(scores[1:] - scores[tree.parent[1:]]) <= away).all() and (scores[tree.parent[1:]] + away >= low[1:, None]).mean() < 0.1


@pytest.mark.parametrize("rows", [[], [(0, None, None)], [(0, [1.0, 2.0], 1)], [(0, [1.0, 2.0], 1), (0, [1.0, 2.0], 1), (1, [1.0, 1.0], 2)]])
def test_anchors_without_positives_have_no_negatives(spark, rows):
    assert mine(labelled(spark, rows), F.col("vec_id") == 0).collect() == []
