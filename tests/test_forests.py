"""Forests whose upper levels are cut by sums over all partitions equal those grown in one piece."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwise.operators import forests, models


@pytest.fixture(scope="module")
def coded(spark):
    # Made up for the test: a few signals and one column of categories.
    rnd = random.Random(5)
    rows = []
    for _ in range(900):
        a, b, c = rnd.uniform(0, 10), rnd.choice([1.0, 2.0, 3.0]), rnd.choice("xyz")
        rows.append((a, b, c, float(a + 3 * (c == "x") + rnd.gauss(0, 2) < 6), rnd.choice([0.5, 1.5])))
    rows = spark.createDataFrame(rows, "a double, b double, c string, target double, weight double").cache()
    coding = forests.fit_coding(rows, ["a", "b"], ["c"], 64)
    return coding, models.in_data_order(rows.select(coding.codes().alias("codes"), "target", "weight"))


def test_coding_keeps_few_values_apart(coded):
    coding, _ = coded
    assert coding.limits["b"] == [1.5, 2.5] and len(coding.limits["a"]) == 63 and coding.categories == {"c": ["x", "y", "z"]}


def test_large_nodes_are_cut_alike(coded):
    coding, rows = coded
    how = forests.Growth(coding.features, len(coding.features), 2, 30, 7)
    whole, divided = forests.fit_forest(rows, coding, how, 6), forests.fit_forest(rows, coding, how, 6, node_rows=150)
    assert whole.count() == 12 and divided.count() > 30
    each = rows.select("codes").distinct()
    one, other = ({bytes(r["codes"]): r["score"] for r in forests.score_codes(each, trees, coding).collect()} for trees in (whole, divided))
    assert len(one) == each.count() > 400 and one == other
    assert forests.importances(divided, 5) == pytest.approx(forests.importances(whole, 5))
    found = rows.select(F.avg("target")).first()[0]
    assert 0 < found < 1 and min(one.values()) < 0.2 and max(one.values()) > 0.8


@pytest.mark.parametrize("nodes", [2, 150])
def test_best_cut_of_each_node(nodes):
    """Few large nodes and many small ones against every cut tried in turn."""
    rng = np.random.default_rng(4)
    codes, node = rng.integers(0, 8, (600, 3)).astype("u1"), np.sort(rng.integers(0, nodes, 600))
    target, weight, times = rng.integers(0, 2, 600).astype(float), rng.choice([0.5, 1.5], 600), rng.integers(1, 3, 600)
    how = forests.Growth(np.array([(0, -1), (1, -1), (2, 5)]), 3, 2, 30, 7)
    sums = [np.bincount(node, x, nodes) for x in (weight, weight * target, times)]
    found = forests._best_cuts(how, codes, target, weight, times, np.arange(600), node, *sums, np.tile(np.arange(3), (nodes, 1)))
    for k in range(nodes):
        own, gains = node == k, {}
        for f, (column, category) in enumerate(how.features):
            code = codes[:, column] if category < 0 else codes[:, column] != category
            for cut in range(8):
                sides = [own & (code <= cut), own & (code > cut)]
                if min(times[s].sum() for s in sides) >= 2:
                    gains[f, cut] = sum((weight * target)[s].sum() ** 2 / weight[s].sum() for s in sides) - (weight * target)[own].sum() ** 2 / weight[own].sum()
        best = max(gains.values(), default=0)
        assert found[0][k] == pytest.approx(max(best, 0), abs=1e-9)
        if best > 1e-9:
            assert gains[int(found[1][k]), int(found[2][k])] == pytest.approx(best)


def test_counted_classes_give_the_same_trees(monkeypatch):
    """Trees of classes of one weight each, grown from counts of rows, against those grown from sums of weights."""
    rng = np.random.default_rng(6)
    codes, times = rng.integers(0, 40, (3000, 4)).astype("u1"), rng.integers(1, 4, 3000)
    codes[:, 3] %= 4
    target = (codes[:, 0] + rng.integers(0, 40, 3000) > 40).astype(float)
    weight = np.where(target == 1, 1.25, 0.75) * times
    how = forests.Growth(np.array([(0, -1), (1, -1), (2, -1), *((3, k) for k in range(4))]), 3, 2, 30, 7)
    assert forests._class_weights(target, weight, times).tolist() == [0.75, 1.25]
    assert forests._class_weights(target, weight + target * codes[:, 1], times) is None
    nodes, gains = forests.grow(how, codes, target, weight, times, (0, 0), 0)
    monkeypatch.setattr(forests, "_class_weights", lambda *_: None)
    same, other = forests.grow(how, codes, target, weight, times, (0, 0), 0)
    assert len(nodes) > 500 and nodes.tolist() == same.tolist() and gains.tolist() == other.tolist()


def test_small_forests_take_few_tasks(coded):
    coding, rows = coded
    trees = forests.fit_forest(rows, coding, forests.Growth(coding.features, 2, 2, 3, 7), 100)
    assert trees.count() == 200 and trees.where("part >= 0").select(F.spark_partition_id()).distinct().count() <= forests.SCORE_GROUPS
