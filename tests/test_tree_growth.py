"""Trees against a brute-force search over all cuts between neighbouring values."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from parishflow.operators import tree_growth as tg


def plain_tree(rows, labels, weights, depth, min_split):
    """Nested (feature, threshold, left, right), leaves being rows per label; every cut of every feature is tried."""
    counts = np.bincount([label for label, _ in rows], minlength=labels)

    def impurity(part):
        sizes = np.bincount([label for label, _ in part], minlength=labels) * weights
        return sizes.sum() - (sizes**2).sum() / max(sizes.sum(), 1e-300)

    best = None
    if depth and len(rows) >= min_split:
        for f in range(len(rows[0][1])):
            values = sorted({x[f] for _, x in rows})
            for low, high in zip(values, values[1:]):
                parts = [r for r in rows if r[1][f] <= low], [r for r in rows if r[1][f] > low]
                gain = (impurity(rows) - sum(map(impurity, parts))) / (counts * weights).sum()
                if gain > (best[0] if best else 0) + 1e-12:
                    best = gain, f, low + (high - low) / 2, parts
    if best is None:
        return counts.tolist()
    return best[1], best[2], *(plain_tree(part, labels, weights, depth - 1, min_split) for part in best[3])


def nested(tree, node=0):
    if tree.feature[node] < 0:
        return tree.counts[node].tolist()
    return tree.feature[node], tree.threshold[node], nested(tree, tree.left[node]), nested(tree, tree.left[node] + 1)


def answer(node, x, weights):
    while isinstance(node, tuple):
        node = node[3] if x[node[0]] > node[1] else node[2]
    return int((np.array(node) * weights).argmax())


def table(spark, rows):
    return spark.createDataFrame([(first, label, *map(float, x)) for first, label, x in rows], "first int, label int, a double, b double, c double").repartition(5)


def test_equals_trying_all_cuts_of_many_values(spark):
    draw = random.Random(1)
    # Made-up rows: over 256 distinct values a feature, negative and repeated ones, and a label that depends on two of them.
    rows = []
    for _ in range(420):
        a, b, c = draw.gauss(0, 1000), round(draw.uniform(-3, 900), 2), draw.randrange(4)
        rows.append((0, (2 if b > 333.3 else 1) if a + 5 * c > 111.25 else draw.choice([0, 0, 1, 3]), (a, b, c)))
    tree = tg.grow_trees(table(spark, rows), 1, 5, "abc", max_depth=4, min_split=4)[0]
    counts = np.bincount([r[1] for r in rows], minlength=5)
    assert tree.weights == pytest.approx([len(rows) / (4 * n) if n else 0 for n in counts])
    assert nested(tree) == plain_tree([r[1:] for r in rows], 5, tree.weights, 4, 4)


def test_nested_training_sets_equal_trees_grown_alone(spark):
    draw = random.Random(2)
    rows = [(i // 60, draw.choice([0, 1, 1]) if x < 50 else 2, (x, draw.randrange(9), 0)) for i in range(240) for x in [draw.randrange(100)]]
    trees = tg.grow_trees(table(spark, rows), 3, 3, "abc", max_depth=3, min_split=2)
    for number, tree in enumerate(trees):
        mine = [r[1:] for r in rows if r[0] <= number]
        assert nested(tree) == plain_tree(mine, 3, tree.weights, 3, 2)
    later = [(first % 3, label, x) for first, label, x in rows]
    found = {tuple(r)[:3]: r["n"] for r in tg.count_predictions(table(spark, later), trees, "abc").collect()}
    assert found == Counter((first, label, answer(nested(trees[first]), x, trees[first].weights)) for first, label, x in later)


def test_sets_without_rows_or_differences(spark):
    alone = table(spark, [(1, 0, (1, 2, 3)), (1, 0, (4, 5, 6)), (2, 1, (1, 2, 3)), (2, 0, (1, 2, 3))])
    empty, single, _ = tg.grow_trees(alone, 3, 2, "abc", 6, 2)
    assert empty.counts[0].tolist() == [0, 0] and nested(single) == [2, 0]
    same = tg.grow_trees(table(spark, [(0, i % 2, (1, 1, 1)) for i in range(9)]), 1, 2, "abc", 6, 2)[0]
    assert nested(same) == [5, 4]


def test_values_are_searched_one_range_at_a_time(spark, monkeypatch):
    # A node can have as many values as rows, so no group may hold those of several ranges.
    cumulative, bits = tg._cumulative, tg.RANGE_BITS

    def checked(table, labels, trees):
        assert len(np.unique(table["cell"].to_numpy() >> bits)) == 1
        return cumulative(table, labels, trees)

    monkeypatch.setattr(tg, "_cumulative", checked)
    draw = random.Random(3)
    rows = [(0, draw.randrange(2), (draw.uniform(1, 900), draw.uniform(1, 900), 1)) for _ in range(300)]
    tree = tg.grow_trees(table(spark, rows), 1, 2, "abc", max_depth=1, min_split=2)[0]
    assert nested(tree) == plain_tree([r[1:] for r in rows], 2, tree.weights, 1, 2)


def test_ordered_bits():
    values = np.array([-1e300, -5.5, -1e-9, -0.0, 0.0, 1e-9, 2.0, 2.5, 1e300])
    bits = tg.ordered_bits(values)
    assert (np.diff(bits) >= 0).all() and bits[3] == bits[4] and (tg.from_ordered_bits(bits) == values).all()
