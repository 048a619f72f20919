"""Hard negatives against comparing all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parishflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score long, band string"


def brute_force(rows):
    """Every anchor (id divisible by 5) compared with every row in plain Python."""
    usable = {(i, tuple(math.floor(256 * x) for x in v), label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor, vector, label in usable:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, l) for i, other, l in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            found += [(anchor, positive, rank, n, -score, -s) for rank, (s, n, _) in enumerate(fits[:3], 1)]
    return sorted(found)


def table(spark, rows):
    return spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(4)


def vectors(count, draw, centres=6, width=8):
    middle = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(centres)]
    # Single precision, as the table stores it.
    return [[float(np.float32(x + draw.gauss(0, 0.4))) for x in middle[i % centres]] for i in range(count)]


@pytest.mark.parametrize("block_bytes", [32 << 20, 4000])
def test_equals_comparing_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(hn, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(hn, "CLUSTER", 4)
    draw = random.Random(13)
    rows = [(i, v, draw.randrange(4)) for i, v in enumerate(vectors(260, draw))]
    same = [0.5] * 8  # many equal vectors: ties
    rows += [(1000 + i, same, i % 2) for i in range(40)]
    rows += [(2000, None, 1), (2005, [1.0, None] * 4, 1), (2010, [float("nan")] * 8, 1), (2015, [math.inf] * 8, 2), (2020, [1.0] * 8, None), (None, [1.0] * 8, 1), (2025, [], 1), (2030, [0.7, 0.7], 3)]
    rows += rows[:20] + rows[-5:]  # repeated rows
    got = hn.mine_hard_negatives(table(spark, rows), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_without_anchors_or_rows(spark):
    rows = table(spark, [(1, [1.0], 1), (5, [1.0], 2), (10, [1.0], 2)])
    assert hn.mine_hard_negatives(rows.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    assert hn.mine_hard_negatives(rows, F.lit(None).cast("boolean")).count() == 0
    assert hn.mine_hard_negatives(rows, F.col("vec_id") % 5 == 0, least=50, most=100).count() == 2


def test_members_stop_early_where_vectors_form_groups():
    """In clustered data most candidates are never compared."""
    draw = np.random.default_rng(3)
    centres = np.eye(16)[draw.integers(0, 16, 6000)]
    whole = np.floor(256 * (centres + draw.normal(0, 0.02, centres.shape)))
    ids, labels = np.arange(6000), draw.integers(0, 3, 6000)
    some, everything = slice(0, 2000), np.full((2000, 1), np.inf)
    anchors = hn.cluster_anchors(ids[some], labels[some], whole[some], -everything, everything)
    best = hn.BestScores(anchors, 5)
    assert hn.walk(anchors, ids, labels, whole, best, True) < 0.7 * 2000 * 6000
    scores = np.where((labels[some, None] == labels) & (ids[some, None] != ids), whole[some] @ whole.T, -np.inf)
    assert (np.sort(best.scores.reshape(2000, 5))[np.argsort(anchors.ids)] == np.sort(scores)[:, -5:]).all()


def anchors_of(ids, labels, vectors, low, high):
    return hn.cluster_anchors(np.array(ids), np.array(labels), np.array(vectors, float), low, high)


def test_new_candidates_leave_other_anchors_alone(monkeypatch):
    """What a candidate costs depends on the lists that it enters, not on how many anchors there are."""
    everything = np.full((1000, 1), np.inf)
    best = hn.BestScores(anchors_of(range(1000), [0] * 1000, [[1, 0]] * 1000, -everything, everything), 3)
    for score in (5.0, 7.0, 6.0):
        best.add(np.arange(1000), np.full(1000, score), np.full(1000, int(score)))
    sizes, sort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: sizes.append(len(keys[0])) or sort(keys))
    best.add(np.array([4, 4, 4]), np.array([6.0, 6.0, 1.0]), np.array([2, 2, 1]))  # a repeated row, and one too far down
    assert sizes == [6]
    slots, scores, ids = best.found()
    assert len(slots) == 3000 and best.floor[4, 0] == 6 and best.floor[5, 0] == 5
    assert [(s, i) for slot, s, i in zip(slots, scores, ids) if slot == 4] == [(7, 7), (6, 2), (6, 6)]


def test_limits_hold_in_either_precision():
    """Lists of short vectors are compared in single precision, also with limits that only doubles hold."""
    draw = np.random.default_rng(5)
    vectors = draw.integers(-40, 40, (400, 4)).astype(float)
    vectors[200:210] *= 2.0**19 + 1
    ids, labels = np.arange(400), draw.integers(0, 2, 400)
    edge = np.array([[-np.inf, 900.0, 2.0**24 + 1]] * 50)
    top = np.array([[np.inf, 1000.0, 2.0**31 + 1]] * 50)
    anchors = anchors_of(ids[:50], labels[:50], vectors[:50], edge, top)
    best = hn.BestScores(anchors, 3)
    for part in (slice(0, 200), slice(200, 210), slice(210, 400)):
        hn.walk(anchors, ids[part], labels[part], vectors[part], best, False)
    slots, scores, found = best.found()
    got = sorted(zip(anchors.ids[slots // 3].tolist(), (slots % 3).tolist(), (-scores).tolist(), found.tolist()))
    expected = []
    for anchor in range(50):
        products = vectors @ vectors[anchor]
        for band in range(3):
            fits = (labels != labels[anchor]) & (products >= edge[0, band]) & (products <= top[0, band])
            expected += [(anchor, band, s, i) for s, i in sorted((-products[i], int(i)) for i in ids[fits])[:3]]
    assert got == sorted(expected)
