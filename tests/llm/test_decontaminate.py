"""Benchmark passages against plain alignment, and texts that strain memory."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from parishflow.llm import decontaminate as dc


def fewest_edits(passage, text):
    """Edits that turn the passage into some stretch of the text, by the full table."""
    row = np.zeros(len(text) + 1, int)
    for letter in passage:
        step = np.append(row[0] + 1, np.minimum(row[:-1] + np.array([c != letter for c in text], int), row[1:] + 1))
        places = np.arange(len(step))
        row = np.minimum.accumulate(step - places) + places
    return int(row.min())


def edited(text, share, draw, kinds=("", "z", "both")):
    """``text`` with evenly spread made-up edits: letters left out, replaced or added."""
    gap = round(1 / share)
    out = []
    for i, letter in enumerate(text):
        kind = draw.choice(kinds) if i % gap == gap // 2 else None
        out.append(letter if kind is None else letter + "z" if kind == "both" else kind)
    return "".join(out)


def words(count, draw):
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(count))


def test_equals_aligning_everything(spark, make_docs):
    draw = random.Random(9)
    passages = [words(draw.randint(6, 20), draw) for _ in range(12)] + ["ab" * 30, "a" * 40]
    texts = [words(20, draw) + " " + edited(draw.choice(passages), draw.choice([0.04, 0.08, 0.13]), draw) + " " + words(15, draw) for _ in range(60)]
    texts += ["a" * 39, "ab" * 27, "a" * 30 + "b" * 30]
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    found = {tuple(r) for r in dc.benchmark_leaks(make_docs(list(enumerate(texts))), benchmark).collect()}
    expected = set()
    for item, passage in enumerate(passages):
        budget = min(int(len(passage) * dc.EDIT_SHARE), len(passage) // dc.Q - 1)
        for doc_id, text in enumerate(texts):
            if (edits := fewest_edits(passage, text)) <= budget:
                expected.add((doc_id, item, edits))
    assert found == expected and len(expected) > 30


def test_long_passages_and_parts_of_them(spark, make_docs):
    draw = random.Random(10)
    long = words(1000, draw)[:5000]
    benchmark = spark.createDataFrame([(1, long), (2, None), (3, ""), (None, long)], "item_id long, text string")
    rows = [(i, words(50, draw) + " " + edited(long, 0.08, draw, kinds=("both",)) + words(9, draw)) for i in range(5)]
    rows += [(10, f"quoted: {long[1300:2100]} end"), (11, words(900, draw)), (12, long[:300])]
    assert {r["doc_id"] for r in dc.benchmark_leaks(make_docs(rows), benchmark).collect()} == {0, 1, 2, 3, 4, 10}


def test_short_passages_must_stand_alone(spark, make_docs):
    benchmark = spark.createDataFrame([(1, "2 + 2 = 4"), (2, "Ja"), (3, "ja"), (4, " ")], "item_id long, text string")
    rows = [(1, "so 2 +  2 = 4."), (2, "2 + 2 = 42"), (3, "JA!"), (4, "jana"), (5, None), (6, "12 + 2 = 4")]
    assert {tuple(r) for r in dc.benchmark_leaks(make_docs(rows), benchmark).collect()} == {(1, 1, 0), (3, 2, 0), (3, 3, 0)}


def test_repetitive_texts_take_bounded_memory():
    index = dc.index_passages([(1, "fill in: " + "_" * 100)])
    tracemalloc.start()
    found = list(dc.find_passages(["_" * 1_000_000, "fill in: " + "_" * 100], index))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (1, 0, 0) in found and peak < 500e6
