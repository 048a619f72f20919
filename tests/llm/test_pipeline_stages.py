"""Every stage of the corpus pipeline on nulls, empty tables, repeated ids and clashing column names."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline

FIRST = "the quick brown fox jumps over the lazy dog while seven wizards watch from the hill and sing until the morning comes"
SECOND = "a perfect square is also a perfect cube below one hundred if its sixth root is a whole number greater than zero"


@pytest.fixture()
def tables(spark, tmp_path):
    benchmark = [(1, SECOND), (2, None)]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    "stage, dropped",
    [
        ("language", {1, 2, 3}),  # null, empty and blank texts
        ("exact copies", {1, 2, 20}),  # null counts as empty; the largest id of each group stays
        ("near duplicates", {21, 22}),  # copies and near copies of 20
        ("benchmark leaks", {30}),
    ],
)
def test_filtering_stages_drop_what_they_should(spark, make_docs, tables, stage, dropped):
    rows = [(1, None), (2, ""), (3, " \n"), (20, FIRST), (21, FIRST), (22, FIRST + " again"), (30, f"so {SECOND} then"), (40, "one clean text"), (None, "a text without an id")]
    if stage == "exact copies":
        rows = [row if row[0] != 3 else (3, "") for row in rows]  # the last of three empty texts
    docs = make_docs(rows)
    kept = dict(pipeline.STAGES)[stage](spark, docs, tables)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {row[0] for row in rows} - dropped
    assert dict(pipeline.STAGES)[stage](spark, docs.limit(0), tables).count() == 0


def test_repeated_ids_keep_their_texts(spark, make_docs, tables):
    docs = make_docs([(7, "one clean text"), (7, "another clean text of the same id"), (8, "and a third text")])
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
    assert docs.count() == 3


def test_packing_places_every_token_once(spark, odd_docs, tables):
    pieces = pipeline.pack(spark, odd_docs, tables).collect()
    places: dict[int, list] = {}
    for piece in pieces:
        places.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    for parts in places.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048
    assert {p["doc_id"] for p in pieces} == {r["doc_id"] for r in odd_docs.select("doc_id").collect()}
    assert pipeline.pack(spark, odd_docs.limit(0), tables).count() == 0
