"""Fill-in-the-middle texts against a plain rearrangement of the same units."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from parishflow.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    """The row that one text gives, computed unit by unit."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    units = UNIT.findall(text)
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_a_plain_rearrangement(make_docs, odd_docs):
    texts = ["  two words\n", "a <P> mark", "ends in <", "<P <S <M", "é 日本 😀 \x00 \x1f x", "tabs\t\tand\r\nlines\x0b\x0c ", "one", " ", "<<S", "a b c"]
    docs = odd_docs.unionAll(make_docs([(100 + i, texts[i % len(texts)]) for i in range(400)]))
    rows = fim.fill_in_middle(docs).withColumn("restored", fim.restore_text(F.col("output"), F.col("form"))).collect()
    given = docs.select("doc_id", "text").collect()
    order = lambda row: (row[0] is None, row[0] or 0, row[-1])
    assert sorted((tuple(r)[:-1] for r in rows), key=order) == sorted((expected(*r) for r in given), key=order)
    assert sorted(r["restored"] for r in rows) == sorted(r["text"] or "" for r in given)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_shares_and_empty_tables(make_docs):
    docs = make_docs([(i, f"text number {i}") for i in range(300)])
    assert fim.fill_in_middle(docs, percent=0).filter("form != 'plain'").count() == 0
    assert fim.fill_in_middle(docs, percent=100, suffix_first=0).filter("form != 'psm'").count() == 0
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_long_texts_are_cut_in_slices(make_docs, monkeypatch):
    docs = make_docs([(i, "some words " * (i * 50)) for i in range(40)], partitions=1)
    whole = fim.fill_in_middle(docs).collect()
    monkeypatch.setattr(fim, "SLICE", 1000)
    batch = docs.select(F.struct(F.col("text").cast("binary").alias("text")).alias("s")).toArrow()["s"].combine_chunks()
    assert sum(map(len, fim._slices(batch))) == 40 and len(list(fim._slices(batch))) > 30
    assert sorted(r["doc_id"] for r in whole) == list(range(40))
