"""Exact and near-duplicate groups against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from parishflow.llm import near_dedup
from parishflow.llm.exact_dedup import drop_copies, find_copies
from parishflow.llm.near_dedup import components, connected, near_duplicates


@pytest.mark.parametrize("table_bytes", [1 << 27, 300])
def test_exact_groups(odd_docs, make_docs, table_bytes):
    # A table of 300 bytes forces several levels of buckets.
    docs = odd_docs.unionAll(make_docs([(100 + i, f"copy {i % 7}") for i in range(60)]))
    rows = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(text, []).append(doc_id)
    expected = []
    for doc_id, text in rows:
        keep = max((d for d in groups[text] if d is not None), default=None)
        expected.append((doc_id, keep, len(groups[text]), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    got = [tuple(r) for r in find_copies(docs, table_bytes=table_bytes).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    kept = drop_copies(docs, table_bytes=table_bytes)
    assert kept.columns == docs.columns
    assert sorted(r["text"] or "" for r in kept.collect()) == sorted(groups)


def brute_force(rows) -> dict:
    """component_id and set size per document, from all pairs."""
    sets: dict[int, set] = {}
    for doc_id, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(sets[d]), find(d)) for d in sets}


def near_copies(seed: int) -> list[tuple]:
    """Made-up texts: families whose members differ from the first by more and more words, a line that all share, and odd ones."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "Two Words"), (4, "two  words"), (5, "two words more")]
    for _ in range(25):
        first = draw.choices(words, k=draw.randint(20, 150))
        for member in range(draw.randint(1, 12)):
            text = list(first)
            for _ in range(member):
                text[draw.randrange(len(text))] = draw.choice(words)
            rows.append((len(rows), " ".join(["All rights reserved by the made up press", *text])))
    return rows


@pytest.mark.parametrize(("seed", "node_texts"), [(1, 2_000), (2, 2_000), (3, 40)])
def test_near_groups_equal_all_pairs(make_docs, monkeypatch, seed, node_texts):
    # Small nodes make the paths branch.
    monkeypatch.setattr(near_dedup, "NODE_TEXTS", node_texts)
    rows = near_copies(seed)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(make_docs(rows)).collect()}
    assert got == {d: (size, component, d == component) for d, (size, component) in brute_force(rows).items()}


def test_copies_that_only_resemble_their_original_are_found(make_docs, monkeypatch):
    # Made-up texts: two originals, and copies of them with three words changed that are not linked to each other.
    monkeypatch.setattr(near_dedup, "NODE_TEXTS", 4)
    monkeypatch.setattr(near_dedup, "DEPTH", 2)
    monkeypatch.setattr(near_dedup, "PIVOTS", 1)
    draw, rows = random.Random(5), []
    for original in range(2):
        words = [f"w{original}-{i}" for i in range(120)]
        rows.append((len(rows), " ".join(words)))
        for copy in range(250):
            changed = list(words)
            for place in draw.sample(range(5, 115, 10), 3):
                changed[place] = f"c{original}-{copy}-{place}"
            rows.append((len(rows), " ".join(changed)))
    # Two texts near a copy, but not near its original.
    for copy in (7, 300):
        changed = rows[copy][1].split()
        changed[60:63] = ["other", f"made{copy}", "words"]
        rows.append((len(rows), " ".join(changed)))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(make_docs(rows)).collect()}
    assert got == brute_force(rows)


def test_long_sets_are_compared_in_blocks(make_docs, monkeypatch):
    # Every group counts as too long for one task, and blocks hold a few texts each.
    monkeypatch.setattr(near_dedup, "GROUP_BYTES", 1)
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 40_000)
    rows = near_copies(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(make_docs(rows)).collect()}
    assert got == brute_force(rows)


def test_repeated_id_joins_the_copies_of_all_its_texts(make_docs):
    # Made-up texts: id 10 comes with two texts, each with an exact copy, a near copy, or both elsewhere.
    one, two = (" ".join(f"{name}{i}" for i in range(60)) for name in ("a", "b"))
    rows = [(3, one), (10, one), (10, two), (12, f"{two} more"), (2, f"{one} more"), (20, "some other text of six words")]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(make_docs(rows)).collect()}
    assert found == {2: 2, 3: 2, 10: 2, 12: 2, 20: 20}


def test_near_groups_of_odd_rows(odd_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    found = {r["doc_id"]: (r["component_id"], r["kept"]) for r in rows}
    assert found[5] == (4, False) and found[1] == (1, True) and found[None] == (None, True)
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7)]
    found = {r["a"]: r["b"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {95: 90, 100: 90}


def test_connected_follows_chains():
    groups = connected(6, lambda i, rest: np.abs(rest - i) == 2)
    assert sorted(map(sorted, groups)) == [[0, 2, 4], [1, 3, 5]]
