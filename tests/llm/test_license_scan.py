"""License signatures against plain searches and examples made from their own patterns."""

from __future__ import annotations

import random
import re
from re import _parser

from parishflow.llm.license_rules import Rule, license_rules
from parishflow.llm.license_scan import PHRASES, scan_licenses, summarise_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def phrase_places(text):
    words = WORD.findall(lower(text))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def examples(tree, draw):
    """A string that a parsed pattern matches."""
    out = ""
    for kind, value in tree:
        kind = str(kind)
        if kind == "LITERAL":
            out += chr(value)
        elif kind == "NOT_LITERAL":
            out += "w"
        elif kind == "IN":
            out += chr(draw.choice(value)[1])
        elif kind == "SUBPATTERN":
            out += examples(value[3], draw)
        elif kind == "BRANCH":
            out += examples(draw.choice(value[1]), draw)
        else:
            assert kind == "MAX_REPEAT"
            least, most, part = value
            out += "".join(examples(part, draw) for _ in range(draw.randint(least, min(int(most), least + 2))))
    return out


def test_phrases_equal_a_plain_search(make_docs, odd_docs):
    draw = random.Random(5)
    parts = ["MIT", "license", "License,", "apache", "cc", "by", "GNU", "general public", "gnu-general/public_license", "é", "İ", "\x7f", "\u212a", "M\u0130T", "2.0", "mit LICENSE"]
    docs = odd_docs.unionAll(make_docs([(100 + i, draw.choice([" ", "\n", "-"]).join(draw.choices(parts, k=draw.randint(0, 30)))) for i in range(300)]))
    texts = {(r["doc_id"], r["text"]) for r in docs.collect()}
    expected = set()
    for doc_id, text in texts:
        count, places = phrase_places(text)
        labels = ",".join(sorted({label for _, label in places}))
        expected.add((doc_id, count, len(places), places[0][0] if places else None, places[-1][0] if places else None, labels))
    rows = summarise_licenses(scan_licenses(docs)).collect()
    assert len(rows) == docs.count() and {tuple(r)[:6] for r in rows} == expected
    for row in rows:
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_every_signature_finds_examples_of_itself(make_docs):
    draw, rules, rows = random.Random(6), license_rules(), []
    for number, rule in enumerate(rules):
        rows += [(10 * number + i, "So: " + examples(_parser.parse(rule.pattern), draw)) for i in range(6)]
    found = {r["doc_id"]: r["licenses"] for r in scan_licenses(make_docs(rows), rules=[Rule(str(i), r.keywords, r.pattern, 1, 0.5) for i, r in enumerate(rules)]).collect()}
    texts = dict((r[0], r[1]) for r in rows)
    for doc_id, text in texts.items():
        assert any(m["label"] == str(doc_id // 10) and m["first"] == 1 for m in found[doc_id]), (rules[doc_id // 10], text)


def test_detections_inside_more_precise_ones_do_not_count(make_docs, odd_docs):
    cases = {
        "under the Apache License, Version 2.0": "apache,apache-2.0",
        "an MPL 2.0 file": "mpl-2.0",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "GPLv3 and GPL": "gpl,gpl-3.0",
        "GPL-2.0 or later": "gpl-2.0-or-later",
        "the zlib license": "zlib",
        "nothing, with a new open source": "",
    }
    rows = summarise_licenses(scan_licenses(make_docs([(i, text) for i, text in enumerate(cases)]))).collect()
    assert {r["doc_id"]: r["labels"] for r in rows} == dict(enumerate(cases.values()))
    assert scan_licenses(odd_docs.limit(0)).count() == 0


def test_covered_detections_equal_comparing_all(make_docs):
    # Made-up signatures that overlap in every way.
    rules = [Rule("a", ("x",), "x", 1, 0.1), Rule("b", ("x",), "x y", 2, 0.2), Rule("c", ("y",), "y x y", 3, 0.3), Rule("d", ("x",), "x y x", 1, 0.4)]
    draw = random.Random(7)
    texts = [" ".join(draw.choices("xyz", k=40)) for _ in range(60)]
    rows = scan_licenses(make_docs(list(enumerate(texts))), rules=rules, phrases={"y z": "p"}).collect()
    for row in rows:
        words = texts[row["doc_id"]].split()
        every = [(i, i + len(r.pattern.split()) - 1, r) for i in range(40) for r in rules if words[i : i + len(r.pattern.split())] == r.pattern.split()]
        kept = {(a, b, r.label) for a, b, r in every if not any((o.priority, d - c) > (r.priority, b - a) and c <= a and b <= d for c, d, o in every)}
        kept |= {(i, i + 1, "p") for i in range(39) if words[i : i + 2] == ["y", "z"]}
        assert {(m["first"], m["last"], m["label"]) for m in row["licenses"]} == kept
