"""Benchmark passages in documents, found by q-gram lemma filtering and banded alignment.

If a passage of m characters occurs in a text with at most e edits, the two share at least
m + 1 - (e + 1) * q of their q-grams (q characters in a row), all within e diagonals, a
diagonal being the place in the text minus the place in the passage.  Shared q-grams are
therefore counted in overlapping bands of diagonals.  Only regions that reach this bound
are aligned with the passage, within the band.  Long passages are looked for in pieces, as
an edit budget must not exceed a band; short ones must occur letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parishflow.llm.tokens import by_bytes

Q = 8
# Share of a passage's characters that may differ, and diagonals per band besides the overlap.
EDIT_SHARE, BAND = 0.1, 64
# Characters of a piece of a long passage; the next one begins half-way.
PIECE = 480
# Shorter passages allow no edits, and must stand alone as words.
SHORT = 25
# Passage characters indexed at a time (about 60 bytes each on every worker), and bytes of text searched at a time.
INDEX_CHARS, SCAN_BYTES = 4_000_000, 1 << 20
FILTER_BITS = 23
# Pairs of equal q-grams in a text and a passage taken at a time, and regions aligned at a time.
PAIRED, ALIGNED = 1 << 20, 256
FACTORS = np.random.default_rng(8).integers(1, 2**63, 4, dtype=np.uint64) | np.uint64(1)


def normalise(text: str | None) -> str:
    """Lower case, and one space for any white space."""
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def qgram_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` characters from every place on."""
    hashes = codes * FACTORS[0]
    for turn, span in enumerate((1, 2, 4), 1):
        if len(hashes) <= span:
            return hashes[:0]
        hashes = (hashes[:-span] ^ hashes[:-span] >> np.uint64(29)) * FACTORS[turn] + hashes[span:]
    return hashes ^ hashes >> np.uint64(32)


@dataclass
class PassageIndex:
    """Passages with the places of all their q-grams, sorted by hash."""

    ids: list[int]
    passages: list[np.ndarray]
    edits: np.ndarray  # budget per passage
    needed: np.ndarray  # shared q-grams that the lemma demands
    hashes: np.ndarray
    begins: np.ndarray  # first entry of each hash below; one more at the end
    owners: np.ndarray
    places: np.ndarray
    filter: np.ndarray  # whether any hash has these low bits


def index_passages(items: list[tuple[int, str]]) -> PassageIndex:
    ids, passages = [i for i, _ in items], [_codes(text) for _, text in items]
    lengths = np.array([len(p) for p in passages])
    edits = np.minimum((lengths * EDIT_SHARE).astype(np.int64), lengths // Q - 1)
    grams = [qgram_hashes(p) for p in passages]
    every = np.concatenate(grams)
    order = np.argsort(every, kind="stable")
    hashes, begins = np.unique(every[order], return_index=True)
    present = np.zeros(1 << FILTER_BITS, bool)
    present[hashes & np.uint64(len(present) - 1)] = True
    owners = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    places = np.concatenate([np.arange(len(g)) for g in grams])
    return PassageIndex(ids, passages, edits, lengths + 1 - (edits + 1) * Q, hashes, np.append(begins, len(every)), owners[order], places[order], present)


def align(passages: list[np.ndarray], regions: list[np.ndarray], slack: int) -> np.ndarray:
    """Per pair the fewest edits that turn the passage into a stretch of its region.

    The stretch may begin at any of the first ``slack`` places; the passage's character i
    is only compared within the band i to i + ``slack`` of the region.
    """
    lengths = np.array([len(p) for p in passages])
    order = np.argsort(-lengths)  # pairs that are still being aligned come first
    width = lengths.max() + slack + 1
    letters, texts = np.zeros((len(order), lengths.max()), np.uint32), np.full((len(order), width), 2**32 - 1, np.uint32)
    for row, pair in enumerate(order):
        letters[row, : lengths[pair]] = passages[pair]
        texts[row, : len(regions[pair])] = regions[pair][:width]
    band, edits = np.arange(slack + 1, dtype=np.int32), np.zeros(len(order), np.int64)
    costs = np.zeros((len(order), slack + 1), np.int32)
    for place in range(lengths.max()):
        step = costs + (texts[: len(costs), place : place + slack + 1] != letters[: len(costs), place, None])  # match or replace
        np.minimum(step[:, :-1], costs[:, 1:] + 1, out=step[:, :-1])  # leave out the passage's character
        costs = np.minimum.accumulate(step - band, axis=1) + band  # leave out the region's
        going = int((lengths > place + 1).sum())
        edits[order[going : len(costs)]] = costs[going:].min(axis=1)
        costs = costs[:going]
    return edits


def find_passages(texts: list[str], index: PassageIndex) -> Iterator[tuple[int, int, int]]:
    """(text number, passage number, edits) for all passages that occur in normalised ``texts`` within their budget."""
    codes = [_codes(text + "\n" * Q) for text in texts]  # no q-gram across texts, as they hold no line breaks
    ends = np.cumsum([len(c) for c in codes])
    joined = np.concatenate(codes)
    hashes = qgram_hashes(joined)
    at = np.flatnonzero(index.filter[hashes & np.uint64(len(index.filter) - 1)])
    found = np.minimum(np.searchsorted(index.hashes, hashes[at]), len(index.hashes) - 1)
    same = index.hashes[found] == hashes[at]
    at, found = at[same], found[same]
    times = index.begins[found + 1] - index.begins[found]
    longest = max(map(len, index.passages))
    width = (len(joined) + longest) // BAND + 4
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(times) // PAIRED)) + 1):
        entry = np.arange(times[some].sum()) + np.repeat(index.begins[found[some]] - np.cumsum(times[some]) + times[some], times[some])
        owner, diagonal = index.owners[entry], np.repeat(at[some], times[some]) - index.places[entry] + longest
        group = np.repeat(np.searchsorted(ends, at[some], side="right"), times[some]) * len(index.ids) + owner
        # Each band also takes the first diagonals of the next, as many as the passage's budget.
        band = group * width + diagonal // BAND + 1
        early = diagonal % BAND < index.edits[owner]
        keys, place = np.unique(np.concatenate([keys, band, band[early] - 1]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, np.ones(len(place) - len(counts), np.int64)])).astype(np.int64)
    group, band = np.divmod(keys, width)
    enough = counts >= index.needed[group % len(index.ids)]
    text, passage = np.divmod(group[enough], len(index.ids))
    budget = index.edits[passage]
    begin = np.maximum((band[enough] - 1) * BAND - longest - budget, np.concatenate([[0], ends])[text])
    end = np.minimum(begin + np.array([len(p) for p in index.passages])[passage] + BAND + 3 * budget, ends[text])
    best: dict[tuple[int, int], int] = {}
    for i in range(0, len(text), ALIGNED):
        some = range(i, min(i + ALIGNED, len(text)))
        passages, regions = [index.passages[p] for p in passage[some]], [joined[begin[j] : end[j]] for j in some]
        edits = align(passages, regions, BAND + 3 * int(budget[some].max()))
        for j, count in zip(some, edits.tolist()):
            if count <= budget[j]:
                pair = int(text[j]), int(passage[j])
                best[pair] = min(count, best.get(pair, count))
    return ((t, p, count) for (t, p), count in best.items())


def pieces_of(passage: str) -> list[str]:
    """The passage, or its overlapping pieces if it is long."""
    begins = range(0, max(1, len(passage) - PIECE // 2), PIECE // 2)
    return [passage[max(0, min(i, len(passage) - PIECE)) :][:PIECE] for i in begins]


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's passages in blocks of bounded size; the driver holds one at a time."""
    block, size = [], 0
    for row in benchmark.select(item, text).toLocalIterator():
        for piece in filter(None, pieces_of(normalise(row[1]))):
            block.append((row[0], piece))
            size += len(piece)
        if size >= INDEX_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def index_short(items: list[tuple[int, str]]) -> ahocorasick.Automaton:
    """An automaton that finds all places of all short passages in one pass."""
    automaton = ahocorasick.Automaton()
    for number, passage in items:
        automaton.add_word(passage, (len(passage), [*automaton.get(passage, (0, []))[1], number]))
    automaton.make_automaton()
    return automaton


def find_short(text: str, automaton: ahocorasick.Automaton) -> set[int]:
    """The short passages that stand in ``text`` with no letter or digit beside them."""
    found: set[int] = set()
    for last, (length, numbers) in automaton.iter(text) if len(automaton) else ():
        before, after = text[last - length : last - length + 1] if last >= length else "", text[last + 1 : last + 2]
        if not (before.isalnum() or after.isalnum()):
            found.update(numbers)
    return found


def leaks(text: Column, docs: DataFrame, benchmark: DataFrame, item: str = "item_id", passage: str = "text") -> Column:
    """The passages of ``benchmark`` that ``text`` (a string column of ``docs``) contains: array<struct<item: long, edits: int>>.

    Case and white space do not count, and up to a tenth of a passage's characters may be
    changed, missing or added.  Of passages over ``PIECE`` characters, a piece of that length
    is enough, and edits are those of the piece with the fewest.  Passages under ``SHORT``
    characters must occur as they are, with no letter or digit beside them.  Null texts
    contain nothing; null and empty passages, and those without an id, are not looked for.
    Every text is searched whole for all passages, which are dealt with in blocks if they are many.
    """
    kind = pa.list_(pa.struct([("item", pa.int64()), ("edits", pa.int32())]))

    def search(items: list[tuple[int, str]]) -> Column:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        @F.arrow_udf("array<struct<item:long,edits:int>>")
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            long = [entry for entry in shared.value if len(entry[1]) >= SHORT]
            index = index_passages(long) if long else None
            short = index_short([entry for entry in shared.value if len(entry[1]) < SHORT])
            for batch in batches:
                found: list[list[dict]] = []
                for texts in by_bytes((text or "" for text in batch.to_pylist()), SCAN_BYTES):
                    plain = [normalise(t) for t in texts]
                    rows = [dict.fromkeys(find_short(t, short), 0) for t in plain]
                    for row, number, edits in find_passages(plain, index) if index else ():
                        name = index.ids[number]
                        rows[row][name] = min(edits, rows[row].get(name, edits))
                    found += ([{"item": name, "edits": edits} for name, edits in row.items()] for row in rows)
                yield pa.array(found, kind)

        return run(text)

    found = [search(block) for block in _blocks(benchmark.dropna(subset=[item, passage]), item, passage)]
    return F.concat(*found) if found else F.array().cast("array<struct<item:long,edits:int>>")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, item_id, edits) for every passage of ``benchmark`` that a row of ``docs`` contains, as ``leaks`` finds them."""
    found = docs.select(F.col(key).alias("doc_id"), leaks(F.col(text), docs, benchmark).alias("found"))
    return found.select("doc_id", F.inline("found")).select("doc_id", F.col("item").alias("item_id"), "edits")
