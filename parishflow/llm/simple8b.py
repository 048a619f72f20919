"""Simple-8b word-aligned coding of token ids, vectorised over many documents at once.

A 64-bit word holds a 4-bit selector on top and 60 bits of payload: ``count`` ids of
``bits`` bits each, first id lowest.  An id too wide for its neighbours escapes into a
word of its own (the last selector).  Documents are cut into blocks of at most ``BLOCK``
ids; every block starts a new word and its last word may be partly filled, so the word
offsets of the blocks and the lengths of the documents suffice to decode any part.
"""

from __future__ import annotations

import numpy as np

BLOCK = 2048
# (ids per word, bits per id) by selector, as the coding defines them.
SELECTORS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
COUNTS = np.array([count for count, _ in SELECTORS])


def pack(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all ``documents`` (arrays of unsigned 32-bit ids) and where each block's words begin."""
    blocks = [ids[i : i + BLOCK] for ids in documents for i in range(0, len(ids), BLOCK)]
    gap = np.zeros(COUNTS[0], np.uint32)  # lets a word read past the end of its block
    ids = np.concatenate([part for block in blocks for part in (block, gap)] or [gap]).astype(np.uint32)
    lengths = np.array([len(block) for block in blocks], np.int64)
    begins = np.cumsum(lengths + len(gap)) - lengths - len(gap)

    bits = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    best = np.full(len(ids), len(SELECTORS) - 1, np.uint8)  # for a word that starts here
    widest = bits.copy()  # of the `count` ids from here
    by_count = {count: (selector, width) for selector, (count, width) in enumerate(SELECTORS)}
    for count in range(1, COUNTS[0] + 1):
        if count > 1:
            np.maximum(widest[: 1 - count], bits[count - 1 :], out=widest[: 1 - count])
        if count in by_count:
            selector, width = by_count[count]
            np.copyto(best, selector, where=widest <= width)

    starts, at, ends = [begins[:0]], begins, begins + lengths
    while len(at):  # the next word of every unfinished block
        starts.append(at)
        at = at + COUNTS[best[at]]
        at, ends = at[at < ends], ends[at < ends]
    starts = np.sort(np.concatenate(starts))
    chosen = best[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector, (count, width) in enumerate(SELECTORS):
        mine = np.flatnonzero(chosen == selector)
        first, packed = starts[mine], words[mine]
        for place in range(count if len(mine) else 0):
            packed |= ids[first + place].astype(np.uint64) << np.uint64(place * width)
        words[mine] = packed
    return words, np.searchsorted(starts, begins)


def unpack(words: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """The ids of every document, given where the blocks' words begin and how many ids each document has."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    places = np.concatenate([[0], np.cumsum(COUNTS[selectors])])
    ids = np.zeros(places[-1], np.uint32)
    for selector, (count, width) in enumerate(SELECTORS):
        mine = np.flatnonzero(selectors == selector)
        first, packed, mask = places[mine], words[mine], np.uint64((1 << width) - 1)
        for place in range(count if len(mine) else 0):
            ids[first + place] = (packed >> np.uint64(place * width)) & mask
    begins = iter(places[offsets].tolist())
    documents = []
    for length in lengths.tolist():
        blocks = [ids[(begin := next(begins)) : begin + min(BLOCK, length - i)] for i in range(0, length, BLOCK)]
        documents.append(np.concatenate(blocks) if blocks else ids[:0])
    return documents
