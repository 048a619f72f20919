"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
# Bytes of text hashed at a time.
SLICE = 1 << 20
SPACES = b" \t\n\v\f\r"

_random = np.random.default_rng(20_240_501)
SPACE = np.isin(np.arange(256), list(SPACES))
LOWER = np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)[LOWER]  # equal for both cases of A-Z
PLACE_VALUES = _random.integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)
STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    values = (values ^ values >> np.uint64(32)) * STEP
    values = (values ^ values >> np.uint64(32)) * STEP
    return values ^ values >> np.uint64(32)


def _powers(count: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(count, STEP))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``data`` start, and the hash of each in lower case; words are split at ASCII white space."""
    starts, hashes, begin = [], [], 0
    while begin < len(data):
        end = begin + SLICE
        while end < len(data) and not SPACE[data[end]]:
            end += 1
        codes = np.frombuffer(data, np.uint8, min(end, len(data)) - begin, begin)
        visible = ~SPACE[codes]
        edges = np.flatnonzero(np.diff(visible, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        if len(first):
            lengths = last - first
            places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            terms = BYTE_VALUES[codes[visible]] * _powers(lengths.max())[places]
            starts.append(first + begin)
            hashes.append(mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths)))
        begin = end
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def _sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    starts, words = word_hashes(b" ".join(texts))
    ends = np.cumsum([len(text) + 1 for text in texts])
    borders = np.searchsorted(starts, ends)
    runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for place in range(WORDS if len(runs) else 0):
        runs += words[place : place + len(runs)] * PLACE_VALUES[place]
    runs = mix(runs)
    for begin, end in zip([0, *borders[:-1].tolist()], borders.tolist()):
        if end - begin >= WORDS:
            yield np.unique(runs[begin : end - WORDS + 1])
        elif end > begin:
            few = words[begin:end]
            yield mix((few * PLACE_VALUES[: len(few)]).sum(keepdims=True) + np.uint64(len(few)))
        else:
            yield runs[:0]


def shingle_sets(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """Per UTF-8 text the sorted hashes of its distinct shingles of ``WORDS`` words, A-Z lower-cased.

    A text with fewer words has its whole sequence as one shingle; without words, or null, it has none.
    """
    batch, size = [], 0
    for text in texts:
        batch.append(text or b"")
        size += len(batch[-1])
        if size >= SLICE:
            yield from _sets(batch)
            batch, size = [], 0
    if batch:
        yield from _sets(batch)
