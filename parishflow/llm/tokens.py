"""Byte-level BPE token ids of whole texts, with every distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

# A single space between two visible characters always begins a new BPE piece, so a text
# cut before it has the same ids as the uncut text.
SAFE_CUT = re.compile(r" (?<=\S )(?=\S)")
# Longer stretches without a safe cut are encoded each time instead of being remembered.
LONGEST_REMEMBERED = 64
# Remembered words per worker (under 200 bytes each).  Frequent words come early; what is
# new to a full memory is encoded again in every batch.
MOST_REMEMBERED = 700_000
# Bytes of text split into words at a time, and words joined into one string for the tokenizer.
BATCH_BYTES, JOINED = 1 << 20, 32


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file at ``path`` (a few MB, read once by the driver) for ``WordEncoder``.

    Only byte-level BPE without an added leading space can be cut at single spaces.  The
    dictionary beside it starts empty and is each worker's own memory of encoded words.
    """
    tokenizer = Tokenizer.from_file(path)
    splitter = tokenizer.pre_tokenizer
    if not isinstance(splitter, pre_tokenizers.ByteLevel) or splitter.add_prefix_space or tokenizer.normalizer:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast((tokenizer, {}))


def by_bytes(pieces: Iterable[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """``pieces`` in order, in lists of about ``limit`` bytes each."""
    batch, size = [], 0
    for piece in pieces:
        batch.append(piece)
        size += len(piece.encode())
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def cut_long(text: str, limit: int = BATCH_BYTES) -> Iterator[str]:
    """``text`` in segments of ``limit`` or more characters that encode as the whole does."""
    begin = 0
    while len(text) - begin > limit and (cut := SAFE_CUT.search(text, begin + limit)):
        yield text[begin : cut.start()]
        begin = cut.start()
    yield text[begin:] if begin else text


class WordEncoder:
    """Encodes texts as the tokenizer's ``encode(text, add_special_tokens=False)`` does."""

    def __init__(self, shared: Broadcast):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer, self.known = shared.value
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def _ids(self, pieces: Iterable[str]) -> Iterator[np.ndarray]:
        for batch in by_bytes(pieces):
            for encoding in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False):
                yield np.array(encoding.ids, dtype="<u4")

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Encodes ``words`` as they stand after a space and remembers them; returns those it has no room for."""
        room = len(self.known) < MOST_REMEMBERED
        rest: dict[str, bytes] = {}
        odd = {w for w in words if len(w) > LONGEST_REMEMBERED or " " in w or w[-1].isspace()}
        plain = list(words - odd)
        groups = [plain[i : i + JOINED] for i in range(0, len(plain), JOINED)]
        for group, ids in zip(groups, self._ids(" " + " ".join(group) for group in groups)):
            starts = np.flatnonzero(self.opens_word[ids]) * 4
            ends, raw = [*starts[1:].tolist(), ids.nbytes], ids.tobytes()
            (self.known if room else rest).update((w, raw[a:b]) for w, a, b in zip(group, starts.tolist(), ends, strict=True))
        rest.update((w, ids.tobytes()) for w, ids in zip(odd, self._ids(" " + w for w in odd)))
        return rest

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        pieces = [SAFE_CUT.split(text) for text in texts]
        starts = [ids.tobytes() for ids in self._ids(p.pop(0) for p in pieces)]
        rest = self._learn(set(chain.from_iterable(pieces)).difference(self.known))
        known = self.known
        for start, words in zip(starts, pieces):
            try:
                yield start + b"".join(map(known.__getitem__, words))
            except KeyError:
                yield start + b"".join([known.get(w) or rest[w] for w in words])

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers; null counts as empty.

        Long texts are cut into segments at safe places and all segments are encoded in
        batches of about equal bytes, so memory does not depend on how long texts are.
        """
        segments = [list(cut_long(text or "")) for text in texts]
        encoded = chain.from_iterable(map(self._encode, by_bytes(chain.from_iterable(segments))))
        for parts in segments:
            yield b"".join(islice(encoded, len(parts)))
