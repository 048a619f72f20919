"""Secrets in texts: known credential shapes, and strings that look random.

Shapes are found by pattern.  For the rest, a window slides over every candidate string;
the Shannon entropy of its characters is kept up to date from counts as one character
enters and one leaves, and is judged by the character class of the string.  Candidates can
be several strings joined together, so each part is judged by its own class first, and what
is left of the candidate as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Credential shapes: kind, pattern, group whose length counts, least length.
SHAPES = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
KINDS = [kind for kind, *_ in SHAPES] + ["entropy"]

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Character classes of candidates, narrowest first: pattern and least entropy, in bits per character, of a secret.
CLASSES = [
    (re.compile(r"[0-9]+"), float("inf")),  # numbers are identifiers, not secrets
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.0),
    (re.compile(r"[A-Za-z_=/+-]+"), 4.1),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
]
# Candidates may be several strings joined by these.
SEPARATORS = "/=_-"
SEPARATOR = re.compile(f"[{SEPARATORS}]")
PART = re.compile(f"[^{SEPARATORS}]+")
# What is no secret although it looks random: UUIDs, stand-ins in documentation with what is
# joined to them without a separator, and paths and slugs of plain words.
UUID = re.compile(r"(?<![0-9A-Za-z])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9A-Za-z])")
STAND_IN = re.compile(r"example|placeholder|changeme|your[_-]|xxxx|1234567|abcdefg", re.IGNORECASE)
PLAIN_WORDS = re.compile(r"[a-z]{1,%d}([/_-][a-z]{1,%d})+/?" % (WINDOW - 1, WINDOW - 1))
# c * log2(c) for a character that a window holds c times.
TERMS = [0.0] + [c * log2(c) for c in range(1, WINDOW + 1)]


def random_stretches(candidate: str, least: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Where ``candidate`` is covered by windows with ``least`` bits per character or more."""
    if least > log2(window):
        return []
    counts: dict[str, int] = dict.fromkeys(candidate, 0)
    total, stretches = 0.0, []  # total: sum of the terms of all counts
    most = (log2(window) - least) * window  # entropy = log2(window) - total / window
    for end, entering in enumerate(candidate, 1):
        counts[entering] += 1
        total += TERMS[counts[entering]] - TERMS[counts[entering] - 1]
        if end > window:
            leaving = candidate[end - window - 1]
            counts[leaving] -= 1
            total += TERMS[counts[leaving]] - TERMS[counts[leaving] + 1]
        if end >= window and total <= most + 1e-9:
            begin = stretches.pop()[0] if stretches and stretches[-1][1] >= end - window else end - window
            stretches.append((begin, end))
    return stretches


def _judge(text: str) -> list[tuple[int, int]]:
    """The random stretches of a candidate or a part of one, judged by its character class."""
    if len(text) < WINDOW or PLAIN_WORDS.fullmatch(text):
        return []
    return random_stretches(text, next(bits for pattern, bits in CLASSES if pattern.fullmatch(text)))


def find_random(candidate: str) -> list[tuple[int, int]]:
    """The random stretches of a candidate's parts, and of what they leave of it."""
    spans = [(part.start() + a, part.start() + b) for part in PART.finditer(candidate) for a, b in _judge(part[0])]
    rest = _blank(candidate, spans)
    return spans + [(part.start() + a, part.start() + b) for part in CANDIDATE.finditer(rest) for a, b in _judge(part[0])]


def _blank(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` with spaces for ``spans``, which are sorted, and for the separators beside them."""
    pieces, at = [], 0
    for start, end in spans:
        start, end = max(start, at), max(end, at)
        while start > at and text[start - 1] in SEPARATORS:
            start -= 1
        while end < len(text) and text[end] in SEPARATORS:
            end += 1
        pieces += text[at:start], " " * (end - start)
        at = end
    return "".join([*pieces, text[at:]])


def _stand_ins(candidate: str) -> list[tuple[int, int]]:
    """The parts between separators that hold a stand-in."""
    spans, at = [], 0
    while match := STAND_IN.search(candidate, at):
        start = max(at, *(candidate.rfind(s, at, match.start()) + 1 for s in SEPARATORS))
        after = SEPARATOR.search(candidate, match.end())
        at = after.start() if after else len(candidate)
        spans.append((start, at))
    return spans


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets of ``text`` by start, then kind; ends are exclusive.

    Known shapes are matched leftmost and without overlap per kind.  ``entropy`` spans are
    random-looking strings in what known shapes leave of the text.
    """
    spans = [
        (kind, *match.span())
        for kind, pattern, group, least in SHAPES
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]
    for match in CANDIDATE.finditer(_blank(text, sorted(span[1:] for span in spans))):
        rest = _blank(match[0], [found.span() for found in UUID.finditer(match[0])])
        for part in CANDIDATE.finditer(_blank(rest, _stand_ins(rest))):
            begin = match.start() + part.start()
            spans += (("entropy", begin + a, begin + b) for a, b in find_random(part[0]))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: the key and ``secrets``, an array of (kind, start, end) in code points.

    Null and empty texts have none.  Other columns are left out.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = (find_secrets(text or "") for text in texts.to_pylist())
            yield pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in found], kind)

    return docs.select(F.col(key), scan(F.col(text)).alias("secrets"))


def summarise_secrets(scanned: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts per known shape, a digest of their spans, and all spans as ``kind:start:end`` joined by commas."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def having(kind):
        return F.filter("secrets", lambda s: s["kind"] == kind)

    return scanned.select(
        key,
        *(F.size(having(kind)).cast("long").alias(f"n_{kind}") for kind, *_ in SHAPES),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
