"""URL rules decided by a Bloom filter cascade.

A rule is a host with its subdomains and the beginning of a path, such as ``example.org/en/``.
Every URL is looked up under all keys that a rule for it could have.  A cascade answers
"is this key listed?" exactly for all keys of a corpus: level 1 is a Bloom filter of the
listed keys, level 2 one of the corpus's keys that level 1 lets through wrongly, level 3
one of the listed keys that level 2 lets through wrongly, and so on until none is left.
A lookup needs no join, and the filters stay small: they grow with the number of rules
and only with the logarithm of the number of keys in the corpus.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parishflow.llm.shingles import mix
from parishflow.session import cut_lineage

# A cascade is broadcast; longer rule lists than fit this are refused.
MOST_BYTES = 256 << 20


@dataclass(frozen=True)
class Rule:
    """``verdict`` holds for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, ASCII letters lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, label_counts: list[int], path_lengths: list[int]) -> Column:
    """Keys of all rules that could fit a URL, longest first: parent domains with as many labels
    as some rule has, each with every path beginning."""
    labels = F.size(F.split(host, r"\."))
    domains = F.array_compact(F.array(*(F.when(labels >= n, F.substring_index(host, ".", -n)) for n in label_counts)))
    begins = F.transform(
        F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n)
    )
    keys = F.flatten(F.transform(domains, lambda domain: F.transform(begins, lambda begin: F.concat(domain, begin))))
    return F.array_sort(keys, lambda a, b: F.length(b) - F.length(a))


def bit_places(hashes: np.ndarray, bits: int, probes: int, depth: int) -> np.ndarray:
    """The bits (one row per probe) that stand for 64-bit key hashes in the filter at ``depth``; each depth draws anew."""
    hashes = mix(hashes + np.uint64(depth))
    low, high = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32) | np.uint64(1)
    return (low + np.arange(probes, dtype=np.uint64)[:, None] * high) % np.uint64(bits)


Level = tuple[np.ndarray, int, int]  # the filter's bits as booleans, its number of probes, its depth


def passes(hashes: np.ndarray, level: Level) -> np.ndarray:
    """Whether a filter lets each key through."""
    return level[0][bit_places(hashes, len(level[0]), *level[1:])].all(axis=0)


def is_listed(hashes: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Whether each key is listed; exact for the listed keys and the corpus's keys."""
    listed, open_keys = np.zeros(len(hashes), bool), np.arange(len(hashes))
    for level in levels:
        open_keys = open_keys[passes(hashes[open_keys], level)]
        listed[open_keys] = level[2] % 2 == 0
    return listed


def _level(keys: DataFrame, count: int, error: float, depth: int) -> Level:
    """A Bloom filter of ``keys`` (a long column ``hash``); tasks send set bits, not keys."""
    bits = max(64, ceil(-count * log(error) / log(2) ** 2))
    probes = max(1, round(-log2(error)))
    if bits > MOST_BYTES:
        raise ValueError(f"a filter of {count} keys exceeds {MOST_BYTES} bytes")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(0).to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(bit_places(hashes, bits, probes, depth)).astype(np.int64))], names=["bit"])

    level = np.zeros(bits, bool)
    level[keys.select("hash").mapInArrow(places, "bit long").distinct().toArrow()["bit"].to_numpy()] = True
    return level, probes, depth


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that tell the keys of ``listed`` from all other keys of ``universe`` (long columns ``hash``).

    ``universe`` may repeat keys.  Each later level reads only what the one before got wrong.
    """
    listed = cut_lineage(listed.select("hash").distinct())
    count = listed.count()
    if not count:
        return []
    keys = universe.agg(F.approx_count_distinct("hash")).first()[0]
    # The first level lets through about as many other keys as are listed; later ones halve what is left.
    inside, outside, error, levels = listed, universe.select("hash"), min(0.5, count / max(1, keys)), []
    while count:
        levels.append(_level(inside, count, error, len(levels)))

        def wrong(batches: Iterator[pa.RecordBatch], level: Level = levels[-1]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(passes(batch.column(0).to_numpy().view(np.uint64), level)))

        let_through = outside.mapInArrow(wrong, "hash long").distinct()
        if len(levels) == 1:
            let_through = let_through.join(listed, "hash", "left_anti")
        inside, outside, error = cut_lineage(let_through), inside, 0.5
        count = inside.count()
    return levels


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", key: str = "page_id") -> DataFrame:
    """Every row of ``pages`` with its key, host, path, rule and verdict (``allow`` or ``block``).

    The longest rule that fits decides; of equal rules with both verdicts, ``block`` does.
    Without a fitting rule, ``rule`` is null and the URL is allowed, as no list names it.
    A null URL, or one without ``://``, has an empty host and path.
    """
    spark = pages.sparkSession
    counts = sorted({len(rule.host.split(".")) for rule in rules}) or [1]
    lengths = sorted({len(rule.path) for rule in rules}) or [0]
    keys = rule_keys(F.col("host"), F.col("path"), counts, lengths)
    located = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    universe = located.select(F.explode(keys).alias("key")).select(F.xxhash64("key").alias("hash"))

    def cascade(verdict: str) -> list[Level]:
        listed = spark.createDataFrame([(r.host + r.path,) for r in rules if r.verdict == verdict], "key string")
        return build_cascade(listed.select(F.xxhash64("key").alias("hash")), universe)

    shared = spark.sparkContext.broadcast((cascade("block"), cascade("allow")))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``found``: twice the place of the first fitting key, plus 1 if it blocks; null if none fits."""
        block, allow = shared.value
        for batch in batches:
            keys = batch.column("found")
            hashes = keys.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            blocked = is_listed(hashes, block)
            fits = blocked | is_listed(hashes, allow)
            ends = np.cumsum(keys.value_lengths().fill_null(0).to_numpy())
            begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            hits = np.flatnonzero(fits)
            at = np.searchsorted(hits, begins)  # first fitting key at or after the row's first
            first = np.append(hits, len(hashes))[at]
            places = pa.array(2 * (first - begins) + np.append(blocked, False)[first], pa.int32(), mask=first >= ends)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], places], names=batch.schema.names)

    # A table function, as the optimiser could merge the keys' expressions into a column function.
    hashed = located.withColumn("found", F.transform(keys, lambda k: F.xxhash64(k)))
    judged = hashed.mapInArrow(decide, T.StructType([*located.schema.fields, T.StructField("found", T.IntegerType())]))
    return judged.select(
        key, "host", "path", F.when(F.col("found").isNotNull(), F.get(keys, F.shiftright("found", 1))).alias("rule"),
        F.when(F.col("found") % 2 == 1, "block").otherwise("allow").alias("verdict"),
    )
