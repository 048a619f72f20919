"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hash buckets of n-grams, and the lengths of n-grams that are counted.
BUCKETS, LENGTHS = 1 << 16, (1, 2, 3, 4)
# Labelled rows that a model learns from at most, and characters of a text taken at a time.
SAMPLE_ROWS, CHUNK = 20_000, 1 << 16
# A model is broadcast, with a quarter of a megabyte for each language; more languages than this are refused.
MOST_LANGUAGES = 256
# Log-probabilities looked up at a time.
LOOKED_UP = 1 << 22
MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass
class LanguageModel:
    """Learned languages, and per n-gram bucket the log-probability under each of them."""

    languages: list[str]
    log_probabilities: np.ndarray  # BUCKETS x languages, float32


def ngram_buckets(text: str) -> np.ndarray:
    """The bucket of every n-gram of the lower-cased text, padded by a space at both ends."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    found, rolling = [], np.zeros(len(codes), np.uint32)
    for length in range(1, max(LENGTHS) + 1):
        if length > len(codes):
            break
        rolling = (rolling[: len(codes) - length + 1] ^ codes[length - 1 :]) * MULTIPLIER
        rolling ^= rolling >> np.uint32(15)
        if length in LENGTHS:
            found.append(rolling & np.uint32(BUCKETS - 1))
    return np.concatenate(found)


def _slices(text: str) -> Iterator[str]:
    """Long texts in slices, which bounds memory; only n-grams across a slice's end are padded."""
    return (text[i : i + CHUNK] for i in range(0, len(text), CHUNK))


def language_quotas(rows: dict[str, int], sample_rows: int) -> dict[str, float]:
    """Rows to learn from per language: all of the rare ones, and an equal number of the others."""
    quotas, left = {}, float(sample_rows)
    for number, name in enumerate(sorted(rows, key=rows.get)):
        quotas[name] = min(rows[name], left / (len(rows) - number))
        left -= quotas[name]
    return quotas


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """A model of every language in ``lang``; None if no row has both a language and a text.

    Learns from about ``sample_rows`` labelled rows at most, chosen in each language by a
    hash of the text; the text with the least hash is always among them.  Copies of a text
    count once.  Raises ValueError for more than ``MOST_LANGUAGES`` languages, which means
    that the column holds something else.
    """
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    if (count := labelled.select("lang").distinct().count()) > MOST_LANGUAGES:
        raise ValueError(f"column {lang} holds {count} different languages; at most {MOST_LANGUAGES} are expected")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    sizes = {name: (rows, least) for name, rows, least in labelled.groupBy("lang").agg(F.count("*"), F.min(draw)).collect()}
    if not sizes:
        return None
    quotas = language_quotas({name: rows for name, (rows, _) in sizes.items()}, sample_rows)
    limits = [(name, max(least, int(quotas[name] / rows * (1 << 40)))) for name, (rows, least) in sizes.items()]
    limits = docs.sparkSession.createDataFrame(limits, "lang string, most long")
    sample = labelled.join(F.broadcast(limits), "lang").filter(draw <= F.col("most")).select("lang", "text").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, whole in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                mine = counts.setdefault(name, np.zeros(BUCKETS, np.int64))
                for part in _slices(whole):
                    mine += np.bincount(ngram_buckets(part), minlength=BUCKETS)
        for name, mine in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([mine.tolist()], pa.list_(pa.int64()))], names=["lang", "counts"])

    parts = sample.mapInArrow(count, "lang string, counts array<long>")
    # Summed per language and bucket: the driver gets BUCKETS numbers for each language.
    sums = parts.select("lang", F.posexplode("counts").alias("bucket", "n")).filter("n > 0").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = sums.toArrow()
    if not len(table):
        return None
    languages, rows = np.unique(table["lang"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[table["bucket"].to_numpy(), rows] += table["n"].to_numpy()
    return LanguageModel(languages.tolist(), np.log(counts / counts.sum(axis=0)).astype(np.float32))


def score_texts(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """The summed log-probability (texts x languages) of all n-grams of every text, many texts at a time."""
    totals, waiting, owners, size = np.zeros((len(texts), weights.shape[1])), [], [], 0

    def add() -> None:
        begins = np.cumsum([0, *map(len, waiting[:-1])])
        np.add.at(totals, owners, np.add.reduceat(weights[np.concatenate(waiting)], begins, dtype=np.float64))

    for row, text in enumerate(texts):
        for part in _slices(text):
            waiting.append(ngram_buckets(part))
            owners.append(row)
            size += len(waiting[-1])
            if size * weights.shape[1] >= LOOKED_UP:
                add()
                waiting, owners, size = [], [], 0
    if waiting:
        add()
    return totals


def language(text: Column, df: DataFrame, model: LanguageModel | None) -> Column:
    """struct<lang_pred: string, score: double> for a text column of ``df``.

    ``und`` with score 0 where the text is null or has no letter.  Otherwise the most
    probable language and its probability, all languages being equally likely beforehand.
    Ties go to the first in alphabetical order; without a model lang_pred is null.
    """
    shared = df.sparkSession.sparkContext.broadcast(model and (model.languages, model.log_probabilities))
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        learned = shared.value
        for texts in batches:
            known = [text if text and any(map(str.isalpha, text)) else "" for text in texts.to_pylist()]
            found = [{"lang_pred": None if text else "und", "score": 0.0} for text in known]
            if learned:
                languages, weights = learned
                rows = [row for row, text in enumerate(known) if text]
                totals = score_texts([known[row] for row in rows], weights)
                odds = np.exp(totals - totals.max(axis=1, keepdims=True))
                for row, best, score in zip(rows, totals.argmax(axis=1).tolist(), (1 / odds.sum(axis=1)).tolist()):
                    found[row] = {"lang_pred": languages[best], "score": score}
            yield pa.array(found, kind)

    return identify(text)
