"""Token counts, token files and packing against the tokenizer itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parishflow.llm.packing import best_fit, cut_pieces, pack_sequences
from parishflow.llm.simple8b import pack, unpack
from parishflow.llm.token_counts import count_tokens
from parishflow.llm.token_files import read_token_files, write_token_files
from parishflow.llm.tokens import WordEncoder, cut_long


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_encoder_equals_the_tokenizer(tokenizer_path, ids_of):
    class Shared:
        value = (Tokenizer.from_file(tokenizer_path), {})

    draw = random.Random(1)
    parts = [" ", "  ", "\n", "a", "the", "'s", "'", "<|endoftext|>", "1", "é", " ", "\x1c", ".", "日本", "\t", "​", "😀", "x" * 70]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(3000))]
    for text, ids in zip(texts, WordEncoder(Shared).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == ids_of(text)


def test_long_texts_are_cut_without_loss():
    text = "word, " * 1000
    parts = list(cut_long(text, 100))
    assert len(parts) > 10 and "".join(parts) == text
    assert list(cut_long("x" * 1000, 100)) == ["x" * 1000]


def test_simple8b_round_trip():
    draw = np.random.default_rng(5)
    documents = [draw.integers(0, 2 ** draw.integers(1, 33), size, dtype=np.uint64).astype(np.uint32) for size in [0, 1, 59, 60, 61, 2048, 2049, 9000] * 8]
    words, offsets = pack(documents)
    lengths = np.array([len(d) for d in documents])
    for before, after in zip(documents, unpack(words, offsets, lengths)):
        assert np.array_equal(before, after)
    assert len(pack([np.zeros(60, np.uint32)])[0]) == 1  # sixty narrow ids share a word
    assert pack([])[0].size == 0


def test_counts_and_files_hold_all_ids(spark, odd_docs, tokenizer_path, ids_of, tmp_out):
    rows = sorted(((r["doc_id"], r["text"]) for r in odd_docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    counts = count_tokens(odd_docs, tokenizer_path, 10)
    got = sorted(((r["doc_id"] or 0, r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in counts.collect()))
    assert got == sorted((d or 0, len((t or "").encode()), len(ids_of(t)), len(ids_of(t)) > 10) for d, t in rows)

    write_token_files(odd_docs, tokenizer_path, f"{tmp_out}/tokens")
    start, expected = 0, []
    for doc_id, text in rows:
        ids = np.array([*ids_of(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    read = read_token_files(spark, f"{tmp_out}/tokens").collect()
    assert sorted(map(tuple, read), key=lambda r: r[1]) == expected


def test_empty_tables(spark, odd_docs, tokenizer_path, tmp_out):
    none = odd_docs.limit(0)
    write_token_files(none, tokenizer_path, f"{tmp_out}/none")
    assert read_token_files(spark, f"{tmp_out}/none").count() == 0
    assert count_tokens(none, tokenizer_path, 1).count() == 0
    assert pack_sequences(cut_pieces(none, tokenizer_path, 64), 64).count() == 0


def test_best_fit_fills_the_fullest_bin():
    assert best_fit(np.array([5, 6, 4, 5]), 10).tolist() == [1, 0, 0, 1]
    assert len(set(best_fit(np.full(10, 6), 10).tolist())) == 10


def test_packing_places_every_token_once(odd_docs, tokenizer_path, ids_of):
    capacity = 64
    packed = pack_sequences(cut_pieces(odd_docs, tokenizer_path, capacity), capacity).collect()
    total = sum(len(ids_of(r["text"])) + 1 for r in odd_docs.collect())
    assert sum(r["length"] for r in packed) == total
    ends: dict[int, int] = {}
    for row in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)  # no gap, no overlap
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= capacity and len(ends) <= 1.02 * total / capacity + 1
    whole = [r for r in packed if r["doc_id"] == 7]
    assert all(r["length"] == capacity for r in whole if r["piece"] > 0)
    assert sorted(r["start"] for r in whole)[0] == 0
    ids = np.array([*ids_of("many words without an end, " * 60_000), 0], "<u4")
    assert all(zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in whole)


def test_short_pieces_fill_sequences_of_long_ones_from_other_partitions(spark):
    # Made-up pieces: the first partitions hold only long ones, the others what would fill their sequences.
    count = 13 * 1200
    rows = spark.range(0, count, 1, 13).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 1200, 1100).otherwise(79).cast("long").alias("length"))
    pieces = rows.select("doc_id", F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"), "length", F.lit(0).cast("long").alias("ids_crc32"))
    packed = pack_sequences(pieces, 2048)
    assert packed.count() == count
    assert packed.select("sequence_id").distinct().count() <= 1.02 * 1200
