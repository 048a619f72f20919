"""Token files: the ids of a corpus in key order, packed by Simple-8b, for training loaders.

A token table is a folder of Parquet files, one or more per shard.  Each row is a page:

    shard int, page int      place of the page in the corpus
    first long               tokens of the shard before the page
    doc_ids, lengths         the page's documents in order, and their token counts
    offsets                  where each document's words begin
    words binary             little-endian 64-bit Simple-8b words (see ``simple8b``)
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parishflow.llm.simple8b import pack, unpack
from parishflow.llm.tokens import WordEncoder, broadcast_tokenizer

PAGE_DOCUMENTS, PAGE_TOKENS = 2_000, 1_000_000
PAGES = "shard int, page int, first long, doc_ids array<long>, lengths array<int>, offsets array<int>, words binary"


def _pages(encoded: Iterator[tuple[int | None, np.ndarray]]) -> Iterator[tuple[list, list]]:
    """Documents gathered into pages of bounded size."""
    keys, ids, size = [], [], 0
    for key, tokens in encoded:
        keys.append(key)
        ids.append(tokens)
        size += len(tokens)
        if size >= PAGE_TOKENS or len(keys) >= PAGE_DOCUMENTS:
            yield keys, ids
            keys, ids, size = [], [], 0
    if keys:
        yield keys, ids


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Encodes every text of ``docs`` whole, appends ``end_id`` and writes a token table in key order.

    A null text counts as empty and holds only the end id.  Null keys come first; rows
    that repeat a key stay, in an order fixed by their texts.
    """
    shared = broadcast_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared)
        shard, first = TaskContext.get().partitionId(), 0
        encoded = (
            (doc_id, np.frombuffer(ids + end, "<u4"))
            for batch in batches
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist()))
        )
        for page, (keys, ids) in enumerate(_pages(encoded)):
            words, offsets = pack(ids)
            lengths = [len(i) for i in ids]
            row = [shard, page, first, keys, lengths, offsets.tolist(), words.astype("<u8").tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, ARROW_PAGES)], names=COLUMNS
            )
            first += sum(lengths)

    ordered = [F.col("key").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows.repartitionByRange(*ordered).sortWithinPartitions(*ordered).mapInArrow(encode, PAGES).write.parquet(path)


COLUMNS = [column.split()[0] for column in PAGES.split(", ")]
ARROW_PAGES = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token table: doc_id, start (tokens of all documents before it),
    n_tokens and ids_crc32 (of its ids as little-endian unsigned 32-bit integers)."""
    pages = spark.read.schema(PAGES).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                lengths = np.array(page["lengths"], np.int64)
                ids = unpack(np.frombuffer(page["words"], "<u8"), np.array(page["offsets"], np.int64), lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([page["shard"]] * len(ids), pa.int32()),
                        pa.array(page["doc_ids"], pa.int64()),
                        pa.array(page["first"] + np.cumsum(lengths) - lengths, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array([zlib.crc32(i.astype("<u4").tobytes()) for i in ids], pa.int64()),
                    ],
                    names=["shard", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    documents = pages.mapInArrow(decode, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    # One row per shard, so as few as the table has files.
    sizes = pages.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).sort("shard").collect()
    before = zip((shard for shard, _ in sizes), accumulate((size for _, size in sizes), initial=0))
    offsets = spark.createDataFrame(list(before), "shard int, before long")
    return documents.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
