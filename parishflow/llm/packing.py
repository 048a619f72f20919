"""Hierarchical best-fit packing of tokenised documents into fixed-length sequences.

Pieces are spread evenly, so that every partition has short ones to fill up the long.
Every partition packs its own pieces best-fit and hands on nearly full bins as finished.
Underfull bins become the items of the next round, spread over fewer partitions, until
one partition has seen what is left.  A bin travels with its members (never more than a
sequence holds), so no round needs a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parishflow.llm.tokens import WordEncoder, broadcast_tokenizer
from parishflow.session import scratch_path

MEMBER = "doc_id long, piece int, start long, length long, ids_crc32 long, offset long"
BINS = f"sequence_id long, size int, members array<struct<{MEMBER.replace(' long', ':long').replace(' int', ':int')}>>"
# Items that one task packs at a time (about 100 bytes each).
TASK_ITEMS = 400_000


def cut_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token pieces of every whole text plus ``end_id``: doc_id, piece, start, length, ids_crc32.

    A document of up to ``size`` tokens is one piece.  A longer one is cut into pieces of
    ``size``, of which the first may be shorter.  A null text counts as empty.
    """
    shared = broadcast_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids += end
                total = len(ids) // 4
                begin, stop = 0, total % size or size
                for piece in range(-(-total // size)):
                    rows.append((doc_id, piece, begin, stop - begin, zlib.crc32(ids[begin * 4 : stop * 4])))
                    begin, stop = stop, stop + size
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(cut, MEMBER.removesuffix(", offset long"))


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of every item: largest items first, each into the fullest bin that still takes it."""
    bins = np.zeros(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by room left
    rooms = 0  # bit r is set when a bin with room r is open
    opened = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, opened
            opened += 1
        bins[item] = chosen
        if room > size:
            open_bins[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins


def _merge(table: pa.Table, capacity: int, first_id: int) -> pa.RecordBatch:
    """The rows of ``table`` (bins that act as items) packed best-fit into new bins."""
    sizes = table["size"].to_numpy()
    bins = best_fit(sizes, capacity)
    order = np.argsort(bins, kind="stable")
    members = table["members"].combine_chunks().take(pa.array(order))
    counts, sizes, bins = members.value_lengths().to_numpy(), sizes[order].astype(np.int64), bins[order]
    heads = np.flatnonzero(np.diff(bins, prepend=-1))  # first item of every new bin
    before = np.cumsum(sizes) - sizes
    place = before - np.repeat(before[heads], np.diff(heads, append=len(bins)))
    flat = members.flatten()
    columns = [flat.field(i) for i in range(flat.type.num_fields - 1)]
    columns.append(pa.array(flat.field("offset").to_numpy() + np.repeat(place, counts)))
    moved = pa.StructArray.from_arrays(columns, fields=list(flat.type))
    ends = np.concatenate([[0], np.cumsum(np.add.reduceat(counts, heads))])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(first_id + np.arange(len(heads)), pa.int64()),
            pa.array(np.add.reduceat(sizes, heads), pa.int32()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), moved),
        ],
        names=["sequence_id", "size", "members"],
    )


def pack_sequences(pieces: DataFrame, capacity: int, nearly_full: float = 0.99, fan_in: int = 8) -> DataFrame:
    """``pieces`` (as ``cut_pieces`` returns them) with sequence_id and their offset there.

    Sequences hold at most ``capacity`` tokens without gaps.  Each round is written below
    the shared checkpoint folder.  Rounds end when one task has packed all that was left;
    if more is left than a task takes, they end when a round hardly merges any bins.
    """
    spark = pieces.sparkSession
    folder = scratch_path(spark, "packing")

    def pack(turn: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            next_id = turn << 56 | TaskContext.get().partitionId() << 32
            waiting, rows = [], 0
            for batch in batches:
                waiting.append(batch)
                rows += len(batch)
                if rows >= TASK_ITEMS:
                    yield (merged := _merge(pa.Table.from_batches(waiting), capacity, next_id))
                    next_id, waiting, rows = next_id + len(merged), [], 0
            if rows:
                yield _merge(pa.Table.from_batches(waiting), capacity, next_id)

        return run

    member = F.struct("doc_id", "piece", "start", "length", "ids_crc32", F.lit(0).cast("long").alias("offset"))
    items = pieces.hint("rebalance").select(F.lit(0).cast("long").alias("sequence_id"), F.col("length").cast("int").alias("size"), F.array(member).alias("members"))
    finished, turn, tasks, left = [], 0, None, float("inf")
    while True:
        path = f"{folder}/round-{turn}"
        items.mapInArrow(pack(turn), BINS).write.parquet(path)
        bins = spark.read.schema(BINS).parquet(path)
        underfull = bins.filter(F.col("size") < nearly_full * capacity)
        count, writers = underfull.agg(F.count("*"), F.countDistinct(F.shiftright("sequence_id", 32))).first()
        if count == 0 or tasks == 1 or count > 0.98 * left:
            finished.append(bins)
            break
        finished.append(bins.filter(F.col("size") >= nearly_full * capacity))
        tasks = max(-(-min(writers, tasks or writers) // fan_in), -(-count // TASK_ITEMS))
        items, left, turn = underfull.repartition(tasks), count, turn + 1
    return reduce(DataFrame.unionAll, finished).select("sequence_id", F.inline("members")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
