"""Grace hash de-duplication: texts are dealt into buckets by hash until each bucket's
distinct texts fit a hash table that compares complete contents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parishflow.session import scratch_path

# Bytes of distinct text that one task's table may hold.
TABLE_BYTES = 128 << 20
GROUPS = "text binary, text_sha256 string, keep_id long, group_size long"
NAMES = ["text", "text_sha256", "keep_id", "group_size"]


def _rows(texts: list, digests: list, keys: list, sizes: list) -> pa.RecordBatch:
    kinds = [pa.binary(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip((texts, digests, keys, sizes), kinds)], names=NAMES)


def _add(table: dict, text: bytes, key: int | None, size: int) -> None:
    group = table[text]
    group[0] = key if group[0] is None else group[0] if key is None else max(group[0], key)
    group[1] += size


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of a batch, so that a text with very many copies is dealt out once per batch."""
    for batch in batches:
        table: dict[bytes, list] = {}  # an open-addressing table keyed by complete contents
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            table.setdefault(text, [None, 0])
            _add(table, text, key, 1)
        keys, sizes = zip(*table.values()) if table else ((), ())
        yield _rows(list(table), [None] * len(table), keys, sizes)


def _match(table_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Groups of a bucket; texts that came when the table was full are passed on with their contents."""
        table: dict[bytes, list] = {}
        used = 0
        for batch in batches:
            spilled = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                if text not in table:
                    if used and used + len(text) > table_bytes:
                        spilled.append(row)
                        continue
                    table[text] = [None, 0]
                    used += len(text) + 200
                _add(table, text, batch["keep_id"][row].as_py(), batch["group_size"][row].as_py())
            if spilled:
                yield pa.RecordBatch.from_arrays(batch.take(pa.array(spilled)).columns, names=NAMES)
        found = iter(table.items())
        while part := [item for item, _ in zip(found, range(10_000))]:
            keys, sizes = zip(*(group for _, group in part))
            yield _rows([None] * len(part), [hashlib.sha256(text).hexdigest() for text, _ in part], keys, sizes)

    return run


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per distinct text of ``docs``: text_sha256, keep_id (its largest key), group_size.

    Each level deals the texts that are still open into buckets by another hash, and
    writes groups and leftovers to the shared checkpoint folder.  A text waits for the
    next level only if it is new to a full table, so all its copies wait together.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "copies")
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    open_texts = docs.select(F.col(key).cast("long").alias("key"), whole.alias("text")).mapInArrow(_combine, GROUPS)
    levels = []
    while not levels or not open_texts.isEmpty():
        path = f"{folder}/level-{len(levels)}"
        dealt = open_texts.repartition(F.xxhash64("text", F.lit(len(levels))))
        dealt.mapInArrow(_match(table_bytes), GROUPS).write.parquet(path)
        level = spark.read.schema(GROUPS).parquet(path)
        levels.append(level.filter(F.col("text").isNull()).drop("text"))
        open_texts = level.filter(F.col("text").isNotNull())
    return reduce(DataFrame.unionAll, levels)


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Every row of ``docs`` with the group of rows whose whole text is identical:
    the key, keep_id, group_size, kept and text_sha256.

    The row with the largest key stays.  A null text counts as empty.  Rows that repeat
    both key and text are marked alike; a null key stays only where all its copies have none.
    """
    groups = copy_groups(docs, key, text, table_bytes)
    rows = docs.select(F.col(key), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_sha256"))
    # Groups were formed on complete contents; the digest only names them.
    return rows.join(groups, "text_sha256").select(
        key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row of ``docs``, with all its columns, for every distinct text: one that has the largest key."""
    rows = docs.select(F.struct("*").alias("row"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_sha256"))
    same_key = F.col("row").getField(key).eqNullSafe(F.col("keep_id"))
    stay = rows.join(copy_groups(docs, key, text, table_bytes), "text_sha256").filter(same_key)
    return stay.dropDuplicates(["text_sha256"]).select("row.*")
