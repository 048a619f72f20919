"""Stable shards by jump consistent hashing, written with Spark SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parishflow.session import scratch_path

# Jumps computed for every key.  A key makes about ln(shards) of them, so more are needed
# hardly ever; the remainder is then computed for that key alone.
USUAL_JUMPS = 48


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a key: the last jump target below ``shards``.

    From shard b the next jump goes to floor((b + 1) / r), r being the key's next
    pseudo-random number in (0, 1].  Appending a shard moves only the keys that jump to it.
    Null keys share one shard.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, turn: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, turn), 11) + 1) / F.lit(2.0**53)
        target = F.floor(F.least((state["shard"] + 1) / uniform, F.lit(float(shards))))
        moved = F.struct(target.cast("long").alias("shard"), (target >= shards).alias("done"))
        stopped = F.struct(state["shard"].alias("shard"), F.lit(True).alias("done"))
        return F.when(state["done"] | (target >= shards), stopped).otherwise(moved)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(False).alias("done"))
    usual = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, USUAL_JUMPS))), start, jump)
    if shards > USUAL_JUMPS:
        rest = F.aggregate(F.sequence(F.lit(USUAL_JUMPS + 1), F.lit(shards)), usual, jump)
        usual = F.when(usual["done"], usual).otherwise(rest)
    return usual["shard"].cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its shard and its slot there.

    Returns the key, size (UTF-8 bytes of the text plus 1; a null text has none),
    text_crc32 (of an empty text where it is null), law (always ``key``: the key and the
    number of shards alone decide), shard, slot (gapless from 0 within the shard) and
    grown_shard (the shard if one more were appended).  Repeated keys share a shard.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "shards")
    docs.select(
        F.col(key),
        (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(path)
    # Rows are numbered inside stretches of consecutive row ids, which stay small however
    # many rows a shard or a key has; a stretch begins after its shard's earlier rows.
    placed = spark.read.parquet(path).withColumn("stretch", F.shiftright("row", 16))
    sizes = placed.groupBy("shard", "stretch").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("shard", "stretch", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("begin"))
    place = F.row_number().over(Window.partitionBy("shard", "stretch").orderBy("row")) - 1
    return placed.withColumn("place", place).join(begins, ["shard", "stretch"]).select(
        key, "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("begin") + F.col("place")).alias("slot"), "grown_shard"
    )
