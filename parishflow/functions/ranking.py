"""Exact, reproducible selection of the first q rows of each stratum in a seeded random order.

Rows are ordered by ``u = xxhash64(seed, key)`` (ties by the key), which does
not depend on partitioning or file order.  Ranking a whole stratum with one
window would send the stratum — possibly most of the table — to a single task.
Instead the top bits of ``u`` split each stratum into ``2**bits`` buckets whose
order agrees with ``u``; per-bucket counts (a table bounded by strata × buckets,
so safe to broadcast) give each bucket's offset.  Buckets entirely inside the
quota are taken whole, buckets entirely past it are skipped, and only the one
boundary bucket per stratum is ranked by a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BUCKET_BITS = 12


def seeded_order(key_cols: Sequence[str], seed: int) -> F.Column:
    """The 64-bit pseudo-random sort key of a row."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in key_cols])


def choose_first(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int,
    quotas: DataFrame | int,
    strata: Sequence[str] = (),
    bits: int = DEFAULT_BUCKET_BITS,
    flag: str = "_chosen",
) -> DataFrame:
    """``df`` plus boolean ``flag``: whether the row is among the first quota rows of its stratum.

    ``quotas`` is an int (one quota for every stratum) or a DataFrame with the
    strata columns and an integer column ``quota`` (bounded by the number of
    strata; broadcast).  Strata missing from ``quotas`` get quota 0.
    """
    strata = list(strata)
    tagged = df.withColumn("_u", seeded_order(key_cols, seed)).withColumn(
        "_b", F.shiftright(F.col("_u"), 64 - bits)
    )
    counts = tagged.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    part_by = [F.col(c) for c in strata] or [F.lit(0)]
    before = Window.partitionBy(*part_by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if isinstance(quotas, int):
        buckets = buckets.withColumn("_q", F.lit(int(quotas)).cast("bigint"))
    else:
        if not strata:
            raise ValueError("a quota table needs strata columns; pass an int quota instead")
        q = quotas.select(*strata, F.col("quota").cast("bigint").alias("_q"))
        buckets = buckets.join(F.broadcast(q), strata, "left")
        buckets = buckets.withColumn("_q", F.coalesce(F.col("_q"), F.lit(0)))
    buckets = buckets.select(
        *strata,
        "_b",
        F.when(F.col("_off") + F.col("_cnt") <= F.col("_q"), F.lit("all"))
        .when(F.col("_off") >= F.col("_q"), F.lit("none"))
        .otherwise(F.lit("part"))
        .alias("_state"),
        (F.col("_q") - F.col("_off")).alias("_rest"),
    )
    joined = tagged.join(F.broadcast(buckets), [*strata, "_b"], "inner")
    whole = joined.filter(F.col("_state") != "part").withColumn(flag, F.col("_state") == "all")
    in_bucket = Window.partitionBy(*strata, "_b").orderBy("_u", *key_cols)
    boundary = joined.filter(F.col("_state") == "part").withColumn(
        flag, F.row_number().over(in_bucket) <= F.col("_rest")
    )
    return whole.unionByName(boundary).drop("_u", "_b", "_state", "_rest")


def dense_ids(
    df: DataFrame, key_cols: Sequence[str], first_id: int, seed: int = 0, bits: int = DEFAULT_BUCKET_BITS, col: str = "id"
) -> DataFrame:
    """``df`` plus ``col``: distinct ids first_id, first_id + 1, … in a fixed order of ``key_cols``.

    The order (seeded hash, then key) does not depend on partitioning, so
    recomputing the same input gives every row the same id.  Ids are numbered
    per hash bucket plus the bucket's offset, never in one global window.
    """
    tagged = df.withColumn("_u", seeded_order(key_cols, seed)).withColumn("_b", F.shiftright(F.col("_u"), 64 - bits))
    counts = tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(F.lit(0)).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    joined = tagged.join(F.broadcast(offsets), "_b", "inner")
    in_bucket = Window.partitionBy("_b").orderBy("_u", *key_cols)
    ident = F.lit(int(first_id)) + F.col("_off") + F.row_number().over(in_bucket) - 1
    return joined.withColumn(col, ident.cast("bigint")).drop("_u", "_b", "_off")
