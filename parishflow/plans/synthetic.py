"""Synthetic tables generated for the parishes of a table folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import generate as gen
from .raw import RawTables, resolve_date


def synthetic_tables(
    spark: SparkSession,
    tables_dir: str,
    d: dt.date | str | None = None,
    seed: int = 42,
    municipality: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Generate every synthetic table for the parishes of ``tables_dir``; one row per table with its row count.

    With ``output``, each table is written there as ``<name>.parquet`` (replacing
    earlier runs) and the counts are those of the written files.
    """
    raw = RawTables(spark, tables_dir)
    day = resolve_date(raw, d)
    tables = gen.gen_dataset(raw.parishes, day, seed, municipality=municipality)
    if output is not None:
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{output.rstrip('/')}/{name}.parquet")
        tables = {name: spark.read.parquet(f"{output.rstrip('/')}/{name}.parquet") for name in tables}
    counts = [df.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("tabla"), "filas") for name, df in tables.items()]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
