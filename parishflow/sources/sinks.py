"""Writing the stored tables: upserts by date, idempotent appends and exports.

Plain Parquet has no transactions and no MERGE, so the stored feature table
is kept partitioned by ``fecha`` and changed one date partition at a time:
the affected dates are read, merged with the batch, staged to a separate
folder (which also cuts the lineage back to the files being replaced), and
written back with dynamic partition overwrite.  A run that stops midway is
finished from its staged copy by the next one.  Dates the batch does not touch
are never rewritten.  One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..functions.ranking import dense_ids
from ..session import reusable
from .schemas import FEATURE_VALUE_COLUMNS, FEATURES_PARROQUIA_DAILY

KEY = ["fecha", "parroquia_id"]


def as_utc_timestamp(t: dt.datetime):
    """A Spark timestamp literal for ``t``; a naive ``t`` is taken as UTC."""
    aware = t if t.tzinfo is not None else t.replace(tzinfo=dt.timezone.utc)
    return F.lit(aware).cast("timestamp")


def read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path`` read with ``schema``, or None when the path does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str] | None = None) -> DataFrame:
    """The table at ``path``, created empty with ``schema`` when absent."""
    existing = read_or_none(spark, path, schema)
    if existing is not None:
        return existing
    writer = spark.createDataFrame([], schema).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(schema).parquet(path)


def import_feature_table(source: DataFrame, target: str) -> DataFrame:
    """Copy a stored feature table into ``target``, partitioned by fecha (replacing ``target``)."""
    columns = FEATURES_PARROQUIA_DAILY.fieldNames()
    by_date(source.select(*columns)).write.mode("overwrite").partitionBy("fecha").parquet(target)
    return source.sparkSession.read.schema(FEATURES_PARROQUIA_DAILY).parquet(target)


def by_date(rows: DataFrame) -> DataFrame:
    """Rows clustered by fecha, so that a date is written as few files; adaptive execution splits a large date over tasks."""
    return rows.hint("rebalance", "fecha")


def reject_duplicate_keys(batch: DataFrame, key: list[str] = KEY) -> None:
    """Fail when a key occurs twice in the batch."""
    dup = batch.groupBy(*key).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"batch holds key {[dup[0][k] for k in key]} more than once")


def batch_dates(batch: DataFrame) -> list:
    """The dates a feature batch covers, failing when a (fecha, parroquia_id) key occurs twice.

    One pass: per date, the row count must equal the number of distinct
    parishes (a parish counted twice, or a NULL parish, breaks it).
    """
    per_date = batch.groupBy("fecha").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("parroquia_id").alias("_keys")
    ).collect()
    bad = sorted(r["fecha"] for r in per_date if r["_rows"] != r["_keys"])
    if bad:
        raise ValueError(f"batch holds a (fecha, parroquia_id) key more than once, or a NULL parish, on {bad[0]}")
    return [r["fecha"] for r in per_date]


def merge_features(existing: DataFrame, batch: DataFrame, t: dt.datetime, first_new_id: int) -> DataFrame:
    """Rows of the batch's dates after the upsert.

    A key present in both keeps its id and created_at, takes the batch's ten
    values (NULLs included) and updated_at = t.  A new key gets an id from
    ``first_new_id`` upward and created_at = updated_at = t.  Existing rows of
    those dates that the batch does not hold are kept unchanged.
    """
    now = as_utc_timestamp(t)
    b = batch.select(*KEY, *[F.col(c).alias(f"_n_{c}") for c in FEATURE_VALUE_COLUMNS], F.lit(True).alias("_in_batch"))
    merged = existing.join(b, KEY, "full")
    in_batch = F.col("_in_batch").isNotNull()
    values = [F.when(in_batch, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) for c in FEATURE_VALUE_COLUMNS]
    rows = merged.select(
        "id",
        *KEY,
        *values,
        F.when(in_batch & F.col("id").isNull(), now).otherwise(F.col("created_at")).alias("created_at"),
        F.when(in_batch, now).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    fresh = dense_ids(rows.filter(F.col("id").isNull()).drop("id"), KEY, first_new_id)
    kept = rows.filter(F.col("id").isNotNull())
    columns = FEATURES_PARROQUIA_DAILY.fieldNames()
    return kept.select(*columns).unionByName(fresh.select(*columns))


def next_id(table: DataFrame) -> int:
    return int(table.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]) + 1


def _storage(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the function that makes its paths."""
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), to_path


def _staging_root(target: str) -> str:
    """Where batches for ``target`` are staged: beside it, so that any later run finds them, and hidden from readers."""
    parent, _, name = target.rstrip("/").rpartition("/")
    return f"{parent}/_staging_{name}"


def _replace_dates(spark: SparkSession, staged_at: str, target: str) -> None:
    """Replace the staged rows' fecha partitions of ``target``; repeating this does no harm."""
    staged = spark.read.schema(FEATURES_PARROQUIA_DAILY).parquet(staged_at)
    by_date(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("fecha").parquet(target)


def finish_interrupted(spark: SparkSession, target: str) -> int:
    """Apply batches that earlier runs staged completely but may have stopped applying; returns how many.

    A date's folder is removed before its new files are moved in, so a run that stops in
    between leaves the date incomplete.  Its staged copy holds all rows of the date.
    """
    files, to_path = _storage(spark, target)
    root = to_path(_staging_root(target))
    runs = sorted(status.getPath().toString() for status in files.listStatus(root)) if files.exists(root) else []
    open_runs = [run for run in runs if files.exists(to_path(f"{run}/_SUCCESS")) and not files.exists(to_path(f"{run}/_APPLIED"))]
    for run in open_runs:
        _replace_dates(spark, run, target)
        files.create(to_path(f"{run}/_APPLIED")).close()
    return len(open_runs)


def overwrite_dates(spark: SparkSession, rows: DataFrame, target: str) -> None:
    """Stage ``rows``, replace exactly their fecha partitions of ``target``, then drop the staged copy."""
    staged_at = f"{_staging_root(target)}/{time.time_ns()}-{uuid.uuid4().hex}"
    rows.select(*FEATURES_PARROQUIA_DAILY.fieldNames()).write.mode("errorifexists").parquet(staged_at)
    _replace_dates(spark, staged_at, target)
    files, to_path = _storage(spark, target)
    files.delete(to_path(staged_at), True)


def upsert_features(spark: SparkSession, target: str, batch: DataFrame, t: dt.datetime) -> DataFrame:
    """Upsert ``batch`` (keyed by fecha, parroquia_id) into the feature table at ``target``.

    Creates the table when absent, finishes an interrupted earlier upsert, rejects a
    batch holding a key twice, and rewrites only the batch's dates.  Returns the whole
    table after the run.
    """
    finish_interrupted(spark, target)
    table = ensure_table(spark, target, FEATURES_PARROQUIA_DAILY, ["fecha"])
    batch = reusable(batch)
    dates = batch_dates(batch)
    if dates:
        existing = table.filter(F.col("fecha").isin(dates))
        merged = merge_features(existing, batch, t, next_id(table))
        overwrite_dates(spark, merged, target)
    return spark.read.schema(FEATURES_PARROQUIA_DAILY).parquet(target).select(*FEATURES_PARROQUIA_DAILY.fieldNames())


def append_new_rows(spark: SparkSession, target: str, rows: DataFrame) -> None:
    """Append rows to the date-partitioned feature table; existing files are untouched."""
    by_date(rows.select(*FEATURES_PARROQUIA_DAILY.fieldNames())).write.mode("append").partitionBy("fecha").parquet(target)
