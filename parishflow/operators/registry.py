"""The model registry: the active version, the history, and appending new versions.

The registry is an append-only table.  The active version is the newest by
training time (NULL times rank last; equal times go to the larger id), so
publishing a version is just appending its row after its files are saved.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import AI_MODEL_VERSIONS, DEC5_4
from ..sources.tables import path_exists

HISTORY_COLUMNS = ["id", "version_name", "fecha_entrenamiento", "accuracy", "f1", "dataset_size"]


def newest_first(registry: DataFrame) -> DataFrame:
    return registry.orderBy(F.col("fecha_entrenamiento").desc_nulls_last(), F.col("id").desc())


def model_history(registry: DataFrame) -> DataFrame:
    """Every registered version with its metrics, newest first."""
    return newest_first(registry.select(*HISTORY_COLUMNS))


def active_version(registry: DataFrame):
    """The registry row of the active version, or None when the registry is empty."""
    return newest_first(registry).limit(1).first()


def version_name(t: dt.datetime) -> str:
    """'v' + the training time as yyyyMMdd_HHmmss."""
    return "v" + t.strftime("%Y%m%d_%H%M%S")


def model_path(store: str, ruta_modelo: str) -> str:
    return f"{store.rstrip('/')}/{ruta_modelo}"


def latest_model(spark: SparkSession, registry: DataFrame, store: str | None = None) -> DataFrame:
    """One row describing the active version (status 'ok'), or status 'empty' with NULLs."""
    schema = (
        "status string, id bigint, version_name string, fecha_entrenamiento timestamp_ntz, "
        "accuracy decimal(5,4), f1 decimal(5,4), dataset_size int, comentario string, model_file_exists boolean"
    )
    row = active_version(registry)
    if row is None:
        return spark.createDataFrame([("empty",) + (None,) * 8], schema)
    exists = False
    if store and row["ruta_modelo"]:
        exists = path_exists(spark, model_path(store, row["ruta_modelo"]) + "/meta")
    values = ("ok", row["id"], row["version_name"], row["fecha_entrenamiento"], row["accuracy"], row["f1"],
              row["dataset_size"], row["comentario"], exists)
    return spark.createDataFrame([values], schema)


def registry_row(
    spark: SparkSession,
    registry: DataFrame,
    name: str,
    trained_at: dt.datetime,
    accuracy: float,
    f1: float,
    labels: list[str],
    dataset_size: int,
    ruta_modelo: str,
    comentario: str | None,
) -> DataFrame:
    """The new version's registry row; its id is the largest existing id + 1 (1 when empty)."""
    next_id = registry.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
    row = spark.createDataFrame(
        [(int(next_id), name, trained_at.replace(tzinfo=None), json.dumps(labels), int(dataset_size), ruta_modelo, comentario,
          float(accuracy), float(f1))],
        "id bigint, version_name string, fecha_entrenamiento timestamp_ntz, clases string, dataset_size int, "
        "ruta_modelo string, comentario string, accuracy double, f1 double",
    )
    row = row.withColumn("accuracy", F.round("accuracy", 4).cast(DEC5_4)).withColumn("f1", F.round("f1", 4).cast(DEC5_4))
    return row.select(*AI_MODEL_VERSIONS.fieldNames())


def append_to_registry(row: DataFrame, registry_path: str) -> None:
    """Append rows to the registry table folder; earlier rows are never rewritten."""
    row.write.mode("append").parquet(registry_path)
