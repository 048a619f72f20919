"""The tables, the training view and the daily features for SQL users."""

from __future__ import annotations

import importlib.resources
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import FEATURE_ROW, TABLES
from ..sources.tables import path_exists, read_table

VIEW = "dataset_entrenamiento"
PUBLISHED = [name for name in TABLES if name != "ai_audit_log"]

# What an insert that leaves a column out stores there; NULL for all other columns.
DEFAULTS = {
    ("consejo_comunal", "solicitud"): "'DISPONIBLE'",
    ("consejo_comunal", "estado"): "1",
    ("vocero_comunal", "estado"): "1",
    ("solicitud", "estado"): "'PENDIENTE'",
    ("solicitud", "fecha"): "CURRENT_DATE",
    ("features_parroquia_daily", "calidad_datos"): "'OK'",
}


def column_default(table: str, column: str) -> str | None:
    """The default as an SQL expression, or None."""
    return DEFAULTS.get((table, column), "CURRENT_TIMESTAMP" if column in ("created_at", "updated_at") else None)


def _query(name: str, database: str) -> str:
    return importlib.resources.files(__package__).joinpath(f"{name}.sql").read_text().replace("{database}", database)


def publish_table(spark: SparkSession, tables_dir: str, database: str, location: str, name: str) -> None:
    """Table ``name`` with its column defaults, kept under ``location``; nothing happens if it is published already.

    Its rows are written before the table is created, so a run that stops in between is
    repeated whole, and a catalog that was lost finds the table as it was left.
    """
    if spark.catalog.tableExists(f"{database}.{name}"):
        return
    path = f"{location.rstrip('/')}/{name}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        read_table(spark, tables_dir, name).write.mode("overwrite").parquet(path)
    columns = []
    for field in TABLES[name].fields:
        default = column_default(name, field.name)
        columns.append(f"{field.name} {field.dataType.simpleString()}" + (f" DEFAULT {default}" if default else ""))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({', '.join(columns)}) USING parquet LOCATION '{path}'")


def publish_catalog(spark: SparkSession, tables_dir: str, database: str, location: str) -> None:
    """Publish all tables in ``database``, the view of labelled training rows, and ``daily_features``.

    After ``USE <database>``, ``SELECT * FROM daily_features(DATE'2024-12-31')`` gives the
    features of any date.  View and function read the published tables, so rows inserted later count.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in PUBLISHED:
        publish_table(spark, tables_dir, database, location, name)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{VIEW} AS {_query(VIEW, database)}")
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in FEATURE_ROW.fields)
    spark.sql(f"CREATE OR REPLACE FUNCTION {database}.daily_features(dia DATE) RETURNS TABLE ({columns}) RETURN {_query('daily_features', database)}")


def describe_catalog(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of everything published: objeto, clase, columna, posicion, tipo, filas, llenas, defecto."""

    def columns(name: str, kind: str) -> DataFrame:
        table = spark.table(f"{database}.{name}")
        counts = table.agg(F.count(F.lit(1)).alias("filas"), *[F.count(c).alias(f"_{i}") for i, c in enumerate(table.columns)])
        rows = []
        for place, field in enumerate(table.schema.fields):
            default = column_default(name, field.name) if kind == "table" else None
            rows.append(F.struct(
                F.lit(field.name).alias("columna"), F.lit(place + 1).alias("posicion"), F.lit(field.dataType.simpleString()).alias("tipo"),
                F.col("filas"), F.col(f"_{place}").alias("llenas"), F.lit(default and default.strip("'")).cast("string").alias("defecto"),
            ))
        return counts.select(F.lit(name).alias("objeto"), F.lit(kind).alias("clase"), F.inline(F.array(*rows)))

    return reduce(DataFrame.unionAll, [*(columns(name, "table") for name in PUBLISHED), columns(VIEW, "view")])


def sql_catalog(spark: SparkSession, tables_dir: str, database: str, location: str) -> DataFrame:
    """Publish everything (:func:`publish_catalog`) and describe it."""
    publish_catalog(spark, tables_dir, database, location)
    return describe_catalog(spark, database)
