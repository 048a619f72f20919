"""Reading the system's tables.

Every table is read with its explicit schema (``schemas.TABLES``).  Column
spellings that older layouts used are mapped to the canonical names here, once,
so that no job downstream has to probe for them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..functions.status import normalize_status
from . import schemas

# Older spellings of canonical columns, per table: {old name: canonical name}.
# The stored feature table had a second layout that named the parish, the stock
# floor and the backlog differently; periods once called their end date fecha_fin.
COLUMN_ALIASES: dict[str, dict[str, str]] = {
    "features_parroquia_daily": {
        "parroquia": "parroquia_id",
        "solicitudes_pendientes": "entregas_pendientes",
    },
    "periodo": {"fecha_fin": "fecha_final", "parroquia": "parroquia_id"},
    "almacen": {"parroquia_id": "parroquia"},
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (a folder of Parquet tables)."""
    single = os.path.join(base_dir, f"{name}.parquet")
    return single


# Values of columns that older layouts did not have yet, put on every row.  None stands
# for columns that are optional, as the source system does not guarantee them.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "parroquia": {"nombre": None, "municipio_id": None},
    "consejo_comunal": {"solicitud": "DISPONIBLE", "estado": 1},
    "vocero_comunal": {"estado": 1},
    "solicitud": {"estado": "PENDIENTE"},
    "features_parroquia_daily": {"stock_minimo": None, "calidad_datos": None},
}


class UnknownLayout(ValueError):
    """A table lacks needed columns under every name they are known by."""


def column_sources(found: list[str], table: str) -> dict[str, tuple[str, str | None]]:
    """For each canonical column of ``table``: how it is obtained and the found column it comes from.

    'kept' under its own name, 'renamed' from an older one, 'default' where it is absent
    but has a declared default, else 'missing'.
    """
    older = {new: old for old, new in COLUMN_ALIASES.get(table, {}).items() if old in found}
    sources: dict[str, tuple[str, str | None]] = {}
    for name in schemas.TABLES[table].fieldNames():
        if name in found:
            sources[name] = "kept", name
        elif name in older:
            sources[name] = "renamed", older[name]
        else:
            sources[name] = "default" if name in COLUMN_DEFAULTS.get(table, {}) else "missing", None
    return sources


def restore_layout(df: DataFrame, table: str) -> DataFrame:
    """``df``, an export of ``table`` in any known layout, with the canonical columns and types.

    Defaults never replace NULLs of a column that exists.  Raises :class:`UnknownLayout`
    when a column is missing, naming it and the columns found.
    """
    sources = column_sources(df.columns, table)
    missing = [name for name, (origin, _) in sources.items() if origin == "missing"]
    if missing:
        raise UnknownLayout(f"table {table} lacks {', '.join(missing)}; it has {', '.join(df.columns)}")
    defaults = COLUMN_DEFAULTS.get(table, {})
    return df.select(
        *[
            (F.col(sources[field.name][1]) if sources[field.name][1] else F.lit(defaults[field.name])).cast(field.dataType).alias(field.name)
            for field in schemas.TABLES[table].fields
        ]
    )


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` in the canonical layout (see :func:`restore_layout`)."""
    path, schema = table_path(base_dir, name), schemas.TABLES[name]
    stored = spark.read.parquet(path)
    if set(schema.fieldNames()) <= set(stored.columns):
        return spark.read.schema(schema).parquet(path)
    return restore_layout(stored, name)


def read_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests with their status normalised at the source."""
    req = read_table(spark, base_dir, "solicitud")
    return req.withColumn("estado", normalize_status("estado"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Read a CSV export with a header and an explicit schema; None if it is missing."""
    try:
        return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder or file exists, checked through Spark's own file listing."""
    try:
        spark.read.format("binaryFile").load(path).select("path").limit(1).count()
        return True
    except AnalysisException:
        return False
