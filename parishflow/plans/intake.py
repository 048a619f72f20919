"""Taking in exports whose tables may have an older layout."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import UnknownLayout, column_sources, restore_layout, table_path

log = logging.getLogger(__name__)


def take_in_tables(spark: SparkSession, exports: dict[str, DataFrame], output: str) -> DataFrame:
    """Write every export of a known layout below ``output`` in the current one, and report on all columns.

    One row per table and current column: origen (kept, renamed, default or missing), filas
    (rows of the table) and llenas (rows where the restored column is not NULL).  A table
    with a missing column is reported with the columns it has and is not written; the
    others still are.
    """
    report = []
    for name, export in exports.items():
        sources = column_sources(export.columns, name)
        try:
            path = table_path(output, name)
            restore_layout(export, name).write.mode("errorifexists").parquet(path)
            table = spark.read.parquet(path)
        except UnknownLayout as unknown:
            log.warning("not taken in: %s", unknown)
            table = export.select(*[F.col(found).alias(column) for column, (_, found) in sources.items() if found])
        counts = table.agg(F.count("*").alias("*"), *[F.count(c).alias(c) for c in table.columns]).first().asDict()
        report += [(name, column, origin, counts["*"], counts.get(column, 0)) for column, (origin, _) in sources.items()]
    return spark.createDataFrame(report, "tabla string, columna string, origen string, filas long, llenas long")
