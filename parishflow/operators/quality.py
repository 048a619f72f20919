"""Checks on stored feature rows and small maintenance views of the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import projection_72h

# Rule names, in the order they are reported (alphabetical).
RULES = ["consumo_orden", "fechas", "incompleto", "proyeccion", "riesgo", "riesgo_nulo"]


def broken_rules(features: DataFrame) -> DataFrame:
    """Rows breaking at least one rule of the nightly job: id, parroquia_id, fecha, sorted rule names.

    Each rule is checked only when its inputs are present:
    consumo_orden (7-day ≤ 30-day), proyeccion (72h projection = round(c7*3/7, 2)),
    riesgo (indicator 0 when c7 = 0), riesgo_nulo (indicator NULL when c7 ≠ 0),
    fechas (created_at ≤ updated_at), incompleto (all five demand and backlog
    figures missing).
    """
    c7 = F.col("consumo_7d")
    checks = {
        "consumo_orden": c7 > F.col("consumo_30d"),
        "proyeccion": F.col("proyeccion_72h") != projection_72h(c7),
        "riesgo": (c7 == 0) & (F.col("indicador_riesgo") != 0),
        "riesgo_nulo": c7.isNotNull() & (c7 != 0) & F.col("indicador_riesgo").isNotNull(),
        "fechas": F.col("created_at") > F.col("updated_at"),
        "incompleto": F.col("consumo_7d").isNull()
        & F.col("consumo_30d").isNull()
        & F.col("promedio_12m").isNull()
        & F.col("dias_desde_ultima_entrega").isNull()
        & F.col("entregas_pendientes").isNull(),
    }
    flags = F.array(*[F.when(F.coalesce(checks[name], F.lit(False)), F.lit(name)) for name in RULES])
    listed = features.select("id", "parroquia_id", "fecha", F.filter(flags, lambda x: x.isNotNull()).alias("reglas"))
    return listed.filter(F.size("reglas") > 0)


def first_rows(features: DataFrame, n: int = 5) -> DataFrame:
    """The n rows with the smallest (fecha, parroquia_id), in that order."""
    return features.orderBy("fecha", "parroquia_id").limit(n)


def unique_names(communities: DataFrame) -> DataFrame:
    """Community names made unique: the smallest id of each name keeps it, others get name-id.

    A name's smallest id is a grouped minimum (partially aggregated), so a very
    common name never gathers its rows in one window.
    """
    keeper = communities.groupBy("nombre").agg(F.min("id").alias("_keeper"))
    joined = communities.join(keeper, "nombre", "left")
    unique = F.when(F.col("id") == F.col("_keeper"), F.col("nombre")).otherwise(
        F.concat(F.col("nombre"), F.lit("-"), F.col("id").cast("string"))
    )
    return joined.select("id", "nombre", unique.alias("nombre_unico"))
