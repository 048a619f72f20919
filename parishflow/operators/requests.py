"""Request-level summaries: quantities, statuses, backlog and line quality.

Request lines have no key: a line may be copied by mistake, so identical rows
are counted every time they appear (that is how the feature rules sum them).
Every aggregate here is a plain ``groupBy`` and therefore partially aggregated
before the shuffle, which keeps a spokesperson or status holding a large share
of the rows from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.status import PENDING, PENDING_STATUSES, status_class
from .lookup import reduce_by_parish


def line_totals(lines: DataFrame) -> DataFrame:
    """Per request id: ``lineas`` (rows, repeats included) and ``cantidad`` (sum of non-NULL quantities)."""
    return lines.groupBy("solicitud_id").agg(
        F.count(F.lit(1)).alias("lineas"),
        F.sum("cantidad").alias("cantidad"),
    )


def request_quantities(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per request: id, lineas, cantidad (0 when it has no line or only NULL quantities)."""
    totals = line_totals(lines)
    joined = requests.select("id").join(totals, F.col("id") == F.col("solicitud_id"), "left")
    return joined.select(
        "id",
        F.coalesce(F.col("lineas"), F.lit(0)).cast("bigint").alias("lineas"),
        F.coalesce(F.col("cantidad"), F.lit(0)).cast("bigint").alias("cantidad"),
    )


def request_line_quarantine(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines that cannot count toward consumption, with ``motivo``.

    'no_request' when solicitud_id is NULL or names no request, else
    'null_quantity' when cantidad is NULL.  Repeated input rows give repeated
    output rows.  The request side is reduced to its distinct ids before the join.
    """
    ids = requests.select(F.col("id").alias("_req_id")).distinct()
    keyed = lines.filter(F.col("solicitud_id").isNotNull())
    joined = keyed.join(ids, keyed["solicitud_id"] == F.col("_req_id"), "left")
    motivo = (
        F.when(F.col("_req_id").isNull(), F.lit("no_request"))
        .when(F.col("cantidad").isNull(), F.lit("null_quantity"))
    )
    # Lines without a request id never match; they skip the join instead of
    # all hashing to one partition.
    unkeyed = lines.filter(F.col("solicitud_id").isNull()).select(
        "solicitud_id", "cantidad", F.lit("no_request").alias("motivo")
    )
    kept = joined.select("solicitud_id", "cantidad", motivo.alias("motivo")).filter(F.col("motivo").isNotNull())
    return kept.unionByName(unkeyed)


def request_status_summary(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Requests and cylinders per normalised status, with the status class.

    ``requests`` must carry the normalised ``estado``.  Quantities are summed per
    request first, then per status, so the line join never multiplies requests.
    """
    totals = line_totals(lines).select("solicitud_id", "cantidad")
    per_request = requests.select("id", "estado").join(totals, F.col("id") == F.col("solicitud_id"), "left")
    return (
        per_request.groupBy("estado")
        .agg(F.count(F.lit(1)).alias("solicitudes"), F.sum("cantidad").alias("cantidad"))
        .select(
            "estado",
            status_class("estado").alias("clase"),
            F.col("solicitudes").cast("bigint"),
            F.coalesce(F.col("cantidad"), F.lit(0)).cast("bigint").alias("cantidad"),
        )
    )


def requests_per_spokesperson(requests: DataFrame) -> DataFrame:
    """Requests per vocero_comunal value, compared exactly as stored."""
    return requests.groupBy("vocero_comunal").agg(F.count(F.lit(1)).alias("n"))


def pending_requests_by_parish(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pending requests per (parish, status): count, oldest and newest date.

    Requests are first reduced per (spokesperson, status), so a hot spokesperson
    collapses to a handful of rows before the join.
    """
    pending = requests.filter(F.col("estado").isin(PENDING_STATUSES)).select(
        "vocero_comunal", "estado", "fecha", F.lit(1).alias("_one")
    )
    reduced = reduce_by_parish(
        pending,
        lookup,
        ["estado"],
        {"n": ("sum", "_one"), "mas_antigua": ("min", "fecha"), "mas_reciente": ("max", "fecha")},
    )
    return reduced.select(
        "parroquia_id", "estado", F.col("n").cast("bigint").alias("solicitudes"), "mas_antigua", "mas_reciente"
    )


__all__ = [
    "PENDING",
    "line_totals",
    "pending_requests_by_parish",
    "request_line_quarantine",
    "request_quantities",
    "request_status_summary",
    "requests_per_spokesperson",
]
