"""Consumption series: fulfilled cylinders per parish and day, month or municipality.

Every series starts from fulfilled requests joined to their line totals and
is reduced per parish and period through the spokesperson lookup
(``lookup.reduce_by_parish``) after a per-spokesperson partial aggregate, so a
spokesperson filing a large share of all requests never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.status import FULFILLED_STATUSES
from .backfill import latest_as_of
from .lookup import attach_parish, reduce_by_parish
from .requests import line_totals


def _fulfilled_with_quantity(requests: DataFrame, lines: DataFrame) -> DataFrame:
    fulfilled = requests.filter(F.col("estado").isin(FULFILLED_STATUSES)).select("id", "fecha", "vocero_comunal")
    totals = line_totals(lines).select("solicitud_id", F.col("cantidad").alias("qty"))
    return fulfilled.join(totals, fulfilled["id"] == totals["solicitud_id"], "left").select(
        "fecha", "vocero_comunal", "qty"
    )


def daily_consumption(requests: DataFrame, lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per (parroquia_id, fecha) with a fulfilled request: solicitudes and cantidad (0 without lines)."""
    rows = _fulfilled_with_quantity(requests, lines).withColumn("_one", F.lit(1))
    reduced = reduce_by_parish(rows, lookup, ["fecha"], {"n": ("sum", "_one"), "qty": ("sum", "qty")})
    return reduced.select(
        "parroquia_id",
        "fecha",
        F.col("n").cast("bigint").alias("solicitudes"),
        F.coalesce(F.col("qty"), F.lit(0)).cast("bigint").alias("cantidad"),
    )


def monthly_consumption(daily: DataFrame) -> DataFrame:
    """Daily consumption summed per calendar month (``mes`` = first day of the month)."""
    return (
        daily.withColumn("mes", F.trunc("fecha", "month"))
        .groupBy("parroquia_id", "mes")
        .agg(F.sum("solicitudes").cast("bigint").alias("solicitudes"), F.sum("cantidad").cast("bigint").alias("cantidad"))
    )


def municipality_consumption(monthly: DataFrame, parishes: DataFrame) -> DataFrame:
    """Monthly consumption per municipality; parishes without municipality form the NULL group."""
    muni = parishes.select(F.col("id").alias("parroquia_id"), "municipio_id")
    joined = monthly.join(muni, "parroquia_id", "inner")
    return joined.groupBy("municipio_id", "mes").agg(
        F.count(F.lit(1)).cast("bigint").alias("parroquias"),
        F.sum("solicitudes").cast("bigint").alias("solicitudes"),
        F.sum("cantidad").cast("bigint").alias("cantidad"),
    )


def active_spokespersons(
    requests: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Requests and distinct filing spokespersons per (parroquia_id, mes), any status.

    Requests first collapse to one row per (spokesperson, month) — a bounded
    table of at most spokespersons × months rows, built map-side — so the number
    of distinct spokespersons per parish and month is then a plain row count:
    exact, and no more expensive than a cardinality sketch would be.
    """
    per_pair = (
        requests.select("vocero_comunal", F.trunc("fecha", "month").alias("mes"))
        .groupBy("vocero_comunal", "mes")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    attached = attach_parish(per_pair, lookup)
    return attached.groupBy("parroquia_id", "mes").agg(
        F.sum("n").cast("bigint").alias("solicitudes"),
        F.count(F.lit(1)).cast("bigint").alias("voceros_approx"),
    )


def period_uplift(periods: DataFrame, daily: DataFrame) -> DataFrame:
    """Every distribution period with the parish's consumption while it ran and in as many days just before.

    ``daily`` is :func:`daily_consumption`.  It becomes running totals per parish, so the sum
    over a range is the total on its last day less that on the day before it, however long
    the range is.  All five figures are NULL without a parish or a valid end.
    """
    span = ["parroquia_id", "fecha_inicio", "fecha_final"]
    upto = Window.partitionBy("parroquia_id").orderBy("fecha").rowsBetween(Window.unboundedPreceding, 0)
    total = F.struct(F.sum("solicitudes").over(upto).alias("solicitudes"), F.sum("cantidad").over(upto).alias("cantidad"))
    totals = daily.select("parroquia_id", "fecha", F.struct(total.alias("total")).alias("record"))

    valid = periods.filter(F.col("parroquia_id").isNotNull() & (F.col("fecha_final") >= F.col("fecha_inicio")))
    ranges = valid.select(*span, (F.datediff("fecha_final", "fecha_inicio") + 1).alias("dias")).distinct()

    def edge(day: Column, running: int, previous: int) -> Column:
        """A day whose total counts, and how often it does in each sum."""
        return F.struct(day.alias("fecha"), F.lit(running).alias("running"), F.lit(previous).alias("previous"))

    before = F.date_sub("fecha_inicio", 1)
    edges = ranges.select(*span, "dias", F.inline(F.array(edge(F.col("fecha_final"), 1, 0), edge(before, -1, 1), edge(F.date_sub(before, F.col("dias")), 0, -1))))
    known = latest_as_of(totals, edges.select("parroquia_id", "fecha").distinct(), "total")

    def figure(column: str, times: str, name: str) -> Column:
        return F.coalesce(F.sum(F.col(f"total.{column}") * F.col(times)), F.lit(0)).cast("bigint").alias(name)

    figures = edges.join(known, ["parroquia_id", "fecha"]).groupBy(*span, "dias").agg(
        figure("solicitudes", "running", "solicitudes"),
        figure("cantidad", "running", "cantidad"),
        figure("solicitudes", "previous", "solicitudes_previas"),
        figure("cantidad", "previous", "cantidad_previa"),
    )
    return periods.select("id", *span).join(figures, span, "left").select(
        "id", *span, "dias", "solicitudes", "cantidad", "solicitudes_previas", "cantidad_previa"
    )
