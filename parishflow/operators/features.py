"""Daily demand, stock and backlog features per parish.

For an as-of date ``d`` every parish gets one row:

* ``consumo_7d`` / ``consumo_30d``: cylinders of fulfilled requests dated in
  [d-7, d] / [d-30, d], both ends included (so 8 and 31 days), else 0.
* ``promedio_12m``: the same sum over [d minus 12 months (month-end clamped), d]
  divided by 12, however short the history.
* ``dias_desde_ultima_entrega``: d minus the latest fulfilled request date, 0 if
  there is none (and negative when that date lies after d).
* ``stock_actual``: the largest stock total ever recorded, one figure for every
  parish; ``stock_minimo`` is unknown (NULL).
* ``entregas_pendientes``: pending requests of any date.
* ``proyeccion_72h`` = round(consumo_7d * 3 / 7, 2); ``indicador_riesgo`` 0 when
  consumo_7d is 0, else NULL; ``calidad_datos`` 'OK'.

Plan: requests are read in two narrow projections — the fulfilled requests of
the 12-month window (the date range is pushed into the scan) joined to their
lines, and every fulfilled or pending request for recency and backlog,
which needs no quantities and so no join.  Reading the request columns twice
is cheaper than shuffling the whole request history through the line join.
Both branches are reduced per spokesperson, so that a hot one collapses to a
row, and then per parish through the spokesperson lookup.  The stock figure is a
scalar subquery, evaluated once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import as_dec10_2, div_round2, projection_72h, risk_indicator
from ..functions.status import FULFILLED, PENDING, status_class
from ..sources.schemas import DEC10_2
from .lookup import reduce_by_parish

DateLike = dt.date | str


def date_lit(d: DateLike | Column) -> Column:
    """A date literal from a date or ISO text; a Column passes through."""
    if isinstance(d, Column):
        return d
    return F.lit(str(d)).cast("date")


def stock_snapshot(stock: DataFrame) -> DataFrame:
    """One row: the largest non-NULL stock total ever recorded, NULL stock floor, rows read."""
    return stock.agg(
        F.max("litraje_total").cast(DEC10_2).alias("stock_actual"),
        F.lit(None).cast(DEC10_2).alias("stock_minimo"),
        F.count(F.lit(1)).cast("bigint").alias("filas"),
    )


def latest_stock_per_parish(stock: DataFrame, d: DateLike) -> DataFrame:
    """Per parish, the latest snapshot dated on or before ``d``.

    Latest means greatest fecha, then greatest updated_at (NULL lowest), then
    greatest id.  Computed as a max over a struct, a partial aggregate, so no
    parish's snapshots are ever gathered into one sorted window.
    """
    eligible = stock.filter(
        F.col("parroquia").isNotNull() & F.col("fecha").isNotNull() & (F.col("fecha") <= date_lit(d))
    )
    best = eligible.groupBy("parroquia").agg(
        F.max(F.struct("fecha", "updated_at", "id", "litraje_total", "litraje_movido")).alias("_s")
    )
    return best.select(
        "parroquia",
        F.col("_s.id").alias("id"),
        F.col("_s.fecha").alias("fecha"),
        F.col("_s.litraje_total").alias("litraje_total"),
        F.col("_s.litraje_movido").alias("litraje_movido"),
    )


def per_parish_activity(
    requests: DataFrame,
    lines: DataFrame,
    lookup: DataFrame,
    d: DateLike,
    point_in_time: bool = False,
) -> DataFrame:
    """Per parish with any activity: c7, c30, c12 sums, latest fulfilled date and pending count.

    ``requests`` must carry the normalised ``estado``.
    """
    day = date_lit(d)
    start_12m = F.add_months(day, -12)
    req = requests.select("id", "fecha", "vocero_comunal", status_class("estado").alias("clase"))
    if point_in_time:
        req = req.filter(F.col("fecha") <= day)
    req = req.filter(F.col("clase").isin(FULFILLED, PENDING))

    in_window = req.filter(
        (F.col("clase") == FULFILLED) & (F.col("fecha") >= start_12m) & (F.col("fecha") <= day)
    )
    quantities = lines.select("solicitud_id", F.col("cantidad").alias("qty"))
    consumed = in_window.join(quantities, in_window["id"] == quantities["solicitud_id"]).select(
        "vocero_comunal",
        F.when(F.col("fecha") >= F.date_sub(day, 7), F.col("qty")).alias("c7"),
        F.when(F.col("fecha") >= F.date_sub(day, 30), F.col("qty")).alias("c30"),
        F.col("qty").alias("c12"),
    )
    status = req.select(
        "vocero_comunal",
        F.when(F.col("clase") == FULFILLED, F.col("fecha")).alias("last_fulfilled"),
        F.when(F.col("clase") == PENDING, F.lit(1)).alias("pending"),
    )
    return reduce_by_parish(
        consumed.unionByName(status, allowMissingColumns=True),
        lookup,
        [],
        {
            "c7": ("sum", "c7"),
            "c30": ("sum", "c30"),
            "c12": ("sum", "c12"),
            "last_fulfilled": ("max", "last_fulfilled"),
            "pending": ("sum", "pending"),
        },
    )


def feature_columns(day: Column, c7: Column, c30: Column, c12: Column, last_fulfilled: Column, pending: Column, stock_actual: Column) -> list[Column]:
    """The twelve output columns (after parroquia_id) from the raw per-parish figures."""
    c7z = F.coalesce(c7, F.lit(0))
    return [
        day.alias("fecha"),
        as_dec10_2(c7z).alias("consumo_7d"),
        as_dec10_2(F.coalesce(c30, F.lit(0))).alias("consumo_30d"),
        div_round2(F.coalesce(c12, F.lit(0)), 12).alias("promedio_12m"),
        F.datediff(day, F.coalesce(last_fulfilled, day)).cast("int").alias("dias_desde_ultima_entrega"),
        stock_actual.cast(DEC10_2).alias("stock_actual"),
        F.lit(None).cast(DEC10_2).alias("stock_minimo"),
        F.coalesce(pending, F.lit(0)).cast("int").alias("entregas_pendientes"),
        projection_72h(c7z).alias("proyeccion_72h"),
        risk_indicator(c7z).alias("indicador_riesgo"),
    ]


def daily_features(
    parishes: DataFrame,
    lookup: DataFrame,
    requests: DataFrame,
    lines: DataFrame,
    stock: DataFrame,
    d: DateLike,
    point_in_time: bool = False,
    parish_stock: bool = False,
    municipality: int | None = None,
) -> DataFrame:
    """One feature row per parish row as of ``d``.

    ``point_in_time`` ignores requests dated after ``d`` everywhere.
    ``parish_stock`` replaces the global stock figure by each parish's latest
    snapshot on or before ``d``.  ``municipality`` restricts the output (not the
    data the values come from) to that municipality's parishes.
    """
    day = date_lit(d)
    parish_rows = parishes.select(F.col("id").alias("parroquia_id"), "municipio_id")
    if municipality is not None:
        parish_rows = parish_rows.filter(F.col("municipio_id") == F.lit(municipality))
        lookup = lookup.filter(F.col("municipio_id") == F.lit(municipality))
    activity = per_parish_activity(requests, lines, lookup, d, point_in_time)
    rows = parish_rows.join(activity, "parroquia_id", "left")
    if parish_stock:
        latest = latest_stock_per_parish(stock, d).select(
            F.col("parroquia").alias("parroquia_id"), F.col("litraje_total").alias("_stock")
        )
        rows = rows.join(latest, "parroquia_id", "left")
        stock_col = F.col("_stock")
    else:
        stock_col = stock.agg(F.max("litraje_total")).scalar()
    cols = feature_columns(
        day, F.col("c7"), F.col("c30"), F.col("c12"), F.col("last_fulfilled"), F.col("pending"), stock_col
    )
    quality = F.when(F.col("parroquia_id").isNull(), F.lit("SIN_PARROQUIA")).otherwise(F.lit("OK"))
    return rows.select("parroquia_id", *cols, quality.alias("calidad_datos"))
