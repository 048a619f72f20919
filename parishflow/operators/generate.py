"""Synthetic distribution tables for a set of parishes, generated by Spark.

Every random draw is a uniform value derived from md5(seed, key, purpose), so
the output depends only on the seed and the parish keys — never on
partitioning, file order or retries — and rows are produced by generators
(``explode`` over ``sequence``) per parish, spokesperson or day, never by
joining tables against each other.

The shapes follow the system's seeding rules: stock snapshots per parish,
deliveries with probability avg_weekly/7 per parish and day, one or two
communities per parish with one council and one active spokesperson each,
0–3 requests per spokesperson (none once it holds six), a few distribution
periods opening or closing on the as-of day plus five older ones, and one or
two request lines per request so that consumption is not always zero.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import choose_first, dense_ids
from ..sources import schemas

# Request counts per spokesperson and their weights.
REQUEST_COUNT_WEIGHTS = [(0, 0.4), (1, 0.4), (2, 0.15), (3, 0.05)]
# Statuses of generated requests and their weights (pending ones dominate).
REQUEST_STATUS_WEIGHTS = [("PENDIENTE", 0.6), ("POR PAGAR", 0.2), ("VALIDANDO", 0.15), ("FINALIZADA", 0.05)]
# A spokesperson already holding more than this many requests gets no new one.
MAX_EXISTING_REQUESTS = 5


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A value in [0, 1) from md5(seed, purpose, keys)."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(16**13))


def uniform_int(lo: int, hi: int, seed: int, purpose: str, *keys: Column | str) -> Column:
    """An integer in [lo, hi], both ends included."""
    return (F.lit(lo) + F.floor(uniform(seed, purpose, *keys) * F.lit(hi - lo + 1))).cast("long")


def weighted_choice(choices: list[tuple], u: Column) -> Column:
    """The choice whose cumulative-weight interval holds u."""
    expr = None
    acc = 0.0
    for value, weight in choices[:-1]:
        acc += weight
        expr = (F.when(u < F.lit(acc), F.lit(value)) if expr is None else expr.when(u < F.lit(acc), F.lit(value)))
    return expr.otherwise(F.lit(choices[-1][0]))


def _day(d: dt.date) -> Column:
    return F.lit(d.isoformat()).cast("date")


def gen_stock(parishes: DataFrame, d: dt.date, seed: int) -> DataFrame:
    """One dated stock snapshot per parish: total 500–5000, moved up to the total, 0–30 days before d."""
    total = uniform_int(500, 5000, seed, "stock_total", "id")
    rows = parishes.select(
        F.col("id").alias("parroquia"),
        F.date_sub(_day(d), uniform_int(0, 30, seed, "stock_day", "id").cast("int")).alias("fecha"),
        total.alias("_total"),
    ).withColumn("_moved", F.floor(uniform(seed, "stock_moved", "parroquia") * (F.col("_total") + 1)))
    rows = dense_ids(rows, ["parroquia"], 1, seed)
    return rows.select(
        "id",
        "parroquia",
        "fecha",
        F.col("_moved").cast(schemas.DEC10_2).alias("litraje_movido"),
        F.col("_total").cast(schemas.DEC10_2).alias("litraje_total"),
        F.lit(None).cast("timestamp").alias("updated_at"),
    )


def gen_deliveries(parishes: DataFrame, start: dt.date, end: dt.date, seed: int, avg_weekly: float = 2.0) -> DataFrame:
    """Per parish and day of [start, end], with probability avg_weekly/7, a delivery of 50–500."""
    days = parishes.select(F.col("id").alias("parroquia"), F.explode(F.sequence(_day(start), _day(end))).alias("fecha_entrega"))
    happened = days.filter(uniform(seed, "delivery", "parroquia", "fecha_entrega") < F.lit(avg_weekly / 7.0))
    rows = happened.withColumn(
        "cantidad", F.round(F.lit(50.0) + uniform(seed, "delivery_qty", "parroquia", "fecha_entrega") * 450.0, 2).cast(schemas.DEC10_2)
    )
    return dense_ids(rows, ["parroquia", "fecha_entrega"], 1, seed).select("id", "parroquia", "fecha_entrega", "cantidad")


def gen_hierarchy(
    parishes: DataFrame, d: dt.date, seed: int, communities_per_parish: int = 2, councils_per_community: int = 1
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(communities, councils, spokespersons): 1..n communities per parish, 1..m councils each,
    one active spokesperson per council who started 0–365 days before d.

    Ids derive from the parent keys, so they are unique without coordination.
    """
    communities = parishes.select(
        F.col("id").alias("parroquia_id"),
        F.explode(F.sequence(F.lit(1), uniform_int(1, communities_per_parish, seed, "communities", "id"))).alias("_ci"),
    ).select(
        (F.col("parroquia_id") * 100 + F.col("_ci")).alias("id"),
        F.format_string("Comunidad %d-%d", F.col("parroquia_id"), F.col("_ci")).alias("nombre"),
        "parroquia_id",
    )
    councils = communities.select(
        F.col("id").alias("comunidad_id"),
        F.explode(F.sequence(F.lit(1), uniform_int(1, councils_per_community, seed, "councils", "id"))).alias("_cj"),
    ).select(
        F.format_string("R%d%02d", F.col("comunidad_id"), F.col("_cj")).alias("rif"),
        F.format_string("Consejo %d-%d", F.col("comunidad_id"), F.col("_cj")).alias("nombre"),
        F.lit("DISPONIBLE").alias("solicitud"),
        F.lit(1).cast("tinyint").alias("estado"),
        "comunidad_id",
    )
    spokespersons = councils.select(
        F.concat(F.lit("V"), F.substring("rif", 2, 40)).alias("cedula"),
        F.format_string("Nombre %s", F.col("rif")).alias("nombre"),
        F.format_string("Apellido %s", F.col("rif")).alias("apellido"),
        F.lit(None).cast("string").alias("telefono"),
        F.date_sub(_day(d), uniform_int(0, 365, seed, "started", "rif").cast("int")).alias("fecha_inicio"),
        F.lit(None).cast("date").alias("fecha_final"),
        F.lit(1).cast("tinyint").alias("estado"),
        F.col("rif").alias("consejo_comunal_rif"),
    )
    return communities, councils, spokespersons


def gen_requests(spokespersons: DataFrame, existing: DataFrame | None, d: dt.date, seed: int, first_id: int = 1) -> DataFrame:
    """0–3 requests per spokesperson dated d, fewer so that none goes past six requests."""
    counts = spokespersons.select("cedula")
    if existing is not None:
        held = existing.groupBy(F.col("vocero_comunal").alias("cedula")).agg(F.count(F.lit(1)).alias("_held"))
        counts = counts.join(held, "cedula", "left")
    else:
        counts = counts.withColumn("_held", F.lit(0))
    wanted = weighted_choice(REQUEST_COUNT_WEIGHTS, uniform(seed, "request_count", "cedula"))
    room = F.greatest(F.lit(0), F.lit(MAX_EXISTING_REQUESTS + 1) - F.coalesce(F.col("_held"), F.lit(0)))
    n = F.when(F.coalesce(F.col("_held"), F.lit(0)) > F.lit(MAX_EXISTING_REQUESTS), F.lit(0)).otherwise(F.least(wanted, room))
    rows = counts.select("cedula", n.alias("_n")).filter(F.col("_n") > 0).select(
        F.col("cedula").alias("vocero_comunal"), F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_k")
    )
    rows = rows.select(
        _day(d).alias("fecha"),
        weighted_choice(REQUEST_STATUS_WEIGHTS, uniform(seed, "request_status", "vocero_comunal", "_k")).alias("estado"),
        "vocero_comunal",
        "_k",
    )
    return dense_ids(rows, ["vocero_comunal", "_k"], first_id, seed).select("id", "fecha", "estado", "vocero_comunal")


def gen_request_lines(requests: DataFrame, seed: int) -> DataFrame:
    """One or two lines per request, each of 1–4 cylinders."""
    lines = requests.select(
        F.col("id").alias("solicitud_id"),
        F.explode(F.sequence(F.lit(1), uniform_int(1, 2, seed, "lines", "id"))).alias("_l"),
    )
    return lines.select("solicitud_id", uniform_int(1, 4, seed, "line_qty", "solicitud_id", "_l").cast("int").alias("cantidad"))


def gen_periods(
    parishes: DataFrame, d: dt.date, seed: int, open_pct: float = 0.05, close_pct: float = 0.02, first_id: int = 1
) -> DataFrame:
    """Periods [d, d+7] for max(1, ⌊n·open⌋) parishes, periods ending on d for ⌊n·close⌋ parishes
    (begun 7–60 days before), and five older periods [d−30i, d−30i+5] of random parishes."""
    ids = parishes.select("id")
    n = ids.count()
    parts = []
    if n:
        k_open = min(n, max(1, math.floor(n * open_pct)))
        opening = choose_first(ids, ["id"], seed, k_open, flag="_take").filter("_take")
        parts.append(opening.select(
            _day(d).alias("fecha_inicio"), F.date_add(_day(d), 7).alias("fecha_final"), F.col("id").alias("parroquia_id"),
            F.lit("open").alias("_kind"),
        ))
        k_close = min(n, math.floor(n * close_pct))
        if k_close:
            closing = choose_first(ids, ["id"], seed + 1, k_close, flag="_take").filter("_take")
            parts.append(closing.select(
                F.date_sub(_day(d), uniform_int(7, 60, seed, "close_start", "id").cast("int")).alias("fecha_inicio"),
                _day(d).alias("fecha_final"), F.col("id").alias("parroquia_id"), F.lit("close").alias("_kind"),
            ))
        for i in range(1, 6):
            start = d - dt.timedelta(days=30 * i)
            old = choose_first(ids, ["id"], seed + 10 + i, 1, flag="_take").filter("_take")
            parts.append(old.select(
                _day(start).alias("fecha_inicio"), _day(start + dt.timedelta(days=5)).alias("fecha_final"),
                F.col("id").alias("parroquia_id"), F.lit(f"old{i}").alias("_kind"),
            ))
    if not parts:
        return parishes.sparkSession.createDataFrame([], schemas.PERIODO)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return dense_ids(rows, ["_kind", "parroquia_id"], first_id, seed).select("id", "fecha_inicio", "fecha_final", "parroquia_id")


def gen_dataset(parishes: DataFrame, d: dt.date, seed: int, start: dt.date | None = None, avg_weekly: float = 2.0,
                municipality: int | None = None) -> dict[str, DataFrame]:
    """All synthetic tables for the parishes (of one municipality, when given); empty when there are none."""
    chosen = parishes if municipality is None else parishes.filter(F.col("municipio_id") == F.lit(municipality))
    chosen = chosen.select("id", "nombre", "municipio_id")
    communities, councils, spokespersons = gen_hierarchy(chosen, d, seed)
    requests = gen_requests(spokespersons, None, d, seed)
    return {
        "parroquia": chosen,
        "almacen": gen_stock(chosen, d, seed),
        "entrega": gen_deliveries(chosen, start or d - dt.timedelta(days=365), d, seed, avg_weekly),
        "comunidad": communities,
        "consejo_comunal": councils,
        "vocero_comunal": spokespersons,
        "solicitud": requests,
        "solicitud_cilindro": gen_request_lines(requests, seed),
        "periodo": gen_periods(chosen, d, seed),
    }
