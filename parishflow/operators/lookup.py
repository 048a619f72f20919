"""Attributing requests to parishes.

A request reaches a parish through a fixed chain of exact key matches:
request.vocero_comunal = spokesperson.cedula, spokesperson.consejo_comunal_rif =
council.rif, council.comunidad_id = community.id, community.parroquia_id =
parish.id.  Inactive spokespersons and councils still count.

The chain is resolved once, on the dimension side, into one row per
spokesperson (:func:`spokesperson_chain`).  Requests then need a single join on
``vocero_comunal`` instead of four.  Where a result allows it, requests are first
reduced per spokesperson, so that one who files a third of them is a single row.
Joins carry no hint: adaptive execution broadcasts a lookup whose measured size
is small and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spokesperson_chain(
    spokespersons: DataFrame, councils: DataFrame, communities: DataFrame, parishes: DataFrame
) -> DataFrame:
    """One row per spokesperson row with its chain to a parish and the first broken link.

    Columns: cedula, rif, comunidad_id, parroquia_id, municipio_id, motivo.
    ``motivo`` is NULL when the chain reaches a parish, else 'no_council',
    'no_community' or 'no_parish'.  Link columns past the break are NULL.
    """
    v = spokespersons.select("cedula", F.col("consejo_comunal_rif").alias("_rif"))
    c = councils.select(F.col("rif").alias("_c_rif"), F.col("comunidad_id").alias("_c_comunidad"))
    m = communities.select(F.col("id").alias("_m_id"), F.col("parroquia_id").alias("_m_parroquia"))
    p = parishes.select(F.col("id").alias("_p_id"), F.col("municipio_id").alias("_p_municipio"))
    chain = (
        v.join(c, v["_rif"] == c["_c_rif"], "left")
        .join(m, F.col("_c_comunidad") == m["_m_id"], "left")
        .join(p, F.col("_m_parroquia") == p["_p_id"], "left")
    )
    motivo = (
        F.when(F.col("_c_rif").isNull(), F.lit("no_council"))
        .when(F.col("_m_id").isNull(), F.lit("no_community"))
        .when(F.col("_p_id").isNull(), F.lit("no_parish"))
    )
    return chain.select(
        "cedula",
        F.col("_c_rif").alias("rif"),
        F.col("_m_id").alias("comunidad_id"),
        F.col("_p_id").alias("parroquia_id"),
        F.col("_p_municipio").alias("municipio_id"),
        motivo.alias("motivo"),
    )


def spokesperson_parish(
    spokespersons: DataFrame, councils: DataFrame, communities: DataFrame, parishes: DataFrame
) -> DataFrame:
    """The spokesperson → parish lookup: only spokespersons whose chain reaches a parish."""
    chain = spokesperson_chain(spokespersons, councils, communities, parishes)
    return chain.filter(F.col("motivo").isNull()).select(
        "cedula", "rif", "comunidad_id", "parroquia_id", "municipio_id"
    )


def _lookup_keys(lookup: DataFrame) -> DataFrame:
    return lookup.select(F.col("cedula").alias("_cedula"), "parroquia_id", "municipio_id")


def attach_parish(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner-join requests (or per-spokesperson aggregates) to the lookup on vocero_comunal = cedula.

    Adds ``parroquia_id`` and ``municipio_id``; rows that reach no parish drop out.
    """
    keys = _lookup_keys(lookup)
    return requests.join(keys, requests["vocero_comunal"] == keys["_cedula"], "inner").drop("_cedula")


def request_parish_lookup(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each request that reaches a parish: id, fecha, estado, clase, parroquia_id.

    ``requests`` must carry the normalised ``estado``; ``clase`` is its status class.
    """
    from ..functions.status import status_class

    joined = attach_parish(requests.select("id", "fecha", "estado", "vocero_comunal"), lookup)
    return joined.select("id", "fecha", "estado", status_class("estado").alias("clase"), "parroquia_id")


def orphan_requests(requests: DataFrame, chain: DataFrame) -> DataFrame:
    """Requests that reach no parish, with the first broken link (``motivo``).

    'no_spokesperson' when no spokesperson has the request's cedula; otherwise the
    chain's own reason.  Together with :func:`request_parish_lookup` this
    partitions all requests.
    """
    reasons = chain.select(F.col("cedula").alias("_cedula"), F.col("motivo").alias("_motivo"))
    joined = requests.select("id", "vocero_comunal").join(reasons, F.col("vocero_comunal") == F.col("_cedula"), "left")
    motivo = F.when(F.col("_cedula").isNull(), F.lit("no_spokesperson")).otherwise(F.col("_motivo"))
    return joined.select("id", "vocero_comunal", motivo.alias("motivo")).filter(F.col("motivo").isNotNull())


# How a pre-aggregated figure is combined again after the lookup join.
_MERGE = {"sum": "sum", "count": "sum", "max": "max", "min": "min"}


def reduce_by_parish(rows: DataFrame, lookup: DataFrame, keys: list[str], aggs: dict[str, tuple[str, str]]) -> DataFrame:
    """Aggregate spokesperson-keyed rows per (parroquia_id, *keys).

    ``aggs`` maps an output column to (function, input column), function one of
    sum, count, max, min.  Rows are first reduced per (spokesperson, *keys), where
    partial aggregation absorbs a hot spokesperson, so the join to the lookup sees
    one row per spokesperson and key.
    """
    first = [getattr(F, fn)(col).alias(name) for name, (fn, col) in aggs.items()]
    merged = [getattr(F, _MERGE[fn])(name).alias(name) for name, (fn, _) in aggs.items()]
    per_spokesperson = rows.groupBy("vocero_comunal", *keys).agg(*first)
    return attach_parish(per_spokesperson, lookup).groupBy("parroquia_id", *keys).agg(*merged)
