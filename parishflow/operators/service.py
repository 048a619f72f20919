"""How well parishes and communities were served, judged by what was really delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.status import FULFILLED_STATUSES


def community_service_gaps(requests: DataFrame, spokespersons: DataFrame, councils: DataFrame, communities: DataFrame, d) -> DataFrame:
    """Per community its delivery days up to ``d``, the days since the last one and the longest wait so far.

    A delivery day is a date with a fulfilled request (``requests`` carries the normalised
    status) of one of the community's spokespersons.  Requests become distinct days per
    spokesperson before any join, so a spokesperson with a large share of them stays small.
    A community without deliveries has 0 days and no waits.
    """
    fulfilled = requests.filter(F.col("estado").isin(FULFILLED_STATUSES) & (F.col("fecha") <= F.lit(d)))
    served = fulfilled.select("fecha", F.col("vocero_comunal").alias("cedula")).distinct()
    seats = councils.select(F.col("rif").alias("consejo_comunal_rif"), "comunidad_id")
    members = spokespersons.select("cedula", "consejo_comunal_rif").join(seats, "consejo_comunal_rif").select("cedula", "comunidad_id")
    days = served.join(members, "cedula").select("comunidad_id", "fecha").distinct()

    following = F.lead("fecha", 1, d).over(Window.partitionBy("comunidad_id").orderBy("fecha"))
    waits = days.select("comunidad_id", "fecha", F.datediff(following, "fecha").alias("espera"))
    gaps = waits.groupBy("comunidad_id").agg(
        F.count("*").alias("entregas"), F.max("fecha").alias("ultima"), F.max("espera").alias("mayor_espera")
    )
    return communities.select(F.col("id").alias("comunidad_id"), "parroquia_id").join(gaps, "comunidad_id", "left").select(
        "comunidad_id",
        "parroquia_id",
        F.coalesce("entregas", F.lit(0)).cast("bigint").alias("entregas"),
        "ultima",
        F.datediff(F.lit(d), "ultima").alias("espera"),
        "mayor_espera",
    )


def projection_accuracy(features: DataFrame, daily: DataFrame) -> DataFrame:
    """Per parish and month the 72-hour projections of ``features`` against the three days that followed each.

    ``daily`` is the parishes' daily consumption.  Each of its rows counts for the three days
    before it, so what followed a day is a sum over equal keys and needs no range join.
    """
    foretold = F.explode(F.sequence(F.date_sub("fecha", 3), F.date_sub("fecha", 1))).alias("fecha")
    followed = daily.select("parroquia_id", "cantidad", foretold).groupBy("parroquia_id", "fecha").agg(F.sum("cantidad").alias("cantidad"))
    days = features.select("parroquia_id", "fecha", "proyeccion_72h").join(followed, ["parroquia_id", "fecha"], "left")
    actual, projected = F.coalesce("cantidad", F.lit(0)), F.col("proyeccion_72h")
    return days.groupBy("parroquia_id", F.trunc("fecha", "month").alias("mes")).agg(
        F.count("*").cast("int").alias("dias"),
        F.sum(projected).cast("decimal(14,2)").alias("proyectado"),
        F.sum(actual).cast("bigint").alias("entregado"),
        F.sum(F.abs(projected - actual)).cast("decimal(14,2)").alias("error_absoluto"),
        F.count_if(actual > projected).cast("int").alias("dias_cortos"),
    )
