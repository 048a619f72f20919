"""The labelled training view and its summaries.

Each stored feature row gets one of four labels, first match wins:

* ``riesgo`` — stock below a quarter of the stock floor (an unknown floor counts
  as 0) while requests are pending; a NULL in either comparison never matches.
* ``abrir`` — a distribution period of the parish starts that day.
* ``cerrar`` — a distribution period of the parish ends that day.
* ``normal`` — otherwise.

Periods are reduced to distinct (parish, day) flags before the join, so
repeated or overlapping periods never repeat a feature row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.schemas import FEATURE_COLUMNS

LABELS = ["abrir", "cerrar", "normal", "riesgo"]

# Share of the stock floor below which a parish with pending requests is at risk.
RISK_STOCK_SHARE = "0.25"


def period_flags(periods: DataFrame) -> DataFrame:
    """Distinct (parroquia_id, fecha) with ``starts`` / ``ends`` flags; NULL parish or end never match."""
    usable = periods.filter(F.col("parroquia_id").isNotNull())
    starts = usable.select("parroquia_id", F.col("fecha_inicio").alias("fecha"), F.lit(1).alias("starts"))
    ends = usable.filter(F.col("fecha_final").isNotNull()).select(
        "parroquia_id", F.col("fecha_final").alias("fecha"), F.lit(1).alias("ends")
    )
    return (
        starts.unionByName(ends, allowMissingColumns=True)
        .groupBy("parroquia_id", "fecha")
        .agg(F.max("starts").alias("starts"), F.max("ends").alias("ends"))
    )


def label_column() -> F.Column:
    """The label of a row carrying the features plus ``starts`` / ``ends`` flags."""
    floor = F.coalesce(F.col("stock_minimo"), F.lit(0)) * F.lit(RISK_STOCK_SHARE).cast("decimal(3,2)")
    at_risk = (F.col("stock_actual") < floor) & (F.col("entregas_pendientes") > 0)
    return (
        F.when(at_risk, F.lit("riesgo"))
        .when(F.col("starts") == 1, F.lit("abrir"))
        .when(F.col("ends") == 1, F.lit("cerrar"))
        .otherwise(F.lit("normal"))
    )


def label_rows(features: DataFrame, periods: DataFrame) -> DataFrame:
    """Training rows from feature rows keyed by (parroquia_id, fecha): key, nine features, etiqueta."""
    flags = period_flags(periods).withColumnsRenamed({"parroquia_id": "_p", "fecha": "_f"})
    joined = features.join(
        flags, (features["parroquia_id"] == flags["_p"]) & (features["fecha"] == flags["_f"]), "left"
    )
    return joined.select(
        F.col("parroquia_id").alias("parroquia"), "fecha", *FEATURE_COLUMNS, label_column().alias("etiqueta")
    )


def label_distribution(view: DataFrame) -> DataFrame:
    """Rows per label with their share, most frequent first (ties by label)."""
    counts = view.groupBy("etiqueta").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.select("etiqueta", "n", (F.col("n") / total).cast("double").alias("share")).orderBy(
        F.desc("n"), F.asc("etiqueta")
    )


def encode_labels(view: DataFrame) -> DataFrame:
    """The label dictionary: 0-based alphabetical index of each label present, with its row count."""
    counts = view.groupBy("etiqueta").agg(F.count(F.lit(1)).alias("n"))
    index = (F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("etiqueta")) - 1).cast("int")
    return counts.select("etiqueta", index.alias("indice"), "n")


def class_weights(rows: DataFrame, label_col: str = "etiqueta") -> DataFrame:
    """Balanced weights n / (k * n_c): every label weighs the same in total."""
    counts = rows.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_c"))
    everything = Window.partitionBy(F.lit(0))
    weight = F.sum("n_c").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("n_c"))
    return counts.select(F.col(label_col).alias("etiqueta"), "n_c", weight.cast("double").alias("weight"))


def complete_rows(view: DataFrame) -> DataFrame:
    """Rows with all of the three consumption figures and both stock figures present."""
    required = ["consumo_7d", "consumo_30d", "promedio_12m", "stock_actual", "stock_minimo"]
    return view.dropna(subset=required)


TARGET_NAMES = ["etiqueta", "clase"]


def resolve_target(rows: DataFrame) -> DataFrame:
    """Rows with their label in ``etiqueta``; older exports call it ``clase``.  Fails without either."""
    for name in TARGET_NAMES:
        if name in rows.columns:
            return rows if name == "etiqueta" else rows.withColumnRenamed(name, "etiqueta")
    raise ValueError(f"no label column: expected one of {TARGET_NAMES}")
