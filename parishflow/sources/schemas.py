"""Explicit schemas of every table the library reads or writes.

Raw tables are always read with these schemas, never inferred; ``tables`` checks
that a file has the columns and maps older layouts.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC10_2 = T.DecimalType(10, 2)
DEC5_2 = T.DecimalType(5, 2)
DEC5_4 = T.DecimalType(5, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PARROQUIA = _struct(("id", T.LongType()), ("nombre", T.StringType()), ("municipio_id", T.LongType()))

COMUNIDAD = _struct(("id", T.LongType()), ("nombre", T.StringType()), ("parroquia_id", T.LongType()))

CONSEJO_COMUNAL = _struct(
    ("rif", T.StringType()),
    ("nombre", T.StringType()),
    ("solicitud", T.StringType()),
    ("estado", T.ByteType()),
    ("comunidad_id", T.LongType()),
)

VOCERO_COMUNAL = _struct(
    ("cedula", T.StringType()),
    ("nombre", T.StringType()),
    ("apellido", T.StringType()),
    ("telefono", T.StringType()),
    ("fecha_inicio", T.DateType()),
    ("fecha_final", T.DateType()),
    ("estado", T.ByteType()),
    ("consejo_comunal_rif", T.StringType()),
)

SOLICITUD = _struct(
    ("id", T.LongType()),
    ("fecha", T.DateType()),
    ("estado", T.StringType()),
    ("vocero_comunal", T.StringType()),
)

SOLICITUD_CILINDRO = _struct(("solicitud_id", T.LongType()), ("cantidad", T.IntegerType()))

ALMACEN = _struct(
    ("id", T.LongType()),
    ("parroquia", T.LongType()),
    ("fecha", T.DateType()),
    ("litraje_movido", DEC10_2),
    ("litraje_total", DEC10_2),
    ("updated_at", T.TimestampType()),
)

PERIODO = _struct(
    ("id", T.LongType()),
    ("fecha_inicio", T.DateType()),
    ("fecha_final", T.DateType()),
    ("parroquia_id", T.LongType()),
)

# The nine model inputs, in the order the model consumes them.
FEATURE_COLUMNS = [
    "consumo_7d",
    "consumo_30d",
    "promedio_12m",
    "dias_desde_ultima_entrega",
    "stock_actual",
    "stock_minimo",
    "entregas_pendientes",
    "proyeccion_72h",
    "indicador_riesgo",
]

# Columns of one computed feature row (the value part of the stored table).
FEATURE_ROW = _struct(
    ("parroquia_id", T.LongType()),
    ("fecha", T.DateType()),
    ("consumo_7d", DEC10_2),
    ("consumo_30d", DEC10_2),
    ("promedio_12m", DEC10_2),
    ("dias_desde_ultima_entrega", T.IntegerType()),
    ("stock_actual", DEC10_2),
    ("stock_minimo", DEC10_2),
    ("entregas_pendientes", T.IntegerType()),
    ("proyeccion_72h", DEC10_2),
    ("indicador_riesgo", DEC5_2),
    ("calidad_datos", T.StringType()),
)

# The ten values an upsert replaces on an existing (fecha, parroquia_id).
FEATURE_VALUE_COLUMNS = [f.name for f in FEATURE_ROW.fields if f.name not in ("parroquia_id", "fecha")]

FEATURES_PARROQUIA_DAILY = T.StructType(
    [T.StructField("id", T.LongType(), True)]
    + list(FEATURE_ROW.fields)
    + [T.StructField("created_at", T.TimestampType(), True), T.StructField("updated_at", T.TimestampType(), True)]
)

PETICION_RECOMENDACION = _struct(
    ("request_id", T.LongType()),
    ("recibido", T.TimestampType()),
    ("usuario", T.StringType()),
    ("cuerpo", T.StringType()),
)

AI_MODEL_VERSIONS = _struct(
    ("id", T.LongType()),
    ("version_name", T.StringType()),
    ("fecha_entrenamiento", T.TimestampNTZType()),
    ("accuracy", DEC5_4),
    ("f1", DEC5_4),
    ("clases", T.StringType()),
    ("dataset_size", T.IntegerType()),
    ("ruta_modelo", T.StringType()),
    ("comentario", T.StringType()),
)

AI_AUDIT_LOG = _struct(
    ("id", T.LongType()),
    ("usuario", T.StringType()),
    ("fecha", T.TimestampType()),
    ("accion", T.StringType()),
    ("input", T.StringType()),
    ("output", T.StringType()),
    ("confianza", DEC5_2),
)

# Labelled training rows: key, the nine features and the label.
TRAINING_ROW = T.StructType(
    [T.StructField("parroquia", T.LongType(), True), T.StructField("fecha", T.DateType(), True)]
    + [f for f in FEATURE_ROW.fields if f.name in FEATURE_COLUMNS]
    + [T.StructField("etiqueta", T.StringType(), True)]
)

TABLES: dict[str, T.StructType] = {
    "parroquia": PARROQUIA,
    "comunidad": COMUNIDAD,
    "consejo_comunal": CONSEJO_COMUNAL,
    "vocero_comunal": VOCERO_COMUNAL,
    "solicitud": SOLICITUD,
    "solicitud_cilindro": SOLICITUD_CILINDRO,
    "almacen": ALMACEN,
    "periodo": PERIODO,
    "features_parroquia_daily": FEATURES_PARROQUIA_DAILY,
    "peticion_recomendacion": PETICION_RECOMENDACION,
    "ai_model_versions": AI_MODEL_VERSIONS,
    "ai_audit_log": AI_AUDIT_LOG,
}
