"""Scoring requests: body validation, recommendations and the audit trail.

Request bodies are raw JSON typed by hand.  Each body is parsed once into a
VARIANT, which keeps every value's JSON type, so the checks can tell the
number 3 from the text "3" and 1.0 from 1.5 without any Python.  A body must
be a JSON object, with nothing after it, holding the nine service fields (keys
matched exactly; of a repeated key the last value counts): seven finite numbers (a
JSON number or text holding one) and two whole numbers (a JSON integer, a number
with zero fraction, or text holding an integer).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import dense_ids
from .model import TreeModel

# Body fields in the order they feed the model's nine inputs.
NUMBER_FIELDS = [
    "consumo_7d", "consumo_30d", "promedio_12m", "stock_actual", "stock_capacidad", "proyeccion_72h", "indicador_riesgo",
]
WHOLE_FIELDS = ["dias_desde_ultima_entrega", "solicitudes_pendientes"]
BODY_FIELDS = [
    "consumo_7d", "consumo_30d", "promedio_12m", "dias_desde_ultima_entrega", "stock_actual",
    "stock_capacidad", "solicitudes_pendientes", "proyeccion_72h", "indicador_riesgo",
]

NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
WHOLE_VARIANTS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

AUDIT_ACTION = "recomendacion"


def _number(field: Column) -> Column:
    v, kind = field["value"], field["kind"]
    text = F.try_variant_get(v, "$", "string")
    numeric = kind.isin(*WHOLE_VARIANTS, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
    value = F.when(numeric, F.try_variant_get(v, "$", "double")).when(
        (kind == "STRING") & text.rlike(NUMBER_TEXT), F.trim(text).try_cast("double")
    )
    return F.when(F.abs(value) < float("inf"), value)


def _whole(field: Column) -> Column:
    v, kind = field["value"], field["kind"]
    text = F.try_variant_get(v, "$", "string")
    as_decimal = F.try_variant_get(v, "$", "decimal(38,10)")
    as_double = F.try_variant_get(v, "$", "double")
    value = (
        F.when(kind.isin(WHOLE_VARIANTS), F.try_variant_get(v, "$", "bigint"))
        .when(kind.startswith("DECIMAL") & (as_decimal == F.floor(as_decimal)), as_decimal.try_cast("bigint"))
        .when(kind.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double)), as_double.try_cast("bigint"))
        .when((kind == "STRING") & text.rlike(INTEGER_TEXT), F.trim(text).try_cast("bigint"))
    )
    return F.when(value.between(INT_MIN, INT_MAX), value.cast("int"))


def _parse_body(requests: DataFrame) -> DataFrame:
    """The bodies as VARIANT in ``_v``; NULL where the text is not exactly one JSON value.

    The parser stops after the first value.  Each body is therefore parsed as the first
    item of a list that ends in a number only this body has: text behind the value would
    break the list or displace that number.
    """
    spark, setting = requests.sparkSession, "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        ending = F.xxhash64("cuerpo")
        listed = F.try_parse_json(F.concat(F.lit("["), "cuerpo", F.lit(","), ending.cast("string"), F.lit("]")))
        parsed = requests.select("request_id", "usuario", listed.alias("_list"), ending.alias("_ending"))
        whole = F.try_variant_get("_list", "$[1]", "bigint") == F.col("_ending")
        return parsed.select("request_id", "usuario", F.when(whole, F.try_variant_get("_list", "$[0]", "variant")).alias("_v"))
    finally:
        spark.conf.set(setting, before)


def validate_requests(requests: DataFrame, unique: bool = False) -> DataFrame:
    """One row per distinct request_id: usuario, valid, sorted errors and the nine typed fields.

    Copies of a request are identical rows, so a plain ``distinct`` (a hash
    aggregate, partially applied before the shuffle) keeps one; ``unique`` says that
    there are none.  A body that is not a JSON object gives errors ['body'].  Typed
    fields are NULL unless the whole body is valid.
    """
    rows = requests.select("request_id", "usuario", "cuerpo")
    parsed = _parse_body(rows if unique else rows.distinct())
    is_object = F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
    # One walk through the object takes out all fields, and each one's kind is found once.
    every = F.try_variant_get("_v", "$", f"struct<{','.join(f'{n}:variant' for n in BODY_FIELDS)}>")
    fields = parsed.select("request_id", "usuario", is_object.alias("_obj"), every.alias("_fields"))
    values = {n: F.col("_fields")[n] for n in BODY_FIELDS}
    kinds = [F.struct(v.alias("value"), F.schema_of_variant(v).alias("kind")).alias(n) for n, v in values.items()]
    typed = [(_whole if n in WHOLE_FIELDS else _number)(F.col(n)).alias(n) for n in BODY_FIELDS]
    staged = fields.select("request_id", "usuario", "_obj", *kinds).select("request_id", "usuario", "_obj", *typed)
    field_errors = F.filter(
        F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in sorted(BODY_FIELDS)]), lambda x: x.isNotNull()
    )
    errors = F.when(F.col("_obj"), field_errors).otherwise(F.array(F.lit("body")))
    checked = staged.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)
    # A filter on plain columns would be moved below the projections and parse each body once per
    # check.  It cannot pass a generator, so every body is parsed once whatever follows.
    result = F.struct("valid", "errors", *[F.when(F.col("valid"), F.col(n)).alias(n) for n in BODY_FIELDS])
    return checked.select("request_id", "usuario", F.inline(F.array(result)))


def iso_timestamp(t: dt.datetime) -> str:
    """ISO-8601 text of a UTC scoring time, without zone, as the service reports it."""
    return t.replace(tzinfo=None).isoformat()


def _as_inputs(valid: DataFrame, model: TreeModel) -> DataFrame:
    return valid.select("request_id", "usuario", *[F.col(b).alias(m) for b, m in zip(BODY_FIELDS, model.features)])


def recommend(valid: DataFrame, model: TreeModel, version_name: str, t: dt.datetime) -> DataFrame:
    """Score validated requests: prediction, confidence (2 places) and probabilities (3 places).

    The nine body fields feed the model's inputs in order, so the stock
    capacity goes to the sixth input and the pending requests to the seventh.
    """
    scored = model.score(_as_inputs(valid, model), keep=["request_id", "usuario"], round_to=3)
    return scored.select(
        "request_id",
        "usuario",
        F.lit(iso_timestamp(t)).alias("timestamp"),
        F.lit(version_name).alias("model_version"),
        "prediction",
        F.round(F.col("_top"), 2).alias("confidence"),
        "probabilities",
    )


def recommendation_reasons(valid: DataFrame, model: TreeModel) -> DataFrame:
    """The tree's conditions that led from each validated request to its recommendation, in order."""
    return model.explain(_as_inputs(valid, model), keep=["request_id"], called=BODY_FIELDS)


def audit_rows(scored: DataFrame, valid: DataFrame, t: dt.datetime, first_id: int | None = None) -> DataFrame:
    """Audit-table rows for scored requests, ids dense from ``first_id``; without it they get no ids.

    ``accion`` records the action and the request it answered, which makes a
    scored request recognisable when the same batch is appended again.
    """
    # The JSON texts are longer than the values, so they are written after the join.
    joined = scored.join(valid.select("request_id", *BODY_FIELDS), "request_id", "inner")
    rows = joined.select(
        "request_id",
        F.coalesce(F.col("usuario"), F.lit("?")).alias("usuario"),
        F.lit(t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t).cast("timestamp").alias("fecha"),
        F.concat(F.lit(AUDIT_ACTION + ":"), F.col("request_id").cast("string")).alias("accion"),
        F.to_json(F.struct(*BODY_FIELDS), {"ignoreNullFields": "false"}).alias("input"),
        F.to_json(F.struct("prediction", "confidence", "probabilities"), {"ignoreNullFields": "false"}).alias("output"),
        F.col("confidence").cast("decimal(5,2)").alias("confianza"),
    )
    if first_id is None:
        return rows.drop("request_id")
    with_ids = dense_ids(rows, ["request_id"], first_id)
    return with_ids.select("id", "usuario", "fecha", "accion", "input", "output", "confianza")
