"""Shape of the daily features, and how their variants relate."""

from __future__ import annotations

import datetime as dt

from parishflow.plans import features as jobs
from parishflow.plans.raw import RawTables
from tests.oracle import assert_same_rows, rows_of_spark


def test_daily_features_schema(spark, sf0001):
    df = jobs.daily_features(spark, sf0001, "2024-06-30")
    assert df.columns == [
        "parroquia_id", "fecha", "consumo_7d", "consumo_30d", "promedio_12m", "dias_desde_ultima_entrega",
        "stock_actual", "stock_minimo", "entregas_pendientes", "proyeccion_72h", "indicador_riesgo", "calidad_datos",
    ]
    assert df.schema["consumo_7d"].dataType.simpleString() == "decimal(10,2)"
    assert df.schema["indicador_riesgo"].dataType.simpleString() == "decimal(5,2)"
    assert df.filter("consumo_7d > consumo_30d").count() == 0
    assert df.select("fecha").distinct().collect()[0][0] == dt.date(2024, 6, 30)


def test_all_municipalities_together_give_the_daily_features(spark, sf0001):
    parishes = RawTables(spark, sf0001).parishes
    municipalities = [r[0] for r in parishes.filter("municipio_id is not null").select("municipio_id").distinct().collect()]
    smallest = min(m for m in municipalities if m is not None)
    assert_same_rows(rows_of_spark(jobs.municipality_daily_features(spark, sf0001)), rows_of_spark(jobs.municipality_daily_features(spark, sf0001, municipality=smallest)))
    parts = [rows_of_spark(jobs.municipality_daily_features(spark, sf0001, municipality=m)) for m in municipalities]
    assert all(parts)
    placed = {r[0] for r in parishes.filter("municipio_id is not null").select("id").collect()}
    usual = [r for r in rows_of_spark(jobs.daily_features(spark, sf0001)) if r[0] in placed]
    assert_same_rows([row for part in parts for row in part], usual)
