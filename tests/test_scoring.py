"""Batch scoring: one row per valid request, audit appended once, daily recommendations per parish."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from parishflow.operators.scoring import BODY_FIELDS, audit_rows
from parishflow.plans import models, scoring


@pytest.fixture(scope="module")
def scored_setup(spark, sf0001, tmp_path_factory):
    work = str(tmp_path_factory.mktemp("scoring"))
    store, registry = f"{work}/models", f"{work}/registry"
    spark.read.parquet(f"{sf0001}/ai_model_versions.parquet").write.parquet(registry)
    models.retrain_and_register(spark, sf0001, store, registry, t=dt.datetime(2025, 3, 3, 3, 3, 3))
    return work, store, registry


def test_batch_scores_each_valid_request_once_and_audits_once(spark, sf0001, scored_setup):
    work, store, registry = scored_setup
    t = dt.datetime(2025, 3, 4, 5, 6, 7)
    audit, quarantine = f"{work}/audit", f"{work}/rejects"
    scored = scoring.recommend_batch(spark, sf0001, store, registry, t, audit=audit, quarantine=quarantine)
    checked = scoring.validate_recommendation_requests(spark, sf0001)
    n_valid = checked.filter("valid").count()
    assert scored.count() == n_valid == scored.select("request_id").distinct().count()
    assert spark.read.parquet(quarantine).count() == checked.filter("not valid").count()
    assert {r[0] for r in scored.select("model_version").distinct().collect()} == {"v20250303_030303"}
    assert {r[0] for r in scored.select("timestamp").distinct().collect()} == {"2025-03-04T05:06:07"}
    for r in scored.limit(20).collect():
        assert r["confidence"] == pytest.approx(round(max(r["probabilities"].values()), 2), abs=0.0100001)
        assert r["prediction"] == min(k for k, v in r["probabilities"].items() if v == max(r["probabilities"].values()))
    first = spark.read.parquet(audit).count()
    again = scoring.prediction_audit_log(spark, sf0001, store, registry, t, audit=audit)
    table = spark.read.parquet(audit)
    assert first == n_valid == table.count() == again.count()
    assert table.select("id").distinct().count() == first
    later = scoring.prediction_audit_log(spark, sf0001, store, registry, t + dt.timedelta(days=1), audit=audit)
    assert later.count() == n_valid == spark.read.parquet(audit).count()
    sample = table.orderBy("id").first()
    assert set(json.loads(sample["input"])) == {
        "consumo_7d", "consumo_30d", "promedio_12m", "dias_desde_ultima_entrega", "stock_actual",
        "stock_capacidad", "solicitudes_pendientes", "proyeccion_72h", "indicador_riesgo",
    }
    assert set(json.loads(sample["output"])) == {"prediction", "confidence", "probabilities"}
    nulls = checked.filter("valid and usuario is null").count()
    assert table.filter(F.col("usuario") == "?").count() >= nulls


def test_audit_rows_are_numbered_only_on_request(spark):
    """Rows that get their ids when they are appended are joined, but not dealt out again to be numbered."""
    inputs = ", ".join(f"{name} double" for name in BODY_FIELDS)
    valid = spark.createDataFrame([(i, *[n + 0.5] * 9) for n, i in enumerate([1, 2, 2, None])], f"request_id long, {inputs}")
    answers = [(1, "ana", "abrir"), (2, None, "abrir"), (2, "luz", "normal"), (None, "eva", "abrir")]
    scored = spark.createDataFrame(
        [(i, who, what, 0.75, {what: 0.75}) for i, who, what in answers],
        "request_id long, usuario string, prediction string, confidence double, probabilities map<string,double>",
    )
    t = dt.datetime(2025, 3, 4)
    plain, numbered = audit_rows(scored, valid, t), audit_rows(scored, valid, t, 7)
    assert "id" not in plain.columns and sorted(r["id"] for r in numbered.collect()) == [7, 8, 9, 10, 11]
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, numbered.drop("id").collect()))
    # A request without id has no audit row; a repeated id pairs each answer with each of its bodies.
    assert sorted((r["accion"], r["usuario"], json.loads(r["input"])["consumo_7d"]) for r in plain.collect()) == [
        ("recomendacion:1", "ana", 0.5), ("recomendacion:2", "?", 1.5), ("recomendacion:2", "?", 2.5),
        ("recomendacion:2", "luz", 1.5), ("recomendacion:2", "luz", 2.5),
    ]
    plan = plain._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "to_json" not in plan.partition("Join")[2]


def test_daily_recommendations_one_per_parish(spark, sf0001, scored_setup):
    _, store, registry = scored_setup
    recs = scoring.daily_recommendations(spark, sf0001, store, "2024-12-01", registry)
    parishes = spark.read.parquet(f"{sf0001}/parroquia.parquet").count()
    assert recs.count() == parishes == recs.select("parroquia_id").distinct().count()
    assert recs.filter(F.col("fecha") != F.lit(dt.date(2024, 12, 1))).count() == 0


def test_reasons_lead_to_the_recommendation(spark, sf0001, scored_setup):
    _, store, registry = scored_setup
    _, model = models.active_model(spark, sf0001, store, registry)
    nodes = {n["id"]: n for n in model.nodes}
    checked = {r["request_id"]: r for r in scoring.validate_recommendation_requests(spark, sf0001).filter("valid").collect()}
    predicted = {r["request_id"]: r["prediction"] for r in scoring.recommend_batch(spark, sf0001, store, registry).collect()}
    steps: dict[int, list] = {}
    for row in scoring.recommendation_reasons(spark, sf0001, store, registry).orderBy("paso").collect():
        steps.setdefault(row["request_id"], []).append(row)
    assert steps.keys() == checked.keys() == predicted.keys()
    for request_id, found in steps.items():
        node = nodes[0]
        for number, row in enumerate(found, 1):
            assert row["campo"] == BODY_FIELDS[model.features.index(node["feature"])]
            assert (row["paso"], row["umbral"], row["prediction"]) == (number, node["threshold"], predicted[request_id])
            assert row["valor"] == checked[request_id][row["campo"]] and row["menor"] == (row["valor"] <= row["umbral"])
            node = nodes[node["left_child"] if row["menor"] else node["right_child"]]
        assert node["is_leaf"]
