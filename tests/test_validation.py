"""Request-body validation against a plain-Python statement of the same rules."""

from __future__ import annotations

import json
import re

import pytest

from parishflow.operators import scoring as sc
from parishflow.plans import scoring

NUMBER = re.compile(sc.NUMBER_TEXT)
INTEGER = re.compile(sc.INTEGER_TEXT)


def _reject_constant(name):
    raise ValueError(name)


def brute_force(body: str):
    try:
        obj = json.loads(body, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return ["body"], {}
    if not isinstance(obj, dict):
        return ["body"], {}
    errors, values = [], {}
    for name in sc.NUMBER_FIELDS:
        v = obj.get(name)
        if isinstance(v, bool) or v is None:
            errors.append(name)
        elif isinstance(v, (int, float)):
            values[name] = float(v)
        elif isinstance(v, str) and NUMBER.match(v):
            values[name] = float(v)
        else:
            errors.append(name)
    for name in sc.WHOLE_FIELDS:
        v = obj.get(name)
        value = None
        if isinstance(v, bool) or v is None:
            value = None
        elif isinstance(v, int):
            value = v
        elif isinstance(v, float) and v.is_integer():
            value = int(v)
        elif isinstance(v, str) and INTEGER.match(v):
            value = int(v)
        if value is None or not (sc.INT_MIN <= value <= sc.INT_MAX):
            errors.append(name)
        else:
            values[name] = value
    return sorted(errors), values


# Made-up request bodies for the test, covering the faulty shapes a service receives.
MADE_UP = [
    '{"consumo_7d": 1, "consumo_30d": 2.5, "promedio_12m": "3.25", "dias_desde_ultima_entrega": 4.0, '
    '"stock_actual": -5, "stock_capacidad": 0, "solicitudes_pendientes": "7", "proyeccion_72h": 1e2, "indicador_riesgo": 0}',
    '{"consumo_7d": true, "consumo_30d": null, "promedio_12m": "n/a", "dias_desde_ultima_entrega": 1.5, '
    '"stock_actual": {}, "stock_capacidad": [], "solicitudes_pendientes": "3.0", "proyeccion_72h": "", "indicador_riesgo": "0"}',
    '{"Consumo_7d": 1}',
    '[1, 2, 3]',
    '"just text"',
    '{"consumo_7d": 1, "consumo_30d": 2',
    '',
    '{"consumo_7d": 1, "consumo_30d": 2, "promedio_12m": 3, "dias_desde_ultima_entrega": 99999999999, '
    '"stock_actual": 5, "stock_capacidad": 0, "solicitudes_pendientes": -2, "proyeccion_72h": 1, "indicador_riesgo": 0, "extra": "x"}',
]


def _compare(rows):
    for r in rows:
        errors, values = brute_force(r["cuerpo"])
        assert list(r["errors"]) == errors, (r["cuerpo"], r["errors"], errors)
        assert r["valid"] == (not errors)
        if not errors:
            for name, v in values.items():
                assert r[name] == pytest.approx(v), (name, r["cuerpo"])
        else:
            assert all(r[name] is None for name in sc.BODY_FIELDS)


def test_made_up_bodies(spark):
    df = spark.createDataFrame([(i, None, None, b) for i, b in enumerate(MADE_UP)],
                               "request_id bigint, usuario string, recibido timestamp, cuerpo string")
    checked = sc.validate_requests(df)
    rows = checked.join(df.select("request_id", "cuerpo"), "request_id").collect()
    _compare(rows)
    by_id = {r["request_id"]: r for r in rows}
    assert by_id[0]["valid"] and by_id[0]["dias_desde_ultima_entrega"] == 4
    assert list(by_id[3]["errors"]) == ["body"] and list(by_id[6]["errors"]) == ["body"]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_table_bodies(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    checked = scoring.validate_recommendation_requests(spark, tables_dir)
    raw = spark.read.parquet(f"{tables_dir}/peticion_recomendacion.parquet").dropDuplicates(["request_id"])
    assert checked.count() == raw.count()
    _compare(checked.join(raw.select("request_id", "cuerpo"), "request_id").collect())


def test_filtering_checked_requests_parses_each_body_once(spark, capsys):
    """Choosing the valid rows must not repeat the parsing inside the filter."""
    # A body made up for this test.
    requests = spark.createDataFrame([(1, "ana", '{"consumo_7d": 1}')], "request_id long, usuario string, cuerpo string")
    sc.validate_requests(requests).filter("valid").explain("extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("parseJson") == 1
