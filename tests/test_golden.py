"""Hand-built cases with known answers: feature boundaries, labels, upserts, metrics and drift."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from parishflow.operators import features as feat
from parishflow.operators import labels as lb
from parishflow.operators import lookup as lk
from parishflow.operators import metrics as mt
from parishflow.sources import schemas, sinks

D = dt.date(2024, 2, 29)


def _date(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def golden_tables(spark):
    # Made-up parishes, councils, spokespersons and requests for the test.
    parishes = spark.createDataFrame([(i, f"P{i}", 1) for i in range(1, 5)], schemas.PARROQUIA)
    communities = spark.createDataFrame([(11, "C1", 1), (12, "C2", 2), (14, "C4", 4)], schemas.COMUNIDAD)
    councils = spark.createDataFrame(
        [("R1", "K1", None, 1, 11), ("R2", "K2", None, 0, 12), ("R4", "K4", None, 1, 14)], schemas.CONSEJO_COMUNAL
    )
    voceros = spark.createDataFrame(
        [(c, None, None, None, None, None, 1, r) for c, r in [("V1", "R1"), ("V2", "R2"), ("V4", "R4"), ("V9", None)]],
        schemas.VOCERO_COMUNAL,
    )
    rows = [
        (1, "2024-02-29", "FINALIZADA", "V1"), (2, "2024-02-22", "EN ENTREGA", "V1"), (3, "2024-02-21", "FINALIZADA", "V1"),
        (4, "2024-01-30", "FINALIZADA", "V1"), (5, "2024-01-29", "FINALIZADA", "V1"), (6, "2023-02-28", "FINALIZADA", "V1"),
        (7, "2023-02-27", "FINALIZADA", "V1"), (8, "2024-02-28", "PENDIENTE", "V1"), (9, "2020-01-01", " validando ", "V1"),
        (10, "2024-02-19", "FINALIZADA", "V2"), (11, "2024-02-27", "OTRO", "V2"), (12, "2024-03-05", "FINALIZADA", "V4"),
        (13, "2024-03-06", "POR PAGAR", "V4"), (14, "2024-02-29", "FINALIZADA", "V9"),
    ]
    requests = spark.createDataFrame([(i, _date(f), e, v) for i, f, e, v in rows], schemas.SOLICITUD).withColumn(
        "estado", F.upper(F.trim("estado"))
    )
    lines = spark.createDataFrame(
        [(1, 2), (1, 3), (2, 5), (3, 7), (4, 11), (5, 13), (6, 17), (7, 19), (8, 4), (8, 4), (11, 9), (12, 6), (14, 100),
         (1, None), (999, 50)],
        schemas.SOLICITUD_CILINDRO,
    )
    stock = spark.createDataFrame(
        [(1, 1, D, None, Decimal("800.00"), None), (2, 2, D, None, Decimal("1200.00"), None)], schemas.ALMACEN
    )
    lookup = lk.spokesperson_parish(voceros, councils, communities, parishes)
    return parishes, lookup, requests, lines, stock


def _by_parish(df):
    return {r["parroquia_id"]: r for r in df.collect()}


def test_golden_features(golden_tables):
    parishes, lookup, requests, lines, stock = golden_tables
    rows = _by_parish(feat.daily_features(parishes, lookup, requests, lines, stock, D))
    expected = {
        1: (10, 28, "4.83", 0, 2, "4.29", None),
        2: (0, 0, "0.00", 10, 0, "0.00", 0),
        3: (0, 0, "0.00", 0, 0, "0.00", 0),
        4: (0, 0, "0.00", -5, 1, "0.00", 0),
    }
    for parish, (c7, c30, avg, days, pending, proj, risk) in expected.items():
        r = rows[parish]
        assert r["consumo_7d"] == Decimal(c7) and r["consumo_30d"] == Decimal(c30), parish
        assert r["promedio_12m"] == Decimal(avg), parish
        assert r["dias_desde_ultima_entrega"] == days and r["entregas_pendientes"] == pending, parish
        assert r["proyeccion_72h"] == Decimal(proj), parish
        assert (r["indicador_riesgo"] is None) if risk is None else (r["indicador_riesgo"] == risk), parish
        assert r["stock_actual"] == Decimal("1200.00") and r["stock_minimo"] is None
        assert r["calidad_datos"] == "OK" and r["fecha"] == D


def test_golden_point_in_time(golden_tables):
    parishes, lookup, requests, lines, stock = golden_tables
    rows = _by_parish(feat.daily_features(parishes, lookup, requests, lines, stock, D, point_in_time=True))
    assert rows[4]["dias_desde_ultima_entrega"] == 0 and rows[4]["entregas_pendientes"] == 0
    assert rows[1]["consumo_7d"] == Decimal(10)


def test_golden_backfill(golden_tables):
    from parishflow.operators.backfill import features_backfill

    parishes, lookup, requests, lines, stock = golden_tables
    rows = features_backfill(parishes, lookup, requests, lines, stock, "2024-02-28", "2024-03-05").collect()
    assert len(rows) == 4 * 7 and {r["stock_actual"] for r in rows} == {Decimal("1200.00")}
    known = {(r["parroquia_id"], str(r["fecha"])): tuple(map(str, tuple(r)[2:6])) + tuple(map(str, tuple(r)[8:11])) for r in rows}
    assert known[1, "2024-02-28"] == ("12.00", "36.00", "4.42", "6", "2", "5.14", "None")
    assert known[1, "2024-02-29"] == ("10.00", "28.00", "4.83", "0", "2", "4.29", "None")
    assert known[1, "2024-03-01"] == ("5.00", "17.00", "3.42", "1", "2", "2.14", "None")
    assert known[3, "2024-03-01"] == known[4, "2024-03-04"] == ("0.00", "0.00", "0.00", "0", "0", "0.00", "0.00")
    assert known[4, "2024-03-05"] == ("6.00", "6.00", "0.50", "0", "0", "2.57", "None")


def test_golden_labels(spark):
    cases = [
        ("24.99", "100", 1, 1, 1, "riesgo"),
        ("25.00", "100", 1, 2, 1, "abrir"),
        ("10", "100", 0, 0, 1, "cerrar"),
        ("0", None, 5, 0, 0, "normal"),
        ("-1", None, 5, 0, 0, "riesgo"),
        (None, "100", 5, 0, 0, "normal"),
    ]
    feats, periods, pid = [], [], 100
    for parish, (stock_actual, stock_min, pending, starts, ends, _) in enumerate(cases, start=1):
        feats.append((parish, D, Decimal(stock_actual) if stock_actual else None, Decimal(stock_min) if stock_min else None, pending))
        for _ in range(starts):
            pid += 1
            periods.append((pid, D, D + dt.timedelta(days=9), parish))
        for _ in range(ends):
            pid += 1
            periods.append((pid, D - dt.timedelta(days=9), D, parish))
    periods.append((999, D, None, None))
    f = spark.createDataFrame(feats, "parroquia_id bigint, fecha date, stock_actual decimal(10,2), stock_minimo decimal(10,2), entregas_pendientes int")
    for c in schemas.FEATURE_COLUMNS:
        if c not in f.columns:
            f = f.withColumn(c, F.lit(None).cast("double"))
    p = spark.createDataFrame(periods, schemas.PERIODO)
    labelled = {r["parroquia"]: r["etiqueta"] for r in lb.label_rows(f, p).collect()}
    assert lb.label_rows(f, p).count() == len(cases)
    assert labelled == {i: case[-1] for i, case in enumerate(cases, start=1)}


def test_golden_upsert(spark, tmp_out):
    target = f"{tmp_out}/features"
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0)
    t1 = dt.datetime(2024, 1, 5, 0, 0, 0)
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)

    def row(i, parish, day, risk, ts):
        return (i, parish, day, Decimal(0), Decimal(0), Decimal(0), 0, None, None, 0, Decimal(0), risk, "OK", ts, ts)

    start = spark.createDataFrame(
        [row(1, 1, d1, Decimal(0), t0), row(2, 2, d1, Decimal(0), t0), row(3, 1, d2, Decimal(0), t0)],
        schemas.FEATURES_PARROQUIA_DAILY,
    )
    sinks.import_feature_table(start, target)
    batch = spark.createDataFrame(
        [row(None, 1, d1, None, None)[1:13], row(None, 3, d1, Decimal(0), None)[1:13]], schemas.FEATURE_ROW
    )
    after = {(r["fecha"], r["parroquia_id"]): r for r in sinks.upsert_features(spark, target, batch, t1).collect()}
    assert len(after) == 4
    updated = after[(d1, 1)]
    assert updated["id"] == 1 and updated["created_at"] == t0 and updated["updated_at"] == t1
    assert updated["indicador_riesgo"] is None
    new = after[(d1, 3)]
    assert new["id"] == 4 and new["created_at"] == t1 == new["updated_at"]
    for key, ident in [((d1, 2), 2), ((d2, 1), 3)]:
        assert after[key]["id"] == ident and after[key]["updated_at"] == t0
    with pytest.raises(ValueError):
        sinks.upsert_features(spark, target, batch.unionByName(batch), t1)


def test_golden_metrics_and_weights(spark):
    pairs = [("0", "0"), ("0", "1"), ("1", "1"), ("1", "1"), ("1", "1"), ("2", "1")]
    scored = spark.createDataFrame(pairs, "actual string, predicted string")
    report = {r["clase"]: r for r in mt.classification_report(mt.confusion_counts(scored)).collect()}
    assert report["0"]["precision"] == pytest.approx(1) and report["0"]["recall"] == pytest.approx(0.5)
    assert report["0"]["f1"] == pytest.approx(0.6667, abs=1e-4) and report["0"]["support"] == 2
    assert report["1"]["precision"] == pytest.approx(0.6) and report["1"]["f1"] == pytest.approx(0.75)
    assert report["2"]["precision"] == 0 and report["2"]["recall"] == 0 and report["2"]["f1"] == 0
    assert report["accuracy"]["f1"] == pytest.approx(0.6667, abs=1e-4) and report["accuracy"]["support"] == 6
    assert report["macro avg"]["f1"] == pytest.approx(0.4722, abs=1e-4)
    assert report["weighted avg"]["f1"] == pytest.approx(0.5972, abs=1e-4)
    summary = mt.summary_metrics(mt.confusion_counts(scored)).first()
    assert summary["accuracy"] == pytest.approx(4 / 6) and summary["n"] == 6
    weights = {r["etiqueta"]: r["weight"] for r in lb.class_weights(scored.withColumnRenamed("actual", "etiqueta")).collect()}
    assert weights == pytest.approx({"0": 1.0, "1": 2 / 3, "2": 2.0})
    cells = mt.confusion_counts(scored, ["0", "1", "2", "3"])
    assert cells.count() == 16 and cells.agg(F.sum("n")).first()[0] == 6


def test_golden_consumption_lookup_and_orphans(golden_tables):
    from parishflow.operators import consumption as cons
    from parishflow.operators import requests as rq

    _, lookup, requests, lines, _ = golden_tables
    daily = {(r["parroquia_id"], str(r["fecha"])): (r["solicitudes"], r["cantidad"]) for r in cons.daily_consumption(requests, lines, lookup).collect()}
    assert daily[1, "2024-02-29"] == (1, 5) and daily[1, "2024-02-21"] == (1, 7)
    assert daily[2, "2024-02-19"] == (1, 0) and daily[4, "2024-03-05"] == (1, 6)
    assert len(daily) == 9  # the spokesperson without a council counts nowhere
    attached = {r["id"]: (r["parroquia_id"], r["clase"]) for r in lk.request_parish_lookup(requests, lookup).collect()}
    assert 14 not in attached and len(attached) == 13 and attached[10] == (2, "fulfilled")
    quantities = {r["id"]: (r["lineas"], r["cantidad"]) for r in rq.request_quantities(requests, lines).collect()}
    assert quantities[1] == (3, 5) and quantities[8] == (2, 8) and quantities[10] == (0, 0)


def test_golden_period_uplift(golden_tables, spark):
    from parishflow.operators import consumption as cons

    _, lookup, requests, lines, _ = golden_tables
    periods = spark.createDataFrame(
        [
            (1, _date("2024-02-22"), _date("2024-02-29"), 1), (2, _date("2024-02-22"), _date("2024-02-29"), 1),
            (3, _date("2024-02-22"), None, 1), (4, _date("2024-02-22"), _date("2024-02-21"), 1),
            (7, _date("2024-02-22"), _date("9999-12-31"), 1),  # a mistyped year
            (5, _date("2024-02-22"), _date("2024-02-22"), 3), (6, _date("2024-02-22"), _date("2024-02-29"), None),
        ],
        schemas.PERIODO,
    )
    rows = {r["id"]: tuple(r)[4:] for r in cons.period_uplift(periods, cons.daily_consumption(requests, lines, lookup)).collect()}
    assert rows[1] == rows[2] == (8, 2, 10, 1, 7)  # requests 1 and 2 while it ran, 3 in the eight days before
    assert rows[3] == rows[4] == rows[6] == (None,) * 5
    assert rows[5] == (1, 0, 0, 0, 0)
    assert rows[7] == ((_date("9999-12-31") - _date("2024-02-22")).days + 1, 2, 10, 5, 67)


def test_golden_label_summaries(spark):
    # Made-up labels: three normal rows, one that opens.
    rows = spark.createDataFrame([("normal",)] * 3 + [("abrir",)], "etiqueta string")
    assert [(r["etiqueta"], r["n"], r["share"]) for r in lb.label_distribution(rows).collect()] == [("normal", 3, 0.75), ("abrir", 1, 0.25)]
    assert {r["etiqueta"]: (r["indice"], r["n"]) for r in lb.encode_labels(rows).collect()} == {"abrir": (0, 1), "normal": (1, 3)}
    weights = {r["etiqueta"]: r["weight"] for r in lb.class_weights(rows).collect()}
    assert weights["abrir"] == pytest.approx(2.0) and weights["normal"] == pytest.approx(4 / 6)


def test_golden_own_stock_and_minimum(spark):
    from parishflow.operators.backfill import minimum_as_of, stock_as_of

    day = _date("2024-01-10")
    wanted = spark.createDataFrame([(1, day), (2, day), (3, day)], "parroquia_id long, fecha date")
    stock = spark.createDataFrame(
        [
            (1, 1, _date("2024-01-01"), None, Decimal("500"), None), (2, 1, day, None, Decimal("-3"), None),
            (3, 1, _date("2024-01-11"), None, Decimal("900"), None), (4, 2, day, None, Decimal("10"), None),
            (5, 2, day, None, Decimal("20"), dt.datetime(2024, 1, 10)), (6, None, day, None, Decimal("7"), None),
        ],
        schemas.ALMACEN,
    )
    assert {r[0]: r["stock_actual"] for r in stock_as_of(stock, wanted).collect()} == {1: Decimal("-3"), 2: Decimal("20"), 3: None}
    stored = spark.createDataFrame(
        [(1, 1, _date("2024-01-02"), Decimal("100")), (2, 1, _date("2024-01-03"), None), (3, 2, _date("2024-01-12"), Decimal("50"))],
        "id long, parroquia_id long, fecha date, stock_minimo decimal(10,2)",
    )
    assert {r[0]: r["stock_minimo"] for r in minimum_as_of(stored, wanted).collect()} == {1: Decimal("100"), 2: None, 3: None}


def test_fractional_consumption_keeps_its_projection(spark):
    from parishflow.functions.numeric import projection_72h

    row = spark.createDataFrame([(Decimal("12.50"),)], "c decimal(10,2)").select(projection_72h(F.col("c"))).first()
    assert row[0] == Decimal("5.36")


def test_upsert_stopped_midway_is_finished_by_the_next_run(spark, tmp_out):
    target = f"{tmp_out}/features"
    columns = [c for c in schemas.FEATURES_PARROQUIA_DAILY.fieldNames() if c not in ("id", "created_at", "updated_at")]
    days = [_date("2024-01-01"), _date("2024-01-02")]
    batch = spark.createDataFrame([(p, d) for p in (1, 2, 3) for d in days], "parroquia_id long, fecha date")
    batch = batch.select(*[F.col(c) if c in batch.columns else F.lit(None).cast(schemas.FEATURES_PARROQUIA_DAILY[c].dataType).alias(c) for c in columns])
    sinks.upsert_features(spark, target, batch, dt.datetime(2024, 1, 3))
    before = {(r["parroquia_id"], r["fecha"]): (r["id"], r["created_at"]) for r in sinks.upsert_features(spark, target, batch.limit(0), dt.datetime(2024, 1, 3)).collect()}
    # A run that stopped after staging its rows and removing a date's folder.
    staged = f"{sinks._staging_root(target)}/1-stopped"
    table = spark.read.schema(schemas.FEATURES_PARROQUIA_DAILY).parquet(target)
    table.filter(F.col("fecha") == days[0]).write.parquet(staged)
    files, to_path = sinks._storage(spark, target)
    assert files.delete(to_path(f"{target}/fecha=2024-01-01"), True)
    after = sinks.upsert_features(spark, target, batch.filter("parroquia_id = 1"), dt.datetime(2024, 1, 4)).collect()
    assert {(r["parroquia_id"], r["fecha"]): (r["id"], r["created_at"]) for r in after} == before and len(before) == 6
