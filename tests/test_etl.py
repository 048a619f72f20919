"""Maintaining the stored feature table: nightly upsert, gap fill, restatement, rule checks."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F

from parishflow.plans import etl, features, training_data
from parishflow.sources import sinks
from parishflow.sources.tables import read_table
from tests.oracle import assert_same_rows, rows_of_spark

VALUES = ["consumo_7d", "consumo_30d", "promedio_12m", "dias_desde_ultima_entrega", "stock_actual", "stock_minimo",
          "entregas_pendientes", "proyeccion_72h", "indicador_riesgo", "calidad_datos"]


def _copy(spark, tables_dir, tmp_out):
    target = f"{tmp_out}/features"
    sinks.import_feature_table(read_table(spark, tables_dir, "features_parroquia_daily"), target)
    return target


def test_nightly_upsert_is_idempotent_and_touches_one_date(spark, sf0001, tmp_out):
    target = _copy(spark, sf0001, tmp_out)
    before = {(r["fecha"], r["parroquia_id"]): r.asDict() for r in spark.read.parquet(target).collect()}
    day = dt.date(2024, 6, 30)
    t1, t2 = dt.datetime(2025, 1, 1, 1, 0, 0), dt.datetime(2025, 1, 2, 1, 0, 0)
    first = {(r["fecha"], r["parroquia_id"]): r for r in etl.daily_features_etl(spark, sf0001, day, t1, target).collect()}
    second = {(r["fecha"], r["parroquia_id"]): r for r in etl.daily_features_etl(spark, sf0001, day, t2, target).collect()}
    assert len(first) == len(second) == len(set(first))
    batch = {r["parroquia_id"]: r for r in features.daily_features(spark, sf0001, day).collect()}
    for key, row in second.items():
        if key[0] != day:
            assert row.asDict() == before[key]
        else:
            assert [row[c] for c in VALUES] == [batch[key[1]][c] for c in VALUES]
            assert row["updated_at"] == t2
            assert row["id"] == first[key]["id"] and row["created_at"] == first[key]["created_at"]
            if key in before:
                assert row["id"] == before[key]["id"] and row["created_at"] == before[key]["created_at"]
            else:
                assert first[key]["created_at"] == t1
    ids = [r["id"] for r in second.values()]
    assert len(ids) == len(set(ids))


def test_in_memory_etl_equals_written_etl(spark, sf0001, tmp_out):
    target = _copy(spark, sf0001, tmp_out)
    t = dt.datetime(2025, 1, 1)
    written = etl.daily_features_etl(spark, sf0001, "2024-12-01", t, target)
    computed = etl.daily_features_etl(spark, sf0001, "2024-12-01", t)
    assert_same_rows(rows_of_spark(written), rows_of_spark(computed))


def test_gap_fill_then_nothing_left(spark, sf0001, tmp_out):
    target = _copy(spark, sf0001, tmp_out)
    start, end = "2024-01-01", "2024-12-31"
    t = dt.datetime(2025, 1, 3)
    parishes = spark.read.parquet(f"{sf0001}/parroquia.parquet").count()
    stored = spark.read.parquet(target).filter(F.col("fecha").between(start, end)).count()
    inserted = etl.features_gap_fill(spark, sf0001, start, end, t, target)
    n_inserted = inserted.count()
    assert n_inserted == 366 * parishes - stored > 0
    assert inserted.filter(F.col("created_at") != F.col("updated_at")).count() == 0
    table = spark.read.parquet(target).filter(F.col("fecha").between(start, end))
    assert table.select("parroquia_id", "fecha").distinct().count() == 366 * parishes == table.count()
    backfill = training_data.features_backfill(spark, sf0001, start, end)
    assert_same_rows(
        rows_of_spark(inserted.select("parroquia_id", "fecha", *VALUES)),
        rows_of_spark(backfill.join(inserted.select("parroquia_id", "fecha"), ["parroquia_id", "fecha"], "left_semi")),
    )
    assert etl.features_gap_fill(spark, sf0001, start, end, t, target).count() == 0


def test_gap_fill_first_finishes_a_stopped_upsert(spark, sf0001, tmp_out):
    target = _copy(spark, sf0001, tmp_out)
    day, t = dt.date(2024, 6, 30), dt.datetime(2025, 1, 3)
    whole = spark.read.parquet(target).filter(F.col("fecha") == day)
    rows = whole.count()
    # A run that staged the day's rows and removed the day's folder, then stopped.
    whole.write.parquet(f"{sinks._staging_root(target)}/1-stopped")
    shutil.rmtree(f"{target}/fecha={day}")
    assert rows and etl.features_gap_fill(spark, sf0001, day, day, t, target).count() == spark.read.parquet(f"{sf0001}/parroquia.parquet").count() - rows
    stored = spark.read.parquet(target).filter(F.col("fecha") == day)
    assert stored.select("parroquia_id").distinct().count() == stored.count() == spark.read.parquet(f"{sf0001}/parroquia.parquet").count()


def test_restatement_matches_backfill(spark, sf0001, tmp_out):
    target = _copy(spark, sf0001, tmp_out)
    start, end = "2024-03-01", "2024-03-31"
    after = etl.features_restatement(spark, sf0001, start, end, dt.datetime(2025, 1, 4), target)
    in_range = after.filter(F.col("fecha").between(start, end)).select("parroquia_id", "fecha", *VALUES)
    assert_same_rows(rows_of_spark(in_range), rows_of_spark(training_data.features_backfill(spark, sf0001, start, end)))
    assert after.select("fecha", "parroquia_id").distinct().count() == after.count()


def test_only_what_late_requests_change_is_restated(spark, sf0001, tmp_out):
    start, end = "2024-03-01", "2024-12-31"
    requests = spark.read.parquet(f"{sf0001}/solicitud.parquet")
    # Made-up earlier copy: some requests absent, with another status, date or spokesperson, and one that is gone now.
    late, moved = (F.col("fecha") > "2024-11-20") & (F.col("id") % 11 == 0), (F.col("fecha") > "2024-09-01") & (F.col("id") % 501 == 7)
    earlier = requests.filter(~late).withColumns({
        "estado": F.when((F.col("fecha") > "2024-10-01") & (F.col("id") % 97 == 1), " pendiente").otherwise(F.col("estado")),
        "fecha": F.when(moved, F.date_sub("fecha", 20)).otherwise(F.col("fecha")),
        "vocero_comunal": F.when((F.col("fecha") > "2024-09-01") & (F.col("id") % 997 == 3), "V-100000000").otherwise(F.col("vocero_comunal")),
    })
    gone = requests.filter("fecha = '2024-12-01'").limit(1).withColumns({"id": F.lit(-1).cast("long"), "estado": F.lit("FINALIZADA")})
    earlier = earlier.unionByName(gone)
    for name in ("parroquia", "comunidad", "consejo_comunal", "vocero_comunal", "solicitud_cilindro", "almacen"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_out}/earlier/{name}.parquet")
    earlier.write.parquet(f"{tmp_out}/earlier/solicitud.parquet")
    before = training_data.features_backfill(spark, f"{tmp_out}/earlier", start, end)
    after = training_data.features_backfill(spark, sf0001, start, end)
    expected = after.exceptAll(before)
    target = f"{tmp_out}/features"
    sinks.upsert_features(spark, target, before, dt.datetime(2025, 1, 1))
    files = {path: os.path.getmtime(path) for path in glob.glob(f"{target}/fecha=*/*.parquet")}

    changed = etl.late_requests_restatement(spark, sf0001, earlier, start, end, dt.datetime(2025, 1, 2), target)
    assert 0 < changed.count() < after.count()
    assert_same_rows(rows_of_spark(changed), rows_of_spark(expected))
    assert_same_rows(rows_of_spark(spark.read.parquet(target).select(*after.columns)), rows_of_spark(after))
    written = {str(r[0]) for r in changed.select("fecha").distinct().collect()}
    kept = {path: at for path, at in files.items() if path.split("fecha=")[1].split("/")[0] not in written}
    assert len(kept) > 100 and all(os.path.getmtime(path) == at for path, at in kept.items())
    assert etl.late_requests_restatement(spark, sf0001, requests, start, end).count() == 0


def test_stored_feature_rules(spark, sf001, tmp_out):
    bad = etl.stored_features_validation(spark, sf001, quarantine=f"{tmp_out}/q")
    rows = bad.collect()
    assert all(list(r["reglas"]) == sorted(r["reglas"]) and r["reglas"] for r in rows)
    assert spark.read.parquet(f"{tmp_out}/q").count() == len(rows)
    incomplete = spark.read.parquet(f"{sf001}/features_parroquia_daily.parquet").filter(
        "consumo_7d is null and consumo_30d is null and promedio_12m is null and dias_desde_ultima_entrega is null "
        "and entregas_pendientes is null"
    ).count()
    assert sum("incompleto" in r["reglas"] for r in rows) == incomplete


def test_preview_and_unique_names(spark, sf001):
    preview = etl.feature_preview(spark, sf001, 5).collect()
    keys = [(r["fecha"], r["parroquia_id"]) for r in preview]
    assert len(preview) == 5 and keys == sorted(keys)
    names = etl.unique_community_names(spark, sf001)
    assert names.select("nombre_unico").distinct().count() == names.count()
    single = names.groupBy("nombre").count().filter("count = 1").select("nombre")
    assert names.join(single, "nombre").filter("nombre != nombre_unico").count() == 0
