"""The published tables, view and function give SQL users what the jobs give in Python."""

from __future__ import annotations

import datetime as dt

from parishflow.plans import catalog, features, training_data
from tests.oracle import assert_same_rows, rows_of_spark


def test_sql_users_get_what_the_jobs_give(spark, sf0001, tmp_out):
    rows = catalog.sql_catalog(spark, sf0001, "cylinders", f"{tmp_out}/tables").collect()
    assert len({r["objeto"] for r in rows}) == 12 and sum(r["clase"] == "view" for r in rows) == 12
    known = {(r["objeto"], r["columna"]): r for r in rows}
    assert known["solicitud", "fecha"]["defecto"] == "CURRENT_DATE" and known["consejo_comunal", "estado"]["defecto"] == "1"
    stock = spark.read.parquet(f"{sf0001}/almacen.parquet")
    assert tuple(known["almacen", "litraje_total"])[3:7] == (5, "decimal(10,2)", stock.count(), stock.filter("litraje_total is not null").count())

    view = spark.table("cylinders.dataset_entrenamiento")
    expected = training_data.labeled_training_view(spark, sf0001)
    assert view.schema.simpleString() == expected.schema.simpleString()
    assert_same_rows(rows_of_spark(view), rows_of_spark(expected))
    spark.sql("USE cylinders")
    for day in ("2024-12-31", "2024-02-29", "2022-01-01"):
        mine = spark.sql(f"SELECT * FROM daily_features(DATE'{day}')")
        expected = features.daily_features(spark, sf0001, day)
        assert mine.schema.simpleString() == expected.schema.simpleString()
        assert_same_rows(rows_of_spark(mine), rows_of_spark(expected))

    spark.sql("USE default")
    # Made-up rows: defaults fill what an insert leaves out, and never replace a NULL.
    spark.sql("INSERT INTO cylinders.solicitud (id, vocero_comunal) VALUES (-1, 'V-1')")
    spark.sql("INSERT INTO cylinders.solicitud VALUES (-2, NULL, NULL, 'V-1')")
    today = dt.datetime.now(dt.timezone.utc).date()
    new = {r["id"]: (r["fecha"], r["estado"]) for r in spark.sql("SELECT * FROM cylinders.solicitud WHERE id < 0").collect()}
    assert new[-2] == (None, None) and new[-1][1] == "PENDIENTE" and abs((new[-1][0] - today).days) <= 1
    spark.sql("INSERT INTO cylinders.features_parroquia_daily (id, parroquia_id, fecha) VALUES (-1, -7, DATE'2024-01-01')")
    assert spark.sql("SELECT etiqueta FROM cylinders.dataset_entrenamiento WHERE parroquia = -7").first()[0] == "normal"

    # Publishing again, also after the catalog forgot the tables, neither repeats nor loses rows.
    before = {name: spark.table(f"cylinders.{name}").count() for name in catalog.PUBLISHED}
    spark.sql("DROP TABLE cylinders.solicitud")
    catalog.publish_catalog(spark, sf0001, "cylinders", f"{tmp_out}/tables")
    assert {name: spark.table(f"cylinders.{name}").count() for name in catalog.PUBLISHED} == before
