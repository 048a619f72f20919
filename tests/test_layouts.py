"""Tables of current, older and unknown layouts."""

from __future__ import annotations

import pytest

from parishflow.plans.intake import take_in_tables
from parishflow.sources.tables import UnknownLayout, read_table, restore_layout


def test_older_layout_is_renamed_and_filled(spark):
    old = spark.createDataFrame([(1, None, 7)], "id long, fecha_fin date, parroquia long").selectExpr("*", "date'2024-01-01' fecha_inicio")
    assert restore_layout(old, "periodo").columns == ["id", "fecha_inicio", "fecha_final", "parroquia_id"]
    assert restore_layout(old, "periodo").first()["parroquia_id"] == 7
    requests = spark.createDataFrame([(1, "V1")], "id long, vocero_comunal string").selectExpr("*", "date'2024-01-01' fecha")
    assert restore_layout(requests, "solicitud").first()["estado"] == "PENDIENTE"


def test_defaults_do_not_replace_nulls(spark):
    councils = spark.createDataFrame([("R1", "K1", None, None, 1)], "rif string, nombre string, solicitud string, estado int, comunidad_id long")
    row = restore_layout(councils, "consejo_comunal").first()
    assert row["solicitud"] is None and row["estado"] is None


def test_unknown_layout_is_an_error_that_names_the_columns(spark, tmp_out):
    stock = spark.createDataFrame([(1, 2)], "id long, parroquia long")
    stock.write.parquet(f"{tmp_out}/almacen.parquet")
    with pytest.raises(UnknownLayout, match="lacks fecha, litraje_movido, litraje_total, updated_at; it has id, parroquia"):
        read_table(spark, tmp_out, "almacen")


def test_intake_reports_every_column_and_goes_on(spark, tmp_out):
    exports = {
        "almacen": spark.createDataFrame([(1, 2)], "id long, parroquia_id long"),
        "comunidad": spark.createDataFrame([(1, None, 3), (2, "B", 3)], "id long, nombre string, parroquia_id long"),
    }
    report = {(r["tabla"], r["columna"]): tuple(r)[2:] for r in take_in_tables(spark, exports, tmp_out).collect()}
    assert report["almacen", "parroquia"] == ("renamed", 1, 1)
    assert report["almacen", "litraje_total"] == ("missing", 1, 0)
    assert report["comunidad", "nombre"] == ("kept", 2, 1)
    assert read_table(spark, tmp_out, "comunidad").count() == 2
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table(spark, tmp_out, "almacen")
