"""Synthetic tables: shapes follow the seeding rules and do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parishflow.operators import generate as gen
from parishflow.operators import lookup as lk
from parishflow.plans import synthetic
from tests.oracle import assert_same_rows, rows_of_spark

D = dt.date(2024, 12, 31)


def test_generated_tables_follow_the_rules(spark, sf001):
    parishes = spark.read.parquet(f"{sf001}/parroquia.parquet")
    n = parishes.count()
    tables = gen.gen_dataset(parishes, D, seed=7)
    assert tables["almacen"].count() == n
    stock = tables["almacen"]
    assert stock.filter((F.col("litraje_total") < 500) | (F.col("litraje_total") > 5000)).count() == 0
    assert stock.filter(F.col("litraje_movido") > F.col("litraje_total")).count() == 0
    per_parish = tables["comunidad"].groupBy("parroquia_id").count()
    assert per_parish.filter((F.col("count") < 1) | (F.col("count") > 2)).count() == 0
    assert tables["consejo_comunal"].count() == tables["comunidad"].count() == tables["vocero_comunal"].count()
    lookup = lk.spokesperson_parish(tables["vocero_comunal"], tables["consejo_comunal"], tables["comunidad"], parishes)
    assert lookup.count() == tables["vocero_comunal"].count()
    requests = tables["solicitud"]
    assert requests.groupBy("vocero_comunal").count().filter("count > 3").count() == 0
    assert requests.filter(F.col("fecha") != F.lit(D)).count() == 0
    assert requests.select("id").distinct().count() == requests.count()
    deliveries = tables["entrega"]
    assert deliveries.filter((F.col("cantidad") < 50) | (F.col("cantidad") > 500)).count() == 0
    periods = tables["periodo"]
    assert periods.filter(F.col("fecha_inicio") == F.lit(D)).count() >= 1
    assert periods.count() == max(1, int(n * 0.05)) + int(n * 0.02) + 5


def test_generation_is_independent_of_partitioning(spark, sf001):
    parishes = spark.read.parquet(f"{sf001}/parroquia.parquet")
    a = gen.gen_dataset(parishes, D, seed=3)
    b = gen.gen_dataset(parishes.repartition(5), D, seed=3)
    for name in ["almacen", "solicitud", "solicitud_cilindro", "periodo", "entrega"]:
        assert_same_rows(rows_of_spark(a[name]), rows_of_spark(b[name]))


def test_synthetic_tables_job(spark, sf0001, tmp_out):
    counts = {r["tabla"]: r["filas"] for r in synthetic.synthetic_tables(spark, sf0001, D, output=f"{tmp_out}/gen").collect()}
    assert counts["parroquia"] == spark.read.parquet(f"{sf0001}/parroquia.parquet").count()
    assert spark.read.parquet(f"{tmp_out}/gen/solicitud.parquet").count() == counts["solicitud"]
