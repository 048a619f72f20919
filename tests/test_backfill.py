"""Backfill equals the point-in-time computation, writes by date and reruns idempotently."""

from __future__ import annotations

import datetime as dt

from parishflow.plans import features, training_data
from tests.oracle import assert_same_rows, rows_of_spark


def test_one_day_backfill_equals_point_in_time(spark, sf001):
    for day in ["2024-02-29", "2023-03-31", "2025-01-10"]:
        one = training_data.features_backfill(spark, sf001, day, day)
        pit = features.daily_features_point_in_time(spark, sf001, day)
        assert_same_rows(rows_of_spark(one), rows_of_spark(pit))


def test_backfill_writes_by_date_and_reruns(spark, sf0001, tmp_out):
    out = f"{tmp_out}/features"
    first = training_data.features_backfill(spark, sf0001, "2024-03-01", "2024-03-10", output=out)
    n_parishes = spark.read.parquet(f"{sf0001}/parroquia.parquet").count()
    assert first.count() == 10 * n_parishes
    training_data.features_backfill(spark, sf0001, "2024-03-05", "2024-03-15", output=out)
    again = training_data.features_backfill(spark, sf0001, "2024-03-05", "2024-03-15", output=out)
    stored = spark.read.parquet(out)
    assert stored.count() == 15 * n_parishes
    assert stored.select("parroquia_id", "fecha").distinct().count() == 15 * n_parishes
    assert again.count() == 11 * n_parishes
    dates = {r[0] for r in stored.select("fecha").distinct().collect()}
    assert dates == {dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in range(15)}


def test_backfill_parish_stock_is_the_latest_snapshot_each_day(spark, sf0001):
    from parishflow.plans.features import latest_stock_per_parish

    start, end = "2024-05-01", "2024-05-04"
    rows = training_data.backfill_parish_stock(spark, sf0001, start, end)
    plain = training_data.features_backfill(spark, sf0001, start, end)
    columns = [c for c in plain.columns if c != "stock_actual"]
    assert_same_rows(rows_of_spark(rows.select(*columns)), rows_of_spark(plain.select(*columns)))
    for i in range(4):
        day = dt.date(2024, 5, 1) + dt.timedelta(days=i)
        expected = {r["parroquia"]: r["litraje_total"] for r in latest_stock_per_parish(spark, sf0001, day).collect()}
        got = {r["parroquia_id"]: r["stock_actual"] for r in rows.filter(rows.fecha == day).collect()}
        assert got == {p: expected.get(p) for p in got}
