"""Results do not depend on whether a lookup is broadcast, and the flagship plan stays in the JVM."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from parishflow.operators import features as feat
from parishflow.plans import consumption, features
from parishflow.plans.raw import RawTables
from tests.oracle import assert_same_rows, rows_of_spark


def test_results_are_the_same_without_broadcast_joins(spark, sf0001):
    jobs = [features.request_parish_lookup, features.orphan_requests, features.daily_features, consumption.daily_consumption]
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    for job in jobs:
        usual = rows_of_spark(job(spark, sf0001))
        spark.conf.set(setting, "-1")
        try:
            assert_same_rows(rows_of_spark(job(spark, sf0001)), usual)
        finally:
            spark.conf.set(setting, before)


def test_flagship_plan_has_no_python_and_pushes_date_filter(spark, sf001):
    raw = RawTables(spark, sf001)
    df = feat.daily_features(raw.parishes, raw.lookup, raw.requests, raw.lines, raw.stock, "2024-12-31")
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    plan = buffer.getvalue()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(fecha), GreaterThanOrEqual(fecha" in plan
    assert df.filter(F.col("consumo_7d") > F.col("consumo_30d")).count() == 0
