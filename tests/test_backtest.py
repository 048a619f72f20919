"""Walk-forward accuracy and feature cutoffs on the given tables and against plain recomputation."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from parishflow.operators import metrics as mt
from parishflow.operators import model as md
from parishflow.plans import backtest
from parishflow.plans.training_data import labeled_training_view
from parishflow.sources.schemas import FEATURE_COLUMNS


def test_each_month_is_predicted_from_earlier_rows_only(spark, sf0001, tmp_out):
    rows = {r["mes"]: r for r in backtest.monthly_backtest(spark, sf0001, f"{tmp_out}/confusion").collect()}
    view = labeled_training_view(spark, sf0001).cache()
    months = sorted(rows)
    assert len(months) == view.select(F.trunc("fecha", "month")).distinct().count() - 1
    for before, mes in zip(months, months[1:]):
        assert rows[mes]["entrenamiento"] == rows[before]["entrenamiento"] + rows[before]["prueba"]
    # One month again by the job's usual way of training and evaluating a model.
    mes = dt.date(2024, 3, 1)
    tree = md.train_tree(view.filter(F.col("fecha") < mes), "etiqueta", "v", md.TreeParams())
    month = view.filter(F.trunc("fecha", "month") == mes)
    scored = tree.score(month, keep=["etiqueta"]).select(F.col("etiqueta").alias("actual"), F.col("prediction").alias("predicted"))
    confusion = mt.confusion_counts(scored)
    expected = mt.summary_metrics(confusion).first()
    assert (rows[mes]["accuracy"], rows[mes]["f1"], rows[mes]["prueba"]) == pytest.approx(tuple(expected))
    usual = view.filter(F.col("fecha") < mes).groupBy("etiqueta").count().orderBy(F.desc("count"), "etiqueta").first()[0]
    assert rows[mes]["mayoria"] == pytest.approx(month.filter(F.col("etiqueta") == usual).count() / month.count())
    saved = spark.read.parquet(f"{tmp_out}/confusion").filter(F.col("mes") == mes).drop("mes")
    assert {tuple(r) for r in saved.collect()} == {tuple(r) for r in confusion.filter("n > 0").collect()}


def test_later_rows_never_change_an_earlier_month(spark, sf0001, tmp_out):
    for name in ("periodo", "features_parroquia_daily"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "features_parroquia_daily":
            table = table.filter("fecha < '2023-05-01'")
            later = table.filter("fecha >= '2023-04-01'").withColumns({"fecha": F.add_months("fecha", 2), "consumo_7d": (F.col("consumo_7d") * 7).cast("decimal(10,2)")})
            table.write.parquet(f"{tmp_out}/less/{name}.parquet")
            table = table.unionByName(later)
        else:
            table.write.parquet(f"{tmp_out}/less/{name}.parquet")
        table.write.parquet(f"{tmp_out}/more/{name}.parquet")
    less, more = ({tuple(r) for r in backtest.monthly_backtest(spark, f"{tmp_out}/{n}").collect()} for n in ("less", "more"))
    assert len(less) == 3 and less < more


def test_cutoffs_equal_trying_all(spark, sf0001):
    found = {r["columna"]: r for r in backtest.feature_cutoffs(spark, sf0001).collect()}
    view = labeled_training_view(spark, sf0001).toPandas()
    labels, label = np.unique(view["etiqueta"], return_inverse=True)
    weights = len(view) / (len(labels) * np.bincount(label))

    def impurity(rows):
        sizes = np.bincount(label[rows], minlength=len(labels)) * weights
        return sizes.sum() - (sizes**2).sum() / sizes.sum()

    assert list(found) == list(FEATURE_COLUMNS)
    for name, row in found.items():
        values = view[name].astype(float).fillna(0).to_numpy()
        known = np.unique(values)
        gains = [(impurity(values == values) - impurity(values <= v) - impurity(values > v)) / len(values) for v in known[:-1]]
        assert row["ganancia"] == pytest.approx(max(gains, default=0), abs=1e-9)
        if row["umbral"] is None:
            assert len(known) == 1 and row["filas_menor"] == len(values)
        else:
            at = np.searchsorted(known, row["umbral"])
            assert row["umbral"] == pytest.approx((known[at - 1] + known[at]) / 2) and row["filas_menor"] == (values <= row["umbral"]).sum()
            assert gains[at - 1] == pytest.approx(row["ganancia"], abs=1e-9)
