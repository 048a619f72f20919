"""The tree: limits, probabilities, a learnable rule, saving and loading."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parishflow.operators import metrics as mt
from parishflow.operators import model as md
from parishflow.plans import models
from parishflow.sources.schemas import FEATURE_COLUMNS


def _synthetic(spark, n=600):
    # Made-up training rows: the label is a rule over two features, plus noise columns.
    rows = []
    for i in range(n):
        stock = float((i * 37) % 500)
        pending = (i * 11) % 7
        label = "riesgo" if stock < 100 and pending > 0 else ("abrir" if stock > 400 else "normal")
        rows.append((i, stock, pending, float(i % 13), label))
    df = spark.createDataFrame(rows, "k long, stock_actual double, entregas_pendientes int, consumo_7d double, etiqueta string")
    for c in FEATURE_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double"))
    return df


def test_separable_rule_is_learnt(spark):
    df = _synthetic(spark)
    tree = md.train_tree(df, "etiqueta", "v1", md.TreeParams(min_split=2))
    assert max(n["depth"] for n in tree.nodes) <= 6
    scored = tree.score(df, keep=["k", "etiqueta"]).select("k", "etiqueta", "prediction", "probabilities")
    assert scored.filter(F.col("prediction") != F.col("etiqueta")).count() == 0
    sums = scored.select(F.aggregate(F.map_values("probabilities"), F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    root = tree.nodes[0]
    assert root["row_count"] == 600 and root["class_weights"] == pytest.approx([200.0] * 3)
    assert all(n["is_leaf"] or n["row_count"] >= 30 for n in md.train_tree(df, "etiqueta", "v1", md.TreeParams(min_split=30)).nodes)


def test_train_save_reload_and_register(spark, sf0001, tmp_out):
    store, registry = f"{tmp_out}/models", f"{tmp_out}/registry"
    spark.read.parquet(f"{sf0001}/ai_model_versions.parquet").write.parquet(registry)
    t = dt.datetime(2025, 1, 2, 3, 4, 5)
    report = models.train_cart_model(spark, sf0001, store, registry=registry, t=t)
    rows = {r["clase"]: r for r in report.collect()}
    assert {"accuracy", "macro avg", "weighted avg"} <= set(rows)
    for r in rows.values():
        assert 0 <= r["precision"] <= 1 and 0 <= r["recall"] <= 1 and 0 <= r["f1"] <= 1
    version = "v20250102_030405"
    tree = models.load_model(spark, store, version)
    assert tree.labels == sorted(tree.labels) and tree.features == list(FEATURE_COLUMNS)
    latest = models.latest_model(spark, sf0001, store, registry).first()
    assert latest["version_name"] == version and latest["model_file_exists"]
    assert latest["id"] == spark.read.parquet(f"{sf0001}/ai_model_versions.parquet").agg(F.max("id")).first()[0] + 1
    nodes = models.tree_nodes(spark, store, version)
    assert nodes.filter("depth > 6").count() == 0
    assert nodes.filter("not is_leaf and row_count < 4").count() == 0
    again = models.score_feature_history(spark, sf0001, store, version)
    first = {(r[0], r[1]): r[2] for r in again.select("parroquia_id", "fecha", "prediction").collect()}
    reloaded = models.load_model(spark, store, version).score(
        spark.read.parquet(f"{sf0001}/features_parroquia_daily.parquet"), keep=["parroquia_id", "fecha"]
    )
    assert first == {(r[0], r[1]): r[2] for r in reloaded.select("parroquia_id", "fecha", "prediction").collect()}
    with pytest.raises(Exception):
        models.train_cart_model(spark, sf0001, store, t=t)
    importances = spark.read.parquet(f"{store}/{version}/importances")
    assert importances.agg(F.sum("importance")).first()[0] == pytest.approx(1.0)


def test_retrain_registers_active_version(spark, sf0001, tmp_out):
    store, registry = f"{tmp_out}/models", f"{tmp_out}/registry"
    spark.read.parquet(f"{sf0001}/ai_model_versions.parquet").write.parquet(registry)
    before = spark.read.parquet(registry).count()
    row = models.retrain_and_register(spark, sf0001, store, registry, t=dt.datetime(2026, 5, 6, 7, 8, 9)).first()
    assert row["version_name"] == "v20260506_070809" and row["ruta_modelo"] == "v20260506_070809"
    assert spark.read.parquet(registry).count() == before + 1
    assert models.latest_model(spark, sf0001, store, registry).first()["version_name"] == "v20260506_070809"
    assert row["clases"].startswith('["') and row["dataset_size"] == spark.read.parquet(
        f"{sf0001}/features_parroquia_daily.parquet").count()


def test_each_row_is_scored_once_for_the_confusion_matrix(spark):
    """The labels present and the cells come from the same counts, whatever is computed from them."""
    scored = spark.sparkContext.accumulator(0)

    def score(batches):
        for batch in batches:
            scored.add(batch.num_rows)
            yield batch

    pairs = [("a", "a"), ("a", "b"), ("a", "b"), (None, "a"), ("c", None)]
    rows = spark.createDataFrame(pairs, "actual string, predicted string")
    confusion = mt.confusion_counts(rows.mapInArrow(score, rows.schema), ["d"])
    cells = {(r["actual"], r["predicted"]): r["n"] for r in confusion.collect()}
    # Rows without a label fill no cell, but the label on their other side is listed.
    assert len(cells) == 16 and {k: n for k, n in cells.items() if n} == {("a", "a"): 1, ("a", "b"): 2}
    assert mt.summary_metrics(confusion).first()["n"] == 3
    assert scored.value == len(pairs)
    assert {tuple(r) for r in mt.confusion_counts(rows.limit(0), ["d"]).collect()} == {("d", "d", 0)}
    assert mt.confusion_counts(rows.limit(0)).count() == 0
