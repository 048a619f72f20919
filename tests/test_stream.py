"""The scoring stream equals batch scoring, also across a stop and restart, without duplicates."""

from __future__ import annotations

import datetime as dt
import json
import time
from pathlib import Path

from pyspark.sql import functions as F

from parishflow.plans import models, scoring
from parishflow.streaming import recommend as stream
from tests.oracle import assert_same_rows, rows_of_spark


def _arrivals(spark, tables_dir, folder, chunks):
    table = spark.read.parquet(f"{tables_dir}/peticion_recomendacion.parquet")
    lo, hi = table.agg(F.min(F.unix_micros("recibido")), F.max(F.unix_micros("recibido"))).first()
    width = (hi - lo) // chunks + 1
    slots = table.withColumn("_s", F.floor((F.unix_micros("recibido") - lo) / width))
    for s in range(chunks):
        slots.filter(F.col("_s") == s).drop("_s").coalesce(1).write.mode("append").parquet(folder)


def test_stream_equals_batch_after_restart(spark, sf0001, tmp_out):
    store = f"{tmp_out}/models"
    models.train_cart_model(spark, sf0001, store, t=dt.datetime(2025, 2, 1))
    registry = f"{tmp_out}/registry"
    spark.read.parquet(f"{sf0001}/ai_model_versions.parquet").limit(0).write.parquet(registry)
    models.retrain_and_register(spark, sf0001, store, registry, t=dt.datetime(2025, 2, 2))
    row, model = models.active_model(spark, sf0001, store, registry)
    source = f"{tmp_out}/arrivals"
    _arrivals(spark, sf0001, source, 4)
    paths = {k: f"{tmp_out}/{k}" for k in ["out", "rejects", "audit", "ckpt"]}
    # First run: only one file per trigger, stopped after the first micro-batch.
    q = stream.start_recommend_stream(spark, source, model, row["version_name"], paths["out"], paths["rejects"],
                                      paths["audit"], paths["ckpt"], files_per_trigger=1, available_now=False,
                                      processing_time="1 second")
    deadline = time.time() + 120
    while (q.lastProgress is None or q.lastProgress.get("batchId", -1) < 0) and time.time() < deadline:
        time.sleep(0.5)
    q.stop()
    # Restart from the checkpoint and catch up.
    q = stream.start_recommend_stream(spark, source, model, row["version_name"], paths["out"], paths["rejects"],
                                      paths["audit"], paths["ckpt"], files_per_trigger=1)
    q.awaitTermination()
    streamed = stream.stream_results(spark, paths["out"])
    batch = scoring.recommend_batch(spark, sf0001, store, registry=registry, t=dt.datetime(2025, 3, 1))
    assert streamed.count() == streamed.select("request_id").distinct().count()
    cols = ["request_id", "usuario", "model_version", "prediction", "confidence", "probabilities"]
    assert_same_rows(rows_of_spark(streamed.select(*cols).withColumn("probabilities", F.to_json("probabilities"))),
                     rows_of_spark(batch.select(*cols).withColumn("probabilities", F.to_json("probabilities"))))
    audit = spark.read.parquet(paths["audit"])
    assert audit.count() == streamed.count() and audit.select("id").distinct().count() == audit.count()
    rejects = spark.read.parquet(paths["rejects"])
    assert rejects.count() == rejects.select("request_id").distinct().count()


def test_copies_that_left_the_state_are_still_dropped(spark, tmp_out):
    from parishflow.operators import model as md
    from parishflow.operators import scoring as sc
    from parishflow.sources.schemas import FEATURE_COLUMNS, PETICION_RECOMENDACION

    # A made-up model of one leaf, and made-up requests: one valid and one not per file, some repeated in later files.
    leaf = {"id": 0, "is_leaf": True, "class_weights": [1.0]}
    model = md.TreeModel("v", ["normal"], list(FEATURE_COLUMNS), [leaf])
    body = json.dumps(dict.fromkeys(sc.BODY_FIELDS, 1))
    source, paths = f"{tmp_out}/arrivals", {k: f"{tmp_out}/{k}" for k in ["out", "rejects", "audit", "ckpt"]}
    for ids in ([1, 2], [3, 4, 6, 8], [1, 2, 5], [2, 3]):
        rows = [(i, dt.datetime(2025, 1, 1), None, body if i % 2 else "{") for i in ids]
        spark.createDataFrame(rows, PETICION_RECOMENDACION).coalesce(1).write.mode("append").parquet(source)
        query = stream.start_recommend_stream(spark, source, model, "v", *paths.values(), remember="1 second")
        query.awaitTermination()
        time.sleep(1.5)
    assert sorted(r["request_id"] for r in stream.stream_results(spark, paths["out"]).collect()) == [1, 3, 5]
    assert sorted(r["request_id"] for r in spark.read.parquet(paths["rejects"]).collect()) == [2, 4, 6, 8]
    assert spark.read.parquet(paths["audit"]).select("accion").distinct().count() == 3 == spark.read.parquet(paths["audit"]).count()
    assert spark.read.format("statestore").load(paths["ckpt"]).count() < 7  # the state forgets


def test_batches_without_requests_write_nothing(spark, tmp_out):
    from parishflow.operators import model as md
    from parishflow.operators import scoring as sc
    from parishflow.sources.schemas import FEATURE_COLUMNS, PETICION_RECOMENDACION

    # A made-up model of one leaf, and made-up requests.
    model = md.TreeModel("v", ["normal"], list(FEATURE_COLUMNS), [{"id": 0, "is_leaf": True, "class_weights": [1.0]}])
    body = json.dumps(dict.fromkeys(sc.BODY_FIELDS, 1))
    paths = [f"{tmp_out}/{k}" for k in ["out", "rejects", "audit"]]
    for batch_id, ids in enumerate([[1, 2], [], [3]]):
        rows = [(i, dt.datetime(2025, 1, 1), None, body) for i in ids]
        stream.score_micro_batch(spark.createDataFrame(rows, PETICION_RECOMENDACION), batch_id, model, "v", *paths)
    assert all(sorted(f.name for f in Path(p).glob("batch_id=*")) == ["batch_id=0", "batch_id=2"] for p in paths)
    audit = spark.read.parquet(paths[2])
    assert sorted((r["id"], r["batch_id"]) for r in audit.collect()) == [(1, 0), (2, 0), (3, 2)]


def test_active_model_follows_the_registry_and_reuses_loaded_versions():
    loads = []
    published = ["v1"]

    def resolve():
        version = published[-1]
        return version, lambda: loads.append(version) or f"model-{version}"

    active = stream.ActiveModel(resolve=resolve)
    assert active.current() == ("v1", "model-v1")
    assert active.current() == ("v1", "model-v1")
    published.append("v2")
    assert active.current() == ("v2", "model-v2")
    assert loads == ["v1", "v2"]
