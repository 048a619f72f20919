"""Exact, reproducible splits and samples."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from parishflow.operators import splits as sp
from parishflow.plans import training_data


def test_largest_remainder_quotas_ties_go_alphabetically():
    assert sp.largest_remainder_quotas({"b": 1, "a": 1, "c": 1}, 2) == {"a": 1, "b": 1, "c": 0}
    assert sum(sp.largest_remainder_quotas({"x": 7, "y": 5, "z": 3}, 4).values()) == 4


def test_stratified_split_sizes_and_determinism(spark, sf001):
    split = training_data.stratified_holdout_split(spark, sf001).cache()
    rows = split.count()
    view = training_data.labeled_training_view(spark, sf001)
    assert rows == view.count()
    assert split.select("parroquia", "fecha").distinct().count() == rows
    total_test = math.ceil(0.25 * rows)
    per_label = {r["etiqueta"]: (r["n"], r["t"]) for r in split.groupBy("etiqueta").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("conjunto") == "test", 1).otherwise(0)).alias("t")
    ).collect()}
    assert sum(t for _, t in per_label.values()) == total_test
    quotas = sp.largest_remainder_quotas({k: n for k, (n, _) in per_label.items()}, total_test)
    assert {k: t for k, (_, t) in per_label.items()} == quotas
    # Same seed, other partitioning: same rows.
    shuffled = sp.stratified_split(view.select("parroquia", "fecha", "etiqueta").repartition(3, "fecha"),
                                   ["parroquia", "fecha"], "etiqueta", 0.25, 42)
    a = {(r[0], r[1]) for r in split.filter("conjunto = 'test'").select("parroquia", "fecha").collect()}
    b = {(r[0], r[1]) for r in shuffled.filter("conjunto = 'test'").select("parroquia", "fecha").collect()}
    assert a == b


def test_stratified_split_rejects_single_row_label(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "k int, etiqueta string")
    with pytest.raises(ValueError):
        sp.stratified_split(rows, ["k"], "etiqueta")


def test_random_split_exact_size(spark, sf001):
    split = training_data.random_holdout_split(spark, sf001)
    n = split.count()
    assert split.filter("conjunto = 'test'").count() == math.ceil(0.2 * n)


@pytest.mark.parametrize("k", [0, 1, 17, 5000, 10**9])
def test_sample_exact(spark, k):
    rows = spark.range(0, 3000).withColumnRenamed("id", "id")
    sample = sp.sample_exact(rows, ["id"], k, seed=7)
    got = [r[0] for r in sample.collect()]
    assert len(got) == min(k, 3000) and len(set(got)) == len(got)
    again = sp.sample_exact(rows.repartition(7), ["id"], k, seed=7)
    assert sorted(got) == sorted(r[0] for r in again.collect())


def test_sample_depends_on_seed(spark):
    rows = spark.range(0, 1000)
    a = {r[0] for r in sp.sample_exact(rows, ["id"], 50, seed=1).collect()}
    b = {r[0] for r in sp.sample_exact(rows, ["id"], 50, seed=2).collect()}
    assert a != b
