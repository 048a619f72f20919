"""Distances from stored daily summaries against exact ones."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from parishflow.operators import drift_summaries as ds


def test_error_holds_for_any_values(spark):
    draw = random.Random(8)
    # Made-up values: narrow, tied, far apart, and days from one value to thousands.
    kinds = [lambda: 1e6 + draw.random() / 1e3, lambda: float(draw.randrange(3)), lambda: draw.lognormvariate(0, 6), lambda: -draw.random()]
    rows = [(dt.date(2024, 1 + day // 10, 1 + day % 10), kinds[draw.randrange(day // 10 + 1)]()) for day in range(30) for _ in range(draw.choice([1, 7, 300, 3000]))]
    features = spark.createDataFrame(rows, "fecha date, v double").repartition(7)
    summaries = ds.summarise_days(features, ["v"]).withColumn("sample", F.month("fecha").cast("string"))
    values = {str(m): np.sort([v for day, v in rows if day.month == m]) for m in (1, 2, 3)}
    grid = np.unique([v for _, v in rows])
    upto = {m: np.searchsorted(v, grid, side="right") / len(v) for m, v in values.items()}
    for r in ds.distances_between(summaries).collect():
        assert (r["n_a"], r["n_b"]) == (len(values[r["a"]]), len(values[r["b"]]))
        assert abs(r["d_approx"] - np.abs(upto[r["a"]] - upto[r["b"]]).max()) <= 0.0042
