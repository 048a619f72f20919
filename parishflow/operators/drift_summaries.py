"""Drift from stored summaries: any periods are compared without reading their rows again.

A summary holds, for one day and feature, the number of values and ``POINTS`` of them at
even steps through their order.  Each point stands for an equal share of the day's values,
so the values up to any v are counted too low by less than one share.  Shares of several
days add up: over any period the count is too low by less than 1 / ``POINTS`` of its values.
The gap between two periods is therefore off by less than 1 / ``POINTS``, plus the error of
finding the points, 2 / ``ACCURACY``: by 0.0042 in all, whatever the values and their number.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import FEATURE_COLUMNS

POINTS, ACCURACY = 250, 10_000
DISTANCES = pa.schema({"columna": pa.string(), "a": pa.string(), "b": pa.string(), "n_a": pa.int64(), "n_b": pa.int64(), "d_approx": pa.float64()})
SUMMARY_SCHEMA = "columna string, n long, puntos array<double>, fecha date"


def summarise_days(features: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """One row per day and column with values: columna, n, puntos, fecha.  NULLs don't count."""
    values = features.select("fecha", *[F.col(c).cast("double").alias(c) for c in columns])
    long = values.unpivot(["fecha"], list(columns), "columna", "value").where(F.col("value").isNotNull())
    steps = F.array(*[F.lit(i / POINTS) for i in range(1, POINTS + 1)])
    summaries = long.groupBy("fecha", "columna").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", steps, ACCURACY).alias("puntos")
    )
    return summaries.select("columna", "n", "puntos", "fecha")


def _distances(table: pa.Table) -> pa.Table:
    """The largest gap between the distributions of every two samples of one column."""
    samples, sample = np.unique(table["sample"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    n = table["n"].to_numpy()
    points = np.stack(table["puntos"].to_numpy(zero_copy_only=False))
    values, place = np.unique(points.ravel(), return_inverse=True)
    upto = np.zeros((len(samples), len(values)))
    np.add.at(upto, (np.repeat(sample, POINTS), place), np.repeat(n / POINTS, POINTS))
    sizes = np.bincount(sample, n).astype(np.int64)
    upto = np.cumsum(upto, axis=1) / sizes[:, None]
    pairs = list(combinations(range(len(samples)), 2))
    a, b = (np.array([pair[side] for pair in pairs], np.int64) for side in (0, 1))
    gaps = [float(np.abs(upto[i] - upto[j]).max()) for i, j in pairs]
    columns = [table["columna"][0].as_py()] * len(pairs), samples[a].tolist(), samples[b].tolist(), sizes[a], sizes[b], gaps
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, DISTANCES.types)], schema=DISTANCES)


def distances_between(summaries: DataFrame) -> DataFrame:
    """(columna, a, b, n_a, n_b, d_approx) for every two values a < b of the text column ``sample``.

    ``summaries`` are rows of :func:`summarise_days`, each with the sample it belongs to.  A
    task holds one column's summaries, which grow with the number of days, not of rows.
    """
    schema = "columna string, a string, b string, n_a long, n_b long, d_approx double"
    return summaries.select("columna", "sample", "n", "puntos").groupBy("columna").applyInArrow(_distances, schema)


# Sent to executors by value with the tasks that use it, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
