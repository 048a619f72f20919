"""Training-data jobs: backfilled features, the labelled view, its summaries, splits and export."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import backfill as bf
from ..operators import labels as lb
from ..operators import splits as sp
from ..session import reusable
from ..sources.schemas import FEATURE_ROW
from ..sources.sinks import by_date
from .raw import RawTables, resolve_date

log = logging.getLogger(__name__)

DateLike = dt.date | str | None
KEY = ["parroquia", "fecha"]


def one_year_ending(raw: RawTables, end: DateLike, start: DateLike = None) -> tuple[dt.date, dt.date]:
    """[start, end]; by default the year that ends on the newest stock snapshot day."""
    last = resolve_date(raw, end)
    if start is None:
        first = add_years(last, -1) + dt.timedelta(days=1)
    else:
        first = start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start))
    if first > last:
        raise ValueError(f"start {first} is after end {last}")
    return first, last


def add_years(day: dt.date, years: int) -> dt.date:
    """The same calendar day ``years`` later (28 February for a missing 29th)."""
    try:
        return day.replace(year=day.year + years)
    except ValueError:
        return day.replace(year=day.year + years, day=28)


def compute_backfill(raw: RawTables, start: dt.date, end: dt.date) -> DataFrame:
    return bf.features_backfill(raw.parishes, raw.lookup, raw.requests, raw.lines, raw.stock, start, end)


def write_by_date(df: DataFrame, output: str, start: dt.date, end: dt.date) -> DataFrame:
    """Replace the dates of [start, end] under ``output`` (partitioned by fecha), leaving other dates.

    A run that stops while its dates are being replaced can leave some of them
    incomplete.  Running the range again replaces exactly its dates, so a resumed run
    neither duplicates nor misses a date.
    """
    spark = df.sparkSession
    columns = [f.name for f in FEATURE_ROW.fields]
    writer = by_date(df.select(*columns)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("fecha").parquet(output)
    written = spark.read.parquet(output)
    return written.filter(F.col("fecha").between(F.lit(start), F.lit(end))).select(
        *[F.col(c).cast(FEATURE_ROW[c].dataType) for c in columns]
    )


def features_backfill(
    spark: SparkSession, tables_dir: str, start: DateLike = None, end: DateLike = None, output: str | None = None
) -> DataFrame:
    """Point-in-time features for every parish and every date of [start, end].

    Defaults to the year ending on the newest stock snapshot day.  With
    ``output``, the rows are written partitioned by fecha (only the range's
    dates are replaced) and read back.
    """
    raw = RawTables(spark, tables_dir)
    first, last = one_year_ending(raw, end, start)
    rows = compute_backfill(raw, first, last)
    if output is None:
        return rows
    return write_by_date(rows, output, first, last)


def backfill_parish_stock(
    spark: SparkSession, tables_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Point-in-time features for every parish and date of [start, end] with each parish's own
    latest stock snapshot as of that date (so low-stock days are visible in backfilled history)."""
    raw = RawTables(spark, tables_dir)
    first, last = one_year_ending(raw, end, start)
    return bf.features_backfill(
        raw.parishes, raw.lookup, raw.requests, raw.lines, raw.stock, first, last, parish_stock=True
    )


def labeled_training_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily features with their four-way label."""
    raw = RawTables(spark, tables_dir)
    return lb.label_rows(raw.stored_features, raw.periods)


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label of the labelled view, most frequent first."""
    return lb.label_distribution(labeled_training_view(spark, tables_dir))


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label → class index (alphabetical) of the labelled view, with row counts."""
    return lb.encode_labels(labeled_training_view(spark, tables_dir))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights of the labelled view."""
    return lb.class_weights(labeled_training_view(spark, tables_dir))


def stratified_holdout_split(
    spark: SparkSession, tables_dir: str, test_share: float = 0.25, seed: int = 42
) -> DataFrame:
    """Train/test assignment of the labelled view keeping each label's share."""
    view = reusable(labeled_training_view(spark, tables_dir).select(*KEY, "etiqueta"))
    return sp.stratified_split(view, KEY, "etiqueta", test_share, seed)


def random_holdout_split(spark: SparkSession, tables_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Train/test assignment of the labelled view, unstratified."""
    view = reusable(labeled_training_view(spark, tables_dir).select(*KEY, "etiqueta"))
    return sp.random_split(view, KEY, test_share, seed)


def training_dataset_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Complete rows of the labelled view; written as CSV with a header to ``output`` when given.

    Logs how many rows were dropped and the label counts of what was kept.
    """
    view = labeled_training_view(spark, tables_dir)
    kept = lb.complete_rows(view)
    if output is None:
        return kept
    kept.write.mode("overwrite").option("header", True).csv(output)
    written = spark.read.schema(kept.schema).option("header", True).csv(output)
    total, n_kept = view.count(), written.count()
    counts = [(r["etiqueta"], r["n"]) for r in lb.label_distribution(written).collect()]
    log.info("training export: %d rows kept, %d dropped; labels %s", n_kept, total - n_kept, counts)
    return written


def backfill_training_dataset(
    spark: SparkSession, tables_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """A labelled training set built from raw tables: backfilled features labelled by the view's rule."""
    raw = RawTables(spark, tables_dir)
    first, last = one_year_ending(raw, end, start)
    return lb.label_rows(compute_backfill(raw, first, last), raw.periods)


def backfill_parish_stock_labels(
    spark: SparkSession, tables_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """A labelled training set in which 'riesgo' compares each parish's own stock with its own minimum.

    Both are the latest known on each day, so later snapshots never change earlier rows.
    """
    raw = RawTables(spark, tables_dir)
    first, last = one_year_ending(raw, end, start)
    rows = backfill_parish_stock(spark, tables_dir, first, last).drop("stock_minimo")
    minimum = bf.minimum_as_of(raw.stored_features, bf.date_grid(raw.parishes, first, last).distinct())
    return lb.label_rows(rows.join(minimum, ["parroquia_id", "fecha"], "left"), raw.periods)


def sample_requests_exact(spark: SparkSession, tables_dir: str, k: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(k, n) requests drawn uniformly without replacement, fixed by the seed."""
    raw = RawTables(spark, tables_dir)
    return sp.sample_exact(raw.table("solicitud"), ["id"], k, seed)
