"""Feature jobs over a folder of raw tables.

Each function takes a SparkSession and the folder holding the tables, plus the
job's parameters, and returns the result DataFrame.  When no as-of date is
given, jobs run as of the newest stock snapshot day (see ``raw.default_as_of``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators import lookup as lk
from ..operators import requests as rq
from .raw import RawTables, resolve_date

DateLike = dt.date | str | None

# The municipality that the system was set up for.
HOME_MUNICIPALITY = 147


def daily_features(spark: SparkSession, tables_dir: str, d: DateLike = None) -> DataFrame:
    """One feature row per parish as of ``d`` (the nightly computation)."""
    raw = RawTables(spark, tables_dir)
    day = resolve_date(raw, d)
    return feat.daily_features(raw.parishes, raw.lookup, raw.requests, raw.lines, raw.stock, day)


def daily_features_point_in_time(spark: SparkSession, tables_dir: str, d: DateLike = None) -> DataFrame:
    """Features as of ``d`` that ignore every request dated after ``d``."""
    raw = RawTables(spark, tables_dir)
    day = resolve_date(raw, d)
    return feat.daily_features(raw.parishes, raw.lookup, raw.requests, raw.lines, raw.stock, day, point_in_time=True)


def daily_features_parish_stock(spark: SparkSession, tables_dir: str, d: DateLike = None) -> DataFrame:
    """Features as of ``d`` with each parish's own latest stock snapshot."""
    raw = RawTables(spark, tables_dir)
    day = resolve_date(raw, d)
    return feat.daily_features(raw.parishes, raw.lookup, raw.requests, raw.lines, raw.stock, day, parish_stock=True)


def municipality_daily_features(
    spark: SparkSession, tables_dir: str, d: DateLike = None, municipality: int | None = None
) -> DataFrame:
    """Features as of ``d`` for the parishes of one municipality only.

    By default that is the home municipality, or the one with the smallest id where no
    parish belongs to it.
    """
    raw = RawTables(spark, tables_dir)
    day = resolve_date(raw, d)
    if municipality is None:
        home = F.col("municipio_id") == HOME_MUNICIPALITY
        municipality = raw.parishes.agg(F.coalesce(F.max(F.when(home, F.col("municipio_id"))), F.min("municipio_id"))).first()[0]
        if municipality is None:
            return daily_features(spark, tables_dir, day).limit(0)
    return feat.daily_features(
        raw.parishes, raw.lookup, raw.requests, raw.lines, raw.stock, day, municipality=municipality
    )


def stock_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single stock figure put on every parish row."""
    return feat.stock_snapshot(RawTables(spark, tables_dir).stock)


def latest_stock_per_parish(spark: SparkSession, tables_dir: str, d: DateLike = None) -> DataFrame:
    """Each parish's latest stock snapshot on or before ``d``."""
    raw = RawTables(spark, tables_dir)
    return feat.latest_stock_per_parish(raw.stock, resolve_date(raw, d))


def spokesperson_parish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spokesperson → parish lookup used by every request join."""
    return RawTables(spark, tables_dir).lookup


def request_parish_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each attributable request with its parish and normalised status."""
    raw = RawTables(spark, tables_dir)
    return lk.request_parish_lookup(raw.requests, raw.lookup)


def orphan_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that reach no parish, with the first broken link."""
    raw = RawTables(spark, tables_dir)
    return lk.orphan_requests(raw.requests, raw.chain)


def request_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cylinders per request, summed over its lines."""
    raw = RawTables(spark, tables_dir)
    return rq.request_quantities(raw.requests, raw.lines)


def request_line_quarantine(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Lines that cannot count toward consumption; written to ``output`` when given."""
    raw = RawTables(spark, tables_dir)
    bad = rq.request_line_quarantine(raw.requests, raw.lines)
    if output is None:
        return bad
    bad.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def request_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and cylinders per normalised status."""
    raw = RawTables(spark, tables_dir)
    return rq.request_status_summary(raw.requests, raw.lines)


def requests_per_spokesperson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per spokesperson id as written in the requests."""
    return rq.requests_per_spokesperson(RawTables(spark, tables_dir).requests)


def pending_requests_by_parish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending requests per parish and status, with the oldest and newest."""
    raw = RawTables(spark, tables_dir)
    return rq.pending_requests_by_parish(raw.requests, raw.lookup)

