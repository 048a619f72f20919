"""Consumption series jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import consumption as cons
from .raw import RawTables


def daily_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fulfilled requests and cylinders per parish per day."""
    raw = RawTables(spark, tables_dir)
    return cons.daily_consumption(raw.requests, raw.lines, raw.lookup)


def monthly_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fulfilled requests and cylinders per parish per calendar month."""
    raw = RawTables(spark, tables_dir)
    return cons.monthly_consumption(cons.daily_consumption(raw.requests, raw.lines, raw.lookup))


def municipality_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fulfilled requests and cylinders per municipality per calendar month."""
    raw = RawTables(spark, tables_dir)
    monthly = cons.monthly_consumption(cons.daily_consumption(raw.requests, raw.lines, raw.lookup))
    return cons.municipality_consumption(monthly, raw.parishes)


def active_spokespersons_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct filing spokespersons per parish per month."""
    raw = RawTables(spark, tables_dir)
    return cons.active_spokespersons(raw.requests, raw.lookup)


def period_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each distribution period handed out, against equally many days just before it."""
    raw = RawTables(spark, tables_dir)
    return cons.period_uplift(raw.periods, cons.daily_consumption(raw.requests, raw.lines, raw.lookup))
