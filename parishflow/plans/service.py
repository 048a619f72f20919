"""Jobs that show who was passed over and how well deliveries were foretold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import consumption as cons
from ..operators import service as sv
from .raw import RawTables, resolve_date
from .training_data import compute_backfill, one_year_ending

DateLike = dt.date | str | None


def community_service_gaps(spark: SparkSession, tables_dir: str, d: DateLike = None) -> DataFrame:
    """Each community's wait for cylinders as of ``d``, by default the newest stock snapshot day."""
    raw = RawTables(spark, tables_dir)
    tables = (raw.table(name) for name in ("vocero_comunal", "consejo_comunal", "comunidad"))
    return sv.community_service_gaps(raw.requests, *tables, resolve_date(raw, d))


def projection_accuracy(spark: SparkSession, tables_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """The 72-hour projections of every day in [start, end] against what was delivered, per parish and month.

    Defaults to the year ending on the newest stock snapshot day.
    """
    raw = RawTables(spark, tables_dir)
    features = compute_backfill(raw, *one_year_ending(raw, end, start))
    return sv.projection_accuracy(features, cons.daily_consumption(raw.requests, raw.lines, raw.lookup))
