"""Loading the raw tables of one data folder, shared by all jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lookup as lk
from ..sources.tables import read_requests, read_table


@dataclass
class RawTables:
    """Lazily read tables of a folder holding one Parquet file (or folder) per table."""

    spark: SparkSession
    base_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def requests(self) -> DataFrame:
        """Requests with normalised status."""
        return read_requests(self.spark, self.base_dir)

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("solicitud_cilindro")

    @cached_property
    def parishes(self) -> DataFrame:
        return self.table("parroquia")

    @cached_property
    def stock(self) -> DataFrame:
        return self.table("almacen")

    @cached_property
    def periods(self) -> DataFrame:
        return self.table("periodo")

    @cached_property
    def chain(self) -> DataFrame:
        return lk.spokesperson_chain(
            self.table("vocero_comunal"), self.table("consejo_comunal"), self.table("comunidad"), self.parishes
        )

    @cached_property
    def lookup(self) -> DataFrame:
        return lk.spokesperson_parish(
            self.table("vocero_comunal"), self.table("consejo_comunal"), self.table("comunidad"), self.parishes
        )

    @cached_property
    def stored_features(self) -> DataFrame:
        return self.table("features_parroquia_daily")

    @cached_property
    def registry(self) -> DataFrame:
        return self.table("ai_model_versions")


def default_as_of(raw: RawTables) -> dt.date:
    """The day of the newest stock snapshot: the last day the system recorded stock.

    Used when a job is given no as-of date; falls back to today when there is
    no snapshot.
    """
    value = raw.stock.agg(F.max("fecha")).first()[0]
    return value or dt.date.today()


def resolve_date(raw: RawTables, d: dt.date | str | None) -> dt.date:
    if d is None:
        return default_as_of(raw)
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))
