"""Jobs that maintain the stored daily feature table.

The stored table lives in a folder partitioned by ``fecha`` (``target``).  When
a job is given no target it computes the table it would leave behind from the
table found among the raw tables, without writing anything.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import dense_ids
from ..functions.status import normalize_status
from ..operators import backfill as bf
from ..operators import features as feat
from ..operators import quality as qa
from ..session import reusable
from ..sources import sinks
from ..sources.schemas import FEATURES_PARROQUIA_DAILY
from .raw import RawTables, resolve_date
from .training_data import one_year_ending

log = logging.getLogger(__name__)

DateLike = dt.date | str | None


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _stored(raw: RawTables, target: str | None) -> DataFrame:
    """The stored feature table, after finishing an upsert that an earlier run left half applied."""
    if target is None:
        return raw.stored_features
    sinks.finish_interrupted(raw.spark, target)
    return sinks.ensure_table(raw.spark, target, FEATURES_PARROQUIA_DAILY, ["fecha"])


def _upsert(raw: RawTables, batch: DataFrame, target: str | None, t: dt.datetime) -> DataFrame:
    if target is not None:
        return sinks.upsert_features(raw.spark, target, batch, t)
    stored = raw.stored_features
    batch = reusable(batch)
    dates = sinks.batch_dates(batch)
    merged = sinks.merge_features(stored.filter(F.col("fecha").isin(dates)), batch, t, sinks.next_id(stored))
    return stored.filter(~F.col("fecha").isin(dates)).unionByName(merged)


def daily_features_etl(
    spark: SparkSession, tables_dir: str, d: DateLike = None, t: dt.datetime | None = None, target: str | None = None
) -> DataFrame:
    """The nightly job: compute the day's parish features and upsert them; returns the whole table."""
    raw = RawTables(spark, tables_dir)
    day = resolve_date(raw, d)
    run_at = t or _now()
    batch = feat.daily_features(raw.parishes, raw.lookup, raw.requests, raw.lines, raw.stock, day)
    log.info("daily features for %s, run at %s", day, run_at)
    return _upsert(raw, batch, target, run_at)


def features_restatement(
    spark: SparkSession,
    tables_dir: str,
    start: DateLike = None,
    end: DateLike = None,
    t: dt.datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Recompute every parish-day of [start, end] point-in-time and upsert it; returns the whole table."""
    raw = RawTables(spark, tables_dir)
    first, last = one_year_ending(raw, end, start)
    batch = bf.features_backfill(raw.parishes, raw.lookup, raw.requests, raw.lines, raw.stock, first, last)
    return _upsert(raw, batch, target, t or _now())


def late_requests_restatement(
    spark: SparkSession,
    tables_dir: str,
    earlier: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    t: dt.datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Restate only the parish-days of [start, end] whose values late, changed or removed requests alter.

    ``earlier`` is the copy of the request table that the stored features were computed
    from.  Returns the new feature rows and, with ``target``, upserts them there; dates
    without one are not written.
    """
    raw = RawTables(spark, tables_dir)
    first, last = one_year_ending(raw, end, start)
    changes = reusable(bf.changed_requests(raw.requests, earlier.withColumn("estado", normalize_status("estado")), last))
    rows = reusable(bf.features_changed(raw.parishes, raw.lookup, raw.requests, changes, raw.lines, raw.stock, first, last))
    if target is not None:
        sinks.upsert_features(spark, target, rows, t or _now())
    return rows


def features_gap_fill(
    spark: SparkSession,
    tables_dir: str,
    start: DateLike = None,
    end: DateLike = None,
    t: dt.datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Insert the parish-days of [start, end] missing from the stored table; returns the inserted rows.

    Gaps are found with an anti join of the parish × date grid against the
    stored keys; the backfill then computes only those parish-days.  Stored
    rows are never changed: new rows are appended.
    """
    raw = RawTables(spark, tables_dir)
    first, last = one_year_ending(raw, end, start)
    run_at = sinks.as_utc_timestamp(t or _now())
    stored = _stored(raw, target)
    keys = stored.filter(F.col("fecha").between(F.lit(first), F.lit(last))).select("parroquia_id", "fecha")
    gaps = bf.date_grid(raw.parishes, first, last).join(keys, ["parroquia_id", "fecha"], "left_anti")
    # Computed once; numbering the rows reads them more than once.
    missing = reusable(bf.features_backfill(raw.parishes, raw.lookup, raw.requests, raw.lines, raw.stock, first, last, keys=gaps))
    rows = dense_ids(missing, ["fecha", "parroquia_id"], sinks.next_id(stored)).select(
        *[c for c in FEATURES_PARROQUIA_DAILY.fieldNames() if c not in ("created_at", "updated_at")],
        run_at.alias("created_at"),
        run_at.alias("updated_at"),
    )
    if target is None:
        return rows
    inserted = reusable(rows)
    sinks.append_new_rows(spark, target, inserted)
    return inserted


def stored_features_validation(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Stored rows breaking a rule of the nightly job; written to ``quarantine`` when given."""
    bad = qa.broken_rules(RawTables(spark, tables_dir).stored_features)
    if quarantine is None:
        return bad
    bad.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def feature_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n stored rows in (fecha, parroquia_id) order."""
    return qa.first_rows(RawTables(spark, tables_dir).stored_features, n)


def unique_community_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every community with a name no other community uses."""
    return qa.unique_names(RawTables(spark, tables_dir).table("comunidad"))
