"""Scoring jobs: validate scoring requests, recommend with the active model, audit, score today's parishes."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import dense_ids
from ..operators import drift as dr
from ..operators import features as feat
from ..operators import scoring as sc
from ..session import reusable
from ..sources import sinks
from ..sources.schemas import AI_AUDIT_LOG, FEATURE_COLUMNS
from ..sources.tables import table_path
from ..operators import registry as rg
from ..streaming.recommend import ActiveModel, start_recommend_stream, stream_results
from .models import active_model, load_model, read_registry
from .raw import RawTables, resolve_date

log = logging.getLogger(__name__)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def validate_recommendation_requests(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every distinct scoring request checked against the input schema; rejects go to ``quarantine``."""
    checked = sc.validate_requests(RawTables(spark, tables_dir).table("peticion_recomendacion"))
    if quarantine is not None:
        write_rejects(checked, quarantine)
    return checked


def write_rejects(checked: DataFrame, quarantine: str) -> None:
    checked.filter(~F.col("valid")).select("request_id", "usuario", "errors").write.mode("overwrite").parquet(quarantine)


def append_audit(spark: SparkSession, audit: str, rows: DataFrame) -> DataFrame:
    """Append the audit rows (without ids) of requests not recorded yet; returns the stored rows of all of ``rows``.

    Rows are recognised by accion, which names the request, so a request is recorded once,
    however often and whenever it is scored.  New ids continue above the table's largest id.
    """
    table = sinks.ensure_table(spark, audit, AI_AUDIT_LOG)
    rows = reusable(rows)
    fresh = rows.join(table.select("accion"), "accion", "left_anti")
    numbered = dense_ids(fresh, ["accion"], sinks.next_id(table)).select(*AI_AUDIT_LOG.fieldNames())
    numbered.write.mode("append").parquet(audit)
    recorded = spark.read.schema(AI_AUDIT_LOG).parquet(audit)
    return recorded.join(rows.select("accion"), "accion", "left_semi").select(*AI_AUDIT_LOG.fieldNames())


def recommend_batch(
    spark: SparkSession,
    tables_dir: str,
    model_store: str,
    registry: str | None = None,
    t: dt.datetime | None = None,
    audit: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Score every valid distinct request with the active model.

    Rejects go to ``quarantine`` and one audit row per scored request is
    appended to ``audit`` when those are given.
    """
    run_at = t or _now()
    row, model = active_model(spark, tables_dir, model_store, registry)
    log.info("scoring with model version %s", row["version_name"])
    checked = sc.validate_requests(RawTables(spark, tables_dir).table("peticion_recomendacion"))
    if quarantine is None and audit is None:
        return sc.recommend(checked.filter(F.col("valid")), model, row["version_name"], run_at)
    checked = reusable(checked)
    if quarantine is not None:
        write_rejects(checked, quarantine)
    valid = checked.filter(F.col("valid"))
    scored = reusable(sc.recommend(valid, model, row["version_name"], run_at))
    if audit is not None:
        append_audit(spark, audit, sc.audit_rows(scored, valid, run_at))
    return scored


def recommendation_reasons(spark: SparkSession, tables_dir: str, model_store: str, registry: str | None = None) -> DataFrame:
    """Why the active model recommends what it does: one row per request and condition on its way through the tree."""
    _, model = active_model(spark, tables_dir, model_store, registry)
    return sc.recommendation_reasons(validate_recommendation_requests(spark, tables_dir).filter(F.col("valid")), model)


def serving_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model input as the stored features have it, against the same input in valid scoring requests."""
    training = RawTables(spark, tables_dir).stored_features
    valid = validate_recommendation_requests(spark, tables_dir).filter(F.col("valid"))
    return dr.serving_skew(training, valid, dict(zip(FEATURE_COLUMNS, sc.BODY_FIELDS)))


def prediction_audit_log(
    spark: SparkSession,
    tables_dir: str,
    model_store: str,
    registry: str | None = None,
    t: dt.datetime | None = None,
    audit: str | None = None,
) -> DataFrame:
    """Audit rows of a scored batch; appended to ``audit`` (once) when given, else numbered from 1."""
    run_at = t or _now()
    row, model = active_model(spark, tables_dir, model_store, registry)
    valid = reusable(validate_recommendation_requests(spark, tables_dir).filter(F.col("valid")))
    scored = sc.recommend(valid, model, row["version_name"], run_at)
    if audit is None:
        return sc.audit_rows(scored, valid, run_at, 1)
    return append_audit(spark, audit, sc.audit_rows(scored, valid, run_at))


def daily_recommendations(
    spark: SparkSession,
    tables_dir: str,
    model_store: str,
    d: dt.date | str | None = None,
    registry: str | None = None,
) -> DataFrame:
    """One recommended action per parish from the features computed as of ``d``."""
    raw = RawTables(spark, tables_dir)
    day = resolve_date(raw, d)
    row, model = active_model(spark, tables_dir, model_store, registry)
    today = feat.daily_features(raw.parishes, raw.lookup, raw.requests, raw.lines, raw.stock, day)
    scored = model.score(today, keep=["parroquia_id", "fecha"], round_to=3)
    return scored.select(
        "parroquia_id",
        "fecha",
        F.lit(row["version_name"]).alias("model_version"),
        "prediction",
        F.round(F.col("_top"), 2).alias("confidence"),
        "probabilities",
    )


def registry_model(spark: SparkSession, tables_dir: str, model_store: str, registry: str | None = None) -> ActiveModel:
    """The registry's active version, looked up afresh for every micro-batch."""

    def resolve():
        row = rg.active_version(read_registry(spark, tables_dir, registry))
        if row is None:
            raise RuntimeError("the model registry is empty")
        return row["version_name"], lambda: load_model(spark, model_store, row["ruta_modelo"])

    return ActiveModel(resolve=resolve)


def recommend_stream(
    spark: SparkSession,
    tables_dir: str,
    model_store: str,
    output: str,
    quarantine: str,
    audit: str,
    checkpoint: str,
    registry: str | None = None,
    source: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Catch up the scoring stream on every request file present, then return all scored requests.

    ``source`` defaults to the request table among the tables.  Progress is
    kept in ``checkpoint``, so calling this again after new files arrive (or
    after a stop) scores only what was not scored yet.  Each micro-batch uses
    the registry's active version at that moment.
    """
    query = start_recommend_stream(
        spark,
        source or table_path(tables_dir, "peticion_recomendacion"),
        registry_model(spark, tables_dir, model_store, registry),
        None,
        output,
        quarantine,
        audit,
        checkpoint,
        files_per_trigger=files_per_trigger,
    )
    query.awaitTermination()
    return stream_results(spark, output)
