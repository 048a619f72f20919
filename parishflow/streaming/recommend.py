"""The scoring service as a Structured Streaming job.

Scoring requests are read as a file stream in arrival (file) order.  A copy of
a request may arrive at any time later, and no request is ever dropped for
lateness.  Ids that arrived recently are kept in the stream's state, which forgets
them after ``REMEMBER``; the time that counts is that of arrival, so no request is
late.  Older copies are recognised by the ids already stored.  Each micro-batch is validated, scored
with the active model and written by ``foreachBatch`` to folders named after
the batch id, overwriting them: when Spark replays a batch after a failure the
replay replaces its own earlier output, so results, rejects and audit rows are
each written exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import scoring as sc
from ..operators.model import TreeModel
from ..sources.schemas import AI_AUDIT_LOG, PETICION_RECOMENDACION
from ..sources.sinks import read_or_none

OUTPUT_COLUMNS = ["request_id", "usuario", "timestamp", "model_version", "prediction", "confidence", "probabilities"]
OUTPUT_SCHEMA = (
    "request_id bigint, usuario string, timestamp string, model_version string, prediction string, "
    "confidence double, probabilities map<string,double>"
)


# How long the stream's state keeps an id.
REMEMBER = "1 day"


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


LEDGER_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("max_id", T.LongType())])


def _ledger(audit: str, batch_id: int) -> str:
    """One-row file with the largest audit id once batch ``batch_id`` is written (hidden from table reads)."""
    return f"{audit.rstrip('/')}/_ledger/{batch_id}"


def _write_ledger(spark: SparkSession, audit: str, batch_id: int, max_id: int) -> None:
    row = spark.createDataFrame([(batch_id, max_id)], LEDGER_SCHEMA)
    row.coalesce(1).write.mode("overwrite").parquet(_ledger(audit, batch_id))


def _first_audit_id(spark: SparkSession, audit: str, batch_id: int) -> int:
    """One above the largest audit id written by earlier batches (a replay ignores its own rows).

    Micro-batch ids are consecutive, so the previous batch's ledger row answers
    in constant time; only when it is missing are earlier batches scanned.
    """
    previous = read_or_none(spark, _ledger(audit, batch_id - 1), LEDGER_SCHEMA) if batch_id > 0 else None
    if previous is not None:
        row = previous.first()
        if row is not None:
            return int(row["max_id"]) + 1
    schema = T.StructType(AI_AUDIT_LOG.fields + [T.StructField("batch_id", T.LongType())])
    table = read_or_none(spark, audit, schema)
    if table is None:
        return 1
    top = table.filter(F.col("batch_id") < batch_id).agg(F.max("id")).first()[0]
    return int(top or 0) + 1


def not_stored_yet(batch: DataFrame, batch_id: int, folders: list[str], least: int | None, most: int | None) -> DataFrame:
    """The requests of a micro-batch that no earlier batch stored in one of ``folders``.

    Ids grow with time, so the range of the batch's ids, ``least`` to ``most``, rules out
    most stored files unless an old copy is among them.
    """
    schema = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("batch_id", T.LongType())])
    for folder in folders:
        stored = read_or_none(batch.sparkSession, folder, schema)
        if stored is not None and least is not None:
            known = stored.filter((F.col("batch_id") < batch_id) & F.col("request_id").between(least, most))
            batch = batch.join(known.select("request_id"), "request_id", "left_anti")
    return batch


def score_micro_batch(
    batch: DataFrame, batch_id: int, model: TreeModel, version_name: str, output: str, quarantine: str, audit: str
) -> None:
    """Validate, score and audit one micro-batch, replacing any earlier attempt of the same batch.

    ``batch`` holds each request once.  Spark also runs batches without requests, to clear
    old state; only the first batch is written even then, so that the folders exist.
    """
    spark = batch.sparkSession
    scored_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    batch = batch.persist()
    arrived, least, most = batch.agg(F.count("*"), F.min("request_id"), F.max("request_id")).first()
    if not arrived and batch_id > 0:
        _write_ledger(spark, audit, batch_id, _first_audit_id(spark, audit, batch_id) - 1)
        batch.unpersist()
        return
    fresh = not_stored_yet(batch, batch_id, [output, quarantine], least, most)
    checked = sc.validate_requests(fresh, unique=True).persist()
    try:
        checked.filter(~F.col("valid")).select("request_id", "usuario", "errors").write.mode("overwrite").parquet(
            _batch_dir(quarantine, batch_id)
        )
        valid = checked.filter(F.col("valid"))
        scored = sc.recommend(valid, model, version_name, scored_at)
        scored.write.mode("overwrite").parquet(_batch_dir(output, batch_id))
        written = spark.read.schema(OUTPUT_SCHEMA).parquet(_batch_dir(output, batch_id))
        first_id = _first_audit_id(spark, audit, batch_id)
        rows = sc.audit_rows(written, valid, scored_at, first_id)
        rows.select(*AI_AUDIT_LOG.fieldNames()).write.mode("overwrite").parquet(_batch_dir(audit, batch_id))
        written_ids = spark.read.schema(AI_AUDIT_LOG).parquet(_batch_dir(audit, batch_id)).count()
        _write_ledger(spark, audit, batch_id, first_id - 1 + written_ids)
    finally:
        checked.unpersist()
        batch.unpersist()


class ActiveModel:
    """The model to score a micro-batch with: fixed, or the registry's active version.

    With ``resolve`` (a function returning (version_name, model loader)), the
    active version is looked up once per micro-batch, so a newly published
    version is used from the next batch on; a version already loaded is reused.
    """

    def __init__(self, model: TreeModel | None = None, version_name: str | None = None, resolve=None):
        self._fixed = (version_name, model) if model is not None else None
        self._resolve = resolve
        self._cache: dict[str, TreeModel] = {}

    def current(self) -> tuple[str, TreeModel]:
        if self._fixed is not None:
            return self._fixed
        version_name, load = self._resolve()
        if version_name not in self._cache:
            self._cache = {version_name: load()}
        return version_name, self._cache[version_name]


def start_recommend_stream(
    spark: SparkSession,
    source: str,
    model: TreeModel | ActiveModel,
    version_name: str | None,
    output: str,
    quarantine: str,
    audit: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    remember: str = REMEMBER,
) -> StreamingQuery:
    """Start the scoring stream over the request files under ``source``.

    ``model`` is a fixed model (with its ``version_name``) or an
    :class:`ActiveModel` resolved per micro-batch.  ``available_now`` processes
    everything present and stops (a catch-up run); otherwise the query keeps
    running, triggered every ``processing_time``.  ``remember`` bounds the state.
    """
    active = model if isinstance(model, ActiveModel) else ActiveModel(model, version_name)
    reader = spark.readStream.schema(PETICION_RECOMENDACION)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    requests = reader.parquet(source)
    arriving = requests.withColumn("arrived", F.current_timestamp()).withWatermark("arrived", remember)
    first_seen = arriving.dropDuplicatesWithinWatermark(["request_id"]).drop("arrived")

    def process(df: DataFrame, batch_id: int) -> None:
        current_version, current_model = active.current()
        score_micro_batch(df, batch_id, current_model, current_version, output, quarantine, audit)

    writer = first_seen.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_results(spark: SparkSession, output: str) -> DataFrame:
    """Everything the stream has scored so far (one row per request)."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(output).select(*OUTPUT_COLUMNS)
