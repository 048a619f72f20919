"""Spark session settings the jobs are written for, and the shared work folder.

Jobs never invent a local scratch folder: intermediate tables and lineage cuts
go under the folder the cluster names in ``spark.checkpoint.dir`` (shared
storage on a real cluster).  :func:`configure` only fills in settings that are
unset, so a cluster's own configuration always wins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on; applied only where the session leaves them unset.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "parishflow", **conf: str) -> SparkSession:
    """A session with the settings above; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises if none is configured."""
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir() or directory
    if not directory:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder on shared storage"
        )
    return directory


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/parishflow-{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (``checkpoint``) so retries do not recompute its plan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def reusable(df: DataFrame) -> DataFrame:
    """``df`` computed once for several uses: checkpointed to the shared folder when the
    session has one (lineage cut, survives lost executors), else persisted."""
    try:
        return cut_lineage(df)
    except RuntimeError:
        return df.persist()
