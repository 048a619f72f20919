"""Model jobs: train, retrain and register, inspect, evaluate and score with saved versions.

A model store is a folder holding one sub-folder per saved version
(``<store>/<ruta_modelo>``) with the node table, the label dictionary and
feature order, and the training reports.  The
registry is a table of versions; the active version is its newest row.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import labels as lb
from ..operators import metrics as mt
from ..operators import model as md
from ..operators import registry as rg
from ..operators import splits as sp
from ..session import reusable
from ..sources.schemas import AI_MODEL_VERSIONS
from .raw import RawTables
from .training_data import KEY, labeled_training_view

log = logging.getLogger(__name__)


def read_registry(spark: SparkSession, tables_dir: str, registry: str | None) -> DataFrame:
    """The registry table at ``registry``, else the one among the tables."""
    if registry is None:
        return RawTables(spark, tables_dir).registry
    return spark.read.schema(AI_MODEL_VERSIONS).parquet(registry)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


def _fit_and_save(
    spark: SparkSession, train: DataFrame, store: str, folder: str, version: str, params: md.TreeParams
) -> md.TreeModel:
    tree = md.train_tree(train, "etiqueta", version, params)
    md.save_tree(spark, tree, rg.model_path(store, folder))
    return tree


def _evaluate(tree: md.TreeModel, rows: DataFrame) -> DataFrame:
    scored = tree.score(rows, keep=["etiqueta"]).select(
        F.col("etiqueta").alias("actual"), F.col("prediction").alias("predicted")
    )
    return mt.confusion_counts(scored, tree.labels)


def train_cart_model(
    spark: SparkSession,
    tables_dir: str,
    model_store: str,
    registry: str | None = None,
    t: dt.datetime | None = None,
    test_share: float = 0.25,
    seed: int = 42,
    params: md.TreeParams | None = None,
    comentario: str = "Entrenamiento inicial",
) -> DataFrame:
    """Train the balanced tree on a stratified split of the labelled view and save it.

    Saves the model (node table, labels, feature order), the holdout
    confusion matrix and report and the feature importances under
    ``<model_store>/<version>``; appends the version to ``registry`` when given.
    Returns the holdout report.
    """
    params = params or md.TreeParams()
    trained_at = t or _now()
    version = rg.version_name(trained_at)
    view = reusable(labeled_training_view(spark, tables_dir))
    split = sp.stratified_split(view, KEY, "etiqueta", test_share, seed).persist()
    try:
        tree = _fit_and_save(spark, split.filter(F.col("conjunto") == sp.TRAIN), model_store, version, version, params)
        path = rg.model_path(model_store, version)
        confusion = _evaluate(tree, split.filter(F.col("conjunto") == sp.TEST))
        confusion.coalesce(1).write.mode("errorifexists").parquet(f"{path}/confusion_matrix")
        report = mt.classification_report(spark.read.parquet(f"{path}/confusion_matrix"))
        report.coalesce(1).write.mode("errorifexists").parquet(f"{path}/report")
        md.feature_importances(spark.read.parquet(f"{path}/nodes")).coalesce(1).write.mode("errorifexists").parquet(
            f"{path}/importances"
        )
        saved_report = spark.read.parquet(f"{path}/report")
        if registry is not None:
            summary = mt.summary_metrics(spark.read.parquet(f"{path}/confusion_matrix")).first()
            rows = rg.registry_row(
                spark, read_registry(spark, tables_dir, registry), version, trained_at, summary["accuracy"],
                summary["f1"], tree.labels, split.count(), version, comentario,
            ).collect()
            rg.append_to_registry(spark.createDataFrame(rows, AI_MODEL_VERSIONS), registry)
        return saved_report
    finally:
        split.unpersist()


def retrain_and_register(
    spark: SparkSession,
    tables_dir: str,
    model_store: str,
    registry: str,
    t: dt.datetime | None = None,
    test_share: float = 0.2,
    seed: int = 42,
    comentario: str = "Reentrenamiento automático",
) -> DataFrame:
    """Retrain on an unstratified split, save the version, then append it to the registry.

    The new version becomes the active one whatever its score.  Returns the
    appended registry row.
    """
    params = md.TreeParams(min_split=2)
    trained_at = t or _now()
    version = rg.version_name(trained_at)
    view = reusable(lb.resolve_target(labeled_training_view(spark, tables_dir)))
    split = sp.random_split(view, KEY, test_share, seed).persist()
    try:
        tree = _fit_and_save(spark, split.filter(F.col("conjunto") == sp.TRAIN), model_store, version, version, params)
        confusion = _evaluate(tree, split.filter(F.col("conjunto") == sp.TEST)).persist()
        summary = mt.summary_metrics(confusion).first()
        row = rg.registry_row(
            spark, read_registry(spark, tables_dir, registry), version, trained_at, summary["accuracy"], summary["f1"], tree.labels, split.count(), version, comentario,
        )
        rows = row.collect()
        rg.append_to_registry(spark.createDataFrame(rows, AI_MODEL_VERSIONS), registry)
        log.info("retrained %s: accuracy %.4f, f1 %.4f", version, summary["accuracy"], summary["f1"])
        return spark.createDataFrame(rows, AI_MODEL_VERSIONS)
    finally:
        split.unpersist()


def train_and_save(
    spark: SparkSession,
    tables_dir: str,
    model_store: str,
    ruta_modelo: str,
    version: str,
    test_share: float = 0.25,
    seed: int = 42,
    params: md.TreeParams | None = None,
) -> md.TreeModel:
    """Train the balanced tree on the stratified training rows of the labelled view and save it
    under ``<model_store>/<ruta_modelo>`` as ``version``, without registering it."""
    params = params or md.TreeParams()
    view = reusable(labeled_training_view(spark, tables_dir))
    split = sp.stratified_split(view, KEY, "etiqueta", test_share, seed)
    return _fit_and_save(spark, split.filter(F.col("conjunto") == sp.TRAIN), model_store, ruta_modelo, version, params)


def load_model(spark: SparkSession, model_store: str, ruta_modelo: str) -> md.TreeModel:
    return md.load_tree(spark, rg.model_path(model_store, ruta_modelo))


def active_model(spark: SparkSession, tables_dir: str, model_store: str, registry: str | None = None):
    """(registry row, loaded model) of the active version; fails when there is none or it is not saved."""
    row = rg.active_version(read_registry(spark, tables_dir, registry))
    if row is None:
        raise RuntimeError("the model registry is empty")
    return row, load_model(spark, model_store, row["ruta_modelo"])


def latest_model(spark: SparkSession, tables_dir: str, model_store: str | None = None, registry: str | None = None) -> DataFrame:
    """The active version with its metrics and whether its model is in ``model_store``."""
    return rg.latest_model(spark, read_registry(spark, tables_dir, registry), model_store)


def model_history(spark: SparkSession, tables_dir: str, registry: str | None = None) -> DataFrame:
    """Every registered version, newest first."""
    return rg.model_history(read_registry(spark, tables_dir, registry))


def tree_nodes(spark: SparkSession, model_store: str, ruta_modelo: str) -> DataFrame:
    """The node table of a saved version."""
    return spark.read.schema(md.NODE_SCHEMA).parquet(f"{rg.model_path(model_store, ruta_modelo)}/nodes")


def feature_importances(spark: SparkSession, model_store: str, ruta_modelo: str) -> DataFrame:
    """Normalised weighted impurity decrease per feature of a saved version, descending."""
    return md.feature_importances(tree_nodes(spark, model_store, ruta_modelo))


def _model_for(spark, tables_dir, model_store, ruta_modelo, registry) -> md.TreeModel:
    if ruta_modelo is None:
        return active_model(spark, tables_dir, model_store, registry)[1]
    return load_model(spark, model_store, ruta_modelo)


def score_feature_history(
    spark: SparkSession, tables_dir: str, model_store: str, ruta_modelo: str | None = None, registry: str | None = None
) -> DataFrame:
    """Every stored parish-day scored by a saved version (the active one by default)."""
    tree = _model_for(spark, tables_dir, model_store, ruta_modelo, registry)
    stored = RawTables(spark, tables_dir).stored_features
    return tree.score(stored, keep=["parroquia_id", "fecha"]).drop("_top")


def _view_confusion(spark, tables_dir, model_store, ruta_modelo, registry) -> DataFrame:
    tree = _model_for(spark, tables_dir, model_store, ruta_modelo, registry)
    return _evaluate(tree, labeled_training_view(spark, tables_dir))


def confusion_matrix(
    spark: SparkSession, tables_dir: str, model_store: str, ruta_modelo: str | None = None, registry: str | None = None
) -> DataFrame:
    """Actual × predicted counts of a saved version over the labelled view."""
    return _view_confusion(spark, tables_dir, model_store, ruta_modelo, registry)


def classification_report(
    spark: SparkSession, tables_dir: str, model_store: str, ruta_modelo: str | None = None, registry: str | None = None
) -> DataFrame:
    """Per-label precision, recall, f1 and support of a saved version over the labelled view."""
    return mt.classification_report(_view_confusion(spark, tables_dir, model_store, ruta_modelo, registry))


def summary_metrics(
    spark: SparkSession, tables_dir: str, model_store: str, ruta_modelo: str | None = None, registry: str | None = None
) -> DataFrame:
    """Accuracy and support-weighted f1 of a saved version over the labelled view."""
    return mt.summary_metrics(_view_confusion(spark, tables_dir, model_store, ruta_modelo, registry))
