"""What accuracy to expect on days not yet seen, and which feature values tell the labels apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as mt
from ..operators import model as md
from ..operators.tree_growth import best_cutoffs, count_predictions, grow_trees
from ..session import reusable
from ..sources.schemas import FEATURE_COLUMNS
from .training_data import labeled_training_view

CONFUSION_SCHEMA = "mes date, actual string, predicted string, n long"


def _numbered(view: DataFrame) -> tuple[DataFrame, list[str]]:
    """``view`` with the model's inputs and ``label``, the label's number in the returned list."""
    labels = sorted(r[0] for r in view.select("etiqueta").distinct().collect())
    number = F.array_position(F.array(*map(F.lit, labels)), F.col("etiqueta")) - 1
    return view.select("fecha", number.alias("label"), *md.model_inputs(view)), labels


def monthly_backtest(
    spark: SparkSession, tables_dir: str, confusion_output: str | None = None, params: md.TreeParams | None = None
) -> DataFrame:
    """Retraining replayed: for every month after the first, a tree that learnt from all earlier rows predicts it.

    Returns mes, entrenamiento and prueba (rows learnt from and predicted), accuracy, f1
    (support-weighted) and mayoria, the accuracy of always giving the most frequent label
    so far.  All months' trees grow together and share their passes over the table.  Each
    month's confusion matrix is written to ``confusion_output`` when given, replacing it.
    Nothing is registered.
    """
    params = params or md.TreeParams()
    view, labels = _numbered(labeled_training_view(spark, tables_dir))
    month = F.trunc("fecha", "month")
    months = sorted(r[0] for r in view.select(month).distinct().collect())
    if len(months) < 2:
        return spark.createDataFrame([], "mes date, entrenamiento long, prueba long, accuracy double, f1 double, mayoria double")
    # The tree of month i learns from months 0 to i - 1, so month i is first learnt from by tree i.
    rows = reusable(view.withColumn("first", F.array_position(F.array(*map(F.lit, months)), month) - 1).drop("fecha"))
    trees = grow_trees(rows, len(months) - 1, len(labels), FEATURE_COLUMNS, params.max_depth, params.min_split)
    counted = count_predictions(rows.filter("first > 0").withColumn("first", F.col("first") - 1), trees, FEATURE_COLUMNS)
    name = F.array(*map(F.lit, labels))
    confusion = counted.select(
        F.get(F.array(*map(F.lit, months[1:])), F.col("tree").cast("int")).alias("mes"),
        F.get(name, F.col("label").cast("int")).alias("actual"),
        F.get(name, F.col("predicted").cast("int")).alias("predicted"),
        "n",
    )
    if confusion_output is None:
        confusion = reusable(confusion)
    else:
        confusion.coalesce(1).write.mode("overwrite").parquet(confusion_output)
        confusion = spark.read.schema(CONFUSION_SCHEMA).parquet(confusion_output)
    learnt = [(mes, int(tree.counts[0].sum()), labels[int(tree.counts[0].argmax())]) for mes, tree in zip(months[1:], trees)]
    learnt = spark.createDataFrame(learnt, "mes date, entrenamiento long, usual string")
    usual = confusion.join(learnt, "mes").groupBy("mes", "entrenamiento").agg(
        (F.sum(F.when(F.col("actual") == F.col("usual"), F.col("n")).otherwise(F.lit(0))) / F.sum("n")).alias("mayoria")
    )
    return mt.monthly_metrics(confusion).join(usual, "mes").select("mes", "entrenamiento", "prueba", "accuracy", "f1", "mayoria")


def feature_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each model feature the cutoff that best tells the labels apart: columna, umbral, ganancia, filas_menor.

    All real values are considered, and every label weighs the same.  ``ganancia`` is the
    drop in Gini impurity; ``filas_menor`` counts the rows at or below ``umbral``.
    """
    view, labels = _numbered(labeled_training_view(spark, tables_dir))
    cutoffs = best_cutoffs(reusable(view.drop("fecha")), len(labels), FEATURE_COLUMNS)
    rows = [(name, *cutoff) for name, cutoff in zip(FEATURE_COLUMNS, cutoffs)]
    return spark.createDataFrame(rows, "columna string, umbral double, ganancia double, filas_menor long")
