"""Evaluation of scored rows: confusion matrix, per-label report and summary metrics.

All of these start from the confusion counts — one row per (actual, predicted)
pair, a table bounded by the square of the number of labels — so after one
``groupBy`` over the scored rows everything else works on a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reusable


def confusion_counts(scored: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """(actual, predicted, n) over the union of ``labels`` and the labels present; zero cells included."""
    # The few counts are needed for the labels present and for the cells; the rows are scored once for both.
    counts = reusable(scored.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n")))
    present = counts.select(F.col("actual").alias("l")).union(counts.select(F.col("predicted").alias("l")))
    given = counts.sparkSession.createDataFrame([(label,) for label in labels], "l string") if labels else None
    all_labels = (present.union(given) if given is not None else present).distinct()
    grid = _label_grid(all_labels)
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def _label_grid(labels: DataFrame) -> DataFrame:
    """Every (actual, predicted) pair of a small label table, built by exploding the label list."""
    collected = labels.agg(F.sort_array(F.collect_set("l")).alias("ls"))
    return collected.select(F.explode("ls").alias("actual"), "ls").select(
        "actual", F.explode("ls").alias("predicted")
    )


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per label precision, recall, f1 and support, then 'accuracy', 'macro avg' and 'weighted avg'.

    Labels are those appearing as actual or predicted with a non-zero count;
    any 0/0 is 0.  The accuracy row repeats accuracy in all three measures.
    """
    nonzero = confusion.filter(F.col("n") > 0)
    actual = nonzero.groupBy(F.col("actual").alias("clase")).agg(F.sum("n").alias("support"))
    predicted = nonzero.groupBy(F.col("predicted").alias("clase")).agg(F.sum("n").alias("pred"))
    correct = nonzero.filter(F.col("actual") == F.col("predicted")).select(
        F.col("actual").alias("clase"), F.col("n").alias("tp")
    )
    per_label = (
        actual.join(predicted, "clase", "full")
        .join(correct, "clase", "left")
        .select(
            "clase",
            F.coalesce("tp", F.lit(0)).alias("tp"),
            F.coalesce("pred", F.lit(0)).alias("pred"),
            F.coalesce("support", F.lit(0)).alias("support"),
        )
    )
    p = F.when(F.col("pred") > 0, F.col("tp") / F.col("pred")).otherwise(F.lit(0.0))
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    rows = per_label.select("clase", "tp", "support", p.alias("precision"), r.alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    rows = rows.withColumn("f1", f1)
    totals = rows.agg(
        F.sum("tp").alias("tp"),
        F.sum("support").alias("total"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    acc = F.when(F.col("total") > 0, F.col("tp") / F.col("total")).otherwise(F.lit(0.0))

    def w(c: str):
        return F.when(F.col("total") > 0, F.col(c) / F.col("total")).otherwise(F.lit(0.0))

    summary = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("clase"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), F.col("total").alias("support")),
                F.struct(F.lit("macro avg").alias("clase"), F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("total").alias("support")),
                F.struct(F.lit("weighted avg").alias("clase"), w("wp").alias("precision"), w("wr").alias("recall"), w("wf").alias("f1"), F.col("total").alias("support")),
            )
        ).alias("s")
    ).select("s.*")
    columns = ["clase", "precision", "recall", "f1", "support"]
    out = rows.select(*columns).unionByName(summary.select(*columns))
    return out.select(
        "clase",
        F.col("precision").cast("double"),
        F.col("recall").cast("double"),
        F.col("f1").cast("double"),
        F.col("support").cast("bigint"),
    )


def summary_metrics(confusion: DataFrame) -> DataFrame:
    """One row: accuracy, support-weighted f1 and the number of rows scored."""
    report = classification_report(confusion)
    return report.filter(F.col("clase").isin("accuracy", "weighted avg")).agg(
        F.max(F.when(F.col("clase") == "accuracy", F.col("precision"))).alias("accuracy"),
        F.max(F.when(F.col("clase") == "weighted avg", F.col("f1"))).alias("f1"),
        F.max(F.when(F.col("clase") == "accuracy", F.col("support"))).cast("bigint").alias("n"),
    )


def monthly_metrics(confusion: DataFrame) -> DataFrame:
    """Per ``mes`` of (mes, actual, predicted, n): prueba (rows), accuracy and support-weighted f1."""
    sides = F.array(
        F.struct(F.col("actual").alias("clase"), F.col("n").alias("support"), F.lit(0).cast("long").alias("told")),
        F.struct(F.col("predicted").alias("clase"), F.lit(0).cast("long").alias("support"), F.col("n").alias("told")),
    )
    hit = F.when((F.col("actual") == F.col("predicted")) & (F.col("support") > 0), F.col("support")).otherwise(F.lit(0))
    labels = confusion.select("mes", "actual", "predicted", F.inline(sides)).groupBy("mes", "clase").agg(
        F.sum("support").alias("support"), F.sum("told").alias("told"), F.sum(hit).alias("hits")
    )
    total = F.sum("support")
    return labels.groupBy("mes").agg(
        total.cast("long").alias("prueba"),
        (F.sum("hits") / total).alias("accuracy"),
        (F.sum(2 * F.col("hits") * F.col("support") / (F.col("support") + F.col("told"))) / total).alias("f1"),
    )
