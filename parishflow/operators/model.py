"""The class-balanced decision tree: training, its node table, saving, loading and scoring.

Trees are grown over the cluster (``tree_growth``): Gini impurity, depth ≤ 6, balanced
class weights, and no split of nodes under ``min_split`` rows.

The node table — one row per node with split feature, threshold, impurity,
row count, weighted class counts and predicted class — is the model as data, and
all that is saved of it besides the label dictionary and feature order.
Scoring turns it into one nested ``CASE`` expression over the nine feature
columns, evaluated inside Spark's generated code: no vector assembly, no
Python, no shuffle.  A tree of depth 6 has at most 127 nodes, so building the
expression on the driver touches the model only, never the data.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import reusable
from ..sources.schemas import FEATURE_COLUMNS
from .tree_growth import GrowingTree, grow_trees

NODE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("is_leaf", T.BooleanType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_child", T.IntegerType()),
        T.StructField("right_child", T.IntegerType()),
        T.StructField("impurity", T.DoubleType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("weighted_count", T.DoubleType()),
        T.StructField("class_weights", T.ArrayType(T.DoubleType())),
        T.StructField("prediction", T.StringType()),
    ]
)

META_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("min_split", T.IntegerType()),
    ]
)


@dataclass
class TreeParams:
    max_depth: int = 6
    min_split: int = 4


def model_inputs(df: DataFrame, features: list[str] = FEATURE_COLUMNS) -> list[Column]:
    """The model's inputs as doubles, NULL read as 0."""
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features]


def train_tree(
    train: DataFrame, label_col: str, version: str, params: TreeParams, features: list[str] = FEATURE_COLUMNS
) -> TreeModel:
    """A class-balanced Gini tree learnt from ``train``, with the labels present there in alphabetical order."""
    labels = sorted(r[0] for r in train.select(label_col).distinct().collect())
    number = F.array_position(F.array(*map(F.lit, labels)), F.col(label_col)) - 1
    rows = reusable(train.select(F.lit(0).alias("first"), number.alias("label"), *model_inputs(train, features)))
    grown = grow_trees(rows, 1, len(labels), features, params.max_depth, params.min_split)[0]
    return TreeModel(version, labels, list(features), node_rows(grown, labels, features), params.max_depth, params.min_split)


def node_rows(tree: GrowingTree, labels: list[str], features: list[str]) -> list[dict]:
    """The node table of a grown tree; the root is node 0 and children follow their parents."""
    rows = []
    for number, counts in enumerate(tree.counts):
        is_leaf = tree.feature[number] < 0
        stats = [float(s) for s in counts * tree.weights]
        rows.append(
            {
                "id": number,
                "depth": tree.depth[number],
                "is_leaf": is_leaf,
                "feature": None if is_leaf else features[tree.feature[number]],
                "threshold": None if is_leaf else tree.threshold[number],
                "left_child": None if is_leaf else tree.left[number],
                "right_child": None if is_leaf else tree.left[number] + 1,
                "impurity": _gini(stats),
                "row_count": int(counts.sum()),
                "weighted_count": sum(stats),
                "class_weights": stats,
                "prediction": labels[stats.index(max(stats))],
            }
        )
    return rows


def _gini(stats: list[float]) -> float:
    total = sum(stats)
    return 1.0 - sum((s / total) ** 2 for s in stats) if total > 0 else 0.0


@dataclass
class TreeModel:
    """A trained tree as its node table plus the label dictionary and feature order."""

    version: str
    labels: list[str]
    features: list[str]
    nodes: list[dict]
    max_depth: int = 6
    min_split: int = 4
    _by_id: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self._by_id = {n["id"]: n for n in self.nodes}

    def _leaf_probabilities(self, node: dict) -> list[float]:
        total = sum(node["class_weights"])
        if total <= 0:
            return [1.0 / len(self.labels)] * len(self.labels)
        return [w / total for w in node["class_weights"]]

    def score(self, df: DataFrame, keep: list[str], round_to: int | None = None) -> DataFrame:
        """``keep`` columns plus ``prediction``, ``_top`` (its probability) and ``probabilities``.

        Inputs are read from the feature columns of ``df`` (NULL as 0).  The
        prediction is the most probable label, ties to the alphabetically first.
        ``round_to`` rounds the probabilities in the map (not ``_top``).
        """
        names = [f"_x{i}" for i in range(len(self.features))]
        inputs = df.select(*keep, *[c.alias(n) for c, n in zip(model_inputs(df, self.features), names)])
        return self._score_on(inputs, keep, names, round_to)

    def _score_on(self, df: DataFrame, keep: list[str], names: list[str], round_to: int | None) -> DataFrame:
        mapping = dict(zip(self.features, names))
        probs = self._expr_with(0, mapping, lambda node: F.array(*map(F.lit, self._leaf_probabilities(node))))
        labels = F.array(*[F.lit(label) for label in self.labels])
        scored = df.select(*keep, probs.alias("_p"))
        best = F.array_position(F.col("_p"), F.array_max(F.col("_p")))
        p = F.col("_p") if round_to is None else F.transform(F.col("_p"), lambda x: F.round(x, round_to))
        return scored.select(
            *keep,
            F.element_at(labels, best.cast("int")).alias("prediction"),
            F.array_max(F.col("_p")).alias("_top"),
            F.map_from_arrays(labels, p).alias("probabilities"),
        )

    def _expr_with(self, node_id: int, mapping: dict[str, str], at_leaf: Callable[[dict], Column]) -> Column:
        node = self._by_id[node_id]
        if node["is_leaf"]:
            return at_leaf(node)
        return F.when(
            F.col(mapping[node["feature"]]) <= F.lit(node["threshold"]), self._expr_with(node["left_child"], mapping, at_leaf)
        ).otherwise(self._expr_with(node["right_child"], mapping, at_leaf))

    def _paths(self, node_id: int = 0, steps: tuple = ()) -> Iterator[tuple]:
        """(leaf, step, input number from 1, threshold, whether at most that, leaf's prediction) for every leaf's conditions."""
        node = self._by_id[node_id]
        if node["is_leaf"]:
            chances = self._leaf_probabilities(node)
            prediction = self.labels[chances.index(max(chances))]
            yield from ((node_id, number, *step, prediction) for number, step in enumerate(steps, 1))
        else:
            place = self.features.index(node["feature"]) + 1
            for child, at_most in ((node["left_child"], True), (node["right_child"], False)):
                yield from self._paths(child, (*steps, (place, node["threshold"], at_most)))

    def explain(self, df: DataFrame, keep: list[str], called: list[str]) -> DataFrame:
        """``keep`` columns plus one row per condition between the root and the row's leaf.

        Adds paso, campo, valor, umbral, menor and prediction.  ``called`` names the inputs
        in the result, in feature order.  A tree of a single leaf gives no rows.
        """
        names = [f"_x{i}" for i in range(len(self.features))]
        inputs = df.select(*keep, *[c.alias(n) for c, n in zip(model_inputs(df, self.features), names)])
        leaf = self._expr_with(0, dict(zip(self.features, names)), lambda node: F.lit(node["id"]))
        # As large as the node table, which the driver already holds.
        paths = df.sparkSession.createDataFrame(
            list(self._paths()), "_leaf int, paso int, _place int, umbral double, menor boolean, prediction string"
        )
        return inputs.withColumn("_leaf", leaf.cast("int")).join(F.broadcast(paths), "_leaf").select(
            *keep,
            "paso",
            F.element_at(F.array(*map(F.lit, called)), F.col("_place")).alias("campo"),
            F.element_at(F.array(*names), F.col("_place")).alias("valor"),
            "umbral",
            "menor",
            "prediction",
        )

    def node_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([{k: n[k] for k in NODE_SCHEMA.fieldNames()} for n in self.nodes], NODE_SCHEMA)

    def classes_json(self) -> str:
        return json.dumps(self.labels)


def save_tree(spark: SparkSession, model: TreeModel, path: str) -> None:
    """Write the node table and the label dictionary / feature order; never overwrites."""
    model.node_frame(spark).coalesce(1).write.mode("errorifexists").parquet(f"{path}/nodes")
    meta = spark.createDataFrame(
        [(model.version, model.labels, model.features, model.max_depth, model.min_split)], META_SCHEMA
    )
    meta.coalesce(1).write.mode("errorifexists").parquet(f"{path}/meta")


def load_tree(spark: SparkSession, path: str) -> TreeModel:
    """Load a model saved by :func:`save_tree`."""
    meta = spark.read.schema(META_SCHEMA).parquet(f"{path}/meta").first()
    nodes = [r.asDict(recursive=True) for r in spark.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes").collect()]
    nodes.sort(key=lambda n: n["id"])
    return TreeModel(meta["version"], list(meta["labels"]), list(meta["features"]), nodes, meta["max_depth"], meta["min_split"])


def feature_importances(nodes: DataFrame) -> DataFrame:
    """Normalised weighted impurity decrease per feature, descending."""
    parent = nodes.filter(~F.col("is_leaf")).alias("p")
    left = nodes.select(F.col("id").alias("l_id"), (F.col("weighted_count") * F.col("impurity")).alias("l_imp"))
    right = nodes.select(F.col("id").alias("r_id"), (F.col("weighted_count") * F.col("impurity")).alias("r_imp"))
    gains = (
        parent.join(left, F.col("left_child") == F.col("l_id"))
        .join(right, F.col("right_child") == F.col("r_id"))
        .select("feature", (F.col("weighted_count") * F.col("impurity") - F.col("l_imp") - F.col("r_imp")).alias("g"))
        .groupBy("feature")
        .agg(F.sum("g").alias("g"))
    )
    from pyspark.sql.window import Window

    total = F.sum("g").over(Window.partitionBy(F.lit(0)))
    return gains.select("feature", F.when(total > 0, F.col("g") / total).otherwise(F.lit(0.0)).alias("importance")).orderBy(
        F.desc("importance"), "feature"
    )
