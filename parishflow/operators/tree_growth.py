"""Growing class-balanced Gini trees with exact thresholds, for many training sets at once.

Training sets are nested: every row names the first tree that learns from it, and all later
trees do too.  A backtest grows one tree per month this way; a single model is the case of
one tree.  Trees grow level by level, each level in two passes over the rows for all trees
together:

1. Rows are counted per node, label, first tree and value range of every feature.  The
   ranges are fixed (about 1% wide), so a node has a bounded number of them.  Summing the
   counts over first trees gives each tree its own histogram.
2. The best cut lies at the end of a range or inside one.  Impurity is concave in the label
   counts, so its least value inside a range lies at a corner: some labels wholly left of
   the cut, the others right.  Only ranges that could beat the best end are counted again,
   by value.  The result is the best of all cuts between two neighbouring real values.

Trees that are alike so far share their counts.  The driver holds trees, never rows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Low bits of a double that a value range leaves open: 7 bits of the mantissa remain.
RANGE_BITS = 45
# Rows counted at a time, and the least gain in impurity that justifies a split.
CHUNK, LEAST_GAIN = 1 << 16, 1e-12
# With more labels than this, every range is counted by value instead of trying all corners.
CORNER_LABELS = 8


@dataclass
class GrowingTree:
    """Nodes as parallel lists; node 0 is the root.  ``counts`` are rows per label, unweighted.

    ``only`` restricts splits to one feature; those that gain no more than ``least_gain`` are left out.
    """

    weights: np.ndarray
    only: int | None = None
    least_gain: float = LEAST_GAIN
    feature: list[int] = field(default_factory=lambda: [-1])
    threshold: list[float] = field(default_factory=lambda: [0.0])
    left: list[int] = field(default_factory=lambda: [0])
    depth: list[int] = field(default_factory=lambda: [0])
    counts: list[np.ndarray] = field(default_factory=list)

    def split(self, node: int, feature: int, threshold: float, left: np.ndarray) -> None:
        """Children get the next two numbers, the left one first."""
        self.feature[node], self.threshold[node], self.left[node] = feature, threshold, len(self.feature)
        for counts in (left, self.counts[node] - left):
            self.feature.append(-1)
            self.threshold.append(0.0)
            self.left.append(0)
            self.depth.append(self.depth[node] + 1)
            self.counts.append(counts)

    def shape(self) -> tuple:
        return tuple(self.feature), tuple(self.threshold)

    def leaves(self, values: np.ndarray) -> np.ndarray:
        """The node without children that each column of ``values`` (features x rows) ends in."""
        feature, threshold, left = np.array(self.feature), np.array(self.threshold), np.array(self.left)
        at = np.zeros(values.shape[1], np.int64)
        for _ in range(max(self.depth)):
            inner = feature[at] >= 0
            right = values[feature[at], np.arange(len(at))] > threshold[at]
            at = np.where(inner, left[at] + right, at)
        return at


def ordered_bits(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the doubles."""
    bits = (values + 0.0).view(np.int64)
    return bits ^ (bits >> 63 & np.int64(2**63 - 1))


def from_ordered_bits(bits: np.ndarray) -> np.ndarray:
    return (bits ^ (bits >> 63 & np.int64(2**63 - 1))).view(np.float64)


def gains(left: np.ndarray, total: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How much weighted Gini impurity drops if ``left`` (... x labels, in rows) is parted from the rest of ``total``."""

    def impurity(part: np.ndarray) -> np.ndarray:
        size = part.sum(axis=-1)
        return size - np.square(part).sum(axis=-1) / np.where(size > 0, size, 1)

    whole = total * weights
    return (impurity(whole) - impurity(left * weights) - impurity((total - left) * weights)) / whole.sum()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(first tree, label, values as features x rows) of many rows at a time."""
    waiting, size = [], 0

    def taken() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first, label, *values = (column.to_numpy() for column in pa.Table.from_batches(waiting).columns)
        return first, label, np.stack(values)

    for batch in batches:
        waiting.append(batch)
        size += len(batch)
        if size >= CHUNK:
            yield taken()
            waiting, size = [], 0
    if size:
        yield taken()


def _tally(table: pa.Table) -> list[pa.RecordBatch]:
    """The distinct rows of a table and how often each occurs."""
    return table.group_by(table.column_names).aggregate([([], "count_all")]).rename_columns([*table.column_names, "n"]).to_batches()


def _inputs(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return rows.select(F.col("first").cast("long"), F.col("label").cast("long"), *[F.col(f).cast("double") for f in features])


def _range_keys(node: np.ndarray, feature: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """One number for every node, feature and value range."""
    return (node << 12 | feature) << 64 - RANGE_BITS | cell + (1 << 63 - RANGE_BITS)


CELLS = ["node", "feature", "cell", "first", "label"]


def _count(rows: DataFrame, shapes: list[tuple[GrowingTree, int, dict[int, int]]], wanted: np.ndarray | None) -> DataFrame:
    """Rows per node, feature, cell, first tree and label.

    ``shapes`` holds trees that differ so far, each with the last tree of that shape and the
    numbers of its open nodes.  Cells are value ranges, or single values of the ranges whose
    keys are in ``wanted``.
    """
    shared = rows.sparkSession.sparkContext.broadcast((shapes, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes, wanted = shared.value
        for first, label, values in _chunks(batches):
            bits = ordered_bits(values)
            for tree, last, open_nodes in shapes:
                numbers = np.full(len(tree.feature), -1)
                numbers[list(open_nodes)] = list(open_nodes.values())
                mine = np.flatnonzero(first <= last)
                node = numbers[tree.leaves(values[:, mine])]
                mine, node = mine[node >= 0], node[node >= 0]
                feature = np.repeat(np.arange(len(values)), len(mine))
                mine, node, cell = np.tile(mine, len(values)), np.tile(node, len(values)), bits[:, mine].ravel()
                if wanted is None:
                    cell = cell >> RANGE_BITS
                else:
                    kept = np.isin(_range_keys(node, feature, cell >> RANGE_BITS), wanted)
                    mine, node, feature, cell = mine[kept], node[kept], feature[kept], cell[kept]
                yield from _tally(pa.table([node, feature, cell, first[mine], label[mine]], names=CELLS))

    counted = rows.mapInArrow(run, ", ".join(f"{name} long" for name in [*CELLS, "n"]))
    return counted.groupBy(*CELLS).agg(F.sum("n").alias("n"))


def _cumulative(table: pa.Table, labels: int, trees: Sequence[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(tree, feature, cell, rows per label) of one node for each of ``trees``, cells in order, those without rows left out."""
    feature, cell, first, label, n = (table[name].to_numpy() for name in (*CELLS[1:], "n"))
    order = np.lexsort((cell, feature))
    feature, cell, first, label, n = (column[order] for column in (feature, cell, first, label, n))
    new_cell = np.append(True, (np.diff(feature) != 0) | (np.diff(cell) != 0))
    place, feature, cell = np.cumsum(new_cell) - 1, feature[new_cell], cell[new_cell]
    order, begin = np.argsort(first, kind="stable"), 0
    counts = np.zeros((len(cell), labels), np.int64)
    for tree in sorted(trees):
        end = np.searchsorted(first[order], tree, side="right")
        new, begin = order[begin:end], end
        np.add.at(counts, (place[new], label[new]), n[new])
        full = counts.any(axis=1)
        yield tree, feature[full], cell[full], counts[full]


def _before(feature: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rows per label in all earlier cells of the same feature."""
    sums = np.cumsum(counts, axis=0) - counts
    return sums - sums[np.searchsorted(feature, feature)]


def promising_ranges(feature: np.ndarray, counts: np.ndarray, total: np.ndarray, tree: GrowingTree) -> np.ndarray:
    """The ranges of a node that may hold its best cut."""
    if len(total) > CORNER_LABELS:
        return np.arange(len(feature))
    before, weights = _before(feature, counts), tree.weights
    best = gains(before + counts, total, weights).max(initial=-1)
    corners = np.array(list(product((0, 1), repeat=len(total))))
    bounds = np.max([gains(before + counts * corner, total, weights) for corner in corners], axis=0)
    return np.flatnonzero((bounds >= best - LEAST_GAIN) & (bounds > tree.least_gain))


def _per_group(counted: DataFrame, keys: Sequence[Column | str], decide: Callable[[int, pa.Table], list[tuple]], schema: str) -> list:
    """What ``decide`` finds in each group's counts, given the group's node."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(table: pa.Table) -> pa.Table:
        found = decide(table["node"][0].as_py(), table)
        columns = list(zip(*found)) if found else [[] for _ in names]
        return pa.table({name: pa.array(column, pa.list_(pa.int64()) if name == "before" else pa.float64() if name == "gain" else pa.int64()) for name, column in zip(names, columns)})

    return counted.groupBy(*keys).applyInArrow(run, schema).collect()


def _best_splits(rows: DataFrame, trees: list[GrowingTree], open_nodes: dict[int, list[int]]) -> dict[tuple[int, int], tuple[int, float, np.ndarray]]:
    """(tree, node): feature, threshold and left rows per label of the best split of every open node that has one."""
    alike: dict[tuple, list[int]] = {}
    for number in open_nodes:
        alike.setdefault(trees[number].shape(), []).append(number)
    shapes, members = [], []  # members: per numbered node its trees and its number there
    for group in alike.values():
        numbers = {}
        for node in sorted({node for tree in group for node in open_nodes[tree]}):
            numbers[node] = len(members)
            members.append(([tree for tree in group if node in open_nodes[tree]], node))
        shapes.append((trees[group[0]], max(group), numbers))
    labels = len(trees[0].weights)

    def ranges(node: int, table: pa.Table) -> list[tuple]:
        """Promising ranges with what lies before them, each with the next range, whose least value bounds the last cut."""
        found, (users, at) = [], members[node]
        for tree, feature, cell, counts in _cumulative(table, labels, users):
            if trees[tree].only is not None:
                mine = feature == trees[tree].only
                feature, cell, counts = feature[mine], cell[mine], counts[mine]
            before = _before(feature, counts)
            for i in promising_ranges(feature, counts, trees[tree].counts[at], trees[tree]):
                follows = i + 1 < len(feature) and feature[i + 1] == feature[i]
                found.append((node, tree, int(feature[i]), int(cell[i]), int(cell[i + 1]) if follows else None, before[i].tolist()))
        return found

    schema = "node long, tree long, feature long, cell long, following long, before array<long>"
    promising: dict[tuple[int, int], dict] = {}  # (node, tree): (feature, range): the next range, rows per label before
    for row in _per_group(_count(rows, shapes, None), ["node"], ranges, schema):
        promising.setdefault((row["node"], row["tree"]), {})[row["feature"], row["cell"]] = row["following"], row["before"]
    if not promising:
        return {}
    wanted = {(node, f, c) for (node, _), found in promising.items() for (f, cell), (following, _) in found.items() for c in (cell, following) if c is not None}
    wanted_keys = np.sort(_range_keys(*np.array(list(wanted), np.int64).T))

    def cuts(node: int, table: pa.Table) -> list[tuple]:
        """Of one range and every tree: its least value, and the best cut with the values beside it (none after the range's last)."""
        found, (users, at) = [], members[node]
        for tree, feature, value, counts in _cumulative(table, labels, users):
            if not len(value):
                continue
            place = int(feature[0]), int(value[0] >> RANGE_BITS)
            before = promising.get((node, tree), {}).get(place, (None, None))[1]
            if before is None:
                found.append((node, tree, *place, int(value[0]), None, None, None, None))
                continue
            total = trees[tree].counts[at]
            left = np.array(before) + np.cumsum(counts, axis=0)
            reached = gains(left, total, trees[tree].weights)
            reached[left.sum(axis=1) == total.sum()] = -np.inf  # nothing would be right of the cut
            top = int(reached.argmax())
            high = int(value[top + 1]) if top + 1 < len(value) else None
            found.append((node, tree, *place, int(value[0]), float(reached[top]), int(value[top]), high, left[top].tolist()))
        return found

    # One range at a time: a node's values can be as many as its rows.
    schema = "node long, tree long, feature long, cell long, least long, gain double, low long, high long, before array<long>"
    keys = ["node", "feature", F.shiftright("cell", RANGE_BITS)]
    cut = {tuple(row)[:4]: tuple(row)[4:] for row in _per_group(_count(rows, shapes, wanted_keys), keys, cuts, schema)}
    best = {}
    for (node, tree), found in promising.items():
        most = trees[tree].least_gain
        for (feature, cell), (following, _) in sorted(found.items(), key=lambda item: item[0]):  # of equal cuts the first feature's least
            _, gain, low, high, left = cut[node, tree, feature, cell]
            if gain > most + LEAST_GAIN:
                high = cut[node, tree, feature, following][0] if high is None else high
                low, high = from_ordered_bits(np.array([low, high]))
                most, best[tree, members[node][1]] = gain, (feature, float(low + (high - low) / 2), np.array(left))
    return best


def label_weights(total: np.ndarray) -> np.ndarray:
    """n / (k * n_label) for the k labels that have rows, 0 for the others."""
    return total.sum() / (max(1, (total > 0).sum()) * np.where(total > 0, total, 1)) * (total > 0)


def best_cutoffs(rows: DataFrame, labels: int, features: Sequence[str]) -> list[tuple[float | None, float, int]]:
    """Per feature the cutoff that best tells the labels apart, its gain, and the rows at or below it.

    ``rows`` has label (its number) and the features.  All features are cut in the same two
    passes.  A feature with a single value has no cutoff, gain 0 and all rows.
    """
    rows = _inputs(rows.withColumn("first", F.lit(0)), features)
    total = np.zeros(labels, np.int64)
    for label, n in rows.groupBy("label").count().collect():
        total[label] = n
    trees = [GrowingTree(label_weights(total), number, -1.0, counts=[total]) for number in range(len(features))]
    found = _best_splits(rows, trees, {number: [0] for number in range(len(features))}) if total.any() else {}
    cutoffs = []
    for number, tree in enumerate(trees):
        _, cutoff, left = found.get((number, 0), (number, None, total))
        gain = 0.0 if cutoff is None else max(0.0, float(gains(left, total, tree.weights)))
        cutoffs.append((cutoff, gain, int(left.sum())))
    return cutoffs


def grow_trees(rows: DataFrame, trees: int, labels: int, features: Sequence[str], max_depth: int, min_split: int) -> list[GrowingTree]:
    """``trees`` class-balanced trees from ``rows``: first (the first tree that learns from the row), label (its number), features.

    Nodes under ``min_split`` rows are not split.  Each label weighs n / (k * n_label) in a
    tree, k being the labels that it learns from; labels without rows have no weight.  A
    tree without rows is a single leaf.  ``rows`` is read twice per level.
    """
    rows = _inputs(rows, features)
    counts = np.zeros((trees, labels), np.int64)
    for first, label, n in rows.filter(F.col("first") < trees).groupBy("first", "label").count().collect():
        counts[first, label] = n
    grown = []
    for total in np.cumsum(counts, axis=0):
        grown.append(GrowingTree(label_weights(total), counts=[total]))
    for depth in range(max_depth):
        open_nodes = {
            number: nodes
            for number, tree in enumerate(grown)
            if (nodes := [i for i, c in enumerate(tree.counts) if tree.depth[i] == depth and c.sum() >= max(2, min_split) and (c > 0).sum() > 1])
        }
        found = _best_splits(rows, grown, open_nodes) if open_nodes else {}
        for (tree, node), split in sorted(found.items(), key=lambda item: item[0]):
            grown[tree].split(node, *split)
        if not found:
            break
    return grown


def count_predictions(rows: DataFrame, trees: list[GrowingTree], features: Sequence[str]) -> DataFrame:
    """(tree, label, predicted, n) for ``rows``, whose ``first`` names the tree that predicts them; ties go to the first label."""
    shared = rows.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answers = [np.array([(c * tree.weights).argmax() for c in tree.counts]) for tree in shared.value]
        for first, label, values in _chunks(batches):
            for tree in np.unique(first).tolist():
                mine = first == tree
                predicted = answers[tree][shared.value[tree].leaves(values[:, mine])]
                table = pa.table({"tree": first[mine], "label": label[mine], "predicted": predicted})
                yield from _tally(table)

    counted = _inputs(rows, features).mapInArrow(run, "tree long, label long, predicted long, n long")
    return counted.groupBy("tree", "label", "predicted").agg(F.sum("n").alias("n"))


# Sent to executors by value with the tasks that use it, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
