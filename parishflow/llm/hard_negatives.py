"""Hard negatives for training embeddings, found with lists that clusters of anchors share.

The best partners of an anchor are those with the largest inner product.  Anchors that point
the same way form a cluster.  For a cluster the candidates are sorted once by an upper bound:
no member lies further from the cluster's axis than its widest member, so the angle to the
axis bounds the product with every member.  Each member walks that list and stops as soon as
the bound certifies that nothing better can follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parishflow.session import cut_lineage

# Bytes of anchors that every worker holds at a time; more anchors take more passes over the table.
BLOCK_BYTES = 32 << 20
# Anchors per cluster on average, and the turns that clusters take to settle.
CLUSTER, TURNS = 256, 5
# Candidates that share one sorted list, and steps in which members walk it.
LIST, STEP = 16_384, 1_024
LARGEST = 2.0**62


@dataclass
class Anchors:
    """A block of anchors ordered by cluster.  Each looks for the best scores within bands."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    ends: np.ndarray  # where each cluster ends
    axes: np.ndarray  # the direction of each cluster
    spreads: np.ndarray  # the largest angle between it and a member
    low: np.ndarray  # anchors x bands
    high: np.ndarray


def quantise(vectors: pa.Array, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose vector has only finite components, and those as floor(``steps`` * x), short ones filled up with 0."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(vectors)), lengths)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix = np.zeros((len(vectors), lengths.max(initial=0)))
    with np.errstate(invalid="ignore", over="ignore"):
        matrix[rows, places] = np.floor(steps * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    good = np.flatnonzero(np.isfinite(matrix).all(axis=1) & vectors.is_valid().to_numpy(zero_copy_only=False))
    return good, matrix[good]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``: exact below 2**53, in single precision where that is exact too."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    most = np.sqrt(np.square(a).sum(axis=1).max(initial=0)) * np.sqrt(np.square(b).sum(axis=1).max(initial=0))
    kind = np.float32 if most < 2**24 else np.float64
    return np.clip(a.astype(kind) @ b.astype(kind).T, -LARGEST, LARGEST)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return norms, vectors / np.maximum(norms, 1e-300)[:, None]


def cluster_anchors(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Anchors:
    """Groups anchors by direction (spherical k-means)."""
    norms, units = _directions(vectors)
    count = max(1, len(ids) // CLUSTER)
    axes = units[np.random.default_rng(13).choice(len(ids), count, replace=False)]
    for _ in range(TURNS):
        nearest = (units @ axes.T).argmax(axis=1)
        sums = np.zeros_like(axes)
        np.add.at(sums, nearest, units)
        axes = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, _directions(sums)[1], axes)
    nearest = (units @ axes.T).argmax(axis=1)
    order = np.argsort(nearest, kind="stable")
    angles = np.arccos(np.clip((units * axes[nearest]).sum(axis=1), -1, 1))
    spreads = np.zeros(count)
    np.maximum.at(spreads, nearest, angles)
    ends = np.cumsum(np.bincount(nearest, minlength=count))
    return Anchors(ids[order], labels[order], vectors[order], norms[order], ends, axes, spreads, low[order], high[order])


class BestScores:
    """The ``wanted`` best candidates of every anchor and band so far: higher scores first, ties by smaller id."""

    def __init__(self, anchors: Anchors, wanted: int):
        self.wanted, self.bands = wanted, anchors.low.shape[1]
        self.floor = anchors.low.copy()  # what a candidate must reach to count
        self.scores = np.full((anchors.low.size, wanted), -np.inf)  # anchor and band x place; -inf where there is none yet
        self.ids = np.zeros(self.scores.shape, np.int64)

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merges new candidates into the lists of their anchors and bands; no other list is touched."""
        changed, slots = np.unique(slots, return_inverse=True)
        own_slots, own_scores, own_ids = self._filled(changed)
        slots, scores, ids = (np.concatenate(pair) for pair in ((own_slots, slots), (own_scores, scores), (own_ids, ids)))
        order = np.lexsort((ids, -scores, slots))
        slots, scores, ids = slots[order], scores[order], ids[order]
        again = np.append(False, (np.diff(slots) == 0) & (np.diff(scores) == 0) & (np.diff(ids) == 0))  # repeated rows
        slots, scores, ids = slots[~again], scores[~again], ids[~again]
        places = np.arange(len(slots)) - np.searchsorted(slots, slots)
        kept = places < self.wanted
        at = changed[slots[kept]], places[kept]
        self.scores[at], self.ids[at] = scores[kept], ids[kept]
        floor = self.floor.reshape(-1)
        floor[changed] = np.maximum(floor[changed], self.scores[changed, -1])

    def _filled(self, lists: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores, ids = self.scores[lists], self.ids[lists]
        filled = scores > -np.inf
        return np.nonzero(filled)[0], scores[filled], ids[filled]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slot (anchor and band), score and id of all candidates in the lists."""
        return self._filled(slice(None))


def walk(anchors: Anchors, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, best: BestScores, same: bool) -> int:
    """Takes candidates of the anchors' own label (``same``) or of others into ``best``; returns the products computed."""
    width = min(vectors.shape[1], anchors.axes.shape[1])
    norms, units = _directions(vectors)
    computed, begin = 0, 0
    for axis, spread, end in zip(anchors.axes, anchors.spreads, anchors.ends):
        angles = np.arccos(np.clip(units[:, :width] @ axis[:width], -1, 1))
        bounds = norms * np.cos(np.maximum(angles - spread, 0)) + 1e-6 * norms  # the margin covers rounding
        order = np.argsort(-bounds)
        walking, begin = np.arange(begin, end), end
        for at in range(0, len(order), STEP):
            reach = bounds[order[at]] * anchors.norms[walking]
            walking = walking[reach >= best.floor[walking].min(axis=1)]
            if not len(walking):
                break
            some = order[at : at + STEP]
            computed += len(walking) * len(some)
            for part in np.array_split(walking, -(-len(walking) // STEP)):
                scores = products(anchors.vectors[part], vectors[some])
                fits = ((anchors.labels[part, None] == labels[some]) == same) & (anchors.ids[part, None] != ids[some])
                # Scores in single precision are below 2**24, so rounding limits beyond that changes no comparison.
                floor, high = best.floor[part].astype(scores.dtype), anchors.high[part].astype(scores.dtype)
                for band in range(best.bands):
                    inside = fits & (scores >= floor[:, band, None]) & (scores <= high[:, band, None])
                    if np.count_nonzero(inside) > 4 * best.wanted * len(part) and len(some) > best.wanted:
                        # Among many, only those that reach the last place wanted can stay.
                        last = np.partition(np.where(inside, scores, -np.inf), -best.wanted, axis=1)[:, -best.wanted, None]
                        inside &= scores >= last
                    row, column = np.divmod(np.flatnonzero(inside), len(some))
                    if len(row):
                        best.add(part[row] * best.bands + band, scores[row, column].astype(np.float64), ids[some][column])
    return computed


def _search(rows: DataFrame, anchors: Anchors, steps: int, wanted: int, same: bool) -> DataFrame:
    """(anchor_id, band, score, found_id, place): the best candidates in ``rows`` for every band of the anchors."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, waiting, size = shared.value, [], 0
        best = BestScores(anchors, wanted)

        def compare() -> None:
            table = pa.Table.from_batches(waiting).combine_chunks()
            good, vectors = quantise(table["vector"].combine_chunks(), steps)
            if len(good):
                walk(anchors, table["id"].to_numpy()[good], table["label"].to_numpy()[good], vectors, best, same)

        for batch in batches:
            for part in (batch.slice(i, LIST) for i in range(0, len(batch), LIST)):
                waiting.append(part)
                size += len(part)
                if size >= LIST:
                    compare()
                    waiting, size = [], 0
        if waiting:
            compare()
        slots, scores, ids = best.found()
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.ids[slots // best.bands]), pa.array((slots % best.bands).astype(np.int32)), pa.array(scores.astype(np.int64)), pa.array(ids)],
            names=["anchor_id", "band", "score", "found_id"],
        )

    found = rows.mapInArrow(run, "anchor_id long, band int, score long, found_id long").distinct()
    ranked = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "found_id")
    best = cut_lineage(found.withColumn("place", F.row_number().over(ranked)).filter(F.col("place") <= wanted))
    shared.destroy()
    return best


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    steps: int = 256,
) -> DataFrame:
    """Hard negatives for the anchors among ``rows``: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products of vectors whose components became floor(``steps`` * x).  An
    anchor's positives are the ``positives`` other rows of its label with the highest
    scores.  For each, the negatives are the ``negatives`` rows of other labels with the
    highest scores among those from ``least`` to ``most`` percent of the positive's.  Ties
    go to the smaller key.  Every anchor is compared with the whole table, in blocks.

    Rows without a key, label or vector, or with a component that is null or not finite,
    take no part.  Short vectors count as filled up with zeros.  Repeated rows count once;
    of anchors that repeat a key with different contents one is taken.  Scores are exact
    up to 2**53.
    """
    named = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    candidates = named.dropna(subset=["id", "label", "vector"])
    chosen = cut_lineage(candidates.filter("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    size = chosen.agg(F.sum(F.size("vector") * 8 + 64)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    candidates = candidates.drop("anchor")
    found = []
    for number in range(blocks):
        block = chosen.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).sort("id").toArrow().combine_chunks()
        if not len(block):
            continue
        good, vectors = quantise(block["vector"].combine_chunks(), steps)
        ids, labels = block["id"].to_numpy()[good], block["label"].to_numpy()[good]
        if not len(ids):
            continue
        everything = np.full((len(ids), 1), np.inf)
        near = _search(candidates, cluster_anchors(ids, labels, vectors, -everything, everything), steps, positives, True)
        known = near.select("anchor_id", "place", "score").toArrow()
        low, high = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        at = np.searchsorted(ids, known["anchor_id"].to_numpy()), known["place"].to_numpy() - 1
        low[at], high[at] = np.ceil(known["score"].to_numpy() * least / 100), np.floor(known["score"].to_numpy() * most / 100)
        hard = _search(candidates, cluster_anchors(ids, labels, vectors, low, high), steps, negatives, False)
        near = near.select("anchor_id", (F.col("place") - 1).alias("band"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
        found.append(hard.join(near, ["anchor_id", "band"]))
    if not found:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionAll, found).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
