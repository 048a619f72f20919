"""Near-duplicate groups by a chosen-path set similarity join.

Every text becomes its set of word shingles and a sketch of minwise shingles.  Several
independent trees deal the texts into nodes: a tree's root branches by one minwise shingle,
and a node that is too large to compare branches again, each text following the minwise
shingles that the node's path selects.  Similar texts choose the same path in some tree
almost surely.  Small nodes are compared exhaustively on sketches, which leaves groups of
possible matches; those are then decided on the full sets.  Texts of nodes that stay large on
every path, and of groups whose sets are too long for one task, are compared on full sets with
the most central of them, and whatever those leave outside the main group with all.  Groups
are joined up by their confirmed links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parishflow.llm.shingles import mix, shingle_sets
from parishflow.session import cut_lineage, scratch_path

# Minwise shingles per sketch, and independent trees.  A link of similarity s is missed by
# all roots with probability (1 - s) ** TREES: below 1e-7 for 0.75.
SKETCH, TREES = 64, 12
# Texts of a node that are compared with each other; larger nodes branch.
NODE_TEXTS = 2_000
# Tasks that may share the texts of one node while its size is looked up.
PARTS = 64
# Bytes of shingle sets that one task compares with each other; groups with more are compared in blocks.
GROUP_BYTES = 64 << 20
# Minwise shingles that a text follows from a large node, and how often a path may branch.
BRANCHES, DEPTH = 2, 6
# Central texts of a cluster that never gets small, which are compared with all of it first.
PIVOTS = 64
# Bytes of shingle sets that every worker holds at a time to compare a cluster's texts with.
BLOCK_BYTES = 32 << 20
# Sketch agreement from which a pair may be similar: 4.6 standard deviations below 0.75.
POSSIBLE = 0.5
FACTORS = np.random.default_rng(71).integers(1, 2**63, SKETCH, dtype=np.uint64) | np.uint64(1)

SIGNED = "doc_id long, n_shingles long, digest binary, sketch binary, roots array<long>"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document the size and digest of its shingle set, its sketch and the tree nodes it starts in."""
    trees = np.arange(1, TREES + 1, dtype=np.uint64) << np.uint64(32)
    for batch in batches:
        for part in (batch.slice(i, 1_000) for i in range(0, len(batch), 1_000)):
            sets = list(shingle_sets(part.column(1).to_pylist()))
            sizes = np.array([len(s) for s in sets], np.int64)
            sketches = np.zeros((len(sets), SKETCH), np.uint32)
            full = np.flatnonzero(sizes)
            if len(full):
                values, begins = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
                for place, factor in enumerate(FACTORS):
                    sketches[full, place] = np.minimum.reduceat((values * factor >> np.uint64(32)).astype(np.uint32), begins)
            roots = mix(sketches[:, :TREES] | trees).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(sizes),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([sketch.tobytes() for sketch in sketches], pa.binary()),
                    pa.array(roots.tolist(), pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "digest", "sketch", "roots"],
            )


def _branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The child nodes that the texts of large nodes go on to."""
    turns = np.arange(1, BRANCHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        nodes = batch.column("node").to_numpy().view(np.uint64)
        sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint32).reshape(-1, SKETCH)
        paths = mix(nodes[:, None] ^ turns)
        chosen = np.take_along_axis(sketches, (paths % np.uint64(SKETCH)).astype(np.int64), axis=1)
        children = mix(paths ^ chosen).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(children.ravel()), pa.array(np.repeat(batch.column("doc_id").to_numpy(), BRANCHES))], names=["node", "doc_id"]
        )


def _choose_paths(texts: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """(node, doc_id) for all nodes small enough to compare that hold two texts or more, and
    (first, doc_id) for those that no path makes small, first being a node's smallest doc_id."""
    members = texts.select(F.explode("roots").alias("node"), "doc_id")
    small = []
    for depth in range(DEPTH + 1):
        # A node's size goes to every part that holds some of its texts, so a node with most texts is not one task.
        dealt = members.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
        sizes = dealt.groupBy("node").agg(
            F.count("*").alias("texts"), F.min("doc_id").alias("first"), F.bit_or(F.expr("shiftleft(1L, part)")).alias("parts")
        )
        held = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.getbit("parts", part) == 1)
        sizes = sizes.filter("texts > 1").select("node", "texts", "first", F.explode(held).alias("part"))
        sized = cut_lineage(dealt.join(sizes, ["node", "part"]).drop("part"))
        small.append(sized.filter(F.col("texts") <= NODE_TEXTS).select("node", "doc_id"))
        large = sized.filter(F.col("texts") > NODE_TEXTS)
        if large.isEmpty():
            return reduce(DataFrame.unionAll, small), None
        if depth < DEPTH:
            members = large.join(texts.select("doc_id", "sketch"), "doc_id").select("node", "doc_id", "sketch").mapInArrow(_branch, "node long, doc_id long")
    return reduce(DataFrame.unionAll, small), large.select("first", "doc_id")


def connected(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[list[int]]:
    """Groups of 0..count-1 that links connect; ``linked(i, others)`` tells which others i has a link to.

    Whoever is reached is never compared again as a partner, so tight groups cost little.
    """
    groups, rest = [], np.arange(count)
    while len(rest):
        queue, rest, group = [int(rest[0])], rest[1:], []
        while queue:
            group.append(queue.pop())
            if len(rest):
                hits = linked(group[-1], rest)
                queue.extend(rest[hits].tolist())
                rest = rest[~hits]
        groups.append(group)
    return groups


def _by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of equal first column from batches sorted by it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for begin, end in zip(cuts, cuts[1:]):
            if begin < end:
                if waiting and waiting[-1].column(0)[0].as_py() != keys[begin]:
                    yield pa.Table.from_batches(waiting)
                    waiting = []
                waiting.append(batch.slice(begin, end - begin))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _possible_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of a node's texts that sketches connect, named by their members so that trees which agree name them alike."""
    for node in _by_key(batches):
        ids, sizes = node["doc_id"].to_numpy(), node["n_shingles"].to_numpy()
        sketches = np.frombuffer(b"".join(node["sketch"].to_pylist()), np.uint32).reshape(-1, SKETCH)
        for group in connected(len(ids), lambda i, rest: (sketches[rest] == sketches[i]).mean(axis=1) >= POSSIBLE):
            members = np.unique(ids[group])
            if len(members) > 1:
                name = int.from_bytes(hashlib.blake2b(members.tobytes(), digest_size=8).digest(), "little", signed=True)
                long = bool(8 * sizes[group].sum() > GROUP_BYTES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(members), pa.int64()), pa.array(members), pa.array([members[0]] * len(members)), pa.array([long] * len(members))],
                    names=["group", "doc_id", "first", "long"],
                )


def _add_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and group, with the text's full shingle set."""
    for batch in batches:
        for doc_id, groups, shingles in zip(batch.column("doc_id").to_pylist(), batch.column("groups").to_pylist(), shingle_sets(batch.column("text").to_pylist())):
            yield pa.RecordBatch.from_arrays(
                [pa.array(groups, pa.int64()), pa.array([doc_id] * len(groups), pa.int64()), pa.array([shingles.tobytes()] * len(groups), pa.binary())],
                names=["group", "doc_id", "shingles"],
            )


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links (doc_id, smallest doc_id connected to it) among the texts of each group, decided on full sets."""
        for table in _by_key(batches):
            ids = table["doc_id"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
            sizes = np.array([len(s) for s in sets])
            names, numbered = np.unique(np.concatenate(sets), return_inverse=True)
            sets = np.split(numbered, np.cumsum(sizes)[:-1])
            mark = np.zeros(len(names), bool)

            def linked(i: int, rest: np.ndarray) -> np.ndarray:
                mark[sets[i]] = True
                shared = np.add.reduceat(mark[np.concatenate([sets[j] for j in rest])], np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
                mark[sets[i]] = False
                return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)

            groups = [ids[group] for group in connected(len(ids), linked) if len(group) > 1]
            if groups:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(groups)), pa.array(np.concatenate([np.full(len(g), g.min()) for g in groups]))], names=["a", "b"]
                )

    return run


def components(links: DataFrame) -> DataFrame:
    """(a, b) for every node a of ``links`` (long columns a, b) with b the smallest node connected to it, unless that is a.

    Alternates between hanging all larger neighbours and all smaller neighbours of a node
    under its smallest one, until every group is a star.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least"))

    links, before = cut_lineage(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links
        before = state
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = smallest(both).select("a", F.least("a", "least").alias("least"))
        up = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = up.join(smallest(up), "a")
        links = cut_lineage(
            down.select("a", F.col("least").alias("b"))
            .unionAll(down.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct()
        )


def _add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cluster, doc_id, shingles) for every text with words."""
    for batch in batches:
        for cluster, doc_id, shingles in zip(batch.column("cluster"), batch.column("doc_id"), shingle_sets(batch.column("text").to_pylist())):
            if len(shingles):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([cluster.as_py()]), pa.array([doc_id.as_py()]), pa.array([shingles.tobytes()], pa.binary())], names=["cluster", "doc_id", "shingles"]
                )


def _links_with(every: DataFrame, some: DataFrame, percent: int) -> DataFrame | None:
    """Links (a, b) between ``every`` text and ``some`` of its cluster: not all pairs, but enough to connect whatever is linked.

    A linked text has at least ``percent`` of a text's shingles, hence one of the rarest
    that remain when all but that share is set aside.  Only texts that hold such a shingle
    are compared, so passages that many unlinked texts share cost little.
    """
    spark = every.sparkSession
    blocks = -(-(some.agg(F.sum(F.length("shingles"))).first()[0] or 0) // BLOCK_BYTES)
    found = []
    for number in range(blocks):
        block = some.filter(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)) == number).toArrow().sort_by("cluster")
        if not len(block):
            continue
        sizes = np.array([len(s) // 8 for s in block["shingles"].to_pylist()])
        names, numbered = np.unique(np.frombuffer(b"".join(block["shingles"].to_pylist()), np.uint64), return_inverse=True)
        holders = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[np.argsort(numbered, kind="stable")]
        shared = spark.sparkContext.broadcast(
            (block["cluster"].to_numpy(), block["doc_id"].to_numpy(), sizes, names, numbered.astype(np.int32), holders, np.bincount(numbered))
        )

        def compare(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            clusters, ids, sizes, names, numbered, holders, counts = shared.value
            begins, held = np.append(0, np.cumsum(sizes)), np.append(0, np.cumsum(counts))
            mark, joined = np.zeros(len(names), bool), np.arange(len(ids))  # joined: texts of the block that this task has connected
            for batch in batches:
                links = []
                for cluster, doc_id, shingles in zip(*(batch.column(name).to_pylist() for name in ("cluster", "doc_id", "shingles"))):
                    first, last = np.searchsorted(clusters, [cluster, cluster + 1])
                    if first == last:
                        continue
                    mine = np.frombuffer(shingles, np.uint64)
                    places = np.minimum(np.searchsorted(names, mine), len(names) - 1)
                    places = places[names[places] == mine]
                    spare = len(places) - -(-percent * len(mine) // 100)
                    if spare < 0:
                        continue
                    rarest = places[np.argsort(counts[places], kind="stable")[: spare + 1]]
                    others = np.unique(np.concatenate([holders[held[place] : held[place + 1]] for place in rarest]))
                    others = others[(others >= first) & (others < last)]
                    if not len(others):
                        continue
                    mark[places] = True
                    theirs = mark[np.concatenate([numbered[begins[other] : begins[other + 1]] for other in others])]
                    common = np.add.reduceat(theirs, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
                    mark[places] = False
                    hits = others[100 * common >= percent * (len(mine) + sizes[others] - common)]
                    groups = np.unique(joined[hits])
                    links += [(doc_id, other) for other in ids[groups].tolist() if other != doc_id]
                    if len(groups) > 1:
                        joined[np.isin(joined, groups)] = groups[0]
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)], names=["a", "b"])

        found.append(cut_lineage(every.mapInArrow(compare, "a long, b long")))
        shared.destroy()
    return reduce(DataFrame.unionAll, found) if found else None


def _connect_large(rows: DataFrame, large: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """``found`` (as ``components`` returns it) joined up by all links among texts that share a large node or long group.

    Nodes with texts in common form a cluster.  Its central texts lie on the most large
    nodes; they usually connect most of it.  A link is still unknown only if one of its
    texts is outside the cluster's largest group, so those are compared with all.
    """
    clusters = components(large.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))).toDF("doc_id", "cluster")
    texts = large.groupBy("doc_id").agg(F.count("*").alias("nodes")).join(clusters, "doc_id", "left")
    texts = cut_lineage(texts.select("doc_id", "nodes", F.coalesce("cluster", "doc_id").alias("cluster")))
    sets = cut_lineage(rows.join(texts, "doc_id").select("cluster", "doc_id", "text").mapInArrow(_add_shingles, "cluster long, doc_id long, shingles binary"))

    def connect(found: DataFrame, some: DataFrame) -> DataFrame:
        links = _links_with(sets, sets.join(some, "doc_id", "left_semi"), percent)
        return found if links is None else components(found.unionAll(links))

    central = texts.groupBy("cluster", F.pmod(F.xxhash64("doc_id"), F.lit(PIVOTS))).agg(F.max_by("doc_id", "nodes").alias("doc_id"))
    found = connect(found, central)
    grouped = texts.join(found.toDF("doc_id", "component"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    largest = grouped.groupBy("cluster", "component").count().groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    outside = grouped.join(F.broadcast(largest), "cluster").filter("component != largest")  # clusters are large, hence few
    return connect(found, cut_lineage(outside.select("doc_id")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Every row of ``docs`` with its near-duplicate group: key, n_shingles, component_id, kept.

    Texts are linked when their sets of five-word shingles (A-Z lower-cased, split at ASCII
    white space) have a Jaccard similarity of ``percent`` / 100 or more.  component_id is
    the smallest key that links lead to, the row's own included; that row is kept.  Texts
    without words, or null, are linked with nothing.  Rows that repeat a key count as one
    document with the links of all of them.  A null key joins its copies' group, and is
    kept only if there is none.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "near-duplicates")
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    rows.mapInArrow(_sign, SIGNED).write.parquet(path)
    signed = spark.read.schema(SIGNED).parquet(path)

    # Equal sets are one class; only its smallest key takes part in the search.
    classes = signed.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    texts = signed.join(classes.filter("first is not null").withColumnRenamed("first", "doc_id"), ["digest", "doc_id"]).dropDuplicates(["digest", "doc_id"]).select("doc_id", "n_shingles", "sketch", "roots")
    small, large = _choose_paths(texts)
    nodes = small.join(texts.drop("roots"), "doc_id").select("node", "doc_id", "n_shingles", "sketch")
    possible = nodes.repartition("node").sortWithinPartitions("node").mapInArrow(_possible_groups, "group long, doc_id long, first long, long boolean")
    groups = cut_lineage(possible.distinct())
    long = groups.filter("long").select("first", "doc_id")
    if not long.isEmpty():
        large = long if large is None else large.unionAll(long)
    wanted = groups.filter("not long").groupBy("doc_id").agg(F.collect_list("group").alias("groups"))
    sets = rows.join(wanted, "doc_id").select("doc_id", "text", "groups").mapInArrow(_add_sets, "group long, doc_id long, shingles binary")
    links = sets.repartition("group").sortWithinPartitions("group").mapInArrow(_confirm(percent), "a long, b long")

    # An id that repeats with different texts joins the classes of all of them.
    repeated = signed.filter("n_shingles > 0 and doc_id is not null").groupBy("doc_id").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).filter("a != b")
    firsts = signed.join(repeated.select("doc_id"), "doc_id").join(classes, "digest").select("doc_id", "first")
    linked = components(links.unionAll(firsts.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    if large is not None:
        linked = _connect_large(rows, large, linked, percent)
    found = classes.join(linked, F.col("first") == F.col("a"), "left")
    found = found.select("digest", F.coalesce("b", "first").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles", "digest").join(found, "digest", "left").select(
        F.col("doc_id").alias(key), "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
