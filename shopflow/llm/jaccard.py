"""Near-duplicate groups: an exact similarity join on word shingles with a count-vector R-tree.

Two texts are linked when their shingle sets have a Jaccard similarity of at least a given percentage.
No link between different texts is lost:

1. Texts with equal sets become one node.
2. Hashed shingles fall into groups. Linked sets differ in few shingles, so with more groups than
   that, some groups hold the same shingles in both. Each node is sent to the hashes of its fullest
   groups; nodes that meet there form candidate clusters. Common passages can chain unrelated texts
   into large clusters; their nodes meet again by their rarest groups, which takes these apart.
3. In each cluster, the shingle counts by group make a node a point. An R-tree over the points bounds
   the overlap of two sets by the summed minima of their counts, and the sets of surviving pairs are
   compared. Nodes already known to be linked indirectly need no comparison, so a group of n copies
   takes about n comparisons, not their square.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.components import connected
from shopflow.llm.membership import Members
from shopflow.llm.words import mix, shingle_hashes, words
from shopflow.plans.workspace import shared_root

BLOCK_NODES = 4096
DIMENSIONS = 32
FANOUT = 32
# Largest set size of each size band; the number of bands is a power of two.
TOPS = [4 * 3**k // 2**k for k in range(64)]
POINTS_A_BATCH = 1 << 18
NONE = np.zeros(0, np.uint64)


def text_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z lower-cased; empty without words."""
    for chunk in words(column, lower=True):
        shingles = shingle_hashes(chunk.hashes, size)
        for a, b in zip(chunk.rows[:-1], chunk.rows[1:], strict=True):
            if b - a >= size:
                yield np.unique(shingles[a : b - size + 1])
            else:
                yield shingle_hashes(chunk.hashes[a:b], size) if b > a else NONE


def set_node(shingles: np.ndarray) -> int:
    """One number for a shingle set, the same for equal sets."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def differing(top: int, percent: int) -> int:
    """In how many shingles two linked sets of at most ``top`` shingles can differ."""
    return 2 * top * (100 - percent) // (100 + percent)


def left_out(top: int, percent: int) -> int:
    """How many groups a set of the size band up to ``top`` may leave out, half as many as can differ."""
    return (differing(top, percent) + 1) // 2


def shingle_groups(shingles: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Size band, group sizes and group hashes of a set, for its own band and those where a larger partner could be.

    The low bits of a hash hold the band. Linked sets differ in at most ``differing`` shingles and
    so in at most as many groups; at least ``left_out + 1`` groups are the same in both. If each set
    leaves out its ``left_out`` last groups, in any order that depends on the groups alone, the first
    of the common ones stays in both.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))])
    for number in range(bisect_left(TOPS, len(shingles)), bisect_left(TOPS, len(shingles) * 100 // percent) + 1):
        most = differing(TOPS[number], percent)
        if most:
            groups = most + 1 + left_out(TOPS[number], percent)
            group = ((shingles >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
            cuts = np.searchsorted(group, np.arange(groups + 1, dtype=np.uint64))
            hashes = mix(sums[cuts[1:]] - sums[cuts[:-1]] + np.arange(groups, dtype=np.uint64) + np.uint64(number << 32))
            yield number, np.diff(cuts), hashes & ~np.uint64(len(TOPS) - 1) | np.uint64(number)


def fullest_groups(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Group hashes of which any two different sets with the given similarity have one in common."""
    return np.concatenate([NONE, *(hashes[np.lexsort((hashes, sizes))[left_out(TOPS[number], percent):]]
                                   for number, sizes, hashes in shingle_groups(shingles, percent))])


def all_groups(shingles: np.ndarray, percent: int) -> np.ndarray:
    """All group hashes of a set."""
    return np.concatenate([NONE, *(hashes for _, _, hashes in shingle_groups(shingles, percent))])


class CountTree:
    """A packed R-tree over count vectors, for finding sets that may overlap enough with a given one."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int):
        self.percent, self.points, self.sizes = percent, points, sizes
        order = np.lexsort((*points[:, :4].T, sizes))
        self.open = np.ones(len(sizes), bool)
        self.leaves = [order[i : i + FANOUT] for i in range(0, len(order), FANOUT)]
        self.levels = [(np.array([points[leaf].max(0) for leaf in self.leaves]), np.array([sizes[leaf].min() for leaf in self.leaves]))]
        while len(self.levels[-1][1]) > FANOUT:
            tops, least = self.levels[-1]
            cuts = np.arange(0, len(least), FANOUT)
            self.levels.append((np.maximum.reduceat(tops, cuts), np.minimum.reduceat(least, cuts)))

    def _enough(self, point: np.ndarray, size: int, tops: np.ndarray, least: np.ndarray) -> np.ndarray:
        bound = np.minimum(tops, point).sum(1)
        return (100 + self.percent) * bound >= self.percent * (size + least)

    def search(self, i: int) -> np.ndarray:
        """Open points whose summed coordinate minima with point i allow the similarity."""
        boxes = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            tops, least = self.levels[depth]
            boxes = boxes[self._enough(self.points[i], self.sizes[i], tops[boxes], least[boxes])]
            if depth:
                boxes = np.concatenate([np.arange(b * FANOUT, min((b + 1) * FANOUT, len(self.levels[depth - 1][1]))) for b in boxes] or [boxes])
        if not len(boxes):
            return boxes
        near = np.concatenate([self.leaves[b] for b in boxes])
        near = near[self.open[near]]
        return near[self._enough(self.points[i], self.sizes[i], self.points[near], self.sizes[near])]

    def close(self, i: np.ndarray | int) -> None:
        """Leave points out of later searches, and leaves without open points too."""
        self.open[i] = False


def linked(sets: list[np.ndarray], known: np.ndarray, percent: int) -> np.ndarray:
    """Label of the component of each set, the smallest ``known`` label in it; sets with equal known labels are linked."""
    sizes = np.array([len(s) for s in sets])
    points = np.array([np.bincount((s >> 27).astype(np.int64), minlength=DIMENSIONS) for s in sets], np.int32)
    tree = CountTree(points, sizes, percent)
    order = np.argsort(known, kind="stable")
    groups = {int(known[g[0]]): g for g in np.split(order, np.flatnonzero(np.diff(known[order])) + 1)}
    labels = known.copy()
    left = len(sets)
    for label, members in groups.items():
        if not tree.open[members[0]]:
            continue
        waiting = list(members)
        tree.close(members)
        left -= len(members)
        while waiting and left:
            i = waiting.pop()
            for j in tree.search(i):
                if tree.open[j]:
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                        joined = groups[int(known[j])]
                        labels[joined] = label
                        tree.close(joined)
                        left -= len(joined)
                        waiting.extend(joined)
    return labels


def _connect_blocks(placed: DataFrame, percent: int) -> DataFrame:
    """``node, label, joined`` for the rows (``block, node, label, shingles``) of each block."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        sets = [np.frombuffer(s, np.uint32) for s in rows["shingles"]]
        return pd.DataFrame({"node": rows["node"], "label": rows["label"], "joined": linked(sets, rows["label"].to_numpy(), percent)})

    return placed.groupBy("block").applyInPandas(run, "node long, label long, joined long")


def _with_nodes(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, node`` of every row; the node is null without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_node(s) if len(s) else None) for s in text_sets(batch.column(1), size)]
            counts, nodes = zip(*found, strict=True) if found else ((), ())
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64())], ["doc_id", "n_shingles", "node"])

    schema = docs.select("doc_id", F.lit(0).cast("long").alias("n_shingles"), F.lit(None).cast("long").alias("node")).schema
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _sent_groups(docs: DataFrame, size: int, groups: Callable[[np.ndarray], np.ndarray], wanted: Members | None = None) -> DataFrame:
    """``point, node``: the group hashes that each set, or each that may be wanted, is sent to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, points, waiting = [], [], 0
        for batch in batches:
            for shingles in text_sets(batch.column(0), size):
                node = np.array([set_node(shingles)], np.int64) if len(shingles) else NONE
                if len(node) and (wanted is None or wanted.may_hold(node)[0]):
                    points.append(groups(shingles))
                    nodes.append(np.repeat(node, len(points[-1])))
                    waiting += len(points[-1])
                if waiting > POINTS_A_BATCH:
                    yield pa.record_batch([pa.array(np.concatenate(points).view(np.int64)), pa.array(np.concatenate(nodes))], ["point", "node"])
                    nodes, points, waiting = [], [], 0
        if waiting:
            yield pa.record_batch([pa.array(np.concatenate(points).view(np.int64)), pa.array(np.concatenate(nodes))], ["point", "node"])

    return docs.select("text").mapInArrow(run, "point long, node long")


def _meetings(sent: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all nodes with a point in common."""
    least = F.min("node").over(Window.partitionBy("point"))
    return sent.select(F.col("node").alias("a"), least.alias("b")).where("a <> b").distinct()


def _candidate_edges(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) that connect all nodes that may be linked, found by the fullest groups."""
    return _meetings(_sent_groups(docs, size, lambda shingles: fullest_groups(shingles, percent)))


def _rare_edges(docs: DataFrame, size: int, percent: int, wanted: Members) -> DataFrame:
    """The same for the nodes that may be wanted, found by the rarest groups.

    Texts that only share a common passage have some groups in common, but fewer than they may leave
    out. This takes more rows for each node than the fullest groups, and leaves far fewer pairs.
    """
    # One shuffle by point serves the removal of copies and the window.
    sent = _sent_groups(docs, size, lambda shingles: all_groups(shingles, percent), wanted).repartition("point").distinct()
    shared = sent.withColumn("nodes", F.count("*").over(Window.partitionBy("point"))).where("nodes > 1")
    band = F.col("point").bitwiseAND(len(TOPS) - 1)
    commonest = Window.partitionBy("node", "band").orderBy(F.desc("nodes"), "point")
    spare = F.element_at(F.array(*(F.lit(left_out(top, percent)) for top in TOPS)), (F.col("band") + 1).cast("int"))
    kept = shared.withColumn("band", band).withColumn("place", F.row_number().over(commonest)).where(F.col("place") > spare)
    return _meetings(kept.select("point", "node"))


def _clusters(edges: DataFrame) -> tuple[DataFrame, int, int]:
    """``node, cluster, nodes`` (the cluster's size), the number of rows and the largest size."""
    clusters = connected(edges).withColumnRenamed("root", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("nodes"))
    total, largest = sizes.agg(F.sum("nodes"), F.max("nodes")).first()
    return clusters.join(sizes, "cluster"), total or 0, largest or 0


def _node_sets(docs: DataFrame, size: int, wanted: Members) -> DataFrame:
    """``node, shingles``: each set that may be wanted, as sorted 32-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(set_node(s), s) for s in text_sets(batch.column(0), size) if len(s)]
            nodes = np.array([node for node, _ in found], np.int64)
            keep = wanted.may_hold(nodes)
            content = [np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for (_, s), k in zip(found, keep, strict=True) if k]
            yield pa.record_batch([pa.array(nodes[keep]), pa.array(content, pa.binary())], ["node", "shingles"])

    return docs.select("text").mapInArrow(run, "node long, shingles binary")


def _links(docs: DataFrame, size: int, percent: int, block_nodes: int) -> DataFrame:
    """``node, root`` for nodes that are linked with others."""
    clusters, total, largest = _clusters(_candidate_edges(docs, size, percent))
    if largest > block_nodes:
        crowded = Members(clusters.where(F.col("nodes") > block_nodes), "node")
        others = clusters.where(F.col("nodes") <= block_nodes).select(F.col("node").alias("a"), F.col("cluster").alias("b"))
        clusters, total, largest = _clusters(others.union(_rare_edges(docs, size, percent, crowded)))
    bins = 1 + total * 4 // block_nodes
    parts = F.ceil(F.col("nodes") / block_nodes).cast("long")
    # Small clusters share a block. A large one is cut into parts, each with the cluster's first node.
    part = F.when(F.col("node") == F.col("cluster"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("node"), parts)))
    sets = _node_sets(docs, size, Members(clusters, "node")).join(clusters, "node").dropDuplicates(["node"])
    placed = sets.withColumn("part", F.explode(part)).withColumn(
        "block", F.when(parts == 1, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.xxhash64("cluster", "part")))
    if largest <= block_nodes:
        linked_nodes = _connect_blocks(placed.withColumn("label", F.col("node")), percent)
        return linked_nodes.select("node", F.col("joined").alias("root"))

    placed = placed.checkpoint()
    first = _connect_blocks(placed.withColumn("label", F.col("node")), percent)
    roots = connected(first.select(F.col("node").alias("a"), F.col("joined").alias("b"))).checkpoint()
    # Labels are worked out without the sets, which follow once for the blocks that need another look.
    split = placed.where(parts > 1).drop("shingles").join(roots, "node", "left").withColumn("label", F.coalesce("root", "node")).drop("root")
    # What the first node's component lacks may still be linked with any part of the cluster.
    main = split.where("node = cluster").select("cluster", F.col("label").alias("main")).distinct()
    loose = split.join(main, "cluster").where("label <> main").drop("main")
    # These sets are cut into groups as well, and each group meets each part in a block of its own. With as many
    # groups as parts, a group lies in the part of its number, so that each two parts need to meet only once.
    groups = loose.groupBy("cluster").agg(F.least(F.ceil(F.count("*") / block_nodes), F.first(parts)).cast("long").alias("groups"))
    group = F.pmod(F.xxhash64("node"), F.col("groups"))
    met = split.join(groups, "cluster").withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)))
    sent = loose.join(groups, "cluster").withColumn("group", group).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    even = F.col("groups") == parts
    block = F.when(even, F.xxhash64("cluster", F.least("part", "group"), F.greatest("part", "group"))).otherwise(F.xxhash64("cluster", "part", "group"))
    again = met.unionByName(sent.select(*met.columns)).where(~(even & (F.col("part") == F.col("group")))).select(block.alias("block"), "node", "label").distinct()
    second = _connect_blocks(again.join(placed.select("node", "shingles").dropDuplicates(["node"]), "node"), percent)
    edges = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(second.select("label", "joined"))
    return connected(edges)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """Groups of documents whose word shingles are alike, one row for each row of ``docs``.

    Shingles are runs of ``size`` words, A-Z lower-cased; a shorter text is one shingle. Returns
    ``doc_id, n_shingles, component_id`` (the smallest id that links lead to) and ``group``, a number
    that the members share. Null and empty texts have no group and are their own component. Repeated
    rows and ids are linked like other equal texts; rows without id take part, but name no component
    unless all its rows lack one, where it is null. No task compares more than about twice ``block_nodes`` sets.
    """
    shared_root(docs.sparkSession)
    nodes = _with_nodes(docs, size).checkpoint()
    links = _links(docs, size, percent, block_nodes)
    grouped = nodes.join(links, "node", "left").withColumn("group", F.coalesce("root", "node"))
    grouped = grouped.select("doc_id", "n_shingles", "group").checkpoint()
    smallest = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"), "group")


def one_per_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the one with the smallest id stays.

    All columns are unchanged. Texts without words are no duplicates and stay. A group without any id
    keeps one of its texts, and a repeated row stays once.
    """
    key = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), size, percent).where("group IS NOT NULL")
    rows = groups.groupBy(F.col("doc_id").alias("__key")).agg(F.first(F.expr("doc_id = component_id")).alias("stays"), F.count("*").alias("rows"))
    # Most rows stay and are no repeats, so only the others and a few false hits go through the join.
    changed = rows.where("NOT stays OR rows > 1").withColumn("hash", F.xxhash64("__key")).checkpoint()
    has_words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(0)) > 0
    keyed = docs.withColumn("__key", key).withColumn("__maybe", has_words & Members(changed, "hash").column(F.xxhash64("__key")))
    suspects = keyed.where("__maybe").join(changed.where("NOT stays").select("__key"), "__key", "left_anti").dropDuplicates(["__key"])
    return keyed.where("NOT __maybe").select(*docs.columns).union(suspects.select(*docs.columns))
