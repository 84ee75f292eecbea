"""Vector codes: each part of a vector is stored as the number of the nearest entry in a codebook.

Codebooks are learned with Lloyd's algorithm over cover trees. Every block of vectors gets one tree for each part
position, built once. A node covers its points within a radius; points are kept in tree order with cumulative sums, so
a node's sum takes one subtraction. To assign a tree, distances are measured from node centres: entries farther than
the nearest one by more than twice the radius can't be nearest to any point below (triangle inequality). If one
entry is left, the whole subtree goes to it at once; otherwise its children are looked at, down to single points.

Components are whole numbers, so sums are exact and neither blocks nor the order of rows change a code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.negatives import finite
from shopflow.plans.workspace import shared_root

BLOCK_ROWS = 1024
BLOCK = "ids array<{id}>, labels array<{label}>, points array<long>, orders array<array<int>>, nodes array<array<int>>"


@dataclass
class CoverTree:
    """Points in tree order; ``nodes`` has one row for each node, the root first.

    A node covers the points ``start:end`` around the point ``centre``. Its children are the nodes
    ``child:last``; a node of equal points has none.
    """

    points: np.ndarray
    order: np.ndarray
    nodes: np.ndarray

    def __post_init__(self):
        self.start, self.end, self.centre, self.child, self.last = self.nodes.T
        self.centres = self.points[self.centre]
        # From the centre to the farthest point that the node covers.
        size = self.end - self.start
        first = np.cumsum(size) - size
        point = np.arange(size.sum()) + np.repeat(self.start - first, size)
        square = ((self.points[point] - np.repeat(self.centres, size, axis=0)) ** 2).sum(axis=1)
        self.radius = np.sqrt(np.maximum.reduceat(square, first))
        self.sums = np.concatenate([np.zeros((1, self.points.shape[1])), np.cumsum(self.points, axis=0)])


def build_tree(points: np.ndarray) -> CoverTree:
    """Cover tree of at least one point: children lie within half their parent's radius and apart from each other."""
    different, group = np.unique(points, axis=0, return_inverse=True)
    copies = np.bincount(group.ravel(), minlength=len(different))
    squares = (different**2).sum(axis=1)
    distance = np.sqrt(np.maximum(0, squares[:, None] + squares - 2 * different @ different.T))
    nodes, members, at = [[0, len(points), 0, 0, 0]], [(np.arange(len(different)), 0)], 0
    while at < len(nodes):
        left, centre = members[at]
        start = nodes[at][0]
        nodes[at][2] = centre
        if len(left) > 1:
            radius = distance[centre, left].max() / 2
            nodes[at][3] = len(nodes)
            while len(left):
                near = distance[centre, left] <= radius
                near |= left == centre
                below = left[near]
                end = start + copies[below].sum()
                nodes.append([start, end, 0, 0, 0])
                members.append((below, centre))
                left, start = left[~near], end
                centre = left[0] if len(left) else centre
            nodes[at][4] = len(nodes)
        at += 1
    table = np.array(nodes)
    # Single points stand in the order of their leaves, copies side by side.
    leaves = np.flatnonzero(table[:, 3] == 0)
    leaves = leaves[np.argsort(table[leaves, 0])]
    place = np.empty(len(different), np.int64)
    place[table[leaves, 2]] = table[leaves, 0]
    order = np.argsort(place[group.ravel()], kind="stable")
    table[:, 2] = place[table[:, 2]]
    return CoverTree(points[order], order, table)


def assign(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes that together cover every point once, and the nearest entry of each; ties go to the lower number."""
    squares = (entries**2).sum(axis=1)
    node, may = np.zeros(1, np.int64), np.ones((1, len(entries)), bool)
    done = []
    while len(node):
        centres = tree.centres[node]
        square = (centres**2).sum(axis=1)[:, None] + squares - 2 * centres @ entries.T
        square[~may] = np.inf
        nearest = square.argmin(axis=1)
        distance = np.sqrt(np.maximum(0, square))
        # A little more than twice the radius, so that rounding never rules out a tie.
        reach = distance[np.arange(len(node)), nearest] + 2 * tree.radius[node] * (1 + 1e-9) + 1e-6
        may &= distance <= reach[:, None]
        settled = (may.sum(axis=1) == 1) | (tree.child[node] == 0)
        done.append((node[settled], nearest[settled]))
        node, may = node[~settled], may[~settled]
        count = tree.last[node] - tree.child[node]
        first = np.repeat(tree.child[node] - np.cumsum(count) + count, count)
        node, may = first + np.arange(count.sum()), np.repeat(may, count, axis=0)
    return tuple(np.concatenate(x) for x in zip(*done, strict=True))


def _trees(block: dict, parts: int) -> Iterator[CoverTree]:
    """The trees of a stored block, one for each part position."""
    points = np.array(block["points"].values, float).reshape(len(block["ids"]), -1)
    for part, order, nodes in zip(np.split(points, parts, axis=1), block["orders"].values, block["nodes"].values, strict=True):
        at = np.array(order.values)
        yield CoverTree(part[at], at, np.array(nodes.values).reshape(-1, 5))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _lists(values: list) -> pa.Array:
    """One row that holds a list of whole-number lists."""
    return pa.array([[x.ravel().tolist() for x in values]], pa.list_(pa.list_(pa.int32())))


def plant_trees(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """Blocks of vectors with a cover tree for each part position, built where the rows lie."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                some = batch.slice(first, BLOCK_ROWS)
                flat = some.column("embedding").flatten().to_numpy(zero_copy_only=False)
                points = np.floor(flat.astype(float) * scale).reshape(len(some), -1)
                trees = [build_tree(part) for part in np.split(points, parts, axis=1)]
                whole = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (
                    some.column("vec_id"), some.column("label"), pa.array(points.ravel().astype(np.int64)))]
                yield pa.record_batch(
                    [*whole, _lists([t.order for t in trees]), _lists([t.nodes for t in trees])], ["ids", "labels", "points", "orders", "nodes"])

    types = {"id": vectors.schema["vec_id"].dataType.simpleString(), "label": vectors.schema["label"].dataType.simpleString()}
    return vectors.select("vec_id", "label", "embedding").mapInArrow(run, BLOCK.format(**types))


def refine(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round of Lloyd's algorithm: every entry becomes the mean of its points, rounded down; unused ones stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape), np.zeros(codebooks.shape[:2], np.int64)
        for block in _blocks(batches):
            for part, tree in enumerate(_trees(block, len(codebooks))):
                node, entry = assign(tree, codebooks[part])
                np.add.at(sums[part], entry, tree.sums[tree.end[node]] - tree.sums[tree.start[node]])
                np.add.at(counts[part], entry, tree.end[node] - tree.start[node])
        part, entry = np.nonzero(counts)
        place = np.arange(codebooks.shape[2])
        wide = [np.repeat(x, len(place)) for x in (part, entry, counts[part, entry])]
        columns = [wide[0], wide[1], np.tile(place, len(part)), wide[2], sums[part, entry].ravel().astype(np.int64)]
        yield pa.record_batch([pa.array(x) for x in columns], ["part", "entry", "place", "points", "total"])

    summed = blocks.mapInArrow(run, "part long, entry long, place long, points long, total long")
    # As many rows as all codebooks have components, however large the table is.
    means = summed.groupBy("part", "entry", "place").agg(F.sum("points").alias("points"), F.sum("total").alias("total")).collect()
    refined = codebooks.copy()
    for row in means:
        refined[row.part, row.entry, row.place] = row.total // row.points
    return refined


def encode_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """Code of every row of ``vectors`` (``vec_id, label, embedding``), with codebooks learned from all of them.

    Components are multiplied by ``scale`` and rounded down. Vectors are cut into ``parts`` equal parts. Each
    part position has a codebook of up to 256 ``entries``, which starts with the rows of the smallest ids. Returns

    - ``vec_id`` and ``code``: the number of the nearest entry for each part, as two hex digits each,
    - ``error``: the squared distance between vector and entries, and ``label_error``, its sum over all rows with
      the same label (nulls together),
    - ``codebooks_sha256``: digest of all entries' components, joined by commas.

    Vectors that are null, not finite, not of the most common length or not divisible into ``parts`` take no part. Rows
    with the same id each get a code; null ids count as largest. An empty table gives an empty result. Squared
    distances are exact up to 2**53.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    kept = vectors.where(finite(F.col("embedding")) & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    length = kept.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    kept = kept.where(F.size("embedding") == (length.n if length else 0))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    start = np.floor(np.array([row.embedding for row in first], float) * scale).reshape(len(first), length.n if length else parts)
    codebooks = np.stack(np.split(start, parts, axis=1))
    blocks = plant_trees(kept, parts, scale).checkpoint()
    for _ in range(rounds if length else 0):
        codebooks = refine(blocks, codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            codes, error = [], np.zeros(len(block["ids"]), np.int64)
            for part, tree in enumerate(_trees(block, parts)):
                node, entry = assign(tree, codebooks[part])
                in_order = np.argsort(tree.start[node])
                nearest = np.repeat(entry[in_order], (tree.end - tree.start)[node[in_order]])
                error[tree.order] += ((tree.points - codebooks[part][nearest]) ** 2).sum(axis=1).astype(np.int64)
                code = np.empty(len(nearest), np.uint8)
                code[tree.order] = nearest
                codes.append(code)
            texts = [row.tobytes().hex() for row in np.stack(codes, axis=1)]
            yield pa.record_batch([block["ids"].values, block["labels"].values, pa.array(texts), pa.array(error)], ["vec_id", "label", "code", "error"])

    types = {name: vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    coded = blocks.mapInArrow(run, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long").checkpoint()
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(int(x)) for x in codebooks.ravel()).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
