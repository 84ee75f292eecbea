"""Hard negatives: rows of another label that are nearly as close to an anchor as a row of its own label.

Both the positives and the negatives of an anchor are its largest inner products within bounds. They are found
by coordinate pruning (after LEMP, Teflioudi et al., 2015): rows fall into buckets of similar length, longest first,
and each bucket lists them sorted along every coordinate. What an anchor has found so far bounds the angle that a
better row can have with it. That leaves a range of values along the anchor's few largest coordinates. Only rows
inside all of these ranges are scored, and a bucket whose rows are too short is left out.

Rows and anchors meet in blocks of bounded size, so no task grows with the table. The work does: every anchor asks
every block, unless lengths or ranges rule its rows out. Vectors without any structure offer little to prune.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.plans.workspace import shared_root

BLOCK_ROWS = 8192
BLOCK_ANCHORS = 1024
BUCKET_ROWS = 1024
ANCHORS_AT_ONCE = 256
FOCUS = 3
NO_BOUND = 1 << 62
# Ranges are widened by this much, so that rounding never rules out a row at their edge.
SLACK = 1e-6


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def floored(vectors: pd.Series, scale: int) -> np.ndarray:
    return np.floor(np.stack(vectors).astype(float) * scale)


class Best:
    """The best rows found for each anchor and each of its bounds, and the least score that would still matter."""

    def __init__(self, low: np.ndarray, high: np.ndarray, count: int):
        self.low, self.high, self.count = low, high, count
        self.found = np.zeros((4, 0), np.int64)
        self.least = low.astype(float)

    def add(self, anchor: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        """Offer scored rows; ties go by the smaller id ``row``."""
        parts = [self.found]
        for slot in range(self.low.shape[1]):
            fits = (score >= self.least[anchor, slot]) & (score <= self.high[anchor, slot])
            parts.append(np.stack([anchor[fits], np.full(fits.sum(), slot), -score[fits].astype(np.int64), row[fits]]))
        found = np.concatenate(parts, axis=1)
        found = found[:, np.lexsort(found[::-1])]
        group = found[0] * self.low.shape[1] + found[1]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        last = found[:, place == self.count - 1]
        self.least[last[0], last[1]] = -last[2]
        self.found = found[:, place < self.count]


class Bucket:
    """Rows of similar length, listed along each coordinate in the order of their values."""

    def __init__(self, rows: np.ndarray, lengths: np.ndarray):
        self.rows, self.longest = rows, lengths.max()
        self.unit = rows / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.values = np.take_along_axis(self.unit, self.order, axis=0)

    def scores(self, anchors: np.ndarray, lengths: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of every pair that may reach the anchor's ``least`` score."""
        bounded = least > 0
        cosine = np.where(bounded, least / np.maximum(lengths * self.longest, 1e-300), -1)
        asking = np.flatnonzero(cosine <= 1 + SLACK)
        angle = np.arccos(np.clip(cosine[asking], -1, 1))[:, None]
        unit = anchors[asking] / np.maximum(lengths[asking], 1e-300)[:, None]
        focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
        own = np.arccos(np.clip(np.take_along_axis(unit, focus, axis=1), -1, 1))
        low, high = np.cos(np.minimum(np.pi, own + angle)) - SLACK, np.cos(np.maximum(0, own - angle)) + SLACK
        low[~bounded[asking]], high[~bounded[asking]] = -2, 2
        first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for k in np.unique(focus):
            at = focus == k
            first[at] = np.searchsorted(self.values[:, k], low[at], "left")
            last[at] = np.searchsorted(self.values[:, k], high[at], "right")
        narrowest = np.argmin(last - first, axis=1)
        feasible = np.take_along_axis(last - first, narrowest[:, None], axis=1)[:, 0]
        # Where the ranges rule out little, one matrix product is faster than picking rows.
        wide = np.flatnonzero(feasible > len(self.rows) // 4)
        products = anchors[asking[wide]] @ self.rows.T
        anchor, row = np.nonzero(products >= least[asking[wide], None])
        parts = [(asking[wide[anchor]], row, products[anchor, row])]
        for i in np.flatnonzero((feasible > 0) & (feasible <= len(self.rows) // 4)):
            j = narrowest[i]
            row = self.order[first[i, j] : last[i, j], focus[i, j]]
            inside = self.unit[row][:, focus[i]]
            row = row[((low[i] <= inside) & (inside <= high[i])).all(axis=1)]
            score = self.rows[row] @ anchors[asking[i]]
            good = score >= least[asking[i]]
            parts.append((np.full(good.sum(), asking[i]), row[good], score[good]))
        anchor, row, score = (np.concatenate(x) for x in zip(*parts, strict=True))
        return anchor, row, score


def search_block(anchors: pd.DataFrame, rows: pd.DataFrame, count: int, same_label: bool, scale: int) -> pd.DataFrame:
    """The best ``count`` rows of a block for each anchor and each of its bounds ``low, high`` on the score."""
    found = [np.zeros((4, 0), np.int64)]
    if len(anchors) and len(rows):
        held, ids, labels = floored(rows["embedding"], scale), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        lengths = np.linalg.norm(held, axis=1)
        order = np.argsort(-lengths, kind="stable")
        parts = [order[i : i + BUCKET_ROWS] for i in range(0, len(order), BUCKET_ROWS)]
        buckets = [(part, Bucket(held[part], lengths[part])) for part in parts]
        # Anchors with equally many bounds go together.
        slots = anchors["low"].map(len)
        for _, alike in anchors.groupby(slots):
            for i in range(0, len(alike), ANCHORS_AT_ONCE):
                some = alike.iloc[i : i + ANCHORS_AT_ONCE]
                asked, own, label = floored(some["anchor"], scale), some["anchor_id"].to_numpy(), some["anchor_label"].to_numpy()
                long = np.linalg.norm(asked, axis=1)
                best = Best(np.stack(some["low"]), np.stack(some["high"]), count)
                for part, bucket in buckets:
                    anchor, row, score = bucket.scores(asked, long, best.least.min(axis=1))
                    row = part[row]
                    fits = ((labels[row] == label[anchor]) == same_label) & (ids[row] != own[anchor])
                    best.add(anchor[fits], score[fits], ids[row[fits]])
                anchor, slot, score, row = best.found
                found.append(np.stack([own[anchor], slot, -score, row]))
    return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["anchor_id", "slot", "score", "vec_id"])


def best_rows(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], count: int, same_label: bool, scale: int) -> DataFrame:
    """The best ``count`` rows for each anchor and each of its bounds, as ``anchor_id, slot, rank, vec_id, score``.

    ``sizes`` are the numbers of anchors and rows.
    """
    anchor_blocks, row_blocks = -(-sizes[0] // BLOCK_ANCHORS), -(-sizes[1] // BLOCK_ROWS)

    def block(key: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(max(1, blocks))).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1))))

    asks = anchors.withColumn("asking", block("anchor_id", anchor_blocks)).withColumn("asked", every(row_blocks)).groupBy("asking", "asked")
    held = rows.withColumn("to", block("vec_id", row_blocks)).withColumn("by", every(anchor_blocks)).groupBy("by", "to")
    found = asks.cogroup(held).applyInPandas(
        lambda some, others: search_block(some, others, count, same_label, scale), "anchor_id long, slot long, score long, vec_id long")
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """The closest rows of other labels that score between two percentages of an anchor's positive.

    ``vectors`` has ``vec_id``, ``embedding`` and an integer ``label``; its rows on which ``anchors`` holds are the
    anchors. Components are multiplied by ``scale`` and rounded down; scores are inner products of these whole
    numbers. An anchor's positives are its best ``positives`` other rows of the same label. Ties go by the smaller
    id. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, with ranks from 1
    for each anchor and positive; fewer rows where there are fewer.

    Rows without id or label, and vectors that are null, not finite or not of the most common length take no part.
    Zero vectors do. Of rows with the same id, the one with the smallest label and vector counts. A positive with a
    negative score has no negatives. An empty table gives an empty result. Scores are exact up to 2**53.
    """
    shared_root(vectors.sparkSession)
    asks = F.coalesce(anchors, F.lit(False)).alias("asks")
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("embedding"))).select("vec_id", "label", "embedding", asks)
    length = kept.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    same = kept.where(F.size("embedding") == (length.n if length else 0))
    rows = same.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "asks")).alias("row")).select("vec_id", "row.*").checkpoint()
    sizes = rows.agg(F.count_if("asks"), F.count("*")).first()
    asked = rows.where("asks").select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("embedding").alias("anchor"))
    rows = rows.select("vec_id", "label", "embedding")

    unbounded = asked.withColumns({"low": F.array(F.lit(-NO_BOUND)), "high": F.array(F.lit(NO_BOUND))})
    found = best_rows(unbounded, rows, sizes, positives, True, scale)
    near = found.where("score >= 0").groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives")).checkpoint()
    # 100 * negative lies between both percentages of the positive, in whole numbers.
    bounded = asked.join(near, "anchor_id").select(
        "anchor_id", "anchor_label", "anchor", F.expr(f"transform(positives, p -> ({percent[0]} * p.score + 99) div 100)").alias("low"),
        F.expr(f"transform(positives, p -> ({percent[1]} * p.score) div 100)").alias("high"))
    hard = best_rows(bounded, rows, sizes, negatives, False, scale)
    positive = F.element_at("positives", (F.col("slot") + 1).cast("int"))
    return hard.join(near, "anchor_id").select(
        "anchor_id", positive["vec_id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
