"""Find passages of benchmark items in training documents.

Documents are read through windows as long as an item. A window and an item get 64-bit SimHash
fingerprints of their 5-word shingles; items whose fingerprint lies within ``RADIUS`` bits are found
through eight one-byte blocks, one of which must then differ in at most two bits. The Jaccard similarity
of the shingles decides, plain or weighted, whichever is larger. By weight, a shingle counts less the more
items hold it, so an item is also found by what sets it apart when the phrases it shares with others are
changed. Both kinds have fingerprints. Windows without any item shingle have similarity 0 and are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import mix, shingle_hashes, words

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 23
BLOCKS = 8
ITEMS_AT_ONCE = 5000
FILTER_BITS = 22
_NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= RADIUS // BLOCKS


class Match(NamedTuple):
    """Words ``start:end`` of a row that repeat an item."""

    row: int
    item: int
    similarity: float
    start: int
    end: int


class Items:
    """Benchmark texts prepared for the search; texts without words match nothing.

    ``shared`` has the shingles that several items of the whole benchmark hold, in order, and ``holders`` their number.
    """

    def __init__(self, texts: list[str], shared: np.ndarray, holders: np.ndarray):
        column, self.shingles, lengths = pa.array(texts, pa.string()), [], []
        for chunk in words(column, lower=True, letters_only=True):
            for a, b in zip(chunk.rows[:-1], chunk.rows[1:], strict=True):
                self.shingles.append(shingle_hashes(chunk.hashes[a:b], SHINGLE))
                lengths.append(b - a)
        self.lengths = np.array(lengths, np.int64)
        distinct = [np.unique(s) for s in self.shingles]
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *distinct]))
        self.shared, self.weights = shared, 1.0 / holders
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.known >> np.uint64(64 - FILTER_BITS)] = True
        self.lengths_of: dict[int, set[int]] = {}
        for shingles, length in zip(distinct, lengths, strict=True):
            for shingle in shingles.tolist():
                self.lengths_of.setdefault(shingle, set()).add(length)
        self.prints = self.fingerprints(np.concatenate([np.zeros(0, np.uint64), *self.shingles]), *self._ranges())
        self.by_length = {length: np.flatnonzero(self.lengths == length) for length in set(lengths) if length}

    def _ranges(self) -> tuple[np.ndarray, np.ndarray]:
        ends = np.cumsum([len(s) for s in self.shingles], dtype=np.int64)
        return np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)], ends

    def weigh(self, shingles: np.ndarray) -> np.ndarray:
        """Weight of each shingle, 1 for those that at most one item holds."""
        if not len(self.shared):
            return np.ones(len(shingles))
        at = np.minimum(np.searchsorted(self.shared, shingles), len(self.shared) - 1)
        return np.where(self.shared[at] == shingles, self.weights[at], 1.0)

    def fingerprints(self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Plain and weighted SimHash of each range of shingles, as eight bytes; one is enough if all weights are 1."""
        bits = 2 * np.unpackbits(mix(shingles).view(np.uint8).reshape(-1, 8), axis=1).astype(np.float64) - 1
        votes, prints = np.zeros((len(shingles) + 1, 64)), []
        for weights in (np.ones(len(shingles)), self.weigh(shingles))[: 2 if len(self.shared) else 1]:
            np.cumsum(bits * weights[:, None], axis=0, out=votes[1:])
            prints.append(np.packbits(votes[ends] - votes[starts] > 1e-9, axis=1))
        return np.stack(prints)

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Jaccard similarity of an item's shingles and a window's, repeats counted: the larger of plain and weighted."""
        both, at = np.unique(np.concatenate([self.shingles[item], window]), return_inverse=True)
        n = len(self.shingles[item])
        ours, theirs = (np.bincount(x, minlength=len(both)) for x in (at[:n], at[n:]))
        least, most = np.minimum(ours, theirs), np.maximum(ours, theirs)
        return max(float((weights * least).sum() / (weights * most).sum()) for weights in (np.ones(len(both)), self.weigh(both)))

    def search(self, hashes: np.ndarray, shingles: np.ndarray, hits: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """Best window of a text for each item it repeats; ``hits`` are positions of shingles that an item has."""
        best: dict[int, tuple[float, int, int]] = {}
        windows: dict[int, set[int]] = {}
        for at in hits.tolist():
            for length in self.lengths_of.get(int(shingles[at]), ()):
                windows.setdefault(length, set()).update(range(at - max(0, length - SHINGLE), at + 1))
        for length, begins in windows.items():
            begin = np.array(sorted(begins))
            start, end = np.maximum(begin, 0), np.minimum(begin + length, len(hashes))
            stop = np.maximum(end - SHINGLE, start) + 1
            low = start.min()
            prints = self.fingerprints(shingles[low : stop.max()], start - low, np.minimum(stop, len(shingles)) - low)
            items = self.by_length[length]
            close = np.zeros((len(begin), len(items)), bool)
            for ours, theirs in zip(prints, self.prints[:, items], strict=True):
                near = np.zeros(close.shape, bool)
                for block in range(BLOCKS):
                    near |= _NEAR[ours[:, block, None], theirs[:, block]]
                window, item = np.nonzero(near)
                close[window, item] |= np.bitwise_count(ours[window] ^ theirs[item]).sum(1) <= RADIUS
            window, item = np.nonzero(close)
            for w, i in zip(window, items[item], strict=True):
                found = self.similarity(i, shingles[start[w] : stop[w]])
                if found >= SIMILARITY and found > best.get(i, (0.0,))[0]:
                    best[int(i)] = (found, int(start[w]), int(end[w]))
        return best

    def matches(self, column: pa.Array) -> Iterator[Match]:
        """All repeated items in a column of texts, by row."""
        for chunk in words(column, lower=True, letters_only=True):
            if not len(chunk.hashes):
                continue
            shingles = shingle_hashes(chunk.hashes, SHINGLE)
            hits = np.flatnonzero(self.maybe[shingles >> np.uint64(64 - FILTER_BITS)])
            rows = set(np.searchsorted(chunk.rows, hits, "right") - 1)
            # A text shorter than a shingle is one shingle of its own.
            rows |= set(np.flatnonzero((np.diff(chunk.rows) > 0) & (np.diff(chunk.rows) < SHINGLE)))
            for row in sorted(rows):
                hashes = chunk.hashes[chunk.rows[row] : chunk.rows[row + 1]]
                own = shingle_hashes(hashes, SHINGLE)
                found = self.search(hashes, own, np.flatnonzero(np.isin(own, self.known)))
                for item, (similarity, start, end) in sorted(found.items()):
                    yield Match(chunk.first + int(row), item, similarity, start, end)


def _shared_shingles(items: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that more than one of the items holds, in order, and how many hold them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in words(batch.column(0), lower=True, letters_only=True):
                held = [np.unique(shingle_hashes(chunk.hashes[a:b], SHINGLE)) for a, b in zip(chunk.rows[:-1], chunk.rows[1:], strict=True)]
                yield pa.record_batch([pa.array(np.concatenate(held).view(np.int64))], ["shingle"])

    counted = items.select("text").mapInArrow(run, "shingle long").groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1").toArrow()
    shingles, holders = counted.column("shingle").to_numpy().view(np.uint64), counted.column("holders").to_numpy()
    order = np.argsort(shingles)
    return shingles[order], holders[order]


def _item_groups(benchmark: DataFrame) -> Iterator[tuple[pa.Array, Items]]:
    """The items in groups that fit in memory, however many there are."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    groups = -(-items.count() // ITEMS_AT_ONCE)
    shared = _shared_shingles(items) if groups else ()
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).orderBy("item_id", "text").toArrow()
        yield rows.column("item_id").combine_chunks(), Items(rows.column("text").to_pylist(), *shared)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, start_word, end_word`` for each item that a document repeats.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``. Words are runs of letters and
    digits, A-Z lower-cased. Null and empty texts match nothing; repeated rows are reported each.
    """
    ids = docs.select("doc_id").schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {ids[0]}, item_id {ids[1]}, similarity double, start_word int, end_word int"
    result = docs.sparkSession.createDataFrame([], schema)
    for item_ids, items in _item_groups(benchmark):
        def run(batches: Iterator[pa.RecordBatch], item_ids: pa.Array = item_ids, items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(items.matches(batch.column(1)))
                if found:
                    yield pa.record_batch([
                        batch.column(0).take(pa.array([m.row for m in found])), item_ids.take(pa.array([m.item for m in found])),
                        pa.array([m.similarity for m in found]), pa.array([m.start for m in found], pa.int32()),
                        pa.array([m.end for m in found], pa.int32())], ["doc_id", "item_id", "similarity", "start_word", "end_word"])

        result = result.union(docs.select("doc_id", "text").mapInArrow(run, schema))
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark item, all columns unchanged."""
    for _, items in _item_groups(benchmark):
        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[m.row for m in items.matches(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
