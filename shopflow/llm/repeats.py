"""Remove passages that occur more than once, with suffix trees over groups of like suffixes.

Every window of ``size`` words is the beginning of a suffix. Two equal windows hold the same
``GRAM``-word run with the smallest hash, so this run is the prefix by which suffixes are split into
groups, each of which is searched on its own:

1. Neighbouring suffixes with the same smallest run form a stretch. Runs that occur in one place of one
   text can't begin a repeat and drop out; in most corpora that is most of them.
2. In the tree of a group, suffixes that agree in ``size`` words hang from one internal node of that depth,
   a repeat if it has two leaves. A node is named by the hash of its words, so sorting the suffixes of a
   group by these names lists the leaves of each node next to each other.
3. A group with more than ``GROUP_SUFFIXES`` suffixes is split by a longer prefix, the whole window.
   Its suffixes are then equal by their group alone, and no group has to fit in memory.

Texts that occur more than once as a whole are found by their hash and go through the tree once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.words import shingle_hashes, spans_hash, words

GRAM = 8
GROUP_SUFFIXES = 100_000


def smallest_runs(grams: np.ndarray, count: int) -> np.ndarray:
    """The smallest of each ``count`` neighbouring values."""
    least, width = grams, 1
    while 2 * width <= count:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    return np.minimum(least[: len(grams) - count + 1], least[count - width : len(grams) - width + 1])


def stretches(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Prefix hash, first suffix and number of suffixes of each stretch of a text, and whether the text has the prefix twice."""
    grams = shingle_hashes(hashes, GRAM)
    least = smallest_runs(grams, size - GRAM + 1)
    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    in_order = np.sort(grams)
    twice = np.isin(least[first], in_order[1:][in_order[1:] == in_order[:-1]])
    return least[first].view(np.int64), first, np.diff(np.append(first, len(least))), twice


def _texts(docs: DataFrame) -> DataFrame:
    """``text_hash, text`` for every row; the hash covers the sequence of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spans_hash(c.hashes, c.rows[:-1], c.rows[1:]) for c in words(batch.column("text"))]
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate(found).view(np.int64) if found else [], pa.int64())],
                                  [*batch.schema.names, "text_hash"])

    schema = docs.select("*", F.lit(0).cast("long").alias("text_hash")).schema
    return docs.mapInArrow(run, schema)


def _stretches(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in words(batch.column(0)):
                texts = spans_hash(chunk.hashes, chunk.rows[:-1], chunk.rows[1:]).view(np.int64)
                found = [(text, stretches(chunk.hashes[a:b], size)) for text, a, b in zip(texts, chunk.rows[:-1], chunk.rows[1:], strict=True) if b - a >= size]
                if found:
                    prefix, first, suffixes, twice = (np.concatenate([f[1][k] for f in found]) for k in range(4))
                    text = np.repeat([f[0] for f in found], [len(f[1][0]) for f in found])
                    yield pa.record_batch([pa.array(x) for x in (prefix, text, first.astype(np.int32), suffixes.astype(np.int32), twice)],
                                          ["prefix", "text_hash", "first", "suffixes", "twice"])

    return docs.select("text").mapInArrow(run, "prefix long, text_hash long, first int, suffixes int, twice boolean")


def equal_neighbours(keys: np.ndarray) -> np.ndarray:
    """Whether each of the sorted keys equals the one before or after it."""
    same = keys[1:] == keys[:-1]
    return np.append(same, False) | np.append(False, same)


def repeated_leaves(nodes: list[np.ndarray]) -> list[np.ndarray]:
    """For each stretch, which of its suffixes share their node with another suffix."""
    leaves = np.concatenate(nodes)
    order = np.argsort(leaves)
    repeated = np.zeros(len(leaves), bool)
    repeated[order] = equal_neighbours(leaves[order])
    return np.split(repeated, np.cumsum([len(n) for n in nodes])[:-1])


def _suffix_count(rows: pd.DataFrame) -> int:
    return sum(1 if nodes is None else len(nodes) // 8 for nodes in rows["nodes"])


def _repeated_in(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """``text_hash, start, end`` in words of the repeats in some whole groups, sorted by group."""
    split = rows["nodes"].isna().to_numpy()
    long_prefix, short = rows[split], rows[~split]
    equal = long_prefix[equal_neighbours(long_prefix["group"].to_numpy())] if len(long_prefix) else long_prefix
    found = [pd.DataFrame({"text_hash": equal["text_hash"], "start": equal["first"], "end": equal["first"] + size})]
    if len(short):
        texts, starts, ends = [], [], []
        repeated = repeated_leaves([np.frombuffer(n, np.uint64) for n in short["nodes"]])
        for text, first, marks in zip(short["text_hash"], short["first"], repeated, strict=True):
            if marks.any():
                edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.view(np.int8), [0]])))
                texts += [text] * (len(edges) // 2)
                starts += (first + edges[::2]).tolist()
                ends += (first + edges[1::2] - 1 + size).tolist()
        found.append(pd.DataFrame({"text_hash": texts, "start": starts, "end": ends}))
    return pd.concat(found).astype({"text_hash": "int64", "start": "int32", "end": "int32"})


def find_repeats(docs: DataFrame, hashed: DataFrame, size: int, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``text_hash, repeats``: for each different text, spans of words that also begin elsewhere, in this text or another.

    ``hashed`` has the rows of ``docs`` with their ``text_hash``.
    """
    by_prefix = Window.partitionBy("prefix")
    place = F.xxhash64("text_hash", "first")
    shared = (
        _stretches(docs, size).withColumn("place", place)
        .select("*", F.min("place").over(by_prefix).alias("a"), F.max("place").over(by_prefix).alias("b"), F.sum("suffixes").over(by_prefix).alias("total"))
        # A lone stretch can repeat itself, but only if its prefix occurs in it twice.
        .where("a <> b OR twice")
    )
    wanted = shared.groupBy("text_hash").agg(F.collect_set(F.struct("prefix", "first", "suffixes", (F.col("total") > group_suffixes).alias("large"))).alias("parts"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = {name: [] for name in ("group", "text_hash", "first", "nodes")}
            texts, parts = batch.column("text_hash").to_pylist(), batch.column("parts")
            for chunk in words(batch.column("text")):
                for i, (a, b) in enumerate(zip(chunk.rows[:-1], chunk.rows[1:], strict=True), chunk.first):
                    if texts[i] == last:  # copies of a text come in a row, and one of them is enough
                        continue
                    last = texts[i]
                    nodes = spans_hash(chunk.hashes[a:b], np.arange(b - a - size + 1), np.arange(size, b - a + 1))
                    for part in parts[i].as_py():
                        first, count = part["first"], part["suffixes"]
                        if part["large"]:
                            rows["group"] += nodes[first : first + count].view(np.int64).tolist()
                            rows["first"] += range(first, first + count)
                            rows["nodes"] += [None] * count
                        else:
                            rows["group"].append(part["prefix"])
                            rows["first"].append(first)
                            rows["nodes"].append(nodes[first : first + count].tobytes())
                            count = 1
                        rows["text_hash"] += [last] * count
            yield pa.record_batch([pa.array(rows["group"], pa.int64()), pa.array(rows["text_hash"], pa.int64()),
                                   pa.array(rows["first"], pa.int32()), pa.array(rows["nodes"], pa.binary())], list(rows))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        weight = 0
        for batch in batches:
            held.append(batch)
            weight += _suffix_count(batch)
            if weight < 2 * group_suffixes:
                continue
            rows = pd.concat(held, ignore_index=True)
            last = int(np.searchsorted(rows["group"], rows["group"].iloc[-1]))
            if last:
                yield _repeated_in(rows.iloc[:last], size)
            elif rows["nodes"].isna().all():
                yield _repeated_in(rows, size)
                last = len(rows) - 1  # compared with what follows
            held = [rows.iloc[last:]]
            weight = _suffix_count(held[0])
        if held:
            yield _repeated_in(pd.concat(held, ignore_index=True), size)

    groups = hashed.join(wanted, "text_hash").mapInArrow(suffixes, "group long, text_hash long, first int, nodes binary")
    found = groups.repartition("group").sortWithinPartitions("group").mapInPandas(search, "text_hash long, start int, end int")
    return found.groupBy("text_hash").agg(F.collect_list(F.struct("start", "end")).alias("repeats"))


def remove_repeats(docs: DataFrame, size: int = 50, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Remove every word that lies in a run of ``size`` words which also begins anywhere else.

    ``docs`` needs ``text``; other columns pass through. ``text`` becomes the kept words, joined by one
    space, next to ``n_words`` and ``n_removed``. All copies of a repeat go, the first one too, and repeats are
    judged on the texts as they came. A null or empty text has no words, a text shorter than ``size`` no repeats.
    """
    # Both joins below need the texts dealt out by their hash; with the same columns, Spark does that once.
    hashed = _texts(docs)
    copies = hashed.groupBy("text_hash").agg((F.count("*") > 1).alias("copied"))
    known = copies.join(find_repeats(docs, hashed, size, group_suffixes), "text_hash", "left").where("copied OR repeats IS NOT NULL")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, removed = [], [], []
            rows = zip(batch.column("text"), batch.column("copied"), batch.column("repeats"), strict=True)
            for text, copied, repeats in rows:
                tokens = (text.as_py() or "").encode("utf-8", "replace").split()
                keep = np.ones(len(tokens), bool)
                if copied.as_py() and len(tokens) >= size:
                    keep[:] = False
                elif repeats.is_valid:
                    for span in repeats.as_py():
                        keep[span["start"] : span["end"]] = False
                totals.append(len(tokens))
                removed.append(len(tokens) - int(keep.sum()))
                texts.append(b" ".join(tokens if not removed[-1] else [t for t, k in zip(tokens, keep, strict=True) if k]).decode())
            made = {"text": pa.array(texts, pa.string()), "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            yield pa.record_batch([made.get(name, batch.column(name) if name in batch.schema.names else None) for name in names], names)

    schema = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    names = schema.names
    return hashed.join(known, "text_hash", "left").mapInArrow(cut, schema)
