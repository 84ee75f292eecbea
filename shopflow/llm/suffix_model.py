"""A probabilistic suffix tree over words: how likely a text is, given the corpus.

The root knows every word of the corpus by its count. A deeper state stands for the last one or more words
and changes the chances of the words that followed them a few times; the rest of its probability is dealt
out like in the state for one word less. A state is only kept if these chances diverge enough from those of the shorter
state: they must make the texts it was learned from more likely by a given factor. Only kept states are extended to longer
ones. Texts are scored in the deepest state that their last words reach.

The tree grows with the corpus, so it is a table: each run of words has the logarithm by which it changes a
text's probability, and a text's score is the sum over its runs. The most frequent runs are sent to every
task; the others are looked up in parts, to which the texts send their runs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.membership import Members
from shopflow.llm.words import Words, mix, words
from shopflow.plans.workspace import shared_root

END = np.uint64(0x5EED0E5D)
DEPTH = 3
# How often a run must be seen to follow a state, and to be one.
LEAST_COUNT = 4
LEAST_STATE = 16
DISCOUNT = 0.75
# How much more likely a state must make the words that followed it, as a natural logarithm.
LEAST_GAIN = 8.0
COMMON_RUNS = 1 << 21
MERGE_WORDS = 3 << 20
# How many words of the corpus give the runs that one task counts at a time, and how many bytes of text those it scores.
PART_WORDS = 4 << 20
PART_BYTES = 64 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each wanted value in sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Key of each run of words, from the keys of the runs without its last and without its first word."""
    return mix(first * _STEP + last)


def with_ends(chunk: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a chunk with an end after each text, each text's first position, and each token's place in its text."""
    tokens = np.insert(chunk.hashes, chunk.rows[1:], END)
    starts = chunk.rows[:-1] + np.arange(len(chunk.rows) - 1)
    return tokens, starts, np.arange(len(tokens)) - np.repeat(starts, np.diff(np.append(starts, len(tokens))))


def _count_words(texts: DataFrame) -> DataFrame:
    """``key, count`` of every word, summed up in each task first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _gathered(with_ends(chunk)[0] for batch in batches for chunk in words(batch.column(0), lower=True)):
            keys, counts = np.unique(tokens, return_counts=True)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "count"])

    return texts.mapInArrow(run, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))


def _gathered(parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """The same values in arrays of about ``MERGE_WORDS``, along the last axis."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += part.shape[-1]
        if size > MERGE_WORDS:
            yield np.concatenate(held, axis=-1)
            held, size = [], 0
    if held:
        yield np.concatenate(held, axis=-1)


class _Numbered(NamedTuple):
    """The most frequent runs of one length as sorted keys, and whether these are all that matter."""

    keys: np.ndarray
    all: bool


def _numbered(runs: DataFrame) -> _Numbered:
    """``runs`` has ``key, count``."""
    least, left_out = _least_common(runs)
    keys = runs.where(F.col("count") >= least).select("key").toArrow().column("key").to_numpy().view(np.uint64)
    return _Numbered(np.sort(keys), not left_out)


def _pack(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, all first bytes before all second ones, as small values share their upper bytes."""
    return pa.compress(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    planes = pa.decompress(packed, count * 8, codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(8, count).T.copy().view("<i8")[:, 0]


def _summed(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Different rows of integer columns in ascending order, with their summed counts."""
    order = np.lexsort(columns[::-1]) if len(columns) > 1 else np.argsort(columns[0])
    columns = [c[order] for c in columns]
    first = np.flatnonzero(np.any([np.diff(c, prepend=c[:1] + 1) != 0 for c in columns], axis=0))
    return [c[first] for c in columns], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _count_runs(texts: DataFrame, size: int, seen: DataFrame, runs: DataFrame, parts: int) -> DataFrame:
    """``state, tail, count`` of the runs of ``size`` words that repeat: keys without the last and the first word.

    ``seen`` has the runs that may be states, ``runs`` those that follow a state kept before. Nearly all runs of words
    consist of two frequent ones. These are numbered, and a task sends the numbers of all its runs for one of ``parts``
    sorted and as differences, in about three bytes a run. Keys that are not numbered are sent whole.
    """
    repeated, known, states, tails = Members(seen, "key"), Members(runs, "key"), _numbered(seen), _numbered(runs)
    # State s and tail t go to part (s + t) % parts, so neither a frequent state nor a frequent tail fills one part.
    width = len(tails.keys) // parts + 1

    def pairs(chunk: Words) -> np.ndarray:
        keys, _, age = with_ends(chunk)
        for _ in range(size - 2):
            keys = joined(keys[:-1], keys[1:])
        # A run repeats only if both of its shorter runs do.
        kept = repeated.may_hold(keys[:-1]) & known.may_hold(keys[1:]) & (age[size - 1 :] >= size - 1)
        return np.stack([keys[:-1][kept], keys[1:][kept]])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, last in _gathered(pairs(chunk) for batch in batches for chunk in words(batch.column(0), lower=True)):
            (state, has_state), (tail, has_tail) = find(states.keys, first), find(tails.keys, last)
            short = has_state & has_tail
            state, tail = state[short], tail[short]
            codes, counts = np.unique(((state + tail) % parts * len(states.keys) + state) * width + tail // parts, return_counts=True)
            whole = ~short & (has_state | (not states.all)) & (has_tail | (not tails.all))
            first, last = first[whole].view(np.int64), last[whole].view(np.int64)
            (part, first, last), more = _summed([(joined(first.view(np.uint64), last.view(np.uint64)) % np.uint64(parts)).view(np.int64), first, last],
                                                np.ones(len(first), np.int64))
            span = len(states.keys) * width
            ends, more_ends = np.searchsorted(codes, np.arange(parts + 1) * span), np.searchsorted(part, np.arange(parts + 1))
            rows = []
            for p in range(parts):
                a, b, c, d = ends[p], ends[p + 1], more_ends[p], more_ends[p + 1]
                if a < b or c < d:
                    rows.append((p, b - a, _pack(np.diff(codes[a:b] - p * span, prepend=0)), _pack(counts[a:b]),
                                 d - c, _pack(first[c:d]), _pack(last[c:d]), _pack(more[c:d])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), packed, strict=True)], schema=packed)

    def count(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        held = [np.concatenate([_unpack(r[name], r[size]) for r in table.select([size, name]).to_pylist()]) for size, name in (
            ("short", "steps"), ("short", "counts"), ("whole", "states"), ("whole", "tails"), ("whole", "more"))]
        starts = np.cumsum([0, *table.column("short").to_pylist()])
        codes = np.concatenate([np.cumsum(held[0][a:b]) for a, b in itertools.pairwise(starts)])
        (codes,), counts = _summed([codes], held[1])
        codes, counts = codes[counts >= LEAST_COUNT], counts[counts >= LEAST_COUNT]
        state, rest = codes // width, codes % width
        (first, last), more = _summed(held[2:4], held[4])
        often = more >= LEAST_COUNT
        columns = ([states.keys[state].view(np.int64), first[often]],
                   [tails.keys[rest * parts + (part - state) % parts].view(np.int64), last[often]], [counts, more[often]])
        return pa.table([np.concatenate(c) for c in columns], ["state", "tail", "count"])

    packed = pa.schema([("part", pa.int32()), ("short", pa.int32()), ("steps", pa.binary()), ("counts", pa.binary()),
                        ("whole", pa.int32()), ("states", pa.binary()), ("tails", pa.binary()), ("more", pa.binary())])
    sent = texts.mapInArrow(send, "part int, short int, steps binary, counts binary, whole int, states binary, tails binary, more binary")
    return sent.groupBy("part").applyInArrow(count, "state long, tail long, count long")


@F.pandas_udf(T.LongType())
def _joined_key(state: pd.Series, tail: pd.Series) -> pd.Series:
    return pd.Series(joined(state.to_numpy().view(np.uint64), tail.to_numpy().view(np.uint64)).view(np.int64))


def fit_suffix_tree(texts: DataFrame, depth: int = DEPTH) -> tuple[DataFrame, int, int]:
    """Learn from all rows of ``text``, with states of up to ``depth`` words.

    Returns the tree, the number of words and that of different ones. The tree has ``key, count, single, value, size``:
    what a run of ``size`` words adds to the log10 probability of a text, and for single words also what it adds without states.
    A run can have two rows, one as a follower and one as a state.
    """
    counted = _count_words(texts).checkpoint()
    total, distinct = counted.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    single = F.log10(F.col("count") + 1)
    parts = [counted.select("key", "count", single.alias("single"), single.alias("value"), F.lit(1).alias("size"))]
    # ``seen`` are the runs that may be states, ``runs`` those that follow a kept state, with their chance in it.
    seen = counted.where(F.col("count") >= LEAST_STATE)
    runs = counted.where(F.col("count") >= LEAST_COUNT).select(
        "key", "count", ((F.col("count") + 1) / (total + distinct + 1)).alias("chance"))
    for size in range(2, depth + 2):
        pairs = _count_runs(texts, size, seen, runs, total // PART_WORDS + 1)
        pairs = pairs.join(runs.select(F.col("key").alias("tail"), F.col("chance").alias("before")), "tail").checkpoint()
        given = pairs.groupBy(F.col("state").alias("key")).agg(F.sum(F.col("count") - DISCOUNT).alias("given"), F.sum("count").alias("followed"))
        states = seen.join(given, "key").select(
            F.col("key").alias("state"), F.col("count").alias("total"), "followed", (1 - F.col("given") / F.col("count")).alias("passed_on"))
        passed = F.col("passed_on") * F.col("before")
        followers = pairs.join(states, "state").withColumn("chance", (F.col("count") - DISCOUNT) / F.col("total") + passed)
        gain = F.sum(F.col("count") * F.log(F.col("chance") / F.col("before"))) + F.first((F.col("total") - F.col("followed")) * F.log("passed_on"))
        kept = followers.groupBy("state").agg(gain.alias("gain"), F.first("total").alias("total"), F.first("passed_on").alias("passed_on"))
        kept = kept.where(F.col("gain") >= LEAST_GAIN).checkpoint()
        followers = followers.join(kept.select("state"), "state", "left_semi")
        runs = followers.select(_joined_key("state", "tail").alias("key"), "count", "chance", passed.alias("passed")).checkpoint()
        if size <= depth:
            seen = pairs.where(F.col("count") >= LEAST_STATE).select(_joined_key("state", "tail").alias("key"), "count").checkpoint()
        none = F.lit(None).cast("double").alias("single")
        parts.append(kept.select(F.col("state").alias("key"), F.col("total").alias("count"), none, F.log10("passed_on").alias("value"), F.lit(size - 1).alias("size")))
        parts.append(runs.select("key", "count", none, F.log10(F.col("chance") / F.col("passed")).alias("value"), F.lit(size).alias("size")))
    return reduce(DataFrame.unionByName, parts), total, distinct


def _least_common(runs: DataFrame) -> tuple[int, bool]:
    """The count from which on at most ``COMMON_RUNS`` rows are left, and whether that leaves any out."""
    held = F.least("count", F.lit(1 << 16)).alias("count")
    sizes = sorted(runs.groupBy(held).agg(F.count("*").alias("rows")).collect(), reverse=True)
    left, least = COMMON_RUNS, (1 << 16) + 1
    for row in sizes:
        left -= row.rows
        if left < 0:
            return least, True
        least = row["count"]
    return least, False


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges of 64-bit keys each key is in."""
    return (keys >> np.uint64(33)) * np.uint64(parts) >> np.uint64(31)


def _packed_runs(keys: np.ndarray, texts: np.ndarray, parts: int) -> list[dict]:
    """Runs of some texts for each part that has any, in ascending order of their keys and packed."""
    order = np.argsort(keys)
    keys, texts = keys[order], texts[order]
    ends = np.searchsorted(_part(keys, parts), np.arange(parts + 1, dtype=np.uint64))
    return [{"part": p, "runs": b - a, "steps": _pack(np.diff(keys[a:b], prepend=np.uint64(0)).view(np.int64)), "texts": _pack(texts[a:b])}
            for p, (a, b) in enumerate(itertools.pairwise(ends.tolist())) if a < b]


def _score_runs(sent: pa.Table, tree: pa.Table) -> pa.Table:
    """What the runs of one part add to each text that has them."""
    known, at = np.unique(tree.column("key").to_numpy().view(np.uint64), return_inverse=True)
    single = tree.column("single").to_numpy()
    sums = [np.bincount(at, x, len(known)) for x in (~np.isnan(single), np.nan_to_num(single), tree.column("value").to_numpy())]
    rows, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row, runs, steps, texts in zip(*(sent.column(c).to_pylist() for c in ("row", "runs", "steps", "texts")), strict=True):
        place, found = find(known, np.cumsum(_unpack(steps, runs).view(np.uint64), dtype=np.uint64))
        rows.append(row + _unpack(texts, runs)[found])
        places.append(place[found])
    rows, owner = np.unique(np.concatenate(rows), return_inverse=True)
    found, base, score = (np.bincount(owner, x[np.concatenate(places)], len(rows)) for x in sums)
    # Without any run that is known, all sums are empty and would be integers.
    return pa.table([rows, found.astype(np.int64), base.astype(float), score.astype(float)], ["row", "found", "more_base", "more"])


def score_texts(docs: DataFrame, trains: Column, depth: int = DEPTH) -> DataFrame:
    """Log10 probability of every text, by single words (``base_score``) and by the suffix tree (``score``).

    Learns from the texts on which ``trains`` holds. Tokens are words, A-Z lower-cased, then one end. Returns
    the columns of ``docs`` but ``text``, and ``n_tokens``, ``n_known`` (those seen in learning), ``train_tokens``
    and the scores. Null and empty texts consist of the end alone. If nothing is left to learn from, every token
    is equally unlikely.
    """
    shared_root(docs.sparkSession)
    tree, total, distinct = fit_suffix_tree(docs.where(trains).select("text"), depth)
    unseen = -float(np.log10(total + distinct + 1))
    least, _ = _least_common(tree)
    frequent = tree.where(F.col("count") >= least).select("key", "single", "value").toArrow()
    common, at = np.unique(frequent.column("key").to_numpy().view(np.uint64), return_inverse=True)
    singles = frequent.column("single").to_numpy()
    base_of = np.bincount(at, np.nan_to_num(singles), len(common))
    value_of = np.bincount(at, frequent.column("value").to_numpy(), len(common))
    others = tree.where(F.col("count") < least)
    parts = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    members = [Members(tree.where(F.col("size") == size), "key") for size in range(1, depth + 2)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, rare = [], []
            for chunk in words(batch.column("text"), lower=True):
                keys, starts, age = with_ends(chunk)
                texts = len(starts)
                text = np.repeat(np.arange(texts), np.diff(np.append(starts, len(keys))))
                sizes = np.bincount(text, minlength=texts)
                known, base, score, rest = np.zeros(texts, np.int64), sizes * unseen, sizes * unseen, []
                for size in range(1, depth + 2):
                    if size > 1:
                        keys = joined(keys[:-1], keys[1:])
                    # A run is only in the tree if it is there without its first word.
                    held = members[size - 1].may_hold(keys) & (age[size - 1 :] >= size - 1) & (held[1:] if size > 1 else True)
                    may = np.flatnonzero(held)
                    place, found = find(common, keys[may])
                    owner = text[size - 1 :][may]
                    score += np.bincount(owner[found], value_of[place[found]], texts)
                    if size == 1:
                        known += np.bincount(owner[found], minlength=texts)
                        base += np.bincount(owner[found], base_of[place[found]], texts)
                    rest.append((owner[~found], keys[may[~found]]))
                owner, keys = (np.concatenate(x) for x in zip(*rest, strict=True))
                made.append((sizes, known, base, score))
                rare.append((keys, chunk.first + owner))
            if not made:
                continue
            numbers = (np.concatenate(x) for x in zip(*made, strict=True))
            # The first text of a batch carries the runs of all.
            runs = [_packed_runs(*(np.concatenate(x) for x in zip(*rare, strict=True)), parts), *[[]] * (batch.num_rows - 1)]
            columns = [batch.column(name) for name in kept]
            yield pa.record_batch([*columns, *(pa.array(m, t) for m, t in zip(numbers, types, strict=True)), pa.array(runs, rare_type)], schema.names)

    kept = [c for c in docs.columns if c != "text"]
    types = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
    rare_type = pa.list_(pa.struct([("part", pa.int32()), ("runs", pa.int32()), ("steps", pa.binary()), ("texts", pa.binary())]))
    whole, real = F.lit(0).cast("long"), F.lit(0.0)
    no_runs = F.lit(None).cast("array<struct<part:int,runs:int,steps:binary,texts:binary>>")
    schema = docs.select(*kept, whole.alias("n_tokens"), whole.alias("common"), real.alias("base"), real.alias("tree"), no_runs.alias("rare")).schema
    # Rows are numbered once and stored, as ids may be missing or repeat. Texts of one batch have consecutive numbers.
    scored = docs.select(*kept, "text").mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    sent = scored.select("row", F.inline("rare")).groupBy("part")
    part = F.shiftright(F.shiftrightunsigned("key", 33) * parts, 31).cast("int")
    added = sent.cogroup(others.select(part.alias("part"), "key", "single", "value").groupBy("part")).applyInArrow(
        _score_runs, "row long, found long, more_base double, more double")
    rest = added.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("found", "more_base", "more")))
    return scored.drop("rare").join(rest, "row", "left").select(
        *kept, "n_tokens", (F.col("common") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), (F.col("tree") + F.coalesce("more", F.lit(0.0))).alias("score"))
