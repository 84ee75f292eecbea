"""Nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Vectors are brought to one length by an added coordinate, which turns the largest inner product into
the smallest distance. Each hash table cuts a few random projections into cells of equal width; the
cells a vector falls in name its bucket. A query visits the buckets of each table in the order of its
squared distance to their cells, which is how likely a near vector fell there, until they hold a
given share of all vectors, and as many as are asked for. The share is learned on a sample against
brute force. Candidates of all tables are scored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TABLES = 2
PROJECTIONS = 8
CELL_WIDTH = 3.0
SAMPLE_ROWS = 4096
SAMPLE_QUERIES = 1000
AIMED_RECALL = 0.96
SHARD_ROWS = 8192


@dataclass
class Hashing:
    """``directions`` and ``shifts`` by table; ``longest`` is the largest length of a vector."""

    directions: np.ndarray
    shifts: np.ndarray
    longest: float

    def cells(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Position of each vector along each projection of each table, in cells."""
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        if query:
            even = np.hstack([vectors / length, np.zeros_like(length)])
        else:
            even = np.hstack([vectors, np.sqrt(np.maximum(0, self.longest**2 - length**2))]) / self.longest
        return (np.einsum("nd,tdk->tnk", even, self.directions) + self.shifts[:, None]) / CELL_WIDTH


def new_hashing(dimensions: int, longest: float, seed: int = 5) -> Hashing:
    random = np.random.default_rng(seed)
    return Hashing(random.normal(size=(TABLES, dimensions + 1, PROJECTIONS)), random.uniform(0, CELL_WIDTH, (TABLES, PROJECTIONS)), longest)


def share_before(at: np.ndarray, buckets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Share of all vectors in the buckets that each query visits before a given one."""
    cost = np.zeros((len(at), len(buckets)))
    for k in range(buckets.shape[1]):
        below = buckets[:, k] - at[:, k, None]
        cost += np.maximum(0, np.maximum(below, -below - 1)) ** 2
    order = np.argsort(cost, axis=1, kind="stable")
    share = np.empty_like(cost)
    np.put_along_axis(share, order, (np.cumsum(sizes[order], axis=1) - sizes[order]) / max(1, sizes.sum()), axis=1)
    return share


def learn_share(sample: np.ndarray, hashing: Hashing, rows: int, nearest: int) -> float:
    """Share of the vectors to visit in each table so that about ``AIMED_RECALL`` of the neighbours are found.

    In the sample, the same fraction of the rows counts as near as in the whole table.
    """
    queries = sample[:SAMPLE_QUERIES]
    near = max(1, round(nearest * len(sample) / max(1, rows)))
    products = queries @ sample.T
    products[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    found = np.argsort(-products, axis=1)[:, :near]
    ats, homes = hashing.cells(queries, query=True), np.floor(hashing.cells(sample)).astype(np.int64)
    needed = np.ones(found.shape)
    for table in range(TABLES):
        buckets, home, sizes = np.unique(homes[table], axis=0, return_inverse=True, return_counts=True)
        needed = np.minimum(needed, np.take_along_axis(share_before(ats[table], buckets, sizes)[:, home.ravel()], found, axis=1))
    return float(np.quantile(needed, AIMED_RECALL))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, queries: Column, nearest: int = 20) -> DataFrame:
    """The ``nearest`` rows found for each row of ``vectors`` (``vec_id, embedding``) on which ``queries`` holds.

    Returns ``query_id, rank`` (from 1), ``vec_id`` and ``score``, the inner product in double precision;
    equal scores go by the smaller ``vec_id``. Every row is indexed. Rows without id, and vectors that are null,
    empty, zero, not finite or not of the most common length take no part. A row is never its own
    neighbour, nor is another row with its id.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(queries, F.lit(False)).alias("asks"))
    lengths = usable.groupBy(F.size("embedding").alias("n")).agg(
        F.count("*").alias("rows"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)).alias("square"))
    common = lengths.orderBy(F.desc("rows"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == common.n)
    hashing = new_hashing(common.n, float(np.sqrt(common.square)))
    picked = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").collect()
    # A query goes on while it has met no more than ``nearest`` vectors, as one of them is its own.
    share = max(learn_share(np.array([row.embedding for row in picked]), hashing, common.rows, nearest), nearest / common.rows)

    def place(batches):
        for batch in batches:
            homes = np.floor(hashing.cells(np.stack(batch["embedding"]))).astype(int)
            for table in range(TABLES):
                yield pd.DataFrame({"vec_id": batch["vec_id"], "embedding": batch["embedding"], "table": table, "bucket": list(homes[table])})

    placed = usable.select("vec_id", "embedding").mapInPandas(place, "vec_id long, embedding array<double>, table int, bucket array<int>")
    # The number of buckets follows from the cells along each projection, not from the number of rows.
    sizes = placed.groupBy("table", "bucket").count().orderBy("table", "bucket").collect()
    tables = [[row for row in sizes if row.table == t] for t in range(TABLES)]
    lists = [(np.array([row.bucket for row in rows]), np.array([row["count"] for row in rows])) for rows in tables]
    # Neighbouring buckets fill shards of about SHARD_ROWS rows; a larger bucket is spread over several.
    first = [np.cumsum(counts) - counts for _, counts in lists]
    shards = [(starts // SHARD_ROWS, (starts + counts - 1) // SHARD_ROWS) for starts, (_, counts) in zip(first, lists, strict=True)]
    plan = spark.createDataFrame(
        [(t, row.bucket, i, int(shards[t][0][i]), int(shards[t][1][i])) for t, rows in enumerate(tables) for i, row in enumerate(rows)],
        "table int, bucket array<int>, number int, low long, high long")
    shard = F.col("low") + F.pmod(F.xxhash64("vec_id"), F.col("high") - F.col("low") + 1)
    stored = placed.join(plan, ["table", "bucket"]).select("table", shard.alias("shard"), "vec_id", "embedding", "number")

    def probe(batches):
        for batch in batches:
            ats = hashing.cells(np.stack(batch["embedding"]), query=True)
            for table, (buckets, counts) in enumerate(lists):
                visits = share_before(ats[table], buckets, counts) <= share
                low, high = shards[table]
                for number in range(int(high.max()) + 1):
                    here = np.flatnonzero((low <= number) & (number <= high))
                    asks = visits[:, here].any(axis=1)
                    yield pd.DataFrame({
                        "table": table, "shard": number, "query_id": batch["vec_id"][asks], "embedding": batch["embedding"][asks],
                        "numbers": [here[row] for row in visits[asks][:, here]]})

    asked = usable.where("asks").select("vec_id", "embedding").mapInPandas(
        probe, "table int, shard long, query_id long, embedding array<double>, numbers array<int>")

    def score(rows: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(rows):
            rows = rows.sort_values("number")
            held, at, ids = np.stack(rows["embedding"]), rows["number"].to_numpy(), rows["vec_id"].to_numpy()
            numbers, starts = np.unique(at, return_index=True)
            for i in range(0, len(asks), 512):
                some = asks.iloc[i : i + 512]
                vectors, own = np.stack(some["embedding"]), some["query_id"].to_numpy()
                visited = np.zeros((len(some), at.max() + 1), bool)
                for j, wanted in enumerate(some["numbers"]):
                    visited[j, wanted[wanted <= at.max()]] = True
                products = np.full((len(some), len(held)), -np.inf)
                for number, start, end in zip(numbers, starts, [*starts[1:], len(held)], strict=True):
                    asking = np.flatnonzero(visited[:, number])
                    products[asking, start:end] = vectors[asking] @ held[start:end].T
                products[own[:, None] == ids[None]] = -np.inf
                least = -np.partition(-products, min(nearest, len(held)) - 1, axis=1)[:, min(nearest, len(held)) - 1]
                query, row = np.nonzero((products >= least[:, None]) & (products > -np.inf))
                order = np.lexsort((ids[row], -products[query, row], query))
                query, row = query[order], row[order]
                kept = np.arange(len(query)) - np.searchsorted(query, query) < nearest
                parts.append(pd.DataFrame({"query_id": own[query[kept]], "vec_id": ids[row[kept]], "score": products[query[kept], row[kept]]}))
        return pd.concat(parts).astype({"query_id": "int64", "vec_id": "int64"})

    found = stored.groupBy("table", "shard").cogroup(asked.groupBy("table", "shard")).applyInPandas(score, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )
