"""Mix overlapping sources to target weights by a min-cost flow over membership patterns.

Documents that belong to the same set of sources are interchangeable, so they are summed up
first: the flow network has one node for each such pattern and one for each source, however
many documents there are. Words flow from patterns to source quotas. A repetition costs more
than the one before it, so the cheapest flow repeats as little as the quotas allow. Documents
are then taken in a seeded order until the words of their pattern are reached.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BINS_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """Words to take from each source.

    ``share`` times all words are dealt by weight; sources get the weights in turn, by name with
    null last. No source gets more than ``most`` times its own words: what is above that is dealt
    again among the others.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_names = share * sum(sizes.values()), names
    while open_names:
        total = sum(weight[name] for name in open_names)
        dealt = {name: left * weight[name] / total for name in open_names}
        full = [name for name in open_names if dealt[name] > most * sizes[name]]
        if not full:
            return targets | dealt
        for name in full:
            targets[name] = float(most * sizes[name])
            left -= targets[name]
        open_names = [name for name in open_names if name not in targets]
    return targets


def cheapest_flow(supply: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], repeats: int) -> list[int]:
    """Words to take from each pattern so that the quotas are filled with the least repetition.

    Pattern i holds ``supply[i]`` words for each of ``repeats`` passes, usable by the sources
    ``members[i]``; pass k costs 2k + 1 a word. Finds cheapest paths until none is left.
    """
    n = len(supply)
    source, sink = n + len(quotas), n + len(quotas) + 1
    edges: list[list[int]] = []  # to, capacity left, cost; edge i ^ 1 runs the other way
    out: list[list[int]] = [[] for _ in range(sink + 1)]

    def link(a: int, b: int, capacity: int, cost: int) -> None:
        for x, y, c, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[x].append(len(edges))
            edges.append([y, c, price])

    for i in range(n):
        for k in range(repeats):
            link(source, i, supply[i], 2 * k + 1)
        for j in members[i]:
            link(i, n + j, repeats * supply[i], 0)
    for j, quota in enumerate(quotas):
        link(n + j, sink, quota, 0)

    taken = [0] * n
    while True:
        cost, via, queue = {source: 0}, {}, deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                b, capacity, price = edges[e]
                if capacity and cost[a] + price < cost.get(b, 1 << 60):
                    cost[b], via[b] = cost[a] + price, e
                    queue.append(b)
        if sink not in via:
            return taken
        path, at = [], sink
        while at != source:
            path.append(via[at])
            at = edges[via[at] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount
        taken[edges[path[-1]][0]] += amount


def mix_sources(
    docs: DataFrame,
    sources: Column,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    ``docs`` needs ``doc_id`` and ``text``; ``sources`` is an array column with the sources that
    a document belongs to, null being a source like others. Returns one row for each row of
    ``docs``: ``doc_id``, ``size`` (words), ``pools`` (name, size and target of each of its sources)
    and ``taken`` (words, repetitions counted, at most ``repeats`` times the size). At most one
    document of a pattern is taken in part, so sources meet their targets to the word where the
    flow can fill them. Null and empty texts have size 0 and nothing is taken from them; documents
    without any source are not taken. An empty table gives an empty result.

    The driver gets one row for each membership pattern, never one for each document.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select(
        "doc_id", word_count(F.col("text")).alias("size"), F.to_json(F.array_sort(F.array_distinct(sources))).alias("pattern"),
        order.alias("order"), F.shiftrightunsigned(order, 64 - BINS_BITS).alias("bin"),
    )
    bins = sized.groupBy("pattern", "bin").agg(F.sum("size").alias("words"))
    patterns = bins.groupBy("pattern").agg(F.sum("words").alias("words")).select(
        "pattern", "words", F.from_json("pattern", "array<string>").alias("sources")).orderBy("pattern").collect()

    sizes: dict[str | None, int] = {}
    for row in patterns:
        for name in row.sources or []:
            sizes[name] = sizes.get(name, 0) + row.words
    targets = share_out(sizes, weights, share, repeats)
    number = {name: i for i, name in enumerate(targets)}
    taken = cheapest_flow(
        [row.words for row in patterns], [[number[name] for name in row.sources or []] for row in patterns],
        [round(target) for target in targets.values()], repeats,
    )
    plan = spark.createDataFrame(
        [(row.pattern, taken[i] // max(row.words, 1), taken[i] % max(row.words, 1),
          [(name, sizes[name], targets[name]) for name in row.sources or []]) for i, row in enumerate(patterns)],
        "pattern string, passes long, rest long, pools array<struct<name:string,size:long,target:double>>",
    )

    earlier = Window.partitionBy("pattern").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    before = bins.select("pattern", "bin", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    running = Window.partitionBy("pattern", "bin").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        sized.withColumn("until", F.sum("size").over(running))
        .join(before, ["pattern", "bin"]).join(plan, "pattern")
    )
    extra = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before") - F.col("until") + F.col("size")))
    return placed.select("doc_id", "size", "pools", (F.col("passes") * F.col("size") + extra).alias("taken"))
