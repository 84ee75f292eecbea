"""Approximate similar items from MinHash signatures of user sets.

For each of ``num_hashes`` hash functions, an item's signature value is the
smallest hash of its users (Broder, 1997); two items agree on a signature
value with probability equal to the Jaccard similarity of their user sets.
Signatures are plain min aggregates, combined partially before the shuffle.

Candidates are the items that agree on some signature value. Agreeing on
value k means sharing the user with the smallest k-th hash, so a group of
agreeing items is a subset of one user's history, and each item joins only
``num_hashes`` groups however many users it has. The agreement count gives
the Jaccard estimate, from which co-users and the cosine score follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.similarity import user_items
from shopflow.plans.workspace import shared_root


def item_signatures(edges: DataFrame, num_hashes: int = 32) -> DataFrame:
    """One row per item: ``item``, its number of users ``n`` and ``signature``, the min hash ``v`` of its users by hash index ``k``."""
    mins = [F.min(F.xxhash64(F.col("user"), F.lit(k))).alias(f"h{k}") for k in range(num_hashes)]
    per_item = edges.groupBy("item").agg(F.count(F.lit(1)).alias("n"), *mins)
    values = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"h{k}").alias("v")) for k in range(num_hashes)])
    return per_item.select("item", "n", values.alias("signature"))


def minhash_signatures(edges: DataFrame, num_hashes: int = 32) -> DataFrame:
    """One row per (item, hash index, min hash of its users), plus n = users of the item."""
    return item_signatures(edges, num_hashes).select("item", "n", F.inline("signature"))


def approx_item_similarity(
    inter: DataFrame, num_hashes: int = 32, max_items_per_user: int | None = None
) -> DataFrame:
    """Estimated similarity of item pairs that agree on at least one signature value.

    Output: item_id, similar_item_id, jaccard (estimated), co_users (estimated,
    rounded), n_i, n_j (exact) and score, the cosine co_users / sqrt(n_i * n_j).
    """
    spark = inter.sparkSession
    shared_root(spark)
    signatures = item_signatures(user_items(inter, max_items_per_user), num_hashes).where("item IS NOT NULL")
    items = signatures.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    # Signatures are short but agree in many pairs, so they are dealt as wide as the session's shuffles, and pairs are counted by number.
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = items.select("id", F.inline("signature")).repartition(width, "k", "v")
    a, b = values.alias("a"), values.alias("b")
    counted = (
        a.join(b, (F.col("a.k") == F.col("b.k")) & (F.col("a.v") == F.col("b.v")) & (F.col("a.id") < F.col("b.id")))
        .groupBy(F.col("a.id").alias("id_i"), F.col("b.id").alias("id_j"))
        .agg(F.count(F.lit(1)).alias("agree"))
    )
    first = items.select(F.col("id").alias("id_i"), F.col("item").alias("i"), F.col("n").alias("n_i"))
    second = items.select(F.col("id").alias("id_j"), F.col("item").alias("j"), F.col("n").alias("n_j"))
    agree = counted.join(first, "id_i").join(second, "id_j")
    jaccard = F.col("agree") / F.lit(float(num_hashes))
    co = F.round(jaccard / (1 + jaccard) * (F.col("n_i") + F.col("n_j"))).cast("bigint")
    est = agree.select("i", "j", "n_i", "n_j", jaccard.alias("jaccard"), co.alias("co_users"))
    both = est.select(
        F.col("i").alias("item_id"), F.col("j").alias("similar_item_id"), "jaccard", "co_users", "n_i", "n_j"
    ).unionByName(
        est.select(
            F.col("j").alias("item_id"), F.col("i").alias("similar_item_id"), "jaccard", "co_users",
            F.col("n_j").alias("n_i"), F.col("n_i").alias("n_j"),
        )
    )
    score = F.least(F.lit(1.0), F.col("co_users") / F.sqrt(F.col("n_i") * F.col("n_j")))
    return both.withColumn("score", score)


def approx_top_similar(scores: DataFrame, k: int = 5) -> DataFrame:
    """At most ``k`` neighbours per item by estimated score, then id as text."""
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc("similar_item_id"))
    return (
        scores.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("item_id", "similar_item_id", "co_users", "score", F.col("rank").cast("int").alias("rank"))
    )
