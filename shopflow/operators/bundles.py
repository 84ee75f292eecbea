"""Bundles of products that the same shoppers look at."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.similarity import item_similarity

SHARED_PERCENT = 20


def product_bundles(inter: DataFrame, shared_percent: int = SHARED_PERCENT) -> DataFrame:
    """``item_id``, ``bundle_id`` (the smallest item of the bundle) and ``items`` (its size) for each item.

    ``inter`` has ``USER_ID`` and ``ITEM_ID``. Two items are linked if at least ``shared_percent`` of the users
    who have either have both; a bundle is all that a chain of links connects.
    """
    either = F.col("n_i") + F.col("n_j") - F.col("co_users")
    links = item_similarity(inter).where(100 * F.col("co_users") >= shared_percent * either).select("item_id", "similar_item_id")
    found = connected_items(inter.select(F.col("ITEM_ID").alias("item_id")).distinct(), links.checkpoint())
    sizes = found.groupBy("bundle_id").agg(F.count(F.lit(1)).alias("items"))
    return found.join(sizes, "bundle_id").select("item_id", "bundle_id", "items")


def connected_items(items: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest item that links lead to, for each item; ``links`` hold both directions.

    Each step takes the smallest bundle among the neighbours and then that item's own bundle, so long chains
    shorten quickly. Steps end when none changes a row.
    """
    found = items.withColumn("bundle_id", F.col("item_id")).checkpoint()
    while True:
        near = links.join(found.withColumnsRenamed({"item_id": "similar_item_id", "bundle_id": "_near"}), "similar_item_id")
        lower = found.join(near.groupBy("item_id").agg(F.min("_near").alias("_near")), "item_id", "left").select(
            "item_id", F.col("bundle_id").alias("_before"), F.least("bundle_id", "_near").alias("_lower"))
        ahead = lower.select(F.col("item_id").alias("_lower"), F.col("_lower").alias("_ahead"))
        moved = lower.join(ahead, "_lower").select("item_id", "_before", F.least("_lower", "_ahead").alias("bundle_id")).checkpoint()
        found = moved.drop("_before")
        if moved.where("bundle_id != _before").isEmpty():
            return found
