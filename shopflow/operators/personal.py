"""Personal suggestions: items a shopper has not looked at yet, ranked by how similar they are to those they have.

Similarity is learned from the whole history: items are similar when the same people look at them. An item's score for a
shopper is the sum of its similarities to the items that the shopper knows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.similarity import item_similarity, items_by_popularity, top_similar, with_places
from shopflow.plans.workspace import shared_root

NEIGHBOURS = 100


class Split(NamedTuple):
    """``user_id, item_id`` pairs to learn from, and one held-out pair for each user who has others."""

    train: DataFrame
    held_out: DataFrame


def split_latest(history: DataFrame) -> Split:
    """Hold out the item that each user looked at last.

    Pairs are the distinct users and items of rows without a NULL in any column. An item is as late as its last event; ties go to
    the smaller item id. Users with a single item keep it for training.
    """
    shared_root(history.sparkSession)
    pairs = history.dropna("any").groupBy("user_id", "item_id").agg(F.max("event_ts").alias("last")).checkpoint()
    latest_first = F.struct(-F.unix_micros("last"), F.col("item_id"))
    latest = pairs.groupBy("user_id").agg(F.min_by("item_id", latest_first).alias("item_id"), F.count("*").alias("items"))
    held_out = latest.where("items > 1").select("user_id", "item_id")
    return Split(pairs.select("user_id", "item_id").join(held_out, ["user_id", "item_id"], "left_anti"), held_out)


def best_items(scores: DataFrame, items: int) -> DataFrame:
    """The ``items`` best rows of each user as ``user_id, item_id, score, rank``, ties by item id."""
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= items)
    return ranked.select("user_id", "item_id", "score", "rank")


def places_by_popularity(train: DataFrame) -> DataFrame:
    """``item_id, place``: items numbered from 1 by falling number of users, ties by item id."""
    return items_by_popularity(train.select(F.col("item_id").alias("item"))).select(F.col("item").alias("item_id"), "place")


def suggest_popular(train: DataFrame, users: DataFrame, places: DataFrame, items: int) -> DataFrame:
    """For each of ``users`` (``user_id``), the ``items`` most popular items that they don't have, scored by minus their place.

    Someone with n items finds these among the first n + ``items`` places.
    """
    known = train.join(users, "user_id", "left_semi").groupBy("user_id").agg(F.count("*").alias("known"))
    reached = known.select("user_id", F.explode(F.sequence(F.lit(1), F.col("known") + items)).alias("place"))
    new = reached.join(places, "place").join(train, ["user_id", "item_id"], "left_anti")
    return best_items(new.select("user_id", "item_id", (-F.col("place")).cast("double").alias("score")), items)


def suggest_items(train: DataFrame, items: int = 5, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``items`` new items for every user in ``train`` (distinct ``user_id, item_id``): ``user_id, item_id, score, rank``.

    Each known item votes for its ``neighbours`` most similar ones. Where the votes lead to fewer items than asked for, popular ones follow, with
    negative scores. A user who has nearly everything gets what is left.
    """
    spark = train.sparkSession
    shared_root(spark)
    pairs = train.select(F.col("user_id").alias("USER_ID"), F.col("item_id").alias("ITEM_ID"))
    similar = top_similar(item_similarity(pairs), neighbours).select("item_id", "similar_item_id", "score")
    # Votes are by far the most rows. Each known item sends its own in one row, as numbers in the order of the ids, and takes part
    # itself without a score, which marks it as known.
    known = train.groupBy(F.col("item_id").alias("item")).agg(F.count("*").alias("users"))
    numbers = with_places(known, F.asc("item")).select(F.col("item").alias("similar_item_id"), "place").checkpoint()
    itself = numbers.select(F.col("similar_item_id").alias("item_id"), "similar_item_id", F.lit(None).cast("double").alias("score"))
    lists = similar.unionByName(itself).join(numbers, "similar_item_id").groupBy("item_id").agg(F.collect_list(F.struct("place", "score")).alias("near"))
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = train.join(lists, "item_id").select("user_id", F.col("near.place").alias("place"), F.col("near.score").alias("score")).repartition(width, "user_id")
    votes = dealt.select("user_id", F.inline(F.arrays_zip("place", "score"))).groupBy("user_id", "place").agg(
        F.sum("score").alias("score"), F.count_if(F.col("score").isNull()).alias("known"))
    new = votes.where("known = 0").select("user_id", F.col("place").alias("item_id"), "score")
    best = best_items(new, items).withColumnRenamed("item_id", "place").join(numbers, "place")
    liked = best.select("user_id", F.col("similar_item_id").alias("item_id"), "score", "rank").checkpoint()
    served = liked.groupBy("user_id").agg(F.count("*").alias("found")).where(F.col("found") >= items)
    short = train.select("user_id").distinct().join(served, "user_id", "left_anti")
    # Popular items may be among those already suggested, so as many more are looked up.
    more = suggest_popular(train, short, places_by_popularity(train), 2 * items).join(liked, ["user_id", "item_id"], "left_anti")
    return best_items(liked.unionByName(more), items)


def hit_rates(held_out: DataFrame, train: DataFrame, suggestions: DataFrame, items: int = 5) -> DataFrame:
    """One row: ``users`` with a held-out item, and for how many it was suggested (``hits``) or among the popular items (``popular_hits``)."""
    users = held_out.select("user_id")
    popular = suggest_popular(train, users, places_by_popularity(train), items)

    def hit(found: DataFrame, name: str) -> DataFrame:
        return found.select("user_id", "item_id", F.lit(1).alias(name))

    checked = held_out.join(hit(suggestions, "hit"), ["user_id", "item_id"], "left").join(hit(popular, "popular"), ["user_id", "item_id"], "left")
    return checked.agg(F.count("*").alias("users"), F.count("hit").alias("hits"), F.count("popular").alias("popular_hits"))
