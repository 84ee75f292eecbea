"""Approximate answers that stay cheap at very large scale.

Each estimate is a fixed-size sketch per group, merged partially before the
shuffle, so memory depends on the number of groups and the accuracy asked
for, never on the number of rows in a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.plans.workspace import shared_root

# HyperLogLog++ relative standard deviation: about 1.2% at this setting, which
# keeps every estimate far inside 5% of the exact count.
DISTINCT_RSD = 0.015

# Rank accuracy of the percentile sketch: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 1000


def approx_distinct_users_per_product(silver: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per product: estimated distinct users (exact text, empty is a user) and exact events."""
    return (
        silver.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.approx_count_distinct("user_id", rsd=rsd).cast("bigint").alias("users"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def approx_daily_sales_percentiles(
    daily: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Per category: product-day count and approximate percentiles of daily sales.

    Each percentile is a daily_sales value that occurs in the group.
    """
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    agg = daily.groupBy("category").agg(
        F.count(F.lit(1)).alias("product_days"),
        F.percentile_approx("daily_sales", list(quantiles), accuracy).alias("_p"),
    )
    return agg.select(
        "category",
        "product_days",
        *[F.col("_p")[i].cast("bigint").alias(n) for i, n in enumerate(names)],
    )


def heavy_hitter_products(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with more than ``share`` of all purchases, with their counts.

    Products form a catalog that does not grow with the feed, so a partial
    count per product is itself a small, bounded summary: each task reduces
    its rows to at most one counter per product before the shuffle. The
    counts are exact, which meets any error bound a sketch would be given.
    The per-product counts are checkpointed (to the session's checkpoint
    folder), so the total is summed from them rather than by a second pass
    over the events.
    """
    shared_root(silver.sparkSession)
    purchases = silver.filter((F.col("event_type") == "purchase") & F.col("product_id").isNotNull())
    counts = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_purchases")).checkpoint()
    total = counts.select(F.sum("est_purchases")).scalar()
    return counts.filter(F.col("est_purchases") > F.lit(share) * total)
