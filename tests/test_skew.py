"""Hot keys: a group of resent copies holding a third of all rows, and a
crawler account with far more items than any shopper. Rows are made up."""

from pyspark.sql import functions as F

from shopflow.operators.clean import build_silver
from shopflow.schemas import EVENT_FIELDS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_copy_group_collapses_before_the_shuffle(spark):
    normal = spark.range(0, 20000, numPartitions=8).select(
        (F.col("id") + 1).alias("ingest_seq"),
        F.concat(F.lit("u"), (F.col("id") % 500).cast("string")).alias("user_id"),
        (F.col("id") % 97).cast("string").alias("product_id"),
        F.lit("view").alias("event_type"),
        F.format_string("2026-03-01 10:%02d:%02d.%06d", F.col("id") % 60, (F.col("id") / 60 % 60).cast("int"),
                        F.col("id")).alias("timestamp"),
        *[F.lit("x").alias(c) for c in EVENT_FIELDS[4:]],
    )
    copies = spark.range(0, 10000, numPartitions=8).select(
        (F.col("id") + 100000).alias("ingest_seq"),
        F.lit("crawler").alias("user_id"), F.lit("7").alias("product_id"), F.lit("view").alias("event_type"),
        F.lit("2026-03-01 11:00:00.000001").alias("timestamp"), *[F.lit("x").alias(c) for c in EVENT_FIELDS[4:]],
    )
    silver = build_silver(normal.unionByName(copies))
    assert silver.filter(F.col("user_id") == "crawler").select("ingest_seq").collect()[0][0] == 100000
    plan = _plan(silver)
    assert plan.index("partial_min_by") > plan.index("Exchange hashpartitioning")  # printed top-down
    assert "Window" not in plan
