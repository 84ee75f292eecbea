"""Keyed tables dealt into buckets, so that a change rewrites only the buckets it touches.

Each upsert writes the touched buckets anew and then records their folders in an append-only log, in one
file. Readers see the folders recorded last; an upsert that fails before its record changes nothing, and one
repeated after a failure gives the same table. The number of buckets is fixed by the first upsert.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.zones import is_missing_path

BUCKETS = 32
LOG_SCHEMA = "published_at bigint, buckets int, bucket int, folder string"


def _log(root: str) -> str:
    return root.rstrip("/") + "/_buckets"


def bucket_folders(spark: SparkSession, root: str) -> tuple[int | None, dict[int, str]]:
    """The number of buckets, None before the first upsert, and the current folder of each that has rows."""
    try:
        log = spark.read.schema(LOG_SCHEMA).json(_log(root))
    except AnalysisException as error:
        if is_missing_path(error):
            return None, {}
        raise
    latest = log.groupBy("buckets", "bucket").agg(F.max_by("folder", "published_at").alias("folder")).collect()
    return (latest[0].buckets if latest else None), {row.bucket: row.folder for row in latest}


def read_buckets(spark: SparkSession, root: str) -> DataFrame:
    """All rows of a bucketed table."""
    _, folders = bucket_folders(spark, root)
    if not folders:
        raise FileNotFoundError(f"no bucketed table under {root}")
    return spark.read.parquet(*folders.values())


def same_key(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> Column:
    """Join condition of equal keys, NULL equal to NULL."""
    match = F.lit(True)
    for key in keys:
        match = match & left[key].eqNullSafe(right[key])
    return match


def upsert_rows(current: DataFrame, updates: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``current`` with the rows of every key in ``updates`` replaced by the update."""
    changed = updates.select(*keys)
    return current.join(changed, same_key(current, changed, keys), "left_anti").unionByName(updates.select(*current.columns))


def upsert_buckets(
    rows: DataFrame, root: str, keys: tuple[str, ...], deal_by: tuple[str, ...] | None = None, buckets: int = BUCKETS
) -> None:
    """Replace the table's rows that have a key of ``rows``, and add those with new keys.

    ``rows`` has one row for each key. Buckets are dealt by ``deal_by``, some of the keys; by default by all.
    Choose columns whose values change together, such as a date, so that a change touches few buckets.
    """
    spark = rows.sparkSession
    stored, folders = bucket_folders(spark, root)
    buckets = stored or buckets
    bucket = F.pmod(F.xxhash64(*(deal_by or keys)), F.lit(buckets)).cast("int")
    # Spark can't cache a micro-batch that its state left sorted; dealing the rows anew ends that order.
    changes = rows.repartition(bucket).persist()
    try:
        touched = [row[0] for row in changes.select(bucket).distinct().collect()]
        if not touched:
            return
        table = changes
        old = [folders[number] for number in touched if number in folders]
        if old:
            table = upsert_rows(spark.read.schema(rows.schema).parquet(*old), changes, keys)
        version = f"{root.rstrip('/')}/v={uuid.uuid4().hex}"
        table.withColumn("_bucket", bucket).hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(version)
    finally:
        changes.unpersist()
    now = time.time_ns()
    entries = [(now, buckets, number, f"{version}/_bucket={number}") for number in touched]
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").json(_log(root))
