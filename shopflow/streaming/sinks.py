"""What the streaming jobs share: rows whose key is new to the stream, and keyed tables kept current."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.sources.buckets import upsert_buckets


def first_seen(events: DataFrame, keys: tuple[str, ...], order_by: str = "ingest_seq") -> DataFrame:
    """One row for each key in the micro-batch that brings it first, the one with the lowest ``order_by``.

    For a stream in update mode. Spark's state store holds each key with its first row and the time of its first
    micro-batch, which is the same for a whole micro-batch and for a repeat of it after a failure. Only keys of
    the running micro-batch are looked up, and those with an earlier time give no row.
    """
    rest = [c for c in events.columns if c not in keys]
    kept = events.withColumn("_now", F.current_timestamp()).groupBy(*keys).agg(
        F.min_by(F.struct(*rest), F.col(order_by)).alias("_first"), F.min("_now").alias("_since"))
    return kept.where(F.col("_since") == F.current_timestamp()).select(*keys, "_first.*").select(*events.columns)


def upsert_sink(root: str, keys: tuple[str, ...], deal_by: tuple[str, ...] | None = None) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that upserts each micro-batch into a bucketed table.

    The same rows upserted twice give the same table, so a repeated micro-batch is harmless.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_buckets(batch, root, keys, deal_by)

    return write
