"""Versions of attributes over time, from the events that carry them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.parsing import parse_event_time


def changes(rows: DataFrame, keys: Sequence[str], time: str, same: str) -> DataFrame:
    """Rows whose ``same`` value differs from that of the row before, by ``time`` within the same keys; the first one too."""
    before = F.lag(same).over(Window.partitionBy(*keys).orderBy(time))
    return rows.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.col(same))).drop("_before")


def attribute_history(events: DataFrame, order_by: str = "ingest_seq") -> DataFrame:
    """One row per product and version of its name and category, with the time from which and until which it held.

    Events without a product, a readable time, a name or a category don't count. Of several events at one time the first
    delivered counts. Case and spaces around a text make no new version; a value that returns does.

    A product with a large share of all events is not sorted in one task: changes are first looked for within each
    day, and only those are compared over the product's whole time.
    """
    name, category = F.trim("product_name"), F.trim("category")
    told = events.select(
        order_by, "product_id", parse_event_time("timestamp").alias("valid_from"), name.alias("product_name"), category.alias("category"),
    ).where((F.length("product_id") > 0) & F.col("valid_from").isNotNull() & (F.length("product_name") > 0) & (F.length("category") > 0))
    first = F.min_by(F.struct("product_name", "category"), order_by)
    moments = told.groupBy("product_id", "valid_from").agg(first.alias("_said")).select(
        "product_id", "valid_from", "_said.*", F.to_date("valid_from").alias("_day"),
        F.struct(F.lower("_said.product_name"), F.lower("_said.category")).alias("_same"))
    versions = changes(changes(moments, ["product_id", "_day"], "valid_from", "_same"), ["product_id"], "valid_from", "_same")
    in_time = Window.partitionBy("product_id").orderBy("valid_from")
    return versions.select(
        "product_id", F.row_number().over(in_time).alias("version"), "product_name", "category", "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"))
