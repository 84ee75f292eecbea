"""The inventory store: one row per product with attributes, stock and forecast.

The store is kept as immutable Parquet snapshots. Every change is a
DataFrame transformation from the old snapshot to a new one, which the caller
writes to a new folder: a table cannot be overwritten while it is read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.parsing import parse_decimal
from shopflow.schemas import INVENTORY, INVENTORY_COLUMNS


def conform_inventory(df: DataFrame) -> DataFrame:
    """Inventory columns in their declared order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in INVENTORY.fields])


def current_stock_levels(stock_counts: DataFrame) -> DataFrame:
    """Units on hand per product from the locations' latest counts.

    Per (product, location), only counts with a value at the latest count
    time matter, and if those disagree the smallest one counts. The sum over
    locations is the product's stock. Each step is a numeric aggregate, so
    every shuffle carries partial results only.
    """
    counted = stock_counts.filter(F.col("on_hand").isNotNull())
    per_time = counted.groupBy("product_id", "location", "counted_at").agg(
        F.min("on_hand").alias("on_hand")
    )
    per_location = per_time.groupBy("product_id", "location").agg(
        F.max("counted_at").alias("counted_at"),
        F.max_by("on_hand", "counted_at").alias("on_hand"),
    )
    return per_location.groupBy("product_id").agg(
        F.sum("on_hand").cast("bigint").alias("current_stock"),
        F.count(F.lit(1)).cast("int").alias("locations"),
        F.max("counted_at").alias("last_counted_at"),
    )


def distinct_products(raw: DataFrame, order_by: str = "ingest_seq") -> DataFrame:
    """Each product's first record (lowest ``order_by``) of any event type.

    A NULL or empty product_id names no product. Ids are exact text.
    """
    pid = F.col("product_id")
    attrs = F.struct("product_name", "category", "price", "rating")
    return (
        raw.filter(pid.isNotNull() & (pid != ""))
        .groupBy("product_id")
        .agg(F.min_by(attrs, F.col(order_by)).alias("_first"))
        .select("product_id", "_first.*")
    )


def init_inventory(products: DataFrame, stock: DataFrame | None = None) -> DataFrame:
    """Inventory rows of newly loaded products: exact decimals, stock, forecast 0.

    Bad decimal text gives NULL instead of aborting the load. Stock comes from
    a caller's per-product table (``product_id, current_stock``); a product
    without a count gets NULL stock.
    """
    rows = products.select(
        "product_id",
        "product_name",
        "category",
        parse_decimal("price").alias("price"),
        parse_decimal("rating").alias("rating"),
    )
    if stock is not None:
        rows = rows.join(stock.select("product_id", "current_stock"), "product_id", "left")
    else:
        rows = rows.withColumn("current_stock", F.lit(None))
    return conform_inventory(
        rows.withColumns(
            {"forecasted_demand": F.lit(0).cast("bigint"), "timestamp": F.lit(None).cast("timestamp")}
        )
    )


def put_inventory(current: DataFrame, rows: DataFrame) -> DataFrame:
    """Write whole rows by key: a loaded product replaces its old row entirely.

    ``rows`` must hold one row per product_id.
    """
    kept = current.join(rows.select("product_id"), "product_id", "left_anti")
    return conform_inventory(kept).unionByName(conform_inventory(rows))


def upsert_forecasts(inventory: DataFrame, forecasts: DataFrame, run_ts: datetime) -> DataFrame:
    """Set forecasted_demand and the run time on each forecast product's row.

    Other columns stay as they are; an unknown product gets a new row with
    only product_id, forecasted_demand and timestamp; rows without a forecast
    are unchanged. ``forecasts`` holds one row per product_id.
    """
    new = forecasts.select(
        "product_id",
        F.col("forecasted_demand").cast("bigint").alias("_forecast"),
        F.lit(True).alias("_hit"),
    )
    joined = inventory.join(new, "product_id", "full_outer")
    hit = F.col("_hit").isNotNull()
    cols = []
    for name in INVENTORY_COLUMNS:
        if name == "forecasted_demand":
            cols.append(F.when(hit, F.col("_forecast")).otherwise(F.col(name)).alias(name))
        elif name == "timestamp":
            cols.append(F.when(hit, F.lit(run_ts).cast("timestamp")).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return conform_inventory(joined.select(*cols))


def build_inventory(
    raw: DataFrame, stock: DataFrame, inventory: DataFrame, order_by: str = "ingest_seq"
) -> DataFrame:
    """Load every product seen in the source events into the inventory."""
    loaded = init_inventory(distinct_products(raw, order_by), stock)
    return put_inventory(inventory, loaded)
