"""Structured Streaming jobs of the event flow.

Every query is checkpointed: stopped and started again on the same
checkpoint, it resumes where it left off, with no record lost and none
written twice. Nothing is dropped for lateness, so there is no watermark.
State is kept in Spark's state store, and tables that change are bucketed, so
a micro-batch reads and writes only what its own keys touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators.clean import type_events
from shopflow.operators.inventory import init_inventory
from shopflow.operators.recommend import answer_requests
from shopflow.operators.sales import build_daily_sales
from shopflow.schemas import DEDUPE_KEYS, EVENT_FIELDS
from shopflow.sources.buckets import bucket_folders, upsert_buckets
from shopflow.sources.events import ARRIVAL_PARTITIONS, with_arrival_partitions
from shopflow.streaming.sinks import first_seen, upsert_sink

AVAILABLE_NOW = {"availableNow": True}

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark) -> None:
    """Keep streaming state in RocksDB (on local disk, with changelog
    checkpoints) unless the session already chose a state store: aggregation
    state without a watermark grows with the number of groups, more than
    executor memory should hold. A query keeps the provider it started with.
    Rows are not counted in the state, as that takes one more lookup for each
    row written.
    """
    current = spark.conf.get(STATE_PROVIDER, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def stream_to_bronze(
    events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, order_by: str = "ingest_seq"
) -> StreamingQuery:
    """Append each streamed record unchanged as a JSON line to bronze,
    foldered by arrival date and hour (``arrival_ts``).

    The file sink commits each micro-batch's files through its own log, so a
    restart never repeats or loses a record; readers of ``path`` see only
    committed files. Give the stream its own bronze root: batch appends into
    a streaming sink's folder are invisible to its readers.
    """
    out = with_arrival_partitions(events).select(
        F.col(order_by).cast("bigint").alias(order_by), *EVENT_FIELDS, *ARRIVAL_PARTITIONS
    ).hint("rebalance", *ARRIVAL_PARTITIONS)
    writer = (
        out.writeStream.format("json")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("compression", "none")
        .partitionBy(*ARRIVAL_PARTITIONS)
        .outputMode("append")
    )
    return _start(writer, trigger)


def stream_build_silver(events: DataFrame, silver_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Clean bronze into silver continuously, deduplicating across the whole stream.

    The first micro-batch with a (user, product, time text) keeps its row of
    the lowest ``ingest_seq``; later ones keep none. Rows are typed and written
    under the batch id, so a repeated micro-batch replaces its own output.
    """
    use_disk_backed_state(events.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{silver_root.rstrip('/')}/batch_id={batch_id}")

    firsts = first_seen(events.select("ingest_seq", *EVENT_FIELDS), DEDUPE_KEYS)
    writer = type_events(firsts).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def stream_daily_sales(
    silver: DataFrame, gold_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep gold daily sales current as silver rows stream in.

    The daily aggregation runs in Spark's state store (counts, means and
    first-by-order values all merge incrementally); each micro-batch emits
    the groups it changed and upserts them into gold, bucketed by day, as
    most events of a micro-batch are of the same few days.
    """
    use_disk_backed_state(silver.sparkSession)
    agg = build_daily_sales(silver)
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(upsert_sink(gold_root, ("product_id", "event_date"), ("event_date",)))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def hourly_product_activity(silver: DataFrame) -> DataFrame:
    """Events per product and event type in hourly event-time windows."""
    return (
        silver.filter(F.col("timestamp").isNotNull())
        .groupBy(F.window("timestamp", "1 hour"), "product_id", "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "product_id",
            "event_type",
            "events",
        )
    )


def stream_hourly_product_activity(
    silver: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain hourly activity counts from the silver stream (late rows count)."""
    use_disk_backed_state(silver.sparkSession)
    writer = (
        hourly_product_activity(silver)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_sink(root, ("window_start", "product_id", "event_type"), ("window_start",)))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def stream_new_products_to_inventory(
    events: DataFrame, inventory_root: str, stock: DataFrame, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Load each product into the inventory the first time the stream shows it.

    A product is loaded from its lowest-``ingest_seq`` record in the first
    micro-batch that carries it, replacing any old row whole, and never again.
    """
    use_disk_backed_state(events.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_buckets(init_inventory(batch, stock), inventory_root, ("product_id",))

    named = events.where(F.col("product_id") != "").select("ingest_seq", "product_id", "product_name", "category", "price", "rating")
    writer = first_seen(named, ("product_id",)).writeStream.outputMode("update").foreachBatch(write)
    return _start(writer.option("checkpointLocation", checkpoint), trigger)


def stream_stock_on_hand(
    silver: DataFrame, stock: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep each product's units on hand current between counts, as sales stream in.

    ``stock`` has one row for each counted product (``current_stock_levels``). Each
    purchase after a product's last count takes one unit off; those without a time
    take none, late ones count. Spark's state store keeps the number of sales, so a
    micro-batch writes totals, and a repeated one changes nothing.
    """
    use_disk_backed_state(silver.sparkSession)
    counted = stock.select("product_id", F.col("current_stock").alias("counted_stock"), "last_counted_at")
    seed_table(with_stock_on_hand(counted.withColumn("sold_since_count", F.lit(0).cast("bigint"))), root, ("product_id",))
    sales = silver.where("event_type = 'purchase'").select("product_id", "timestamp").join(counted, "product_id")
    sold = (
        sales.where(F.col("timestamp") > F.col("last_counted_at"))
        .groupBy("product_id")
        .agg(F.max("counted_stock").alias("counted_stock"), F.count(F.lit(1)).alias("sold_since_count"))
    )
    writer = with_stock_on_hand(sold).writeStream.outputMode("update").foreachBatch(upsert_sink(root, ("product_id",)))
    return _start(writer.option("checkpointLocation", checkpoint), trigger)


def with_stock_on_hand(sold: DataFrame) -> DataFrame:
    """Units left of each count after the sales since; negative if more were sold than counted."""
    left = (F.col("counted_stock") - F.col("sold_since_count")).alias("stock_on_hand")
    return sold.select("product_id", "counted_stock", "sold_since_count", left)


def seed_table(rows: DataFrame, root: str, keys: tuple[str, ...]) -> None:
    """Fill a bucketed table with its first rows, unless it has some."""
    if not bucket_folders(rows.sparkSession, root)[1]:
        upsert_buckets(rows, root, keys)


def stream_recommendations(
    requests: DataFrame, answers: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Answer requests as they arrive against a fixed answer table.

    A stream-static join keeps no state; the Parquet file sink commits each
    micro-batch once, so a restart neither loses nor repeats an answer.
    """
    answered = answer_requests(requests, answers).select("request_id", "status", "error", "products")
    writer = (
        answered.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, trigger)


def hourly_activity_sql(silver_sql: str) -> str:
    """Reference SQL (DuckDB) of the hourly activity table over silver rows."""
    return f"""
SELECT date_trunc('hour', "timestamp") AS window_start, date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
       product_id, event_type, count(*)::BIGINT AS events
FROM ({silver_sql}) WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""


def stock_on_hand_sql(silver_sql: str, stock_sql: str) -> str:
    """Reference SQL (DuckDB) of the stock on hand after all sales of the silver rows."""
    return f"""
SELECT c.product_id, current_stock AS counted_stock, count(s."timestamp") AS sold_since_count,
       current_stock - count(s."timestamp") AS stock_on_hand
FROM ({stock_sql}) c LEFT JOIN ({silver_sql}) s
  ON s.product_id = c.product_id AND s.event_type = 'purchase' AND s."timestamp" > c.last_counted_at
GROUP BY c.product_id, current_stock
"""
