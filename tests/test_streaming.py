"""Streaming jobs stopped and restarted on their checkpoint give the batch
result: no record lost, none repeated."""

from pyspark.sql import functions as F

from shopflow.operators.clean import build_silver
from shopflow.plans.workspace import read_table
from shopflow.schemas import EVENT_FIELDS
from shopflow.sources.buckets import bucket_folders, read_buckets, upsert_buckets
from shopflow.sources.events import read_bronze
from shopflow.streaming import jobs


def _feed_in_two_halves(spark, df, order_col, scratch, start):
    lo, hi = df.select(F.min(order_col), F.max(order_col)).first()
    mid = (lo + hi) // 2
    for part in (df.filter(F.col(order_col) <= mid), df.filter(F.col(order_col) > mid)):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/source")
        q = start(stream)
        q.awaitTermination()
        assert q.exception() is None


def test_stream_silver_equals_batch_silver(spark, small, scratch):
    feed = read_table(spark, small, "shop_events").select("ingest_seq", *EVENT_FIELDS)
    _feed_in_two_halves(spark, feed, "ingest_seq", scratch,
                        lambda s: jobs.stream_build_silver(s, f"{scratch}/silver", f"{scratch}/cp"))
    streamed = spark.read.parquet(f"{scratch}/silver").drop("batch_id")
    batch = build_silver(feed)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_state_takes_no_extra_lookup_to_count_its_rows(spark, small, scratch):
    feed = read_table(spark, small, "shop_events").select("ingest_seq", *EVENT_FIELDS)
    feed.limit(50).write.parquet(f"{scratch}/source")
    stream = spark.readStream.schema(feed.schema).parquet(f"{scratch}/source")
    query = jobs.stream_build_silver(stream, f"{scratch}/silver", f"{scratch}/cp")
    query.awaitTermination()
    states = [state for progress in query.recentProgress for state in progress["stateOperators"]]
    assert sum(state["numRowsUpdated"] for state in states) > 0
    assert all(state["numRowsTotal"] <= 0 for state in states)


def test_stream_bronze_lands_each_record_once(spark, small, scratch):
    feed = read_table(spark, small, "shop_events")
    _feed_in_two_halves(spark, feed, "ingest_seq", scratch,
                        lambda s: jobs.stream_to_bronze(s, f"{scratch}/bronze", f"{scratch}/cp"))
    back = read_bronze(spark, f"{scratch}/bronze")
    assert back.count() == feed.count()
    assert back.select("ingest_seq").distinct().count() == feed.count()
    # A restart with nothing new adds nothing.
    stream = spark.readStream.schema(feed.schema).parquet(f"{scratch}/source")
    jobs.stream_to_bronze(stream, f"{scratch}/bronze", f"{scratch}/cp").awaitTermination()
    assert read_bronze(spark, f"{scratch}/bronze").count() == feed.count()


def test_stream_activity_counts_every_parsed_event(spark, small, scratch):
    silver = build_silver(read_table(spark, small, "shop_events").select("ingest_seq", *EVENT_FIELDS))
    silver.write.parquet(f"{scratch}/silver_feed")
    feed = spark.read.parquet(f"{scratch}/silver_feed")
    _feed_in_two_halves(spark, feed, "ingest_seq", scratch,
                        lambda s: jobs.stream_hourly_product_activity(s, f"{scratch}/act", f"{scratch}/cp"))
    total = read_buckets(spark, f"{scratch}/act").agg(F.sum("events")).first()[0]
    assert total == silver.filter(F.col("timestamp").isNotNull()).count()


def test_an_upsert_leaves_untouched_buckets_as_they_are(spark, scratch):
    rows = [(None, 0)] + [(f"p{i}", 0) for i in range(100)]
    upsert_buckets(spark.createDataFrame(rows, "k string, v int"), f"{scratch}/t", ("k",), buckets=16)
    _, before = bucket_folders(spark, f"{scratch}/t")
    upsert_buckets(spark.createDataFrame([("p7", 1), (None, 1), ("new", 1)], "k string, v int"), f"{scratch}/t", ("k",))
    buckets, after = bucket_folders(spark, f"{scratch}/t")
    assert buckets == 16 and 1 <= sum(before.get(b) != after[b] for b in after) <= 3
    now = {r.k: r.v for r in read_buckets(spark, f"{scratch}/t").collect()}
    assert now == dict(rows) | {"p7": 1, None: 1, "new": 1}
    assert read_buckets(spark, f"{scratch}/t").count() == len(now)


def test_later_silver_batches_read_only_their_own_rows(spark, scratch):
    """A key seen before gives no row, even after its first batch's silver is out of reach."""
    def event(seq, user, name):
        return {"ingest_seq": seq, **dict.fromkeys(EVENT_FIELDS), "user_id": user, "product_name": name}

    schema = ", ".join(["ingest_seq bigint", *(f"`{c}` string" for c in EVENT_FIELDS)])
    batches = [[event(2, "a", "later"), event(1, "a", "first"), event(3, None, "no user")],
               [event(4, "a", "resent"), event(5, "b", "new"), event(6, None, "resent")]]
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/source")
        jobs.stream_build_silver(stream, f"{scratch}/silver{i}", f"{scratch}/cp").awaitTermination()
    names = [sorted(r.product_name for r in spark.read.parquet(f"{scratch}/silver{i}").collect()) for i in range(2)]
    assert names == [["first", "no user"], ["new"]]


def test_stock_falls_with_each_sale_after_the_count(spark, scratch):
    stock = spark.sql("""SELECT * FROM VALUES ('p', 2L, TIMESTAMP'2026-03-02'), ('q', 5L, TIMESTAMP'2026-03-02')
                         AS t(product_id, current_stock, last_counted_at)""")
    sales = ["('p', 'purchase', TIMESTAMP'2026-03-03'), ('p', 'purchase', TIMESTAMP'2026-03-02'), ('p', 'view', TIMESTAMP'2026-03-03')",
             "('p', 'purchase', TIMESTAMP'2026-03-04'), ('p', 'purchase', NULL), ('x', 'purchase', TIMESTAMP'2026-03-04')",
             "('p', 'purchase', TIMESTAMP'2026-03-02 00:00:01')"]
    left, folders = [], []
    for values in sales:
        rows = spark.sql(f"SELECT * FROM VALUES {values} AS t(product_id, event_type, timestamp)")
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        stream = spark.readStream.schema(rows.schema).parquet(f"{scratch}/source")
        jobs.stream_stock_on_hand(stream, stock, f"{scratch}/stock", f"{scratch}/cp").awaitTermination()
        left.append({r.product_id: r.stock_on_hand for r in read_buckets(spark, f"{scratch}/stock").collect()})
        folders.append(set(bucket_folders(spark, f"{scratch}/stock")[1].values()))
    assert left == [{"p": 1, "q": 5}, {"p": 0, "q": 5}, {"p": -1, "q": 5}]
    assert len(folders[0] & folders[1] & folders[2]) == 1
