"""Workspace helpers: where jobs read and write, and how input times are typed."""

import datetime as dt

from pyspark.sql import types as T

from shopflow.plans import workspace
from shopflow.plans.workspace import read_table, run_folder, shared_root


def test_zone_less_times_read_as_timestamps(spark, small):
    feed = read_table(spark, small, "shop_events")
    assert isinstance(feed.schema["arrival_ts"].dataType, T.TimestampType)
    first = feed.orderBy("ingest_seq").select("arrival_ts").first()[0]
    raw = spark.read.parquet(f"{small}/shop_events.parquet").orderBy("ingest_seq").select("arrival_ts").first()[0]
    assert first.replace(tzinfo=None) == raw.replace(tzinfo=None)
    assert first.year == 2026 and isinstance(first, dt.datetime)


def test_shared_root_is_stable_and_run_folders_are_fresh(spark):
    root = shared_root(spark)
    assert shared_root(spark) == root
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root.rstrip("/"))


def test_tasks_read_small_parts_unless_the_session_chose(spark):
    chosen = spark.conf.get(workspace.SCAN_BYTES, None)
    try:
        spark.conf.unset(workspace.SCAN_BYTES)
        workspace.prepare_session(spark)
        assert spark.conf.get(workspace.SCAN_BYTES) == "32m"
        spark.conf.set(workspace.SCAN_BYTES, "64m")
        workspace.prepare_session(spark)
        assert spark.conf.get(workspace.SCAN_BYTES) == "64m"
    finally:
        spark.conf.unset(workspace.SCAN_BYTES)
        if chosen is not None:
            spark.conf.set(workspace.SCAN_BYTES, chosen)
