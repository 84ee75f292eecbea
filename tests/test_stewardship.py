"""The shared database, erasure, quarantine and attribute history on a hand-made feed. All values are made up for the test."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from shopflow.operators.history import attribute_history
from shopflow.operators.clean import build_silver
from shopflow.plans import stewardship
from shopflow.plans.catalog_jobs import build_zones
from shopflow.schemas import EVENT_FIELDS
from shopflow.sources.zones import ZONE_TABLES

FEED = [
    (1, "ann", "10", "purchase", "2025-05-23 10:00:00.000000", "2025-05-23", "Kettle", "Kitchen", "20.00", "4.5"),
    (2, "bob", "10", "purchase", "2025-05-23 11:00:00.000000", "2025-05-23", "Kettle", "Kitchen", "30.00", ""),
    (3, " ann ", "10", "purchase", "2025-05-23 12:00:00.000000", "2025-05-23", " KETTLE", "kitchen ", "40.00", "4.0"),
    (4, "ann", "2", "purchase", "2025-05-24 12:00:00.000000", "2025-05-24", "Mug", "Kitchen", "5.00", "4.0"),
    (5, "bob", "2", "view", "2025-05-24 12:00:00.000000", "2025-05-24", "Mug", "Kitchen", "n/a", "4,5"),
    (6, None, "2", "purchase", "2025-05-25 12:00:00.000000", "2025-05-25", "Cup", "Kitchen", "5.00", "NaN"),
    (7, "annabel", "2", "", "2025-05-25T12:00:00Z", "25/05/2025", "Cup", "Kitchen", None, None),
    (8, "ANN", "2", "view", "2025-05-26 12:00:00.000000", "", "mug", "Kitchen", "", ""),
    (9, "ann", "10", "view", "2025-05-23 10:00:00.000000", "2025-05-23", "Pot", "Kitchen", "20.00", "4.5"),
]
SCHEMA = "ingest_seq bigint, " + ", ".join(f"{c} string" for c in EVENT_FIELDS)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    feed = spark.createDataFrame(FEED, SCHEMA).withColumn("arrival_ts", F.lit(dt.datetime(2025, 5, 27)))
    feed.write.parquet(f"{folder}/shop_events.parquet")
    return folder


@pytest.fixture()
def database():
    return f"zones_{uuid.uuid4().hex[:8]}"


def rows_by_table(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_another_session_finds_the_zones_after_each_build(spark, tables, database):
    want = {"bronze_dataset": (9,), "silver_cleaned_data": (8,), "gold_forecast_ready": (3,), "gold_recommendations_ready": (6,)}
    for _ in range(2):
        assert rows_by_table(stewardship.shared_zone_database(spark, tables, database)) == want
    visitor = spark.newSession()
    assert visitor.sql(f"SELECT sum(daily_sales) FROM {database}.gold_forecast_ready").first()[0] == 5
    assert {t.tableType for t in visitor.catalog.listTables(database)} == {"MANAGED"}


def test_shared_tables_hold_what_the_zones_hold(spark, small, database):
    zones, tables = build_zones(spark, small), stewardship.save_zones(spark, small, database)
    for name in ZONE_TABLES:
        assert tables[name].dtypes == zones[name].dtypes and spark_rows(tables[name]) == spark_rows(zones[name])


def test_erasing_again_or_a_stranger_changes_nothing(spark, tables, database):
    stewardship.erase_user(spark, tables, "ann", database)
    for user in ("ann", "nobody"):
        got = rows_by_table(stewardship.erase_from_database(spark, database, user))
        assert all(before == after and not changed for before, after, changed in got.values())


def test_quarantine_gives_reasons_and_passes_on_the_rest(spark, tables, scratch):
    got = {r.ingest_seq: r.reasons for r in stewardship.quarantine_invalid_events(spark, tables, scratch).collect()}
    assert got == {
        5: ["unparsed price", "unparsed rating"],
        6: ["missing user_id"],
        7: ["missing event_type", "unparsed timestamp", "unparsed event_date"],
        8: ["missing event_date"],
    }
    valid = spark.read.parquet(f"{scratch}/cleaned_data")
    silver = build_silver(spark.createDataFrame(FEED, SCHEMA))
    assert spark_rows(valid) == spark_rows(silver.where(~F.col("ingest_seq").isin(*got)))
    assert {r.ingest_seq: r.price for r in spark.read.parquet(f"{scratch}/quarantine").collect()} == {5: "n/a", 6: "5.00", 7: None, 8: ""}


def test_history_versions(spark):
    events = spark.createDataFrame(FEED, SCHEMA)
    day = dt.datetime(2025, 5, 23, 10)
    want = [
        ("10", 1, "Kettle", "Kitchen", day, None),
        ("2", 1, "Mug", "Kitchen", dt.datetime(2025, 5, 24, 12), dt.datetime(2025, 5, 25, 12)),
        ("2", 2, "Cup", "Kitchen", dt.datetime(2025, 5, 25, 12), dt.datetime(2025, 5, 26, 12)),
        ("2", 3, "mug", "Kitchen", dt.datetime(2025, 5, 26, 12), None),
    ]
    for sent in (events, events.union(events.withColumn("ingest_seq", F.col("ingest_seq") + 100))):
        assert sorted(map(tuple, attribute_history(sent).collect()), key=lambda r: r[:2]) == want
