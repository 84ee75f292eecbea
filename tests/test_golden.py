"""A hand-made eleven-event fixture that pins the cleaning, sales, forecast and
similarity rules row by row. All values are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopflow.operators.clean import build_silver, dedupe_events
from shopflow.operators.forecast import forecast_demand
from shopflow.operators.inventory import build_inventory, put_inventory, upsert_forecasts
from shopflow.operators.sales import build_daily_sales, first_products, product_summary
from shopflow.schemas import EVENT_FIELDS, INVENTORY

ROWS = [
    (1, "u1", "10", "purchase", "2025-05-23 10:00:00.000000", "2025-05-23", "Kettle", "Kitchen", "20.00", "4.5"),
    (2, "u1", "10", "purchase", "2025-05-23 10:00:00.000000", "2025-05-23", "Kettle", "Kitchen", "20.00", "4.5"),
    (3, "u2", "10", "purchase", "2025-05-23 11:00:00.900000", "2025-05-23", "Kettle", "Kitchen", "30.00", ""),
    (4, "u1", "2", "view", "2025-05-23 12:00:00.000000", "2025-05-23", "Mug", "Kitchen", "5.00", "4.0"),
    (5, "u1", "2", "purchase", "2025-05-23 12:00:00.000000", "2025-05-23", "Mug", "Kitchen", "5.00", "4.0"),
    (6, "u2", "2", "purchase", "2025-05-25 09:00:00.000000", "2025-05-25", "Mug", "Kitchen", "n/a", "4.0"),
    (7, "u3", "2", "purchase", "2025-05-25 09:30:00", "2025-05-25", "Mug", "Kitchen", "5.00", "3.0"),
    (8, "u3", "2", "purchase", "2025-05-26 09:30:00", "2025-05-26", "Mug", "Kitchen", "6.00", "3.0"),
    (9, None, "3", "purchase", "2025-05-25 13:00:00.000000", "2025-05-25", "Lamp", "Home", "12.50", "5.0"),
    (10, "u2", "3", "Purchase", "2025-05-26 08:00:00.000000", "2025-05-26", "Lamp", "Home", "12.50", "5.0"),
    (11, "u4", "4", "view", "2025-05-26 09:00:00.000000", "2025-05-26", "Rug", "Home", "40.00", "3.5"),
]
SCHEMA = "ingest_seq bigint, " + ", ".join(f"{c} string" for c in EVENT_FIELDS)


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_silver_drops_exact_copy_and_displaced_purchase(raw):
    kept = sorted(r.ingest_seq for r in build_silver(raw).collect())
    assert kept == [1, 3, 4, 6, 7, 8, 9, 10, 11]


def test_null_keys_compare_equal(spark):
    twice = spark.createDataFrame([ROWS[8], (12,) + ROWS[8][1:]], SCHEMA)
    assert [r.ingest_seq for r in dedupe_events(twice).collect()] == [9]


def test_daily_sales(raw):
    got = {
        (r.product_id, r.event_date.date().isoformat()): (
            r.daily_sales, r.avg_price, r.avg_rating, r.day_of_week, r.month
        )
        for r in build_daily_sales(build_silver(raw)).collect()
    }
    assert got == {
        ("10", "2025-05-23"): (2, 25.0, 4.5, 6, 5),
        ("2", "2025-05-25"): (2, 5.0, 3.5, 1, 5),
        ("2", "2025-05-26"): (1, 6.0, 3.0, None, None),
        ("3", "2025-05-25"): (1, 12.5, 5.0, 1, 5),
    }


def test_daily_sales_sum_to_purchases(raw):
    silver = build_silver(raw)
    total = build_daily_sales(silver).agg(F.sum("daily_sales")).first()[0]
    assert total == silver.filter(F.col("event_type") == "purchase").count()


def test_forecast_over_all_days(raw):
    got = {r.product_id: (r.units, r.days, r.forecasted_demand)
           for r in forecast_demand(build_daily_sales(build_silver(raw))).collect()}
    assert got == {"10": (2, 4, 4), "2": (3, 4, 5), "3": (1, 4, 2)}


def test_first_products_sort_as_text(raw):
    summary = product_summary(build_daily_sales(build_silver(raw)))
    assert [r.product_id for r in first_products(summary, 2).collect()] == ["10", "2"]


def _empty_inventory(spark):
    return spark.createDataFrame([], INVENTORY)


def test_inventory_load_then_forecast_then_reload(spark, raw):
    stock = spark.createDataFrame([("10", 40), ("2", 31)], "product_id string, current_stock bigint")
    inv = build_inventory(raw, stock, _empty_inventory(spark))
    rows = {r.product_id: r for r in inv.collect()}
    assert set(rows) == {"10", "2", "3", "4"}
    assert rows["2"].price == rows["2"].price.__class__("5.0000")
    assert rows["10"].current_stock == 40 and rows["3"].current_stock is None
    assert all(r.forecasted_demand == 0 and r.timestamp is None for r in rows.values())

    forecasts = spark.createDataFrame([("10", 4), ("2", 5), ("3", 2), ("99", 7)],
                                      "product_id string, forecasted_demand bigint")
    run_ts = dt.datetime(2025, 5, 27, 1, 0)
    after = {r.product_id: r for r in upsert_forecasts(inv, forecasts, run_ts).collect()}
    assert after["10"].forecasted_demand == 4 and after["10"].timestamp == run_ts
    assert after["4"].forecasted_demand == 0 and after["4"].timestamp is None
    assert after["99"].product_name is None and after["99"].forecasted_demand == 7

    reloaded = put_inventory(upsert_forecasts(inv, forecasts, run_ts), inv.filter(F.col("product_id") == "10"))
    again = {r.product_id: r for r in reloaded.collect()}
    assert again["10"].forecasted_demand == 0 and again["10"].timestamp is None
    assert again["2"].forecasted_demand == 5


def test_incremental_rerun_changes_nothing(spark, raw):
    from shopflow.operators import incremental as inc

    feed = raw.withColumn("arrival_ts", F.when(F.col("ingest_seq") <= 5, F.lit("2025-05-24")).otherwise(
        F.lit("2025-05-27")).cast("timestamp"))
    early, late = inc.split_by_arrival(feed, dt.datetime(2025, 5, 25))
    silver, keys, gold = inc.first_run(early)
    silver, keys, gold = inc.fold_in(silver, keys, gold, late)
    full = build_daily_sales(build_silver(raw))
    assert gold.exceptAll(full).count() == 0 and full.exceptAll(gold).count() == 0
    silver2, keys2, gold2 = inc.fold_in(silver, keys, gold, late)
    assert silver2.count() == silver.count()
    assert gold2.exceptAll(gold).count() == 0 and gold.exceptAll(gold2).count() == 0


def test_calendar_features(raw):
    from shopflow.operators.sales import calendar_features

    got = {r.ingest_seq: (r.day_of_week, r.month) for r in calendar_features(build_silver(raw)).collect()}
    assert got[6] == (1, 5) and got[1] == (6, 5) and got[7] == (None, None)
