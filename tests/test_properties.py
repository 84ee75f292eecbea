"""Laws the jobs must obey on the real tables, including the error bounds of
the approximate estimates checked against exact counts."""

import math

from pyspark.sql import functions as F

from shopflow.operators import estimates as est
from shopflow.operators.clean import build_silver, dedupe_events
from shopflow.plans import forecasting, reporting
from shopflow.plans.zone_jobs import daily_sales_table, interactions_table, silver_events, source_events


def test_dedupe_is_idempotent_and_partition_independent(spark, odd):
    raw = source_events(spark, odd)
    once = dedupe_events(raw)
    assert once.exceptAll(dedupe_events(once)).count() == 0
    assert once.exceptAll(dedupe_events(raw.repartition(7, "ingest_seq"))).count() == 0


def test_distinct_users_within_bounds(spark, odd):
    silver = silver_events(spark, odd)
    approx = est.approx_distinct_users_per_product(silver)
    exact = silver.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.countDistinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = approx.join(exact, "product_id").collect()
    assert rows and all(r.events == r.n for r in rows)
    err = [abs(r.users - r.exact) / max(r.exact, 1) for r in rows]
    assert max(err) <= 0.10
    assert sum(e <= 0.05 for e in err) >= 0.99 * len(err)


def test_percentiles_are_values_near_their_rank(spark, odd):
    daily = daily_sales_table(spark, odd)
    got = {r.category: r for r in est.approx_daily_sales_percentiles(daily).collect()}
    groups = {}
    for r in daily.select("category", "daily_sales").collect():
        groups.setdefault(r.category, []).append(r.daily_sales)
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        assert got[cat].product_days == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[cat], name)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            tol = max(1, 0.01 * n)
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_heavy_hitters_bounds(spark, odd):
    silver = silver_events(spark, odd)
    purchases = silver.filter((F.col("event_type") == "purchase") & F.col("product_id").isNotNull())
    n = purchases.count()
    exact = {r.product_id: r["count"] for r in purchases.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_purchases for r in est.heavy_hitter_products(silver).collect()}
    assert all(p in got for p, c in exact.items() if c > 0.01 * n)
    assert all(exact[p] > 0.005 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_job_row_counts_agree(spark, small):
    counts = {r.metric: r.value for r in reporting.job_row_counts(spark, small).collect()}
    summary = forecasting.product_summary(spark, small)
    assert counts["products_with_sales"] == summary.count()
    purchases = build_silver(source_events(spark, small)).filter(F.col("event_type") == "purchase")
    assert summary.agg(F.sum("recent_sales_count")).first()[0] == purchases.filter(
        F.col("product_id").isNotNull()).count()


def test_forecast_zero_law(spark, small):
    bad = forecasting.forecast_demand(spark, small).filter(
        (F.col("forecasted_demand") == 0) != (F.col("units") * 14 < F.col("days"))
    )
    assert bad.count() == 0


def test_upserts_are_idempotent(spark, odd):
    import datetime as dt

    from shopflow.operators.forecast import forecast_demand
    from shopflow.operators.inventory import put_inventory, upsert_forecasts
    from shopflow.plans.workspace import read_table

    inventory = read_table(spark, odd, "inventory")
    forecasts = forecast_demand(daily_sales_table(spark, odd)).checkpoint()
    run_ts = dt.datetime(2026, 6, 1, 1)
    once = upsert_forecasts(inventory, forecasts, run_ts).checkpoint()
    twice = upsert_forecasts(once, forecasts, run_ts)
    assert once.count() == twice.count() and once.exceptAll(twice).count() == 0
    rows = once.limit(20)
    put_once = put_inventory(inventory, rows).checkpoint()
    put_twice = put_inventory(put_once, rows)
    assert put_once.count() == put_twice.count() and put_once.exceptAll(put_twice).count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd):
    from shopflow.operators.sales import build_daily_sales

    raw = source_events(spark, odd)
    a = build_daily_sales(build_silver(raw))
    b = build_daily_sales(build_silver(raw.repartition(13, "user_id")))
    key = ["product_id", "event_date", "daily_sales", "day_of_week", "month", "product_name", "category"]
    assert a.select(*key).exceptAll(b.select(*key)).count() == 0
    assert b.select(*key).exceptAll(a.select(*key)).count() == 0
