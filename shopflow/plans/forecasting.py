"""Forecast and inventory jobs over a tables folder.

The daily run forecasts each product's demand for the next 7 days from gold
daily sales and upserts it into the inventory; the model path parses the
forecast model's replies and upserts the usable ones. Every job that changes
the inventory writes a new snapshot folder and returns it as read back.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import forecast as fc
from shopflow.operators import inventory as inv
from shopflow.operators import sales
from shopflow.operators.demand_model import forecast_errors, predict_demand
from shopflow.plans.workspace import prepare_session, read_table, run_folder
from shopflow.plans.zone_jobs import DAILY_SALES_SQL, daily_sales_table, run_build_daily_sales, source_events
from shopflow.sources.zones import read_zone, write_zone

# The scheduled daily run: 01:00 on the day after the feed's last event day.
DAILY_RUN_TS = datetime(2026, 6, 1, 1, 0, 0)
HORIZON_DAYS = 7
LOOKBACK_DAYS = 28
# Backtest origins: the three weeks whose following horizon lies inside the feed.
BACKTEST_FIRST = date(2026, 5, 4)
BACKTEST_LAST = date(2026, 5, 24)
# The last day that the demand model knows; the feed holds the week after it.
DEMAND_AS_OF = date(2026, 5, 24)


def _snapshot(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    out = run_folder(spark, job) + "/inventory"
    write_zone(df, out)
    return read_zone(spark, out)


def product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: name, category and total sales, the model prompt's inputs."""
    return sales.product_summary(daily_sales_table(spark, tables_dir))


def first_products(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """The first ``n`` product summaries by id as text."""
    return sales.first_products(product_summary(spark, tables_dir), n)


def category_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per category and event day."""
    return sales.category_daily_sales(daily_sales_table(spark, tables_dir))


def forecast_demand(spark: SparkSession, tables_dir: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """7-day demand per product by the mean method over a trailing window.

    Runs over the persisted gold zone, so the table-wide latest day is a
    cheap scan of gold instead of a second pass over the whole feed.
    """
    gold = run_build_daily_sales(spark, tables_dir)
    return fc.forecast_demand(gold, HORIZON_DAYS, lookback_days=lookback_days)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean-method forecasts replayed on past days next to the sales that followed."""
    return fc.forecast_backtest(
        daily_sales_table(spark, tables_dir), BACKTEST_FIRST, BACKTEST_LAST, HORIZON_DAYS, LOOKBACK_DAYS
    )


def train_demand_model(spark: SparkSession, tables_dir: str, as_of: date = DEMAND_AS_OF, root: str | None = None) -> DataFrame:
    """Units each product is expected to sell in the week after ``as_of``, by a model learned from the weeks before.

    Writes the ``predictions``, and their error next to the mean forecast's as ``evaluation``, under ``root``.
    """
    root = root or run_folder(spark, "demand_model")
    daily = run_build_daily_sales(spark, tables_dir, f"{root}/zones")
    predict_demand(daily, as_of).write.parquet(f"{root}/predictions")
    predictions = spark.read.parquet(f"{root}/predictions")
    forecast_errors(predictions, daily, as_of).write.parquet(f"{root}/evaluation")
    return predictions


def render_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast prompt of every product."""
    return fc.render_prompts(product_summary(spark, tables_dir), HORIZON_DAYS)


def current_stock_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units on hand per product from the locations' latest counts."""
    prepare_session(spark)
    return inv.current_stock_levels(read_table(spark, tables_dir, "stock_counts"))


def build_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every product of the source events into a new inventory snapshot."""
    stock = current_stock_levels(spark, tables_dir)
    new = inv.build_inventory(
        source_events(spark, tables_dir), stock, read_table(spark, tables_dir, "inventory")
    )
    return _snapshot(spark, new, "build_inventory")


def refreshed_inventory(spark: SparkSession, tables_dir: str, run_ts: datetime = DAILY_RUN_TS) -> DataFrame:
    """The daily run: silver and gold are rebuilt and written, then every
    product's forecast is upserted into a new inventory snapshot."""
    daily = run_build_daily_sales(spark, tables_dir)
    new = fc.refresh_forecasts(daily, read_table(spark, tables_dir, "inventory"), run_ts, HORIZON_DAYS)
    return _snapshot(spark, new, "refresh_forecasts")


def refresh_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily forecast refresh of the inventory (new snapshot)."""
    return refreshed_inventory(spark, tables_dir)


def stock_coverage_days(spark: SparkSession, tables_dir: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Days of stock left per inventory product at its trailing mean daily sales."""
    gold = run_build_daily_sales(spark, tables_dir)
    rates = fc.forecast_demand(gold, HORIZON_DAYS, lookback_days=lookback_days)
    return fc.stock_coverage(read_table(spark, tables_dir, "inventory"), rates)


def restock_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose forecast demand exceeds their stock after the daily refresh."""
    refreshed = refreshed_inventory(spark, tables_dir)
    short = refreshed.filter(
        F.col("current_stock").isNotNull() & (F.col("forecasted_demand") > F.col("current_stock"))
    )
    return short.select(
        "product_id",
        "product_name",
        "current_stock",
        "forecasted_demand",
        (F.col("forecasted_demand") - F.col("current_stock")).cast("bigint").alias("shortfall"),
    )


def inventory_forecast_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the daily refresh: rows added, and rows whose forecast changed.

    Products whose forecast stayed the same are absent even though their
    forecast time moved.
    """
    before = read_table(spark, tables_dir, "inventory").select(
        "product_id", F.col("forecasted_demand").alias("old_forecast"), F.lit(True).alias("_existed")
    )
    after = refreshed_inventory(spark, tables_dir).select(
        "product_id", F.col("forecasted_demand").alias("new_forecast")
    )
    existed = F.col("_existed").isNotNull()
    return (
        after.join(before, "product_id", "left")
        .filter(~existed | ~F.col("old_forecast").eqNullSafe(F.col("new_forecast")))
        .select(
            "product_id",
            F.when(existed, F.lit("updated")).otherwise(F.lit("added")).alias("change"),
            "old_forecast",
            "new_forecast",
        )
    )


# ---------------------------------------------------------------------------
# The model path.


def parse_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit count and usability of every model reply."""
    prepare_session(spark)
    parsed = fc.parse_predictions(read_table(spark, tables_dir, "model_replies"))
    return parsed.select("reply_id", "run_ts", "product_id", "reply_text", "prediction", "ok")


def latest_model_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the usable model forecast of the latest run."""
    prepare_session(spark)
    return fc.latest_model_forecasts(fc.parse_predictions(read_table(spark, tables_dir, "model_replies")))


def apply_model_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the latest run's usable model forecasts into a new inventory snapshot."""
    latest = latest_model_forecasts(spark, tables_dir)
    new = fc.apply_model_forecasts(read_table(spark, tables_dir, "inventory"), latest)
    return _snapshot(spark, new, "apply_model_forecasts")


def model_reply_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: calls, usable, failed and unusable replies, retried products."""
    prepare_session(spark)
    return fc.model_reply_quality(fc.parse_predictions(read_table(spark, tables_dir, "model_replies")))


def model_vs_mean_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest model forecast against the daily refresh's mean-method forecast."""
    latest = latest_model_forecasts(spark, tables_dir)
    mean = fc.forecast_demand(run_build_daily_sales(spark, tables_dir), HORIZON_DAYS)
    return fc.model_vs_mean_forecast(latest, mean)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what these jobs return, over the source
# tables registered as views under their names. Tests compare the jobs with it.

PRODUCT_SUMMARY_SQL = f"""
WITH daily AS ({DAILY_SALES_SQL})
SELECT product_id,
  struct_extract(arg_min({{'n': product_name, 'c': category}}, coalesce(event_date, TIMESTAMP '9999-12-31')), 'n') AS product_name,
  struct_extract(arg_min({{'n': product_name, 'c': category}}, coalesce(event_date, TIMESTAMP '9999-12-31')), 'c') AS category,
  sum(daily_sales)::BIGINT AS recent_sales_count
FROM daily WHERE product_id IS NOT NULL
GROUP BY product_id
"""

FIRST_PRODUCTS_SQL = f"SELECT * FROM ({PRODUCT_SUMMARY_SQL}) ORDER BY product_id LIMIT 4"

CATEGORY_DAILY_SALES_SQL = f"""
WITH daily AS ({DAILY_SALES_SQL})
SELECT category, event_date, sum(daily_sales)::BIGINT AS units, count(*)::BIGINT AS products
FROM daily GROUP BY category, event_date
"""

FORECAST_DEMAND_SQL = f"""
WITH daily AS ({DAILY_SALES_SQL}),
d AS (SELECT * FROM daily WHERE product_id IS NOT NULL AND event_date IS NOT NULL),
span AS (SELECT max(event_date)::DATE AS hi FROM d),
u AS (
  SELECT product_id,
         sum(CASE WHEN event_date::DATE BETWEEN hi - 27 AND hi THEN daily_sales ELSE 0 END)::BIGINT AS units
  FROM d, span GROUP BY product_id
)
SELECT product_id, units, 28 AS days, ((14 * units + 28) // 56)::BIGINT AS forecasted_demand FROM u
"""

FORECAST_BACKTEST_SQL = f"""
WITH daily AS ({DAILY_SALES_SQL}),
d AS (SELECT product_id, event_date::DATE AS day, daily_sales FROM daily
      WHERE product_id IS NOT NULL AND event_date IS NOT NULL),
o AS (SELECT unnest(generate_series(DATE '2026-05-04', DATE '2026-05-24', INTERVAL 1 DAY))::DATE AS a),
p AS (SELECT DISTINCT product_id FROM d),
s AS (
  SELECT p.product_id, o.a,
    (SELECT coalesce(sum(daily_sales), 0) FROM d WHERE d.product_id = p.product_id AND d.day BETWEEN o.a - 27 AND o.a) AS units,
    (SELECT coalesce(sum(daily_sales), 0) FROM d WHERE d.product_id = p.product_id AND d.day BETWEEN o.a + 1 AND o.a + 7) AS actual
  FROM p, o
)
SELECT product_id, a AS as_of, units::BIGINT AS units, ((14 * units + 28) // 56)::BIGINT AS forecast,
       actual::BIGINT AS actual, abs((14 * units + 28) // 56 - actual)::BIGINT AS abs_error
FROM s WHERE units > 0 OR actual > 0
"""

RENDER_PROMPTS_SQL = f"""
SELECT product_id,
  'Product: ' || coalesce(product_name, '') || chr(10) || 'Category: ' || coalesce(category, '') || chr(10)
  || 'Recent Sales Count: ' || recent_sales_count::VARCHAR || chr(10) || chr(10)
  || 'Predict how many units will sell in the next 7 days. Reply with the unit count only.' AS prompt
FROM ({PRODUCT_SUMMARY_SQL})
"""

CURRENT_STOCK_SQL = """
WITH c AS (SELECT * FROM stock_counts WHERE on_hand IS NOT NULL),
l AS (SELECT product_id, location, max(counted_at) AS t FROM c GROUP BY product_id, location),
v AS (
  SELECT c.product_id, c.location, min(c.on_hand) AS on_hand, l.t
  FROM c JOIN l ON c.product_id = l.product_id AND c.location = l.location AND c.counted_at = l.t
  GROUP BY c.product_id, c.location, l.t
)
SELECT product_id, sum(on_hand)::BIGINT AS current_stock, count(*)::INTEGER AS locations, max(t) AS last_counted_at
FROM v GROUP BY product_id
"""


def _money(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*') "
        f"THEN TRY_CAST(trim({col}) AS DECIMAL(18,4)) END"
    )


BUILD_INVENTORY_SQL = f"""
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingest_seq) AS _rn
    FROM shop_events WHERE product_id IS NOT NULL AND product_id <> ''
  ) WHERE _rn = 1
),
stock AS ({CURRENT_STOCK_SQL}),
loaded AS (
  SELECT f.product_id, f.product_name, f.category, {_money('f.price')} AS price, {_money('f.rating')} AS rating,
         s.current_stock::INTEGER AS current_stock, 0::BIGINT AS forecasted_demand, NULL::TIMESTAMP AS "timestamp"
  FROM f LEFT JOIN stock s ON s.product_id = f.product_id
)
SELECT product_id, product_name, category, price, rating, current_stock, forecasted_demand, "timestamp"
FROM inventory WHERE product_id NOT IN (SELECT product_id FROM loaded)
UNION ALL SELECT * FROM loaded
"""


def upsert_sql(forecasts: str, run_ts: str) -> str:
    """Inventory with (product_id, fd) forecasts upserted at ``run_ts`` (SQL text)."""
    return f"""
SELECT coalesce(i.product_id, f.product_id) AS product_id, i.product_name, i.category, i.price, i.rating,
       i.current_stock,
       CASE WHEN f.product_id IS NOT NULL THEN f.fd ELSE i.forecasted_demand END AS forecasted_demand,
       CASE WHEN f.product_id IS NOT NULL THEN {run_ts} ELSE i."timestamp" END AS "timestamp"
FROM inventory i FULL OUTER JOIN ({forecasts}) f ON i.product_id = f.product_id
"""


MEAN_FORECASTS_SQL = f"""
WITH daily AS ({DAILY_SALES_SQL}),
d AS (SELECT * FROM daily WHERE product_id IS NOT NULL AND event_date IS NOT NULL),
span AS (SELECT (max(event_date)::DATE - min(event_date)::DATE + 1) AS days FROM d),
u AS (SELECT product_id, sum(daily_sales) AS units FROM d GROUP BY product_id)
SELECT product_id, ((14 * units + days) // (2 * days))::BIGINT AS fd FROM u, span
"""

REFRESH_FORECASTS_SQL = upsert_sql(MEAN_FORECASTS_SQL, "TIMESTAMP '2026-06-01 01:00:00'")

RESTOCK_CANDIDATES_SQL = f"""
SELECT product_id, product_name, current_stock, forecasted_demand,
       (forecasted_demand - current_stock)::BIGINT AS shortfall
FROM ({REFRESH_FORECASTS_SQL})
WHERE current_stock IS NOT NULL AND forecasted_demand > current_stock
"""

INVENTORY_FORECAST_CHANGES_SQL = f"""
SELECT a.product_id,
       CASE WHEN b.product_id IS NULL THEN 'added' ELSE 'updated' END AS change,
       b.forecasted_demand AS old_forecast, a.forecasted_demand AS new_forecast
FROM ({REFRESH_FORECASTS_SQL}) a LEFT JOIN inventory b ON a.product_id = b.product_id
WHERE b.product_id IS NULL OR a.forecasted_demand IS DISTINCT FROM b.forecasted_demand
"""

PARSED_REPLIES_SQL = r"""
WITH t AS (
  SELECT *, json_valid(body) AS valid_json,
         regexp_replace(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.content[0].text') END,
                        '^\s+|\s+$', '', 'g') AS reply_text
  FROM model_replies
)
SELECT reply_id, run_ts, replied_at, product_id, coalesce(valid_json, false) AS valid_json, reply_text,
       CASE WHEN regexp_full_match(reply_text, '[0-9]+') THEN TRY_CAST(reply_text AS BIGINT) END AS prediction
FROM t
"""

PARSE_PREDICTIONS_SQL = f"""
SELECT reply_id, run_ts, product_id, reply_text, prediction, prediction IS NOT NULL AS ok
FROM ({PARSED_REPLIES_SQL})
"""

LATEST_MODEL_FORECASTS_SQL = f"""
WITH p AS ({PARSED_REPLIES_SQL}),
l AS (SELECT * FROM p WHERE run_ts = (SELECT max(run_ts) FROM p)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY (prediction IS NOT NULL) DESC, replied_at DESC, reply_id DESC) AS _rn,
         count(*) OVER (PARTITION BY product_id) AS replies
  FROM l
)
SELECT product_id, run_ts, prediction, prediction IS NOT NULL AS ok, replies::BIGINT AS replies
FROM r WHERE _rn = 1
"""

APPLY_MODEL_FORECASTS_SQL = upsert_sql(
    f"SELECT product_id, prediction AS fd, run_ts FROM ({LATEST_MODEL_FORECASTS_SQL}) WHERE ok", "f.run_ts"
)

MODEL_REPLY_QUALITY_SQL = f"""
WITH p AS ({PARSED_REPLIES_SQL}),
per AS (
  SELECT run_ts, product_id, count(*) AS calls,
         count(*) FILTER (WHERE prediction IS NOT NULL) AS ok,
         count(*) FILTER (WHERE NOT valid_json) AS failed_calls,
         count(*) FILTER (WHERE valid_json AND prediction IS NULL) AS unusable
  FROM p GROUP BY run_ts, product_id
)
SELECT run_ts, sum(calls)::BIGINT AS calls, count(*)::BIGINT AS products, sum(ok)::BIGINT AS ok,
       sum(failed_calls)::BIGINT AS failed_calls, sum(unusable)::BIGINT AS unusable,
       count(*) FILTER (WHERE calls > 1)::BIGINT AS retried_products
FROM per GROUP BY run_ts
"""

MODEL_VS_MEAN_FORECAST_SQL = f"""
SELECT l.product_id, l.prediction AS model_forecast, coalesce(m.fd, 0)::BIGINT AS mean_forecast,
       (l.prediction - coalesce(m.fd, 0))::BIGINT AS difference
FROM ({LATEST_MODEL_FORECASTS_SQL}) l LEFT JOIN ({MEAN_FORECASTS_SQL}) m ON l.product_id = m.product_id
"""

STOCK_COVERAGE_SQL = f"""
WITH f AS ({FORECAST_DEMAND_SQL})
SELECT i.product_id, i.product_name, i.current_stock, coalesce(f.units, 0)::BIGINT AS units,
       CASE WHEN coalesce(f.units, 0) > 0 THEN i.current_stock * 28.0 / f.units END AS coverage_days
FROM inventory i LEFT JOIN f ON f.product_id = i.product_id
WHERE i.current_stock IS NOT NULL
"""
