"""Monitoring, quality and product reports over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import estimates as est
from shopflow.operators import monitoring as mon
from shopflow.operators import sales
from shopflow.plans.workspace import prepare_session, read_table
from shopflow.plans.forecasting import PRODUCT_SUMMARY_SQL
from shopflow.plans.zone_jobs import SILVER_ROWS_SQL, daily_sales_table, silver_events, source_events

LATE_AFTER_SECONDS = 3600


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, "shop_events")


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: late records and records without a usable event time."""
    return mon.late_arrival_report(_feed(spark, tables_dir), LATE_AFTER_SECONDS)


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: exact resends and records displaced by deduplication."""
    return mon.duplicate_delivery_report(_feed(spark, tables_dir))


def parse_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed silver field: values parsed, missing, or failing to parse."""
    prepare_session(spark)
    return mon.parse_failure_report(source_events(spark, tables_dir))


def product_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose events disagree on name or category."""
    return mon.product_attribute_conflicts(_feed(spark, tables_dir))


def landing_hour_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing hour folder: objects, lines, blank and bad lines."""
    prepare_session(spark)
    return mon.landing_hour_volume(read_table(spark, tables_dir, "landed_lines"))


def job_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows, purchase rows, products with sales and products loaded."""
    return mon.job_row_counts(silver_events(spark, tables_dir, ("event_type",)))


def product_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: views, add-to-carts, purchases and purchases per view."""
    return sales.product_conversion(silver_events(spark, tables_dir, ("event_type",)))


def category_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and week: views, add-to-carts, purchases and conversion."""
    return sales.category_conversion_funnel(silver_events(spark, tables_dir, ("event_type", "category")))


def approx_distinct_users_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: estimated distinct users and exact events."""
    return est.approx_distinct_users_per_product(silver_events(spark, tables_dir, ()))


def approx_daily_sales_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: approximate median, p90 and p99 of product daily sales."""
    return est.approx_daily_sales_percentiles(daily_sales_table(spark, tables_dir))


def heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products taking more than 1% of all purchases."""
    return est.heavy_hitter_products(silver_events(spark, tables_dir, ("event_type",)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what these reports return, over the source
# tables registered as views under their names. Tests compare the reports with it.

EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{1,6}') "
    "THEN try_strptime(\"timestamp\", '%Y-%m-%d %H:%M:%S.%f') END"
)

LATE_ARRIVAL_SQL = f"""
WITH t AS (SELECT arrival_ts, arrival_ts::DATE AS d, {EVENT_TIME_SQL} AS et FROM shop_events)
SELECT d AS arrival_date, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE et IS NULL)::BIGINT AS unparsed,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(et) > 3600000000)::BIGINT AS late,
       max(floor((epoch_us(arrival_ts) - epoch_us(et)) / 1000000))::BIGINT AS max_delay_seconds
FROM t GROUP BY d
"""

DUPLICATE_DELIVERY_SQL = """
WITH b AS (
  SELECT arrival_ts::DATE AS d,
    row_number() OVER (PARTITION BY user_id, product_id, "timestamp", event_type, event_date, product_name,
                       category, price, rating ORDER BY ingest_seq) AS r9,
    row_number() OVER (PARTITION BY user_id, product_id, "timestamp" ORDER BY ingest_seq) AS r3
  FROM shop_events
)
SELECT d AS arrival_date, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE r9 > 1)::BIGINT AS exact_repeats,
       count(*) FILTER (WHERE r3 > 1 AND r9 = 1)::BIGINT AS displaced
FROM b GROUP BY d
"""


def _field_counts(field: str) -> str:
    quoted = f'"{field}"'
    return (
        f"SELECT '{field}' AS field, count(s.{quoted})::BIGINT AS parsed, "
        f"count(*) FILTER (WHERE k.{quoted} IS NULL OR length(k.{quoted}) = 0)::BIGINT AS missing, "
        f"count(*) FILTER (WHERE length(k.{quoted}) > 0 AND s.{quoted} IS NULL)::BIGINT AS failed "
        f"FROM k JOIN s ON k.ingest_seq = s.ingest_seq"
    )


PARSE_FAILURE_SQL = (
    f"""WITH k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, product_id, "timestamp"
                                  ORDER BY ingest_seq) AS _rn FROM shop_events) WHERE _rn = 1),
s AS ({SILVER_ROWS_SQL}) """
    + " UNION ALL ".join(_field_counts(f) for f in ("price", "rating", "timestamp", "event_date"))
)

ATTRIBUTE_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT product_id, count(*)::BIGINT AS records, count(DISTINCT product_name)::BIGINT AS names,
         count(DISTINCT category)::BIGINT AS categories, count(DISTINCT price)::BIGINT AS prices
  FROM shop_events WHERE product_id IS NOT NULL AND product_id <> '' GROUP BY product_id
) WHERE names > 1 OR categories > 1
"""

LANDING_HOUR_VOLUME_SQL = r"""
WITH l AS (
  SELECT *, regexp_extract(object_key, '([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/', 1) AS folder,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g') AS body
  FROM landed_lines
)
SELECT folder, count(DISTINCT object_key)::BIGINT AS objects, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE body = '')::BIGINT AS blank_lines,
       count(*) FILTER (WHERE body <> '' AND NOT (starts_with(body, '{') AND json_valid(body)))::BIGINT AS bad_lines,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM l GROUP BY folder
"""

JOB_ROW_COUNTS_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL})
SELECT 'silver_rows' AS metric, count(*)::BIGINT AS value FROM s
UNION ALL SELECT 'purchase_rows', count(*)::BIGINT FROM s WHERE event_type = 'purchase'
UNION ALL SELECT 'products_with_sales', count(*)::BIGINT FROM ({PRODUCT_SUMMARY_SQL})
UNION ALL SELECT 'products_loaded', count(DISTINCT product_id)::BIGINT FROM shop_events
          WHERE product_id IS NOT NULL AND product_id <> ''
"""

PRODUCT_CONVERSION_SQL = f"""
SELECT product_id, views, add_to_carts, purchases,
       CASE WHEN views > 0 THEN purchases::DOUBLE / views END AS conversion
FROM (
  SELECT product_id,
         count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
         count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS add_to_carts,
         count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases
  FROM ({SILVER_ROWS_SQL}) WHERE product_id IS NOT NULL GROUP BY product_id
)
"""

HEAVY_HITTERS_SQL = f"""
WITH p AS (SELECT product_id FROM ({SILVER_ROWS_SQL}) WHERE event_type = 'purchase' AND product_id IS NOT NULL)
SELECT product_id, count(*)::BIGINT AS est_purchases FROM p GROUP BY product_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM p)
"""

CATEGORY_FUNNEL_SQL = f"""
SELECT category, date_trunc('week', "timestamp") AS week_start, views, add_to_carts, purchases,
       CASE WHEN views > 0 THEN purchases::DOUBLE / views END AS conversion
FROM (
  SELECT category, date_trunc('week', "timestamp") AS "timestamp",
         count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
         count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS add_to_carts,
         count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases
  FROM ({SILVER_ROWS_SQL}) GROUP BY 1, 2
)
"""
