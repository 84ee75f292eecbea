"""End-to-end zone jobs over a tables folder: events to silver to gold.

Each job takes ``(spark, tables_dir)``, reads the source tables it needs,
writes the zones its stage owns under a fresh run folder, and returns the
zone as read back, so callers see exactly what was persisted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators.clean import build_silver
from shopflow.operators.interactions import build_interactions
from shopflow.operators.sales import build_daily_sales
from shopflow.plans.workspace import prepare_session, read_table, run_folder
from shopflow.schemas import DEDUPE_KEYS, EVENT_FIELDS
from shopflow.sources.zones import export_interactions, read_zone, write_zone


def source_events(spark: SparkSession, tables_dir: str, fields=EVENT_FIELDS) -> DataFrame:
    """The source feed as bronze rows: delivery order plus the given texts
    (the deduplication keys always included)."""
    keep = [c for c in EVENT_FIELDS if c in fields or c in DEDUPE_KEYS]
    return read_table(spark, tables_dir, "shop_events").select("ingest_seq", *keep)


def silver_events(spark: SparkSession, tables_dir: str, fields=EVENT_FIELDS) -> DataFrame:
    """Silver rows of the source feed, as a lazy plan (nothing written).

    ``fields`` narrows the feed before deduplication to what the caller uses.
    """
    prepare_session(spark)
    return build_silver(source_events(spark, tables_dir, fields))


def daily_sales_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold daily sales of the source feed, as a lazy plan."""
    return build_daily_sales(silver_events(spark, tables_dir))


INTERACTION_FIELDS = ("user_id", "product_id", "event_type", "timestamp")


def interactions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold interactions of the source feed, as a lazy plan."""
    return build_interactions(silver_events(spark, tables_dir, INTERACTION_FIELDS))


def run_build_silver(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Bronze to silver, written as Parquet (replacing any previous silver)."""
    out = out or run_folder(spark, "silver") + "/cleaned_data"
    write_zone(silver_events(spark, tables_dir), out)
    return read_zone(spark, out)


def run_build_daily_sales(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Silver, then gold daily sales from the written silver; both persisted."""
    root = root or run_folder(spark, "daily_sales")
    silver = run_build_silver(spark, tables_dir, f"{root}/cleaned_data")
    out = f"{root}/forecast_ready"
    write_zone(build_daily_sales(silver), out)
    return read_zone(spark, out)


def run_build_interactions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Silver, then the interactions export as headed CSV; returns the projected rows."""
    root = root or run_folder(spark, "interactions")
    silver = run_build_silver(spark, tables_dir, f"{root}/cleaned_data")
    inter = build_interactions(silver)
    export_interactions(inter, f"{root}/recommendations_ready")
    return inter


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the zone jobs return, over the source
# tables registered as views under their names. Tests compare the jobs with it.


def _typed(col: str) -> str:
    """DuckDB text-to-FLOAT with the same acceptance rules as the Spark job."""
    return (
        f"CASE WHEN regexp_full_match({col}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*') "
        f"THEN TRY_CAST(trim({col}) AS FLOAT) "
        f"WHEN regexp_full_match({col}, '\\s*NaN\\s*') THEN CAST('NaN' AS FLOAT) END"
    )


def silver_rows_sql(source: str = "shop_events", order_by: str = "ingest_seq") -> str:
    """Silver rows of a bronze ``source`` (table name or parenthesised query)."""
    return f"""
SELECT {order_by}, user_id, product_id, event_type,
  CASE WHEN regexp_full_match("timestamp", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{1,6}}')
       THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S.%f') END AS "timestamp",
  CASE WHEN regexp_full_match(event_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN try_strptime(event_date, '%Y-%m-%d') END AS event_date,
  product_name, category,
  {_typed('price')} AS price,
  {_typed('rating')} AS rating
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, product_id, "timestamp" ORDER BY {order_by}) AS _rn
  FROM {source}
) WHERE _rn = 1
"""


SILVER_ROWS_SQL = silver_rows_sql()

DAILY_SALES_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL}),
purchases AS (SELECT * FROM silver WHERE event_type = 'purchase')
SELECT product_id, event_date,
  count(*)::BIGINT AS daily_sales,
  avg(price::DOUBLE) AS avg_price,
  avg(rating::DOUBLE) AS avg_rating,
  (dayofweek(arg_min("timestamp", ingest_seq) FILTER (WHERE "timestamp" IS NOT NULL)) + 1)::INTEGER AS day_of_week,
  month(arg_min("timestamp", ingest_seq) FILTER (WHERE "timestamp" IS NOT NULL))::INTEGER AS month,
  arg_min(product_name, ingest_seq) FILTER (WHERE product_name IS NOT NULL) AS product_name,
  arg_min(category, ingest_seq) FILTER (WHERE category IS NOT NULL) AS category
FROM purchases
GROUP BY product_id, event_date
"""

INTERACTIONS_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL})
SELECT user_id AS USER_ID, product_id AS ITEM_ID, event_type AS EVENT_TYPE,
  (epoch_us("timestamp") // 1000000)::BIGINT AS "TIMESTAMP"
FROM silver
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL AND "timestamp" IS NOT NULL
"""

