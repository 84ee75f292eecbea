"""Jobs that publish the zones to users: the interactions import, the SQL
catalog over all four zones, and incremental refreshes of silver and gold."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import incremental as inc
from shopflow.operators.clean import build_silver
from shopflow.operators.interactions import build_interactions
from shopflow.operators.sales import build_daily_sales
from shopflow.plans.workspace import read_table, run_folder
from shopflow.plans.zone_jobs import DAILY_SALES_SQL, SILVER_ROWS_SQL, run_build_interactions, source_events
from shopflow.schemas import EVENT_FIELDS
from shopflow.sources.events import read_bronze, write_bronze
from shopflow.sources.zones import import_interactions as import_export
from shopflow.sources.zones import query_zones as run_sql
from shopflow.sources.zones import ZONE_TABLES, read_zone, write_zone
from shopflow.sources.zones import register_zones as register

# Run 1 of the incremental refresh covers records that arrived before this.
INCREMENTAL_CUTOFF = datetime(2026, 5, 1, 0, 0, 0)


def import_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export interactions as headed CSV, then import the export against its
    declared schema as the new current interactions dataset."""
    root = run_folder(spark, "interactions_import")
    run_build_interactions(spark, tables_dir, f"{root}/zones")
    return import_export(spark, f"{root}/zones/recommendations_ready", f"{root}/dataset")


def build_zones(spark: SparkSession, tables_dir: str) -> dict:
    """Write bronze, silver and both gold zones of the source feed and read them back."""
    root = run_folder(spark, "zones")
    feed = read_table(spark, tables_dir, "shop_events")
    write_bronze(feed, f"{root}/bronze/dataset")
    bronze = read_bronze(spark, f"{root}/bronze/dataset", order_by=None).select(*EVENT_FIELDS).fillna("")
    silver_path = f"{root}/silver/cleaned_data"
    write_zone(build_silver(source_events(spark, tables_dir)), silver_path)
    silver = read_zone(spark, silver_path)
    write_zone(build_daily_sales(silver), f"{root}/gold/forecast_ready")
    write_zone(build_interactions(silver), f"{root}/gold/recommendations_ready")
    tables = (
        bronze,
        silver,
        read_zone(spark, f"{root}/gold/forecast_ready"),
        read_zone(spark, f"{root}/gold/recommendations_ready"),
    )
    return dict(zip(ZONE_TABLES, tables))


def register_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the four zones and register them as SQL tables; returns the catalog."""
    return register(spark, build_zones(spark, tables_dir))


# An ad hoc question over the registered zones: per category, purchases and
# shoppers from silver next to the gold daily rows that carry the category.
ZONE_QUESTION = """
SELECT s.category,
       count(*) AS purchases,
       count(DISTINCT s.user_id) AS shoppers,
       max(g.product_days) AS product_days
FROM silver_cleaned_data s
LEFT JOIN (SELECT category, count(*) AS product_days FROM gold_forecast_ready GROUP BY category) g
  ON s.category <=> g.category
WHERE s.event_type = 'purchase'
GROUP BY s.category
"""


def query_zones(spark: SparkSession, tables_dir: str, sql: str = ZONE_QUESTION) -> DataFrame:
    """Register the zones and answer an ad hoc SQL question over them."""
    register(spark, build_zones(spark, tables_dir))
    return run_sql(spark, sql)


def incremental_daily_sales(spark: SparkSession, tables_dir: str, cutoff: datetime = INCREMENTAL_CUTOFF) -> DataFrame:
    """Two runs: records before ``cutoff``, then the rest folded in.

    Each run writes new versions of silver, its key table and gold; run 2
    replaces only the gold groups that gained purchases.
    """
    root = run_folder(spark, "incremental")
    feed = read_table(spark, tables_dir, "shop_events")
    early, late = inc.split_by_arrival(feed, cutoff)

    def save(tables, run):
        names = ("silver", "keys", "gold")
        for name, df in zip(names, tables):
            write_zone(df, f"{root}/{name}/run={run}")
        return tuple(read_zone(spark, f"{root}/{name}/run={run}") for name in names)

    silver, keys, gold = save(inc.first_run(early), 1)
    silver, keys, gold = save(inc.fold_in(silver, keys, gold, late), 2)
    return gold


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the catalog the zones register, column by column.

ZONE_CATALOG_SQL = """
SELECT * FROM (VALUES
  ('bronze_dataset', 'user_id', 'string', 1), ('bronze_dataset', 'product_id', 'string', 2),
  ('bronze_dataset', 'event_type', 'string', 3), ('bronze_dataset', 'timestamp', 'string', 4),
  ('bronze_dataset', 'event_date', 'string', 5), ('bronze_dataset', 'product_name', 'string', 6),
  ('bronze_dataset', 'category', 'string', 7), ('bronze_dataset', 'price', 'string', 8),
  ('bronze_dataset', 'rating', 'string', 9),
  ('silver_cleaned_data', 'ingest_seq', 'bigint', 1), ('silver_cleaned_data', 'user_id', 'string', 2),
  ('silver_cleaned_data', 'product_id', 'string', 3), ('silver_cleaned_data', 'event_type', 'string', 4),
  ('silver_cleaned_data', 'timestamp', 'timestamp', 5), ('silver_cleaned_data', 'event_date', 'timestamp', 6),
  ('silver_cleaned_data', 'product_name', 'string', 7), ('silver_cleaned_data', 'category', 'string', 8),
  ('silver_cleaned_data', 'price', 'float', 9), ('silver_cleaned_data', 'rating', 'float', 10),
  ('gold_forecast_ready', 'product_id', 'string', 1), ('gold_forecast_ready', 'event_date', 'timestamp', 2),
  ('gold_forecast_ready', 'daily_sales', 'bigint', 3), ('gold_forecast_ready', 'avg_price', 'double', 4),
  ('gold_forecast_ready', 'avg_rating', 'double', 5), ('gold_forecast_ready', 'day_of_week', 'int', 6),
  ('gold_forecast_ready', 'month', 'int', 7), ('gold_forecast_ready', 'product_name', 'string', 8),
  ('gold_forecast_ready', 'category', 'string', 9),
  ('gold_recommendations_ready', 'USER_ID', 'string', 1), ('gold_recommendations_ready', 'ITEM_ID', 'string', 2),
  ('gold_recommendations_ready', 'EVENT_TYPE', 'string', 3), ('gold_recommendations_ready', 'TIMESTAMP', 'bigint', 4)
) AS t(table_name, column_name, data_type, position)
"""

ZONE_QUESTION_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
g AS (SELECT category, count(*) AS product_days FROM ({DAILY_SALES_SQL}) GROUP BY category)
SELECT s.category, count(*)::BIGINT AS purchases, count(DISTINCT s.user_id)::BIGINT AS shoppers,
       max(g.product_days)::BIGINT AS product_days
FROM s LEFT JOIN g ON s.category IS NOT DISTINCT FROM g.category
WHERE s.event_type = 'purchase'
GROUP BY s.category
"""
