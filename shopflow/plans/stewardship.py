"""Jobs that keep the zones shared, lawful and clean: the shared database, erasure, quarantine and attribute history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.clean import build_silver, dedupe_events, type_events
from shopflow.operators.erasure import belongs_to, erase_from_sales
from shopflow.operators.history import attribute_history
from shopflow.operators.interactions import build_interactions
from shopflow.operators.sales import build_daily_sales
from shopflow.operators.validation import event_rules, with_reasons
from shopflow.plans.workspace import read_table, run_folder, shared_root
from shopflow.plans.zone_jobs import DAILY_SALES_SQL, INTERACTIONS_SQL, SILVER_ROWS_SQL, source_events
from shopflow.schemas import EVENT_FIELDS
from shopflow.sources.database import open_database, save_table, table_rows
from shopflow.sources.zones import ZONE_TABLES, read_zone, write_zone

SHARED_DATABASE = "sales_data_db"
BRONZE, SILVER, SALES, INTERACTIONS = ZONE_TABLES


def save_zones(spark: SparkSession, tables_dir: str, database: str) -> dict[str, DataFrame]:
    """Build the four zones of the source feed as tables of a database, replacing those of an earlier run."""
    open_database(spark, database, run_folder(spark, database))
    events = source_events(spark, tables_dir)
    bronze = save_table(events.select(*EVENT_FIELDS).fillna(""), database, BRONZE)
    silver = save_table(build_silver(events), database, SILVER)
    return {
        BRONZE: bronze,
        SILVER: silver,
        SALES: save_table(build_daily_sales(silver), database, SALES),
        INTERACTIONS: save_table(build_interactions(silver), database, INTERACTIONS),
    }


def shared_zone_database(spark: SparkSession, tables_dir: str, database: str = SHARED_DATABASE) -> DataFrame:
    """Keep the four zones in a shared database; returns the rows that another session counts there."""
    return table_rows(spark, database, save_zones(spark, tables_dir, database))


ERASED_USER = "u000-000000"


def erase_from_database(spark: SparkSession, database: str, user: str) -> DataFrame:
    """Take a person's records out of the four zone tables: ``table_name, rows_before, rows_after, rows_changed``.

    The new zones are all written beside the old ones before any table is replaced. If the job is lost in between,
    running it again completes it.
    """
    zones = {name: spark.table(f"`{database}`.`{name}`") for name in ZONE_TABLES}
    sales = erase_from_sales(zones[SALES], zones[SILVER], user)
    left = {
        BRONZE: zones[BRONZE].where(~belongs_to(user)),
        SILVER: zones[SILVER].where(~belongs_to(user)),
        SALES: sales.sales,
        INTERACTIONS: zones[INTERACTIONS].where(~belongs_to(user, "USER_ID")),
    }
    changed = {name: 0 for name in left} | {SALES: sales.changed.count()}
    before = {name: zone.count() for name, zone in zones.items()}
    folder = run_folder(spark, "erasure")
    for name, zone in left.items():
        write_zone(zone, f"{folder}/{name}")
    # Silver tells which sales a person took part in, so it is replaced last.
    for name in (BRONZE, SALES, INTERACTIONS, SILVER):
        save_table(read_zone(spark, f"{folder}/{name}"), database, name)
    rows = [(name, before[name], read_zone(spark, f"{folder}/{name}").count(), changed[name]) for name in left]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, rows_changed bigint")


def erase_user(spark: SparkSession, tables_dir: str, user: str = ERASED_USER, database: str = SHARED_DATABASE) -> DataFrame:
    """Build the shared zones, then erase one person from all of them."""
    save_zones(spark, tables_dir, database)
    return erase_from_database(spark, database, user)


def quarantine_invalid_events(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Split the deduplicated feed into typed silver and a quarantine of raw records with their reasons.

    Writes ``cleaned_data`` and ``quarantine`` under ``root``. The feed is deduplicated and checked once for both.
    Returns ``ingest_seq, reasons`` of the records set aside.
    """
    root = root or run_folder(spark, "quarantine")
    shared_root(spark)
    checked = with_reasons(dedupe_events(source_events(spark, tables_dir)), event_rules()).checkpoint()
    write_zone(type_events(checked.where(F.size("reasons") == 0).drop("reasons")), f"{root}/cleaned_data")
    write_zone(checked.where(F.size("reasons") > 0), f"{root}/quarantine")
    return read_zone(spark, f"{root}/quarantine").select("ingest_seq", "reasons")


def product_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name and category that a product had, with the time it was valid."""
    return attribute_history(read_table(spark, tables_dir, "shop_events"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what these jobs return, over the source
# tables registered as views under their names. Tests compare the jobs with it.

SHARED_ZONES_SQL = f"""
SELECT 'bronze_dataset' AS table_name, count(*)::BIGINT AS rows FROM shop_events
UNION ALL SELECT 'silver_cleaned_data', count(*) FROM ({SILVER_ROWS_SQL})
UNION ALL SELECT 'gold_forecast_ready', count(*) FROM ({DAILY_SALES_SQL})
UNION ALL SELECT 'gold_recommendations_ready', count(*) FROM ({INTERACTIONS_SQL})
"""

_OTHERS = f"(SELECT * FROM shop_events WHERE trim(user_id, ' ') IS DISTINCT FROM '{ERASED_USER}')"
_KEPT_ZONES_SQL = SHARED_ZONES_SQL.replace("FROM shop_events", f"FROM {_OTHERS}")
_KEPT_SALES_SQL = DAILY_SALES_SQL.replace("FROM shop_events", f"FROM {_OTHERS}")

ERASE_USER_SQL = f"""
SELECT b.table_name, b.rows AS rows_before, a.rows AS rows_after,
  CASE WHEN b.table_name = 'gold_forecast_ready' THEN (
    SELECT count(*) FROM ({DAILY_SALES_SQL}) x JOIN ({_KEPT_SALES_SQL}) y
      ON x.product_id IS NOT DISTINCT FROM y.product_id AND x.event_date IS NOT DISTINCT FROM y.event_date
    WHERE x.daily_sales > y.daily_sales) ELSE 0 END AS rows_changed
FROM ({SHARED_ZONES_SQL}) b JOIN ({_KEPT_ZONES_SQL}) a USING (table_name)
"""

QUARANTINE_SQL = f"""
SELECT ingest_seq, list_filter([
  CASE WHEN coalesce(r.user_id, '') = '' THEN 'missing user_id' END,
  CASE WHEN coalesce(r.product_id, '') = '' THEN 'missing product_id' END,
  CASE WHEN coalesce(r.event_type, '') = '' THEN 'missing event_type' END,
  CASE WHEN coalesce(r."timestamp", '') = '' THEN 'missing timestamp' WHEN s."timestamp" IS NULL THEN 'unparsed timestamp' END,
  CASE WHEN coalesce(r.event_date, '') = '' THEN 'missing event_date' WHEN s.event_date IS NULL THEN 'unparsed event_date' END,
  CASE WHEN r.price <> '' AND s.price IS NULL THEN 'unparsed price' END,
  CASE WHEN r.rating <> '' AND s.rating IS NULL THEN 'unparsed rating' END
], lambda x: x IS NOT NULL) AS reasons
FROM ({SILVER_ROWS_SQL}) s JOIN shop_events r USING (ingest_seq)
WHERE len(reasons) > 0
"""

ATTRIBUTE_HISTORY_SQL = r"""
WITH told AS (
  SELECT product_id, ingest_seq, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category,
    CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}')
         THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S.%f') END AS seen_at
  FROM shop_events WHERE product_id <> ''
),
moments AS (
  SELECT * FROM told WHERE seen_at IS NOT NULL AND product_name <> '' AND category <> ''
  QUALIFY row_number() OVER (PARTITION BY product_id, seen_at ORDER BY ingest_seq) = 1
),
versions AS (
  SELECT * FROM moments
  QUALIFY (lower(product_name), lower(category))
    IS DISTINCT FROM lag((lower(product_name), lower(category))) OVER (PARTITION BY product_id ORDER BY seen_at)
)
SELECT product_id, row_number() OVER w ::INTEGER AS version, product_name, category, seen_at AS valid_from, lead(seen_at) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY product_id ORDER BY seen_at)
"""
