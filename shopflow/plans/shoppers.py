"""Jobs on the interactions kept from earlier seasons: visits of shoppers and bundles of products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import bundles, visits
from shopflow.plans.workspace import read_table, shared_root


def shopper_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long shoppers stay, how much they look at and whether they buy, visit by visit."""
    return visits.shopper_visits(read_table(spark, tables_dir, "past_interactions"))


def product_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products to offer together, as the same shoppers look at them."""
    shared_root(spark)
    whole = read_table(spark, tables_dir, "past_interactions").dropna()
    return bundles.product_bundles(whole.selectExpr("user_id AS USER_ID", "item_id AS ITEM_ID"))


# Reference SQL (DuckDB) stating what these jobs return.

VISITS_SQL = """
WITH e AS (SELECT DISTINCT user_id, item_id, event_type, event_ts FROM past_interactions WHERE user_id <> '' AND event_ts IS NOT NULL),
p AS (SELECT *, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS before FROM e),
v AS (SELECT *, sum(CASE WHEN before IS NULL OR event_ts > before + INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY event_ts) AS visit FROM p)
SELECT user_id, visit::BIGINT AS visit, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS events,
       count(DISTINCT item_id) AS items, count(*) FILTER (event_type = 'purchase') AS purchases
FROM v GROUP BY user_id, visit
"""

BUNDLES_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT user_id, item_id FROM past_interactions
  WHERE interaction_id IS NOT NULL AND user_id IS NOT NULL AND item_id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL),
n AS (SELECT item_id, count(*) AS users FROM p GROUP BY item_id),
links AS (
  SELECT a.item_id AS i, b.item_id AS j FROM p a JOIN p b USING (user_id) JOIN n x ON x.item_id = a.item_id JOIN n y ON y.item_id = b.item_id
  WHERE a.item_id <> b.item_id GROUP BY a.item_id, b.item_id, x.users, y.users HAVING 5 * count(*) >= x.users + y.users - count(*)),
reach AS (SELECT item_id AS i, item_id AS j FROM n UNION SELECT r.i, l.j FROM reach r JOIN links l ON l.i = r.j)
SELECT i AS item_id, min(j) AS bundle_id, count(*) AS items FROM reach GROUP BY i
"""
