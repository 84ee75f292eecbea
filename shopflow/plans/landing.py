"""Landing-zone jobs: parse the landed JSON lines and clean them into silver."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators.clean import build_silver
from shopflow.plans.workspace import prepare_session, read_table, run_folder
from shopflow.plans.zone_jobs import silver_rows_sql
from shopflow.sources import events as ev
from shopflow.sources.zones import publish_version, read_zone, write_zone

# The hour range of a single silver run over landed data: one day of folders.
HOURS_START = datetime(2026, 4, 10, 0, 0)
HOURS_END = datetime(2026, 4, 11, 0, 0)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, "landed_lines")


def read_bronze_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line parsed against the nine-field bronze schema."""
    lines = _lines(spark, tables_dir).select("line_id", "object_key", "line")
    return ev.parse_bronze_lines(lines)


def read_bronze_hours(
    spark: SparkSession, tables_dir: str, start: datetime = HOURS_START, end: datetime = HOURS_END
) -> DataFrame:
    """Landed lines of the hour folders in [start, end) only, parsed."""
    lines = _lines(spark, tables_dir).select("line_id", "object_key", "line")
    return ev.parse_bronze_lines(ev.landed_lines_in_hours(lines, start, end))


def build_silver_from_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver straight from the landed lines, ordered by line_id; written as Parquet."""
    parsed = read_bronze_lines(spark, tables_dir).drop("object_key")
    out = run_folder(spark, "silver_from_landed") + "/cleaned_data"
    write_zone(build_silver(parsed, order_by="line_id"), out)
    return read_zone(spark, out)


def discover_landed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields and value types the landed lines really hold, so that a change of the feed shows."""
    return ev.landed_fields(_lines(spark, tables_dir))


def compact_landing_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each hour's small objects into few files, without those delivered twice.

    Readers see the old zone until the new one is complete.
    """
    kept = ev.without_repeated_objects(_lines(spark, tables_dir)).hint("rebalance", "folder")
    zone = publish_version(spark, kept, run_folder(spark, "landing_zone"), partition_by=("folder",))
    return zone.selectExpr("line_id", "CAST(folder AS string) AS folder", "line")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what these jobs return, over the source
# tables registered as views under their names. Tests compare the jobs with it.

_FIELDS = ("user_id", "product_id", "event_type", "timestamp", "event_date", "product_name", "category", "price", "rating")

BRONZE_LINES_SQL = (
    r"""WITH l AS (
  SELECT line_id, object_key,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g') AS body
  FROM landed_lines
), o AS (SELECT *, starts_with(body, '{') AND json_valid(body) AS is_object FROM l WHERE body <> '')
SELECT line_id, object_key, """
    + ", ".join(
        f"CASE WHEN is_object THEN json_extract_string(body, '$.{f}') END AS \"{f}\"" for f in _FIELDS
    )
    + " FROM o"
)

BRONZE_HOURS_SQL = (
    f"SELECT * FROM ({BRONZE_LINES_SQL}) "
    "WHERE object_key >= 'dataset/2026/04/10/00/' AND object_key < 'dataset/2026/04/11/00/'"
)

SILVER_FROM_LANDED_SQL = silver_rows_sql(f"({BRONZE_LINES_SQL})", "line_id")

LANDED_FIELDS_SQL = r"""
WITH l AS (SELECT landed_at, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g') AS body FROM landed_lines),
o AS (SELECT landed_at, body FROM l WHERE starts_with(body, '{') AND json_valid(body)),
f AS (SELECT landed_at, e.key AS field, e.type FROM o, json_each(o.body) e)
SELECT field, CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
         WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS lines, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM f GROUP BY ALL
"""

COMPACTED_LINES_SQL = """
WITH l AS (SELECT *, regexp_extract(object_key, '([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/', 1) AS folder FROM landed_lines),
o AS (SELECT object_key, folder, min(line_id) AS first, list(line ORDER BY line_id) AS lines FROM l GROUP BY object_key, folder),
k AS (SELECT object_key FROM o QUALIFY row_number() OVER (PARTITION BY folder, lines ORDER BY first) = 1)
SELECT line_id, folder, line FROM l WHERE object_key IN (SELECT object_key FROM k)
"""
