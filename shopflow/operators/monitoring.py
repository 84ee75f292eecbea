"""Data-quality and operations reports over the feed, the landing zone and the jobs.

Every report is a grouped aggregation whose shuffles carry partial results;
none pairs rows or collects a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.parsing import parse_event_time
from shopflow.operators.clean import dedupe_events, type_events
from shopflow.schemas import DEDUPE_KEYS, EVENT_FIELDS
from shopflow.sources.events import classify_lines, hour_folder

MICROS_PER_SECOND = 1_000_000


def late_arrival_report(raw: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per arrival day: records, records without a usable event time, records
    that arrived more than the threshold after their event time, and the
    largest delay in whole seconds (rounded down)."""
    event_time = parse_event_time("timestamp")
    delay_us = F.unix_micros(F.col("arrival_ts")) - F.unix_micros(event_time)
    delay_s = (delay_us - F.pmod(delay_us, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)
    return (
        raw.select(
            F.to_date("arrival_ts").alias("arrival_date"),
            event_time.isNull().alias("_unparsed"),
            (delay_us > F.lit(threshold_seconds * MICROS_PER_SECOND)).alias("_late"),
            delay_s.cast("bigint").alias("_delay"),
        )
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("_unparsed")).alias("unparsed"),
            F.count_if(F.col("_late")).alias("late"),
            F.max("_delay").alias("max_delay_seconds"),
        )
    )


def duplicate_delivery_report(raw: DataFrame, order_by: str = "ingest_seq") -> DataFrame:
    """Per arrival day: records, exact resends, and records the silver
    deduplication drops although they are not exact resends.

    A record is an exact repeat unless it is the first of its group of equal
    nine-field records; silver keeps only the first of each (user, product,
    time text) group. So per day, exact_repeats = records - firsts of full
    groups, and displaced = firsts of full groups - firsts of key groups.
    Each count comes from one partial aggregation; no record is compared
    with another.
    """
    day = F.to_date("arrival_ts")
    base = raw.select(F.col(order_by), day.alias("arrival_date"), *EVENT_FIELDS)

    def firsts(keys, name):
        return (
            base.groupBy(*keys)
            .agg(F.min_by("arrival_date", order_by).alias("arrival_date"))
            .groupBy("arrival_date")
            .agg(F.count(F.lit(1)).alias(name))
        )

    records = base.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("records"))
    full = firsts(EVENT_FIELDS, "_full")
    kept = firsts(DEDUPE_KEYS, "_kept")
    joined = records.join(full, "arrival_date", "left").join(kept, "arrival_date", "left")
    full_n, kept_n = F.coalesce("_full", F.lit(0)), F.coalesce("_kept", F.lit(0))
    return joined.select(
        "arrival_date",
        "records",
        (F.col("records") - full_n).alias("exact_repeats"),
        (full_n - kept_n).alias("displaced"),
    )


TYPED_FIELDS = ("price", "rating", "timestamp", "event_date")


def parse_failure_report(raw: DataFrame, order_by: str = "ingest_seq") -> DataFrame:
    """For each typed silver field: kept records that parsed, had no text
    (NULL or empty), or had text that failed to parse (NaN counts as parsed)."""
    kept = dedupe_events(raw.select(order_by, *EVENT_FIELDS), order_by=order_by)
    raw_cols = kept.select(*[F.col(c).alias(f"_raw_{c}") for c in TYPED_FIELDS], *TYPED_FIELDS)
    typed = type_events(raw_cols)
    aggs = []
    for c in TYPED_FIELDS:
        text = F.col(f"_raw_{c}")
        aggs += [
            F.count_if(F.col(c).isNotNull()).alias(f"{c}__parsed"),
            F.count_if(text.isNull() | (F.length(text) == 0)).alias(f"{c}__missing"),
            F.count_if((F.length(text) > 0) & F.col(c).isNull()).alias(f"{c}__failed"),
        ]
    totals = typed.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__parsed`, `{c}__missing`, `{c}__failed`" for c in TYPED_FIELDS)
    return totals.select(
        F.expr(f"stack({len(TYPED_FIELDS)}, {stacked}) AS (field, parsed, missing, failed)")
    )


def product_attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Products whose events carry more than one name or category (exact text)."""
    pid = F.col("product_id")
    per_product = (
        raw.filter(pid.isNotNull() & (pid != ""))
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("product_name").alias("names"),
            F.count_distinct("category").alias("categories"),
            F.count_distinct("price").alias("prices"),
        )
    )
    return per_product.filter((F.col("names") > 1) | (F.col("categories") > 1))


def landing_hour_volume(lines: DataFrame) -> DataFrame:
    """Per hour folder of the landing zone: objects, lines, blank lines, lines
    that are not a JSON object, and the first and last landing time."""
    classified = classify_lines(lines).withColumn("folder", hour_folder())
    per_object = classified.groupBy("folder", "object_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line_kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("line_kind") == "bad").alias("bad_lines"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return per_object.groupBy("folder").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("blank_lines").cast("bigint").alias("blank_lines"),
        F.sum("bad_lines").cast("bigint").alias("bad_lines"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def job_row_counts(silver: DataFrame) -> DataFrame:
    """The counts the jobs report, as (metric, value) rows, from one pass over silver.

    products_with_sales is the number of product summary rows, i.e. distinct
    non-NULL product ids among purchases. products_loaded counts distinct
    non-empty product ids of the feed; deduplication keys include the
    product id, so every id of the feed survives into silver and can be
    counted there.
    """
    pid = F.col("product_id")
    purchase = F.col("event_type") == "purchase"
    totals = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(purchase).alias("purchase_rows"),
        F.count_distinct(F.when(purchase, pid)).alias("products_with_sales"),
        F.count_distinct(F.when(pid != "", pid)).alias("products_loaded"),
    )
    metrics = ("silver_rows", "purchase_rows", "products_with_sales", "products_loaded")
    stacked = ", ".join(f"'{m}', `{m}`" for m in metrics)
    return totals.select(F.expr(f"stack({len(metrics)}, {stacked}) AS (metric, value)")).select(
        "metric", F.col("value").cast("bigint")
    )
