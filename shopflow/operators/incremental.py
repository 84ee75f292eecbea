"""Incremental silver and gold: fold newly arrived bronze into existing zones.

Silver keeps a companion table of the raw deduplication keys it has kept,
because silver itself stores parsed times and the key is the raw text. A new
record is dropped when its key matches any kept key; gold is refreshed only
for the (product, day) groups that gained purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.clean import dedupe_events, type_events
from shopflow.operators.sales import build_daily_sales, filter_purchases
from shopflow.plans.workspace import shared_root
from shopflow.schemas import DEDUPE_KEYS, EVENT_FIELDS
from shopflow.sources.buckets import same_key, upsert_rows

GOLD_KEYS = ("product_id", "event_date")


def new_first_events(seen_keys: DataFrame, raw: DataFrame, order_by: str = "ingest_seq") -> DataFrame:
    """Raw records whose key is new: first per key within ``raw``, none seen before."""
    firsts = dedupe_events(raw.select(order_by, *EVENT_FIELDS), order_by=order_by)
    keys = seen_keys.select(*DEDUPE_KEYS)
    return firsts.join(keys, same_key(firsts, keys, DEDUPE_KEYS), "left_anti")


def changed_groups(new_silver: DataFrame) -> DataFrame:
    """The (product, day) groups that new silver rows add purchases to."""
    return filter_purchases(new_silver).select(*GOLD_KEYS).distinct()


def refresh_gold(gold: DataFrame, silver: DataFrame, changed: DataFrame) -> DataFrame:
    """Recompute only the changed groups from all of silver and upsert them."""
    rows = silver.join(changed, same_key(silver, changed, GOLD_KEYS), "left_semi")
    return upsert_rows(gold, build_daily_sales(rows), GOLD_KEYS)


def fold_in(silver: DataFrame, seen_keys: DataFrame, gold: DataFrame, raw: DataFrame):
    """One incremental run: returns (silver, seen_keys, gold) after ``raw`` arrives.

    The new records feed silver, the key table and the changed gold groups,
    so they are checkpointed once instead of being recomputed for each.
    """
    shared_root(raw.sparkSession)
    fresh = new_first_events(seen_keys, raw).checkpoint()
    new_silver = type_events(fresh)
    merged_silver = silver.unionByName(new_silver)
    merged_keys = seen_keys.unionByName(fresh.select(*DEDUPE_KEYS))
    new_gold = refresh_gold(gold, merged_silver, changed_groups(new_silver))
    return merged_silver, merged_keys, new_gold


def first_run(raw: DataFrame):
    """The first run over an empty zone: (silver, seen_keys, gold)."""
    firsts = dedupe_events(raw.select("ingest_seq", *EVENT_FIELDS))
    silver = type_events(firsts)
    return silver, firsts.select(*DEDUPE_KEYS), build_daily_sales(silver)


def split_by_arrival(raw: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """Records arriving before ``cutoff`` and the rest."""
    before = F.col("arrival_ts") < F.lit(cutoff)
    return raw.filter(before), raw.filter(~before)
