"""The whole daily flow in one session, each stage reading what the previous
stage wrote: bronze, silver, both gold zones, the interactions import, the
inventory load, the forecast refresh, the neighbour table and the answers to
the day's recommendation requests.

Every zone lands in its own folder under ``root``; tables that change
(interactions, inventory, neighbours) are published as versions behind a
pointer, so a failed stage leaves the previous version current.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import forecast as fc
from shopflow.operators import inventory as inv
from shopflow.operators import recommend as rec
from shopflow.operators import similarity as sim
from shopflow.operators.clean import build_silver
from shopflow.operators.interactions import build_interactions
from shopflow.operators.sales import build_daily_sales
from shopflow.plans.workspace import prepare_session, read_table, run_folder
from shopflow.schemas import EVENT_FIELDS
from shopflow.sources.events import read_bronze, write_bronze
from shopflow.sources.zones import (
    export_interactions,
    import_interactions,
    publish_version,
    read_current,
    read_zone,
    write_zone,
)


def run_daily(
    spark: SparkSession,
    tables_dir: str,
    run_ts: datetime,
    root: str | None = None,
    neighbours_per_item: int = 5,
    max_items_per_user: int | None = None,
) -> dict[str, DataFrame]:
    """Run every stage of the day and return each written zone as read back."""
    prepare_session(spark)
    root = root or run_folder(spark, "daily")
    zones: dict[str, DataFrame] = {}

    write_bronze(read_table(spark, tables_dir, "shop_events"), f"{root}/bronze/dataset")
    bronze = read_bronze(spark, f"{root}/bronze/dataset").select("ingest_seq", *EVENT_FIELDS)
    zones["bronze"] = bronze

    write_zone(build_silver(bronze), f"{root}/silver/cleaned_data")
    silver = read_zone(spark, f"{root}/silver/cleaned_data")
    zones["silver"] = silver

    write_zone(build_daily_sales(silver), f"{root}/gold/forecast_ready")
    daily = read_zone(spark, f"{root}/gold/forecast_ready")
    zones["daily_sales"] = daily

    export_interactions(build_interactions(silver), f"{root}/gold/recommendations_ready")
    interactions = import_interactions(spark, f"{root}/gold/recommendations_ready", f"{root}/interactions")
    zones["interactions"] = interactions

    stock = inv.current_stock_levels(read_table(spark, tables_dir, "stock_counts"))
    loaded = inv.build_inventory(bronze, stock, read_table(spark, tables_dir, "inventory"))
    publish_version(spark, loaded, f"{root}/inventory")
    refreshed = fc.refresh_forecasts(daily, read_current(spark, f"{root}/inventory"), run_ts)
    zones["inventory"] = publish_version(spark, refreshed, f"{root}/inventory")

    scores = sim.item_similarity(interactions, max_items_per_user=max_items_per_user)
    neighbours = publish_version(spark, sim.top_similar(scores, neighbours_per_item), f"{root}/neighbours")
    zones["neighbours"] = neighbours

    answers = rec.recommend(read_table(spark, tables_dir, "reco_requests"), neighbours, zones["inventory"])
    write_zone(answers, f"{root}/answers")
    zones["answers"] = read_zone(spark, f"{root}/answers")
    return zones
