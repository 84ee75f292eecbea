"""Erase one person's records from the zones, and bring the daily sales in line.

The person's id is part of the key by which silver drops repeated events, so no other person's record was ever
displaced by one of theirs: what is left of a zone equals the zone built without them. Only the daily sales mix
people, so the groups that lost a purchase are computed again from the silver that is left.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.operators.incremental import GOLD_KEYS, changed_groups
from shopflow.operators.sales import build_daily_sales
from shopflow.sources.buckets import same_key


def belongs_to(user: str, column: str = "user_id") -> Column:
    """Whether a row is the person's: the id equals ``user`` but for spaces around it. A NULL id is nobody's."""
    return F.coalesce(F.trim(F.col(column)) == F.lit(user), F.lit(False))


class ErasedSales(NamedTuple):
    """Daily sales without a person, and the recomputed groups among them."""

    sales: DataFrame
    changed: DataFrame


def erase_from_sales(sales: DataFrame, silver: DataFrame, user: str) -> ErasedSales:
    """Daily sales as if the person had never bought anything.

    ``silver`` still holds the person's rows; they tell which groups to compute again. Groups that nobody else
    bought from disappear.
    """
    lost = changed_groups(silver.where(belongs_to(user)))
    left = silver.where(~belongs_to(user))
    changed = build_daily_sales(left.join(lost, same_key(left, lost, GOLD_KEYS), "left_semi"))
    untouched = sales.join(lost, same_key(sales, lost, GOLD_KEYS), "left_anti")
    return ErasedSales(untouched.unionByName(changed), changed)
