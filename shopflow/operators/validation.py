"""Rules that split records into valid and faulty ones, each fault with its reason."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.parsing import parse_event_day, parse_event_time, parse_float


class Rule(NamedTuple):
    """A record breaks a rule if ``fails`` is true for it; false and NULL pass."""

    reason: str
    fails: Column


def missing(field: str) -> Rule:
    """The text is NULL or has no characters."""
    return Rule(f"missing {field}", F.col(field).isNull() | (F.length(field) == 0))


def unparsed(field: str, value: Column) -> Rule:
    """There is text, but no ``value`` could be read from it."""
    return Rule(f"unparsed {field}", (F.length(field) > 0) & value.isNull())


def event_rules() -> list[Rule]:
    """What a shop event needs: its keys, and times and numbers that can be read where there are any."""
    return [
        missing("user_id"),
        missing("product_id"),
        missing("event_type"),
        missing("timestamp"),
        unparsed("timestamp", parse_event_time("timestamp")),
        missing("event_date"),
        unparsed("event_date", parse_event_day("event_date")),
        unparsed("price", parse_float("price")),
        unparsed("rating", parse_float("rating")),
    ]


def with_reasons(records: DataFrame, rules: Sequence[Rule], column: str = "reasons") -> DataFrame:
    """Add the reasons of all rules that a record breaks, in the order of the rules; empty for a valid record."""
    return records.withColumn(column, F.array_compact(F.array(*[F.when(r.fails, F.lit(r.reason)) for r in rules])))
