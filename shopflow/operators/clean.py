"""Bronze to silver: deduplicate the raw events, then type them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.parsing import parse_event_day, parse_event_time, parse_float
from shopflow.schemas import DEDUPE_KEYS, EVENT_FIELDS


def dedupe_events(raw: DataFrame, order_by: str = "ingest_seq", keys=DEDUPE_KEYS) -> DataFrame:
    """Keep one row per key, the one with the lowest ``order_by`` value.

    Keys are compared as raw text with NULL equal to NULL, which is what a
    GROUP BY does. The survivor is chosen with an aggregate rather than a
    window: the aggregate is computed partially before the shuffle, so a key
    with a huge number of repeated copies collapses map-side instead of
    landing in one task.
    """
    keys = list(keys)
    rest = [c for c in raw.columns if c not in keys]
    first = F.min_by(F.struct(*rest), F.col(order_by)).alias("_first")
    return raw.groupBy(*keys).agg(first).select(*keys, "_first.*").select(*raw.columns)


def cast_measures(df: DataFrame) -> DataFrame:
    """price and rating (those present) to 32-bit float."""
    casts = {"price": parse_float("price"), "rating": parse_float("rating")}
    return df.withColumns({c: e for c, e in casts.items() if c in df.columns})


def parse_event_times(df: DataFrame) -> DataFrame:
    """timestamp and event_date texts (those present) to TIMESTAMP; unparseable text gives NULL."""
    parses = {"timestamp": parse_event_time("timestamp"), "event_date": parse_event_day("event_date")}
    return df.withColumns({c: e for c, e in parses.items() if c in df.columns})


def type_events(df: DataFrame) -> DataFrame:
    """Apply the silver types to the text fields, leaving other columns alone."""
    return parse_event_times(cast_measures(df))


def build_silver(raw: DataFrame, order_by: str = "ingest_seq") -> DataFrame:
    """Bronze rows (an order column plus the nine texts) to silver rows.

    Deduplication runs on the raw text before any parsing, so two different
    unparseable timestamps stay two events. Text columns are kept as given.
    A caller that needs only some fields may pass bronze narrowed to them
    (the deduplication keys always included): the survivor of each key is
    carried through the shuffle whole, so unused text is better left out.
    """
    cols = [order_by] + [c for c in EVENT_FIELDS if c in raw.columns]
    return type_events(dedupe_events(raw.select(*cols), order_by=order_by))
