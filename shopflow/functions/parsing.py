"""Column expressions that type the raw event texts.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Each one is strict about the text it accepts and gives NULL
instead of raising, because the source feed is dirty and no record may be
rejected for a bad value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.schemas import MONEY

# Event time text: date, a space, clock time, a dot and 1 to 6 fraction digits.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}$"

# Event day text: the date only.
DATE_FORMAT = "yyyy-MM-dd"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A decimal number with optional sign and fraction, white space around it allowed.
FLOAT_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
NAN_TEXT = r"^\s*NaN\s*$"

# Exact decimal text for money: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_float(c) -> Column:
    """Text to FLOAT: a decimal number, 'NaN' gives NaN, anything else NULL."""
    c = _col(c)
    return (
        F.when(c.rlike(FLOAT_TEXT), c.try_cast("float"))
        .when(c.rlike(NAN_TEXT), F.lit(float("nan")).cast("float"))
        .otherwise(F.lit(None).cast("float"))
    )


def parse_decimal(c, data_type=MONEY) -> Column:
    """Text to an exact decimal, rounded half up; other text, NaN included, gives NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast(data_type)).otherwise(
        F.lit(None).cast(data_type)
    )


def parse_event_time(c, fmt: str = TIME_FORMAT, pattern: str = TIME_TEXT) -> Column:
    """Event time text to TIMESTAMP (session time zone, UTC by convention)."""
    c = _col(c)
    return F.when(c.rlike(pattern), F.try_to_timestamp(c, F.lit(fmt))).otherwise(
        F.lit(None).cast("timestamp")
    )


def parse_event_day(c) -> Column:
    """Event day text to the TIMESTAMP of its midnight."""
    return parse_event_time(c, DATE_FORMAT, DATE_TEXT)


def epoch_seconds(c) -> Column:
    """Whole seconds since 1970-01-01 UTC, the fraction cut off (floor)."""
    return F.unix_seconds(_col(c))


def strip_text(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"\A\s+|\s+\z", "")


def is_one_json_value(text: Column) -> Column:
    """Whether a text is exactly one JSON value, with nothing after it.

    Spark's parsers stop after the first complete value. What follows it breaks at
    least one of two wrappings, as a list element and as a member of an object.
    """
    in_list, in_object = F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"v":'), text, F.lit("}"))
    return F.try_parse_json(in_list).isNotNull() & F.try_parse_json(in_object).isNotNull()
