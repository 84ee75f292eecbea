"""Readers and writers of the raw event feed and the bronze zone.

Bronze holds every delivered record unchanged as one JSON object per line,
foldered by arrival date and hour. Nothing here deduplicates or types values;
that is the silver job's work.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.parsing import is_one_json_value
from shopflow.schemas import BRONZE, EVENT_FIELDS

BYTE_ORDER_MARK = "﻿"

# Arrival partitions of the bronze zone.
ARRIVAL_PARTITIONS = ("ingest_date", "ingest_hour")


def read_event_csv(spark: SparkSession, path, multi_line: bool = False) -> DataFrame:
    """Read headed CSV files with every field as text.

    Doubled quotes inside quoted fields are unescaped, white space around
    values is kept, and an empty field is empty text (a CSV field cannot tell
    NULL from empty, so NULL never comes out of this reader).
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.fillna("", subset=df.columns)


def with_arrival_partitions(df: DataFrame, arrival: str = "arrival_ts") -> DataFrame:
    """Add ingest_date (DATE) and ingest_hour (0-23) of the arrival time."""
    ts = F.col(arrival).cast("timestamp")
    return df.withColumns({"ingest_date": F.to_date(ts), "ingest_hour": F.hour(ts)})


def write_bronze(raw: DataFrame, path: str, arrival: str = "arrival_ts", order_by: str = "ingest_seq") -> None:
    """Append each record unchanged as one JSON line, foldered by arrival date and hour.

    Existing bronze files are never rewritten: the write appends new files.
    NULL fields are left out of the JSON object, so they read back as NULL.
    Rows are rebalanced by arrival hour before the write, so each hour folder
    gets few, well-sized files; adaptive execution splits a very busy hour
    over several tasks instead of one. JSON lines repeat their field names, so files are
    compressed.
    """
    cols = [order_by] + list(EVENT_FIELDS)
    out = with_arrival_partitions(raw, arrival).select(
        F.col(order_by).cast("bigint").alias(order_by),
        *[F.col(c).cast("string").alias(c) for c in EVENT_FIELDS],
        *ARRIVAL_PARTITIONS,
    )
    (
        out.select(*cols, *ARRIVAL_PARTITIONS)
        .hint("rebalance", *ARRIVAL_PARTITIONS)
        .write.mode("append")
        .partitionBy(*ARRIVAL_PARTITIONS)
        .option("compression", "gzip")
        .json(path)
    )


def read_bronze(spark: SparkSession, path, order_by: str | None = "ingest_seq") -> DataFrame:
    """Fixed-schema scan of bronze JSON lines (extra keys ignored, missing keys NULL).

    Arrival partitions of a partitioned bronze folder come back as columns.
    """
    schema = BRONZE
    if order_by:
        schema = T.StructType([T.StructField(order_by, T.LongType())] + list(BRONZE.fields))
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def in_hour_partitions(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Rows of the (ingest_date, ingest_hour) partitions whose hour lies in [start, end).

    The filter refers to the partition columns alone, so Spark prunes the
    folders before listing the files inside them.
    """
    hour_start = F.to_timestamp(F.col("ingest_date")) + F.make_interval(hours=F.col("ingest_hour"))
    return df.filter((hour_start >= F.lit(start)) & (hour_start < F.lit(end)))


def read_bronze_hours(
    spark: SparkSession, path: str, start: datetime, end: datetime, order_by: str | None = "ingest_seq"
) -> DataFrame:
    """Scan only the bronze arrival-hour partitions in [start, end)."""
    return in_hour_partitions(read_bronze(spark, path, order_by), start, end)


def with_folder_partitions(lines: DataFrame, key_col: str = "object_key") -> DataFrame:
    """Add ingest_date and ingest_hour of each line's ``yyyy/MM/dd/HH`` object folder,
    the partition columns of a landed zone stored by folder."""
    folder_hour = F.try_to_timestamp(hour_folder(key_col), F.lit("yyyy/MM/dd/HH"))
    return lines.withColumns({"ingest_date": F.to_date(folder_hour), "ingest_hour": F.hour(folder_hour)})


def read_landed_hours(spark: SparkSession, path: str, start: datetime, end: datetime) -> DataFrame:
    """Parsed lines of a landed zone stored by folder (see ``with_folder_partitions``),
    reading only the hour folders in [start, end); the folder decides, not the
    landing time or the event time inside a line."""
    lines = in_hour_partitions(spark.read.parquet(path), start, end)
    return parse_bronze_lines(lines.select("line_id", "object_key", "line"))


def hour_folder_paths(root: str, start: datetime, end: datetime) -> list[str]:
    """Paths ``root/yyyy/MM/dd/HH`` of every hour in [start, end)."""
    hour = start.replace(minute=0, second=0, microsecond=0)
    if hour < start:
        hour += timedelta(hours=1)
    paths = []
    while hour < end:
        paths.append(f"{root.rstrip('/')}/{hour:%Y/%m/%d/%H}")
        hour += timedelta(hours=1)
    return paths


def existing_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """The paths that exist, checked through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        if path.getFileSystem(conf).exists(path):
            found.append(p)
    return found


def read_bronze_hour_folders(spark: SparkSession, root: str, start: datetime, end: datetime) -> DataFrame:
    """Scan only the ``yyyy/MM/dd/HH`` folders of a landed bronze tree in [start, end).

    A scan at the root of such a tree would list every folder; naming the
    hour folders makes Spark list and read only those. Hours without a folder
    are skipped; no folder at all gives an empty table. Each row carries the
    file it came from.
    """
    paths = existing_paths(spark, hour_folder_paths(root, start, end))
    if not paths:
        return spark.createDataFrame([], BRONZE).withColumn("source_file", F.lit(None).cast("string"))
    return (
        spark.read.schema(BRONZE)
        .option("mode", "PERMISSIVE")
        .json(paths)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )


# ---------------------------------------------------------------------------
# Landed JSON lines: the stream's objects, one row per text line.

# A bare JSON number given as the value of one of the nine event keys.
_BARE_NUMBER = (
    r'("(?:' + "|".join(EVENT_FIELDS) + r')"\s*:\s*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])"
)


def _line_body(line: Column) -> Column:
    """The line without surrounding white space and one leading byte-order mark, whichever comes first."""
    return F.regexp_replace(line, rf"^\s*{BYTE_ORDER_MARK}?\s*|\s+$", "")


CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(list(BRONZE.fields) + [T.StructField(CORRUPT, T.StringType())])


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_record`` (the nine fields) and ``line_kind``: 'blank', 'object' or 'bad'.

    Each line is parsed once. A blank line gives no record; an object gives
    its fields; anything else (a cut-off object, an array, a JSON null or
    scalar, anything after the object) gives an all-NULL record. Bare numbers of the nine keys are quoted
    first so that a number keeps its text as written (19.90 stays '19.90').
    """
    body = _line_body(F.col(line_col))
    quoted = F.regexp_replace(F.col("_body"), _BARE_NUMBER, '$1"$2"')
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": False, "allowNonNumericNumbers": False}
    is_object = F.startswith(F.col("_body"), F.lit("{")) & F.col(f"_record.{CORRUPT}").isNull() & is_one_json_value(F.col("_body"))
    kind = F.when(F.col("_body") == "", "blank").when(is_object, "object").otherwise("bad")
    return (
        lines.withColumn("_body", body)
        .withColumn("_record", F.from_json(quoted, _PARSE_SCHEMA, options))
        .withColumn("line_kind", kind)
    )


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines with their ``line_kind`` ('blank', 'object' or 'bad')."""
    return parse_lines(lines, line_col).drop("_record")


def parse_bronze_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse landed lines against the nine-field bronze schema.

    Keys match exactly (case-sensitive); strings are decoded; a number keeps
    its text as written. Other columns of ``lines`` are carried through;
    blank lines give no row and non-object lines an all-NULL row.
    """
    parsed = parse_lines(lines, line_col).filter(F.col("line_kind") != "blank")
    keep = [c for c in lines.columns if c != line_col]
    is_object = F.col("line_kind") == "object"
    return parsed.select(*keep, *[F.when(is_object, F.col(f"_record.{c}")).alias(c) for c in EVENT_FIELDS])


def hour_folder_range(start: datetime, end: datetime, prefix: str = "dataset/") -> tuple[str, str]:
    """Key bounds [low, high) of the yyyy/MM/dd/HH folders of hours in [start, end).

    Folder names are zero-padded, so text order is time order and a key range
    selects exactly the folders in range; Parquet min/max statistics then skip
    row groups outside it.
    """
    first = start.replace(minute=0, second=0, microsecond=0)
    if first < start:
        first += timedelta(hours=1)
    last = end.replace(minute=0, second=0, microsecond=0)
    if last < end:
        last += timedelta(hours=1)
    fmt = "%Y/%m/%d/%H/"
    return prefix + first.strftime(fmt), prefix + last.strftime(fmt)


def landed_lines_in_hours(lines: DataFrame, start: datetime, end: datetime, key_col: str = "object_key") -> DataFrame:
    """Lines of objects whose hour folder lies in [start, end); the folder decides."""
    low, high = hour_folder_range(start, end)
    key = F.col(key_col)
    return lines.filter((key >= F.lit(low)) & (key < F.lit(high)))


def hour_folder(key_col: str = "object_key") -> Column:
    """The yyyy/MM/dd/HH folder part of an object key."""
    return F.regexp_extract(F.col(key_col), r"([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/", 1)


def landed_fields(lines: DataFrame) -> DataFrame:
    """Each top-level field and JSON type that the landed objects hold, with the lines that do and when they landed.

    ``lines`` has ``line`` and ``landed_at``. Names compare exactly; lines that are no object are left out.
    """
    objects = parse_lines(lines.select("landed_at", "line")).where("line_kind = 'object'")
    values = objects.select("landed_at", F.parse_json("_body").alias("_all")).lateralJoin(
        lines.sparkSession.tvf.variant_explode(F.col("_all").outer()))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    known = F.when(kind == "VOID", "null").when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind)).otherwise("number")
    return values.groupBy(F.col("key").alias("field"), known.alias("json_type")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))


def without_repeated_objects(lines: DataFrame) -> DataFrame:
    """``line_id``, ``folder`` and ``line`` of all landed objects but those delivered again.

    An object repeats another if both have the same lines in the same order and the same hour folder; the one
    with the smallest ``line_id`` stays. Objects are compared by two digests of their numbered lines, so no
    object is put together in memory.
    """
    rows = lines.select("line_id", "object_key", hour_folder().alias("folder"), "line")
    place = F.row_number().over(Window.partitionBy("object_key", "folder").orderBy("line_id"))
    numbered = F.concat_ws(":", "_place", F.coalesce(F.concat(F.lit("="), "line"), F.lit("")))
    digest = F.conv(F.substring(F.md5(numbered), 1, 15), 16, 10).cast("bigint")
    objects = rows.withColumn("_place", place).groupBy("object_key", "folder").agg(
        F.min("line_id").alias("_first"), F.count(F.lit(1)).alias("_lines"),
        F.bit_xor(F.xxhash64("_place", "line")).alias("_a"), F.bit_xor(digest).alias("_b"))
    kept = objects.groupBy("folder", "_lines", "_a", "_b").agg(F.min_by("object_key", "_first").alias("object_key"))
    return rows.join(kept.select("folder", "object_key"), ["folder", "object_key"]).select("line_id", "folder", "line")
