"""Silver and gold zones: Parquet tables, the interactions CSV export, and
the SQL catalog entries that let users query every zone by name."""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.schemas import INTERACTIONS


def write_zone(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> None:
    """Replace (by default) a zone with Parquet files, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_zone(spark: SparkSession, path, schema=None) -> DataFrame:
    """Parquet scan of a zone."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# CSV options that keep text intact through a write and a read: doubled
# quotes as the escape, white space at the edges kept.
CSV_TEXT_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_interactions(inter: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the interactions export with headed CSV under upper-case names.

    Many files are written in parallel by default; ``single_file`` funnels the
    export through one task for consumers that take a single file only.
    """
    out = inter.select(*[F.col(f.name).cast(f.dataType) for f in INTERACTIONS.fields])
    if single_file:
        out = out.repartition(1)
    # Every field quoted, so empty text is written as "" and reads back as empty text.
    out.write.mode("overwrite").options(**CSV_TEXT_OPTIONS).option("quoteAll", True).csv(path)


def read_interactions_csv(spark: SparkSession, path) -> DataFrame:
    """Read an interactions export against the declared four-field schema.

    The header must name the declared fields in order and every TIMESTAMP
    must be an integer; any violation raises when the data is read.
    """
    df = (
        spark.read.schema(INTERACTIONS)
        .options(**CSV_TEXT_OPTIONS)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .csv(path)
    )
    return df.fillna("", subset=["USER_ID", "ITEM_ID", "EVENT_TYPE"])


def import_interactions(spark: SparkSession, csv_path, dataset_root: str) -> DataFrame:
    """Load the export into a new dataset version and make it current.

    The whole export is validated while it is written to a fresh folder; only
    when that write succeeds does the dataset pointer move to it, so a failed
    import loads nothing and the previous import stays current.
    """
    staged = read_interactions_csv(spark, csv_path)
    missing_time = F.col("TIMESTAMP").isNull()
    checked = staged.withColumn(
        "TIMESTAMP",
        F.when(missing_time, F.raise_error(F.lit("interactions import: empty TIMESTAMP"))).otherwise(
            F.col("TIMESTAMP")
        ),
    )
    # Header names are compared while the files are read, by the session's rule for column names.
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        return publish_version(spark, checked, dataset_root)
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


# ---------------------------------------------------------------------------
# Versioned tables: write a new folder, then record it in an append-only log.

VERSION_LOG_SCHEMA = "published_at bigint, folder string"


def _version_log(root: str) -> str:
    return root.rstrip("/") + "/_versions"


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was ever written there."""
    return error.getCondition() == "PATH_NOT_FOUND"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest published version of a table, or None."""
    try:
        log = spark.read.schema(VERSION_LOG_SCHEMA).json(_version_log(root))
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise
    row = log.orderBy(F.desc("published_at")).select("folder").first()
    return row[0] if row else None


def publish_version(spark: SparkSession, df: DataFrame, root: str, version: str | None = None, partition_by=()) -> DataFrame:
    """Write ``df`` to a new version folder, then record it as the latest.

    Readers keep seeing the previous version until the write has succeeded.
    The log only ever grows (one small file per version, committed whole), so
    publishing deletes nothing and a failure at any point leaves a valid
    current version.
    """
    version = version or uuid.uuid4().hex
    folder = f"{root.rstrip('/')}/v={version}"
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(folder)
    entry = spark.createDataFrame([(time.time_ns(), folder)], VERSION_LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").json(_version_log(root))
    return spark.read.parquet(folder)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a published table."""
    folder = current_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(folder)


# ---------------------------------------------------------------------------
# Gold spread over several folders.


class NoInputError(FileNotFoundError):
    """A read found nothing to read."""


def union_gold_parts(spark: SparkSession, folders, schema=None) -> DataFrame:
    """All rows of all Parquet files in ``folders`` as one table (UNION ALL).

    Files whose names do not end in ``.parquet`` are ignored. An empty folder
    list, or folders holding no Parquet file, raise instead of giving no rows.
    """
    folders = list(folders or [])
    if not folders:
        raise NoInputError("no gold folders given")
    reader = spark.read.option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(*folders)
    except Exception as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err) or "PATH_NOT_FOUND" in str(err):
            raise NoInputError(f"no Parquet files under {folders}") from err
        raise
    if not df.inputFiles():
        raise NoInputError(f"no Parquet files under {folders}")
    return df


# ---------------------------------------------------------------------------
# SQL catalog.

# SQL table names of the bronze, silver and two gold zones.
ZONE_TABLES = (
    "bronze_dataset",
    "silver_cleaned_data",
    "gold_forecast_ready",
    "gold_recommendations_ready",
)


def register_zones(spark: SparkSession, zones: dict) -> DataFrame:
    """Register each zone DataFrame as a SQL view under its table name.

    Returns the catalog: one row per column with its lower-case Spark SQL
    type name and its position, counted from 1.
    """
    rows = []
    for name, df in zones.items():
        df.createOrReplaceTempView(name)
        for pos, field in enumerate(spark.table(name).schema.fields, start=1):
            rows.append((name, field.name, field.dataType.simpleString(), pos))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, position int"
    )


def query_zones(spark: SparkSession, sql: str) -> DataFrame:
    """Ad hoc SQL over the registered zone tables."""
    return spark.sql(sql)
