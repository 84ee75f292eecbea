"""Zones as lasting tables of a named database, so that any session of the cluster's catalog can query them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def open_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database whose tables are stored under ``location``, unless it exists already."""
    folder = location.replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}'")


def save_table(df: DataFrame, database: str, table: str) -> DataFrame:
    """Replace a table as a whole with the rows of ``df`` and return it as stored.

    ``df`` must not read the table that it replaces.
    """
    name = f"`{database}`.`{table}`"
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def table_rows(spark: SparkSession, database: str, tables) -> DataFrame:
    """``table_name, rows`` of some tables, as a session that knows nothing but the database's name finds them."""
    visitor = spark.newSession()
    counts = [(table, visitor.table(f"`{database}`.`{table}`").count()) for table in tables]
    return spark.createDataFrame(counts, "table_name string, rows bigint").orderBy(F.col("table_name"))
