"""Where jobs read their inputs and write their zones.

Inputs are the Parquet tables of one folder (``<tables_dir>/<name>.parquet``).
Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach and which also holds
the checkpoints that cut long lineages. Each job run writes into a fresh
sub-folder of its own, so concurrent runs never overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCAN_BYTES = "spark.sql.files.maxPartitionBytes"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Session settings the jobs rely on.

    Event times carry no zone and are defined as UTC, so the session zone
    must be UTC for text to parse to the right instant. Adaptive execution
    re-plans joins and shuffle partition counts from runtime sizes: a join
    side is broadcast only after its measured size is below the threshold. JSON
    documents that repeat a key are valid; the last value counts. Deduplication
    sorts the events a task reads, and in memory these take about fourteen times their size
    in the file, so tasks read 32 MB at most unless the session chose a size.
    """
    if spark.conf.get(SCAN_BYTES, None) is None:
        spark.conf.set(SCAN_BYTES, "32m")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``). Only a
    local session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopflow-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/runs/{job}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of a tables folder.

    Times in the tables carry no zone and are UTC by definition; zone-less
    timestamp columns are read as TIMESTAMP so that they compare and combine
    with parsed event times (the session zone is UTC, so values are unchanged).
    """
    prepare_session(spark)
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(
        *[
            F.col(f.name).cast("timestamp").alias(f.name)
            if isinstance(f.dataType, T.TimestampNTZType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
