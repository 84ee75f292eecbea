"""From raw documents to a training mix: each stage works on all that the one before it kept.

``run`` writes the result of each stage as Parquet to the cluster's shared folder and reads it again, so that
a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import decontaminate, jaccard, jobs, pii, toxicity
from shopflow.llm.labelled import fold
from shopflow.plans.workspace import run_folder

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    jobs.use_small_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels, fold(F.col("doc_id"), 5) != 0)
    return toxicity.score_toxicity(docs, model).where(F.col("score") < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its 5-word shingles."""
    jobs.use_small_batches(spark)
    return jaccard.one_per_group(docs, size=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat an item of the benchmark."""
    jobs.use_small_batches(spark)
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return pii.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add to each document that is left how many of its words to take, so that the sources meet their shares."""
    # Ids may be missing or repeat; with the text's hash they only do so for equal rows.
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    taken = jobs.mix_by_source(docs.withColumn("doc_id", key)).dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "_key")
    mixed = ("size", "source_size", "target", "taken")
    kept = docs.drop(*mixed).withColumn("_key", key)
    return kept.join(taken, "_key").select(*(c for c in docs.columns if c not in mixed), *mixed)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = run_folder(spark, "corpus")
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
