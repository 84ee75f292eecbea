"""Jobs over a folder of Parquet tables: each applies one operator with production settings to all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import decontaminate, jaccard, mixing, neighbours, pii, quality, repeats, secrets, suffix_model, toxicity
from shopflow.llm.labelled import fold
from shopflow.llm.token_counts import count_tokens
from shopflow.llm.vector_codes import encode_vectors
from shopflow.plans.workspace import run_folder


BATCH_BYTES = 4 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Send texts to Python a few megabytes at a time: ten thousand of them, the default, take much memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, to be redacted before training."""
    return pii.span_report(documents(spark, folder))


def mix_by_source(docs: DataFrame) -> DataFrame:
    """Words to take from each document so that the sources meet their shares of the training mix."""
    pool = F.col("pools")[0]
    return mixing.mix_sources(docs, F.array("source")).select(
        "doc_id", "size", pool["size"].alias("source_size"), pool["target"].alias("target"), "taken")


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning to measure it."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels, fold(F.col("doc_id"), 5) != 0)
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out from learning to measure it."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.fit_quality(docs, labels, fold(F.col("doc_id"), 4) != 2)
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Keys, tokens and passwords in every document, to be removed before training."""
    return secrets.span_report(documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their 4-word shingles."""
    return jaccard.near_duplicates(documents(spark, folder), size=4, percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat an item of the benchmark, with the place."""
    return decontaminate.find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 35 words that repeat are removed."""
    docs = documents(spark, folder).select("doc_id", "text")
    return repeats.remove_repeats(docs, size=35).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is; a seventh of the ids is held out from learning to measure it."""
    use_small_batches(spark)
    held_out = fold(F.col("doc_id"), 7) == 2
    docs = documents(spark, folder).select("doc_id", held_out.alias("held_out"), "text")
    return suffix_model.score_texts(docs, ~F.coalesce("held_out", F.lit(True)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of all documents."""
    return mix_by_source(documents(spark, folder))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in four bytes, with the error that this makes."""
    return encode_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, cache: str | None = None) -> DataFrame:
    """Tokens of every document. Pass the same ``cache`` to later runs, and they only encode new texts."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(spark, folder).select("doc_id", "text")
    return count_tokens(docs, tokenizer, cache or run_folder(spark, "token-counts"))
