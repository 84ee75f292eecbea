"""Bounded samples of labelled documents, and scores turned into calibrated chances."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from its id alone; null for a null id."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, trains: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents on which ``trains`` holds, picked by a hash of their id.

    Returns ``doc_id, text, label (0.0 or 1.0)``, without nulls. A document labelled more than once counts
    as 1 if any of its labels is 1; a repeated id brings each of its texts once.
    """
    picked = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & trains)
        .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    return texts.join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id", "text"])


def fit_calibration(scored: DataFrame, score: str) -> IsotonicRegressionModel:
    """Learn how likely label 1 is for each score, never falling as the score rises."""
    rows = scored.select("label", array_to_vector(F.array(score)).alias("features"))
    return IsotonicRegression(featuresCol="features", labelCol="label", predictionCol="chance").fit(rows)


def calibrated(scored: DataFrame, score: str, model: IsotonicRegressionModel) -> DataFrame:
    """Add the column ``chance``, from 0 to 1."""
    rows = scored.withColumn("features", array_to_vector(F.array(score)))
    return model.transform(rows).drop("features")
