"""Quality scores by compression: a text is like the texts whose dictionary makes it smaller.

Two zstandard dictionaries are built, from text labelled good and from text labelled bad. A text is
cut into pieces, and each piece is compressed with either dictionary: in one long run the text would
soon be its own dictionary. The difference of the summed sizes, divided by the length of the text,
is calibrated to the chance of the label "good".
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.labelled import calibrated, fit_calibration, labelled_sample

SAMPLE_ROWS = 20_000
DICTIONARY_BYTES = 1 << 17
PIECE_BYTES = 1 << 11
PIECES_FOR_DICTIONARY = 6_000
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """``calibration`` is None if the labels held one class only; ``base`` is then every score."""

    good: bytes
    bad: bytes
    calibration: IsotonicRegressionModel | None
    base: float


def pieces(text: str) -> list[bytes]:
    """The whole text in runs of ``PIECE_BYTES``."""
    data = text.encode("utf-8", "replace")
    return [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def size_difference(text: str, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """Bytes saved by the good dictionary over the bad one, per byte of text; 0 for an empty text."""
    cut = pieces(text)
    saved = sum(len(bad.compress(piece)) - len(good.compress(piece)) for piece in cut)
    return saved / max(1, sum(map(len, cut)))


def difference_of(text: Column, good: bytes, bad: bytes) -> Column:
    """The size difference of each text; a null one counts as empty."""
    @F.pandas_udf("double")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = []
        for content in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
        for texts in parts:
            yield pd.Series([size_difference(text or "", *compressors) for text in texts], dtype="float64")

    return run(text)


def build_dictionary(sample: DataFrame, label: float) -> bytes:
    """A dictionary from at most ``PIECES_FOR_DICTIONARY`` pieces of the texts with one label.

    A long text gives several pieces, spread over all of it, so that it can't crowd out the others.
    """
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cut = [pieces(text) for text in batch["text"]]
            yield pd.DataFrame({"piece": [piece for row in cut for piece in row[:: max(1, -(-len(row) // 3))]]})

    rows = (
        sample.where(F.col("label") == label).select("text").mapInPandas(spread, "piece binary")
        .dropDuplicates(["piece"]).orderBy(F.xxhash64("piece")).limit(PIECES_FOR_DICTIONARY).collect()
    )
    content = [bytes(row.piece) for row in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, content).as_bytes()
    except zstandard.ZstdError:  # too little text to select from: all of it is the dictionary
        return b"".join(content)[-DICTIONARY_BYTES:]


def fit_quality(docs: DataFrame, labels: DataFrame, trains: Column, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from at most ``rows`` documents of ``labels`` (``doc_id``, ``quality``) on which ``trains`` holds.

    Half of them build the dictionaries, the others the calibration.
    """
    sample = labelled_sample(docs, labels, "quality", trains, rows).withColumn("calibrates", F.xxhash64("doc_id") % 2 == 0).persist()
    try:
        total, good, groups = sample.agg(F.count("*"), F.sum("label"), F.count_distinct("calibrates", "label")).first()
        if groups < 4:
            return QualityModel(b"", b"", None, float(good / total) if total else 0.0)
        dictionaries = [build_dictionary(sample.where("NOT calibrates"), label) for label in (1.0, 0.0)]
        rated = sample.where("calibrates").select("label", difference_of(F.col("text"), *dictionaries).alias("difference"))
        return QualityModel(*dictionaries, fit_calibration(rated, "difference"), float(good / total))
    finally:
        sample.unpersist()


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a person would label the text good.

    ``docs`` needs ``text``; all its columns pass through, but for an earlier ``score``. Every row gets a
    score: null and empty texts have a size difference of 0.
    """
    docs = docs.drop("score")
    if model.calibration is None:
        return docs.withColumn("score", F.lit(model.base))
    rated = docs.select(F.struct("*").alias("row"), difference_of(F.col("text"), model.good, model.bad).alias("difference"))
    return calibrated(rated, "difference", model.calibration).select("row.*", F.col("chance").alias("score"))
