"""Toxicity scores: gradient-boosted trees over dense features of a text, calibrated by isotonic regression.

The lexicon starts from common English insults and grows from labelled documents, so that it covers
their languages: it adds words, and beginnings of words, that are mostly seen in toxic texts and in
many of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.labelled import calibrated, fit_calibration, labelled_sample

SAMPLE_ROWS = 20_000
LEXICON_SIZE = 400
STEM_LENGTHS = (4, 5, 6)
INSULTS = frozenset(
    "idiot idiots moron morons imbecile stupid dumb fool loser losers pathetic worthless useless scum trash garbage"
    " clown disgusting filth filthy vermin ugly coward jerk creep freak liar parasite pig rat".split()
)
SECOND_PERSON = frozenset(
    # English, German, French and Spanish words that address the reader
    "you your yours yourself u ur du dich dir dein deine deiner ihr euch euer tu te toi ton ta tes vous votre vos"
    " tú ti tus usted ustedes vosotros".split()
)
NEAR_WORDS = 4
EDGES = ".,;:!?\"'()[]{}<>|*%&$#-_/\\"
LOOKALIKES = str.maketrans("013457@$!", "oieastasi", "*._-+#~^")
FEATURES = (
    "hits", "hit_rate", "distinct_hits", "stem_hits", "stem_rate", "aimed_rate", "hidden_rate",
    "capitals", "exclamations", "symbols", "digits", "length",
)


@dataclass(frozen=True)
class ToxicityModel:
    """``trees`` is None if the labels held one class only; ``base`` is then every score."""

    words: frozenset[str]
    stems: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base: float


def text_features(text: str, words: frozenset[str], stems: frozenset[str]) -> list[float]:
    """The values named in ``FEATURES``; all 0 for an empty text."""
    tokens = text.lower().split()
    hits, stem_hits, hidden = Counter(), Counter(), 0
    for token, times in Counter(tokens).items():
        core = token.strip(EDGES)
        if core in words:
            hits[token] = times
        elif any(core[:n] in stems for n in STEM_LENGTHS):
            stem_hits[token] = times
        elif not core.isalpha() and core and core.translate(LOOKALIKES) in words:
            hidden += times
    aimed = 0
    if hits or stem_hits:
        insults = [i for i, token in enumerate(tokens) if token in hits or token in stem_hits]
        aimed = sum(
            any(t.strip(EDGES) in SECOND_PERSON for t in tokens[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in insults
        )
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=128)
    size, n = max(1, int(raw.sum())), max(1, len(tokens))
    n_hits, n_stems = sum(hits.values()), sum(stem_hits.values())
    symbols = sum(int(raw[ord(c)]) for c in "*%&$#@|")
    return [
        float(n_hits), n_hits / n, float(len(hits)), float(n_stems), n_stems / n, aimed / n, hidden / n,
        raw[65:91].sum() / size, (raw[33] + raw[63]) / size, symbols / size, raw[48:58].sum() / size, float(np.log1p(len(tokens))),
    ]


def features_of(text: Column, words: frozenset[str], stems: frozenset[str]) -> Column:
    """The array of ``FEATURES`` of each text; a null one counts as empty."""
    @F.pandas_udf("array<double>")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(text or "", words, stems) for text in texts])

    return run(text)


def learn_lexicon(sample: DataFrame) -> tuple[frozenset[str], frozenset[str]]:
    """Words and word beginnings seen in at least 1% of toxic documents and mostly there.

    A beginning must lead to several words, else the word itself says as much.
    """
    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, list[int]] = {}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                cores = {token.strip(EDGES) for token in text.lower().split()}
                found = {core for core in cores if core.isalpha()}
                for term in found | {f"{core[:n]}*" for core in found for n in STEM_LENGTHS if len(core) > n}:
                    counts = seen.setdefault(term, [0, 0])
                    counts[0] += 1
                    counts[1] += int(label)
        yield pd.DataFrame([(term, *counts) for term, counts in seen.items()], columns=["term", "docs", "toxic"])

    toxic = sample.agg(F.sum("label")).first()[0] or 0
    counted = (
        sample.select("text", "label").mapInPandas(terms, "term string, docs long, toxic long")
        .groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= max(3, 0.01 * toxic)) & (F.col("toxic") >= 0.7 * F.col("docs")))
        .orderBy(F.desc("toxic"), "term").limit(LEXICON_SIZE).collect()
    )
    found = [row.term for row in counted]
    return INSULTS | {t for t in found if t[-1] != "*"}, frozenset(t[:-1] for t in found if t[-1] == "*")


def fit_toxicity(docs: DataFrame, labels: DataFrame, trains: Column, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` documents of ``labels`` (``doc_id``, ``toxic``) on which ``trains`` holds.

    The trees see two thirds of them, the calibration the rest.
    """
    sample = labelled_sample(docs, labels, "toxic", trains, rows)
    words, stems = learn_lexicon(sample)
    rows_seen = sample.select(
        "label", array_to_vector(features_of(F.col("text"), words, stems)).alias("features"), (F.xxhash64("doc_id") % 3 == 0).alias("calibrates"))
    rows_seen = rows_seen.repartition(6).persist()
    try:
        total, toxic, groups = rows_seen.agg(F.count("*"), F.sum("label"), F.count_distinct("calibrates", "label")).first()
        if groups < 4:
            return ToxicityModel(words, stems, None, None, float(toxic / total) if total else 0.0)
        trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=4, stepSize=0.2, seed=1).fit(rows_seen.where("NOT calibrates"))
        rated = trees.transform(rows_seen.where("calibrates")).select("label", vector_to_array("probability")[1].alias("raw"))
        return ToxicityModel(words, stems, trees, fit_calibration(rated, "raw"), float(toxic / total))
    finally:
        rows_seen.unpersist()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a person would label the text toxic.

    ``docs`` needs ``text``; all its columns pass through, but for an earlier ``score``. Every row gets a
    score: null and empty texts count as texts without words.
    """
    docs = docs.drop("score")
    if model.trees is None or model.calibration is None:
        return docs.withColumn("score", F.lit(model.base))
    features = features_of(F.col("text"), model.words, model.stems)
    rated = model.trees.transform(docs.select(F.struct("*").alias("row"), array_to_vector(features).alias("features")))
    rated = rated.select("row", vector_to_array("probability")[1].alias("raw"))
    return calibrated(rated, "raw", model.calibration).select("row.*", F.col("chance").alias("score"))
