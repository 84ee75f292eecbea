"""The corpus pipeline from documents to the training mix."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_returns_cleaned_texts_with_their_share(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    mixed = corpus_pipeline.run(spark, small).checkpoint()
    assert mixed.columns == [*docs.columns, "size", "source_size", "target", "taken"]
    left = mixed.join(docs.select("doc_id", F.col("text").alias("before")), "doc_id")
    assert 0.5 * docs.count() < left.count() == mixed.count() == mixed.select("doc_id").distinct().count()
    assert not left.where("taken > 2 * size OR text IS NOT NULL AND before IS NULL").count()
    # Only personal data was changed in the texts.
    assert left.where("text = before").count() > 0.5 * left.count()
    for row in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert abs(row.taken - row.target) <= 1


def test_mix_keeps_every_row_once(spark, small):
    rows = [(1, "one two", "a", 9), (None, "three", "a", 9), (None, None, None, 9), (4, "", "a", 9), (1, "six", "b", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    mixed = corpus_pipeline.mix_sources(spark, docs, small)
    assert mixed.columns == ["doc_id", "text", "source", "size", "source_size", "target", "taken"]
    assert sorted(map(repr, mixed.select("doc_id", "text", "size").collect())) == sorted(
        map(repr, spark.createDataFrame([(i, t, len((t or "").split())) for i, t, *_ in rows], "doc_id long, text string, size long").collect()))
