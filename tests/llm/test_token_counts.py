"""Token counts against the tokenizer libraries themselves."""

import os

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopflow.llm import token_counts

TEXTS = [
    None, "", " ", "\n\n ", "one", "One two  three\n four", "it's 12,345.67!!  \t x", "<|endoftext|> a <|endoftext|>b", "no break  \n space x",
    "naïve 東京 😀 \x1c.\x1c end ", "word " * 3000, "x" * 5000, "one",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def byte_level():
    return tokenizers.Tokenizer.from_file(path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "kept", b"\0") for i, text in enumerate(TEXTS)], "doc_id long, text string, n_tokens string, digest binary")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_are_those_of_the_library(docs, scratch, name):
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path(name))
        want = [len(model.encode(text or "")) for text in TEXTS]
    else:
        model = tokenizers.Tokenizer.from_file(path(name))
        want = [len(model.encode(text or "", add_special_tokens=False)) for text in TEXTS]
    rows = token_counts.count_tokens(docs, path(name), f"{scratch}/cache").orderBy("doc_id").collect()
    assert [r.asDict() for r in rows] == [
        {"doc_id": i, "digest": b"\0", "n_bytes": len((text or "").encode()), "n_tokens": n, "over_limit": n > 512}
        for i, (text, n) in enumerate(zip(TEXTS, want, strict=True))]


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\t \x1c\x85.'sa1")), max_size=40))
def test_pieces_count_like_the_whole_text(byte_level, text):
    with open(path("byte_bpe_50k.json"), "rb") as file:
        count = token_counts.new_counter("x.json", file.read())
    assert isinstance(count, token_counts.PieceCounter)
    assert count(text) == len(byte_level.encode(text, add_special_tokens=False))


def test_long_texts_are_counted_in_stretches(byte_level, monkeypatch):
    monkeypatch.setattr(token_counts, "STRETCH", 50)
    monkeypatch.setattr(token_counts, "REMEMBERED", 30)
    text = " ".join(f"w{i * i % 97} ," for i in range(500)) + "\n"
    count = token_counts.PieceCounter(lambda texts: [len(x) for x in byte_level.encode_batch_fast(texts, add_special_tokens=False)])
    assert count(text) == len(byte_level.encode(text, add_special_tokens=False))


def test_stored_texts_are_not_encoded_again(spark, docs, scratch):
    cache, name = f"{scratch}/cache", path("byte_bpe_50k.json")
    first = token_counts.count_tokens(docs, name, cache).select("doc_id", "n_tokens")
    stored = spark.read.parquet(cache)
    assert stored.count() == len({text or "" for text in TEXTS})
    # A stored count is believed, which shows that it is used.
    version = stored.first().tokenizer
    spark.createDataFrame([("new", 77)], "text string, n_tokens long").select(
        F.unhex(F.sha2("text", 256)).alias("digest"), "n_tokens", F.lit(version).alias("tokenizer")).write.mode("append").partitionBy("tokenizer").parquet(cache)
    more = docs.union(spark.createDataFrame([(99, "new", "", b""), (100, "newer", "", b"")], docs.schema))
    rows = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(more, name, cache).collect()}
    assert rows[99] == 77 and rows[100] < 5 and rows | {r.doc_id: r.n_tokens for r in first.collect()} == rows
    assert spark.read.parquet(cache).count() == stored.count() + 2


def test_normalised_content_shares_counts(spark, docs, scratch):
    cased = spark.createDataFrame([(1, "Some Words"), (2, "some words")], "doc_id int, text string")
    rows = token_counts.count_tokens(cased, path("word_bpe_49k.json"), f"{scratch}/cache", F.lower("text")).collect()
    assert {r.n_tokens for r in rows} == {2} and spark.read.parquet(f"{scratch}/cache").count() == 1
    assert not token_counts.count_tokens(docs.where("false"), path("word_bpe_49k.json"), f"{scratch}/none").collect()
