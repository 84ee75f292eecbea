"""Token counts of texts, encoding each different text once per tokenizer.

A text is known by the digest of its content, a tokenizer by the digest of its file and its library's version. Counts
are stored under both in a cache: a folder of Parquet files that only grows and may serve any number of tables.
A run joins the digests of its texts to the stored counts, moves and encodes only one copy of each missing text, appends
its count, and joins again. Two runs may append the same text at once; both then store the same count.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.membership import Members
from shopflow.plans.workspace import shared_root
from shopflow.sources.zones import is_missing_path

STORED = "digest binary, n_tokens long, tokenizer string"
# Words with the white space before them. A piece only ends where a character that is surely no white space meets
# ASCII white space; other white space, such as no-break spaces, stays inside a piece.
PIECE = re.compile(r"\s*\S+(?:[^\S \t\n\r\f\v]\s*\S*)*|\s+")
STRETCH_END = re.compile(r"\S(?=[ \t\n\r\f\v])")
STRETCH = 1 << 20
REMEMBERED = 1 << 19


def counts_by_piece(settings: dict) -> bool:
    """Whether a tokenizer treats a text's pieces alone as it does within the text.

    Byte-level tokenizers do: they split texts before they merge bytes, always where white space begins.
    """
    splitter = settings.get("pre_tokenizer") or {}
    plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space", True)
    added = settings.get("added_tokens") or []
    whole = all(not (t["single_word"] or t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"])) for t in added)
    return bool(plain and whole and not settings.get("normalizer"))


class PieceCounter:
    """Counts tokens by piece and remembers the pieces met last."""

    def __init__(self, encode: Callable[[list[str]], list[int]]):
        self.encode, self.known = encode, {}

    def __call__(self, text: str) -> int:
        total = start = 0
        while start < len(text):
            cut = STRETCH_END.search(text, start + STRETCH)
            end = cut.end() if cut else len(text)
            pieces = PIECE.findall(text, start, end)
            new = [piece for piece in set(pieces) if piece not in self.known]
            if len(self.known) + len(new) > REMEMBERED:
                self.known, new = {}, list(set(pieces))
            self.known.update(zip(new, self.encode(new), strict=True))
            total += sum(map(self.known.__getitem__, pieces))
            start = end
        return total


@lru_cache(maxsize=1)
def new_counter(name: str, content: bytes) -> Callable[[str], int]:
    """A function that counts a text's tokens with the library that the file's ending names.

    The last one made stays, so that a worker's next task needn't read the file again.
    """
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda text: len(processor.encode(text, num_threads=1))
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if counts_by_piece(json.loads(content)):
        return PieceCounter(lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """``digest, n_tokens`` stored for one version of a tokenizer."""
    try:
        stored = spark.read.schema(STORED).parquet(cache)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        stored = spark.createDataFrame([], STORED)
    return stored.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, content: Column | None = None, limit: int = 512) -> DataFrame:
    """Columns of ``docs`` but ``text``, and ``n_bytes, n_tokens, over_limit`` of each text.

    ``tokenizer`` is a ``.json`` file of the tokenizers library or a ``.model`` file of sentencepiece. It is read
    by the driver and sent to the tasks. No begin, end or other special tokens are added; texts are never cut or padded. ``cache``
    is the folder of stored counts, in a place that all executors reach; it is made where it doesn't exist.

    ``content`` is the normalised text that is counted and known by its digest: the text itself by default,
    with nulls as empty texts. A tokenizer that ignores letter case can be given ``F.lower("text")``, so that more texts share
    a count. ``n_bytes`` is its length in UTF-8, and ``over_limit`` tells whether it has more than ``limit`` tokens.
    Input columns named like a result are replaced.
    """
    spark = docs.sparkSession
    shared_root(spark)
    with open(tokenizer, "rb") as file:
        model = file.read()
    library = sentencepiece.__version__ if tokenizer.endswith(".model") else tokenizers.__version__
    version = hashlib.sha256(library.encode() + b"\0" + model).hexdigest()
    sent = spark.sparkContext.broadcast(model)

    text = F.coalesce(F.col("text") if content is None else content, F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    texts = docs.select(digest.alias("digest"), text.alias("content"))
    missing = texts.select("digest").distinct().join(stored_counts(spark, cache, version), "digest", "left_anti").checkpoint()
    # Texts with a stored count stay where they are; a few may pass by chance and are left out by the join.
    key = F.xxhash64("digest")
    wanted = Members(missing.select(key.alias("key")), "key").column(key)
    fresh = texts.where(wanted).groupBy("digest").agg(F.first("content").alias("content")).join(missing, "digest", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core; the library would start a thread for each core of the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        count = new_counter(tokenizer, sent.value)
        for batch in batches:
            counts = [count(text.as_py()) for text in batch.column("content")]
            yield pa.record_batch([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    counted = fresh.mapInArrow(run, "digest binary, n_tokens long").withColumn("tokenizer", F.lit(version))
    counted.write.mode("append").partitionBy("tokenizer").parquet(cache)
    kept = [c for c in docs.columns if c not in ("text", "n_bytes", "n_tokens", "over_limit")]
    row = docs.select(F.struct(*kept).alias("row"), F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest"))
    return row.join(stored_counts(spark, cache, version), "digest").select(
        "row.*", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
