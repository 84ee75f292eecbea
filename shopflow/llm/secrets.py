"""Secrets in texts: patterns for keys, and guess costs for the values that follow words like "password".

The cost of a value is the least number of guesses, as a power of ten, over all ways to cut it into
dictionary words, dates, repeats, keyboard walks and brute-force spans. Placeholders such as
``changeme123`` are cheap and stay; a value that few guessers would find is a secret, whatever its form.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate
from math import log10

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most used passwords and the words they are made of, the most used first.
COMMON_WORDS = (
    "password admin welcome qwerty monkey letmein dragon iloveyou sunshine princess football master hello freedom"
    " whatever trustno shadow superman michael jordan secret login guest default changeme example test user root pass"
    " token key your value none null string here sample dummy placeholder insert enter temp demo access system server"
    " database service summer winter spring autumn monday friday baseball soccer hockey batman starwars computer"
    " internet google apple orange banana coffee cookie summer love angel lucky happy money flower killer hunter tiger"
).split()
WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
LEET = str.maketrans("013457@$", "oleastas")
LONGEST_PART = 24
WALK_PARTS = frozenset(
    way[i:j] for walk in WALKS for way in (walk, walk[::-1]) for i in range(len(way)) for j in range(i + 3, min(len(way), i + LONGEST_PART) + 1))
SECRET_COST = 9.0
KINDS = ("assign", "access", "hex", "value")

NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
OTHER_NAMES = ("pwd", "passphrase", "credential", "private_key", "access_key", "auth_key")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
VALUE = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key|pwd|passphrase|credentials?|private_key|access_key|auth_key)"""
    r"""["']?\x20{0,4}(?:[:=]|is\x20)\x20{0,4}(?:"([^"\r\n]{8,})"|'([^'\r\n]{8,})'|["']?([^\s"'<>]{8,}))""")
DATE = re.compile(r"(?:19|20)\d\d(?:[-./]?(?:0[1-9]|1[0-2])[-./]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-./]?(?:0[1-9]|1[0-2])[-./]?(?:19|20)?\d\d")


def _brute_cost(char: str) -> float:
    if char.isdigit():
        return 1.0
    return log10(26) if char.isalpha() and char.islower() else log10(62) if char.isalnum() else log10(95)


@cache
def _ranks(words: tuple[str, ...]) -> dict[str, int]:
    return {word: rank for rank, word in reversed(list(enumerate(words, 1)))}


def guess_cost(value: str, words: Sequence[str] = COMMON_WORDS) -> float:
    """Guesses needed to find a value, as a power of ten; 0 for an empty one.

    Parts of the value are at most ``LONGEST_PART`` characters long, so the time grows with its length.
    """
    ranks = _ranks(tuple(words))
    low = value.lower()
    plain = low.translate(LEET)
    best = [0.0] + [float("inf")] * len(value)
    for i in range(len(value)):
        def reach(end: int, cost: float, i: int = i) -> None:
            best[end] = min(best[end], best[i] + cost)

        reach(i + 1, _brute_cost(value[i]))
        if found := DATE.match(value, i):
            reach(found.end(), 2.1 if found.end() - i == 4 else 4.6)
        same = i + 1
        while same < len(value) and same - i < LONGEST_PART and low[same] == low[i]:
            same += 1
        if same - i >= 3:
            reach(same, _brute_cost(value[i]) + log10(same - i))
        for end in range(i + 3, min(len(value), i + LONGEST_PART) + 1):
            part = low[i:end]
            if end - i >= 4 and (end - i) % 2 == 0 and part[: (end - i) // 2] == part[(end - i) // 2 :]:
                reach(end, log10(2) + sum(map(_brute_cost, value[i : i + (end - i) // 2])))
            for found_in, extra in ((part, 0.0), (plain[i:end], 0.5)):
                if found_in in ranks:
                    reach(end, log10(ranks[found_in] + 1) + extra + (0.0 if value[i:end] == part else 0.5))
            if part in WALK_PARTS:
                reach(end, log10(40 * (end - i)))
    return best[-1]


def find_in_text(text: str) -> list[tuple[str, int, int, float | None]]:
    """Secrets of a text as kind, start, end and guess cost, by start and then by the order of ``KINDS``.

    The cost is known for values that follow a name. A value in quotes ends at the closing one. A ``value`` is
    added unless other secrets overlap it and reach its end.
    """
    spans: list[tuple[str, int, int, float | None]] = []
    low = text.lower()
    named = any(name in low for name in NAMES)
    if named:
        spans += [("assign", m.start(), m.end(), guess_cost(m[1])) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end(), None) for m in ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end(), None) for m in HEX.finditer(text)]
    if named or any(name in low for name in OTHER_NAMES):
        taken = sorted((start, end) for _, start, end, _ in spans)
        starts, reached = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
        for m in VALUE.finditer(text):
            start, end = m.span(m.lastindex)
            if m.lastindex == 3:
                end = start + len(m[3].rstrip(".,;:)]}#%&*$"))
            before = bisect_left(starts, end)
            if before and reached[before - 1] >= end:
                continue
            if (cost := guess_cost(text[start:end])) >= SECRET_COST:
                spans.append(("value", start, end, cost))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``spans``, an array of kind, start, end (code points) and cost.

    One row for each row of ``docs``, its other columns unchanged; null and empty texts have no spans.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("kind", "start", "end", "cost")
        for batch in batches:
            found = [[dict(zip(names, span, strict=True)) for span in find_in_text(text or "")] for text in batch.pop("text")]
            yield batch.assign(spans=found)

    others = docs.drop("text")
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,cost:double>>")
    schema = others.select("*", empty.alias("spans")).schema
    return docs.select(*others.columns, "text").mapInPandas(run, schema)


def span_report(docs: DataFrame) -> DataFrame:
    """Counts, a digest and the list of secrets for each document.

    Spans are written ``kind:start:end``; ``base_sha256`` covers those that a pattern alone finds.
    """
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *(count(kind) for kind in KINDS[:3]),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "value")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["cost"]).alias("guess_costs"),
    )
