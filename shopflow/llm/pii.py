"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything here is a DataFrame expression, so the work stays inside the JVM.

Each kind of data has a pattern that proposes spans and a rule that confirms them: a card
number needs a right Luhn sum, an IBAN a right mod-97 sum, an address four parts of at most
255. Words such as "call" or "card" shortly before a span raise its score. Kinds that have
no rule of their own (social security numbers) count only with such a word nearby.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "\x01"
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.2
BLOCK = 256


@dataclass(frozen=True)
class Kind:
    """``context`` is a pattern of words; ``needs_context`` drops spans without one nearby."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    needs_context: bool = False


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _digit_count(found: Column, least: int, most: int) -> Column:
    return F.length(_digits(found)).between(least, most)


def luhn(found: Column) -> Column:
    """Whether the digits of a text have a Luhn sum that ends in 0."""
    digits = _digits(found)

    def worth(place: Column) -> Column:
        doubled = F.substring(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(F.transform(places, worth), F.lit(0), lambda total, x: total + x) % 10 == 0


def mod97(found: Column) -> Column:
    """Whether an IBAN leaves 1 when its number form is divided by 97."""
    compact = F.replace(found, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(compact, 5, 99), F.substring(compact, 1, 4))

    def step(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(turned, place, F.lit(1)))
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


def _small_parts(found: Column) -> Column:
    """Whether each dotted part is at most 255; leading zeros don't count."""
    parts = F.transform(F.split(found, r"\."), lambda x: F.regexp_replace(x, "^0+(?=.)", ""))
    return F.forall(parts, lambda x: (F.length(x) <= 3) & (F.substring(x, 1, 3).cast("int") <= 255))


# The lookbehinds and \G let a search skip a run of characters at once that can't start a match;
# without them, one very long run would take time that grows with its square.
BASE_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True), 0.8, "mail|contact|write|reach",
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _small_parts, 0.6, "ip|host|server|address|login",
    ),
    Kind(
        "card",
        r"(?:\G|(?<![0-9]))[0-9]++(?:[ -][0-9]++)*+",
        lambda found: F.when(_digit_count(found, 16, 19), luhn(found)).otherwise(False), 0.7, "card|visa|credit|debit|pay",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: _digit_count(found, 8, 15), 0.6, "phone|call|mobile|tel|fax",
    ),
)
CHECKED_KINDS = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        mod97, 0.8, "iban|bank|account|transfer",
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda found: ~found.rlike("^(000|666|9)"), 0.6, "ssn|social security", needs_context=True,
    ),
)
KINDS = BASE_KINDS + CHECKED_KINDS


def _parts(text: Column, kind: Kind) -> Column:
    """The text cut at the borders of proposed spans: every second part is a span."""
    return F.split(F.regexp_replace(text, kind.pattern, f"{MARK}$0{MARK}"), MARK)


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _near(before: Column, kind: Kind) -> Column:
    return F.lower(F.right(before, F.lit(CONTEXT_CHARS))).rlike(rf"\b(?:{kind.context})")


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def _block_starts(sizes: Column) -> Column:
    """Where every ``BLOCK``-th part starts, so that any other start needs the sizes of one block only."""
    def step(starts: Column, first: Column) -> Column:
        return F.concat(starts, F.array(F.element_at(starts, -1) + _total(F.slice(sizes, first + 1, BLOCK))))

    return F.aggregate(F.sequence(F.lit(0), F.size(sizes) - 1, F.lit(BLOCK)), F.array(F.lit(0)), step)


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind by start: structs of kind, start, end (code points) and score."""
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")

    def spans(parts: Column, sizes: Column, tails: Column, starts: Column) -> Column:
        def span(part: Column, i: Column) -> Column:
            begin = i - i % BLOCK
            start = starts[(begin / BLOCK).cast("int")] + _total(F.slice(sizes, begin + 1, i % BLOCK))
            # Every second part is a span and has a character at least, so this many parts hold the context.
            first = F.greatest(i - 2 * CONTEXT_CHARS, F.lit(0))
            near = _near(F.array_join(F.slice(tails, first + 1, i - first), ""), kind)
            found = _bind(F.struct(start.alias("start"), near.alias("near")), lambda x: F.struct(
                F.lit(kind.name).alias("kind"), x["start"].alias("start"), (x["start"] + F.length(part)).alias("end"),
                (F.lit(kind.score) + F.when(x["near"], CONTEXT_GAIN).otherwise(0.0)).alias("score"),
            ))
            kept = F.when(i % 2 == 1, kind.confirmed(part)).otherwise(False)
            return F.when(kept & near if kind.needs_context else kept, found)

        return F.filter(F.transform(parts, span), lambda x: x.isNotNull())

    found = _bind(_parts(text, kind), lambda parts: F.when(F.size(parts) > 1, _bind(
        F.transform(parts, F.length), lambda sizes: _bind(
            F.transform(parts, lambda x: F.right(x, F.lit(CONTEXT_CHARS))), lambda tails: _bind(
                _block_starts(sizes), lambda starts: spans(parts, sizes, tails, starts))))))
    return F.coalesce(found, empty)


def _markless(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), MARK, "\x02")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All personal data of each text, with one array column of spans for each kind.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id`` and
    the columns ``email, ip, card, phone, iban, ssn`` of ``spans_of``. A null or empty text has
    no spans. Repeated rows and rows without id come back as they are, one row each.
    """
    found = docs.select("doc_id", _markless(F.col("text")).alias("text"))
    return found.select("doc_id", *(spans_of(F.col("text"), kind).alias(kind.name) for kind in KINDS))


def span_report(docs: DataFrame) -> DataFrame:
    """Counts, a digest and the list of spans for each document.

    Spans are written ``kind:start:end``, by kind in the order of ``KINDS`` and then by start.
    ``base_sha256`` covers the kinds of ``BASE_KINDS``; ``scores`` belongs to ``spans``.
    """
    def listed(kinds: tuple[Kind, ...]) -> Column:
        return F.concat(*(F.col(kind.name) for kind in kinds))

    def written(kinds: tuple[Kind, ...]) -> Column:
        return F.array_join(F.transform(listed(kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_personal_data(docs).select(
        "doc_id",
        *(F.size(kind.name).cast("long").alias(f"n_{kind.name}") for kind in BASE_KINDS),
        F.sha2(written(BASE_KINDS), 256).alias("base_sha256"),
        written(KINDS).alias("spans"),
        F.transform(listed(KINDS), lambda s: s["score"]).alias("scores"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by the name of its kind, such as ``[EMAIL]``.

    Keeps all rows and columns; ``n_chars``, where present, follows the new text. A text without
    personal data, also a null one, stays as it is. Where spans of two kinds overlap, the kind
    that comes first in ``KINDS`` wins.
    """
    def without(text: Column, kind: Kind) -> Column:
        def shown(parts: Column) -> Column:
            def show(part: Column, i: Column) -> Column:
                # Context is read from the text so far, in which earlier kinds are already replaced.
                hidden = F.when(i % 2 == 1, kind.confirmed(part)).otherwise(False)
                if kind.needs_context:
                    hidden = hidden & _near(F.get(parts, i - 1), kind)
                return F.when(hidden, F.lit(f"[{kind.name.upper()}]")).otherwise(part)

            return F.array_join(F.transform(parts, show), "")

        return _bind(_parts(text, kind), shown)

    clean = docs.withColumn("__clean", _markless(F.col("text")))
    for kind in KINDS:
        clean = clean.withColumn("__clean", without(F.col("__clean"), kind))
    changed = F.col("text").isNotNull() & (F.col("__clean") != _markless(F.col("text")))
    new = {"text": F.when(changed, F.col("__clean")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length("__clean").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return clean.select(*(new[c].alias(c) if c in new else F.col(c) for c in docs.columns))
