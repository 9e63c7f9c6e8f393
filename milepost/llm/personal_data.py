"""Detect and redact personal data (PII) using only built-in Spark functions.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words raise
or lower their scores. No shuffle is needed. The patterns never rescan a run of characters and
offsets come from prefix sums, so a very long text costs no more per character than a short one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    floor,
    forall,
    format_string,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zeroifnull,
)

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.3, -0.2
# A number that follows one of these words more likely identifies an item than a person.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "part",
    "serial",
    "sku",
    "version",
)

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how often `body` references it."""
    return transform(array(value), body)[0]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Check that a payment card number has 13 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    digits = _extract_digits(match)
    terms = transform(split(reverse(digits), ""), weight_digit)
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def passes_mod_97(match: Column) -> Column:
    """Check that an IBAN has a valid length and mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    compact = replace(match, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return length(compact).between(15, 34) & (remainder == 1)


def _has_valid_octets(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _has_phone_length(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_valid_ssn(match: Column) -> Column:
    """Check that an SSN has no all-zero group and that its area number is not 666 or 900-999."""
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    `pattern` is a Java regular expression, and `score` is the base score of a validated match
    before context adjustments. Texts that do not contain the substring `required` are skipped.
    """

    kind: str
    pattern: str
    score: float
    context_words: tuple[str, ...]
    confirm: Callable[[Column], Column] | None = None
    required: str = ""


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

EMAIL = Recognizer(
    "email",
    rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    0.9,
    ("contact", "correo", "courriel", "email", "mail"),
    required="@",
)
IP = Recognizer(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    0.7,
    ("address", "client", "host", "ip", "login"),
    _has_valid_octets,
)
CARD = Recognizer(
    "card",
    "[0-9](?:[ -]?[0-9])++",
    0.8,
    ("amex", "card", "carte", "credit", "karte", "mastercard", "tarjeta", "visa"),
    passes_luhn,
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    0.7,
    _PHONE_CONTEXT_WORDS,
    _has_phone_length,
    "+",
)
IBAN = Recognizer(
    "iban",
    r"[A-Z]{2}[0-9]{2}(?<!\w{5})(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
    0.8,
    ("account", "bank", "compte", "cuenta", "iban", "konto"),
    passes_mod_97,
)
# These two formats are common, so they only reach `MIN_SCORE` near one of their context words.
SSN = Recognizer(
    "ssn",
    r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
    0.3,
    ("social security", "ssn", "taxpayer"),
    _is_valid_ssn,
    "-",
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    r"[(0-9](?<![\w(+.-].)(?<![0-9] .)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])",
    0.3,
    _PHONE_CONTEXT_WORDS,
)
RECOGNIZERS = (EMAIL, IP, CARD, PHONE, IBAN, SSN, LOCAL_PHONE)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers.

    Doubles the stride at each step, because appending one element at a time would be quadratic.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda value, i: combine(value, zeroifnull(get(acc, i - stride)))
        )

    def scan(items: Column) -> Column:
        return aggregate(sequence(lit(0), floor(log2(size(items)))), items, scan_step)

    return _let(values.cast("array<int>"), scan)


def _contains_any_word(context: Column, words: Sequence[str]) -> Column:
    quoted = "|".join(rf"\Q{word}\E" for word in words)
    return context.rlike(rf"(?iu)(?<!\pL)(?:{quoted})(?!\pL)") if words else lit(False)


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    before = right(before, lit(CONTEXT_CHARS))
    after = left(after, lit(CONTEXT_CHARS))
    has_positive = _contains_any_word(
        concat_ws(" ", before, after), recognizer.context_words
    )
    has_negative = _contains_any_word(before, NEGATIVE_CONTEXT_WORDS)
    score = (
        recognizer.score
        + SUPPORT * has_positive.cast("int")
        + DOUBT * has_negative.cast("int")
    )
    return F.round(least(score, lit(1.0)), 6)


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return the scored spans for one recognizer, or null if its pattern has no matches."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            is_valid = (
                recognizer.confirm(matches[i]) if recognizer.confirm else lit(True)
            )
            score = _score_with_context(recognizer, gaps[i], gaps[i + 1])
            start = end - length(matches[i])
            return when(is_valid, struct(lit(recognizer.kind), start, end, score))

        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return transform(_prefix_scan(lengths, lambda a, b: a + b), build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        gaps_expr = split(text, recognizer.pattern)
        return when(
            size(matches) > 0, _let(gaps_expr, lambda gaps: build_spans(matches, gaps))
        )

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return when(
        text.contains(recognizer.required), _let(matches, build_spans_if_matched)
    ).cast(_SPANS_TYPE)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return each PII span's `kind`, `start`, `end` and `score`, ordered by recognizer and start.

    Offsets are 0-based code point positions, and the end is exclusive. Matches of one kind are
    leftmost and non-overlapping; a match that fails validation is dropped entirely. Different kinds
    may overlap. A null text has no spans.
    """
    spans_by_kind = array_compact(
        array(*(_find_validated_spans(text, r) for r in recognizers))
    )
    return F.filter(flatten(spans_by_kind), lambda span: span["score"] >= min_score)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a label such as `[EMAIL]`. Overlapping spans share the first label."""

    def rebuild_text(
        sorted_spans: Column, max_ends: Column, characters: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            gap_text = array_join(
                F.slice(characters, prev_end + 1, span["start"] - prev_end), ""
            )
            label = format_string("[%s]", upper(span["kind"]))
            return when(span["start"] >= prev_end, concat(gap_text, label))

        tail = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(sorted_spans, build_segment), ""), tail)

    def replace_spans(sorted_spans: Column) -> Column:
        max_ends = _prefix_scan(sorted_spans["end"], greatest).alias("reach")
        bindings = struct(max_ends, split(text, "").alias("characters"))
        redacted = _let(
            bindings, lambda b: rebuild_text(sorted_spans, b["reach"], b["characters"])
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(text)

    def to_sort_key(span: Column) -> Column:
        start, end, kind = (span[name].alias(name) for name in ("start", "end", "kind"))
        return struct(start, (-span["end"]).alias("longest_first"), end, kind)

    return _let(sort_array(transform(spans, to_sort_key)), replace_spans)


def with_pii_spans(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `spans` column by applying `find_pii_spans` to each row's full `text`."""
    return docs.withColumn("spans", find_pii_spans(col("text"), recognizers, min_score))


def redact_documents(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Redact PII in each row's `text`. Null texts and texts without PII are unchanged."""
    text = col("text")
    return docs.withColumn(
        "text", redact_spans(text, find_pii_spans(text, recognizers, min_score))
    )
