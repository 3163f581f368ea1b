"""Detect personal data (PII) with native column expressions, without Python UDFs or shuffles.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words raise
or lower each score. The patterns are possessive and start only at the beginning of a run of their
characters, so that Java's regex engine uses linear time and constant stack space on any text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from gaugebook.llm import validators
from gaugebook.llm.spans import let, redact, prefix_scan, span_report
from gaugebook.llm.tables import select_id_and_text, read_documents, sanitize_text

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
POSITIVE_CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2

_SPANS_TYPE = "array<struct<start:int, rank:int, end:int, kind:string, score:double>>"
# Context words suggesting that a nearby number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = "version|release|build|order|invoice|serial|isbn|sku|tracking"


@dataclass(frozen=True)
class Recognizer:
    """The detection rule for one kind of personal data.

    ``needs`` is a short prefilter regex that every match contains; texts without it are skipped.
    ``score`` is the base score of a validated span, before context adjustments.
    """

    kind: str
    pattern: str
    needs: str
    confirm: Callable[[Column], Column]
    score: float
    supporting_words: str


# These base scores are high enough that the context penalty never takes them below MIN_SCORE.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda _: lit(True),
        0.9,
        "e-?mail|mailto|contact|write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\.[0-9]",
        validators.is_ipv4,
        0.75,
        "ip|address|host|client|login",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        validators.is_card_number,
        0.75,
        "card|credit|debit|visa|mastercard|amex|cvv|expires",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda match: length(validators.extract_digits(match)).between(9, 15),
        0.75,
        "phone|telephone|tel|mobile|cell|call|fax",
    ),
)

# Formats prone to false positives score below MIN_SCORE, so they require a supporting word.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9])"
        + validators.IBAN_PATTERN
        + r"(?![A-Za-z0-9])",
        "[0-9](?<=[A-Z]{2}[0-9])",
        validators.passes_mod_97,
        0.8,
        "iban|bank|account|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])",
        "-[0-9]{2}-",
        validators.is_social_security_number,
        0.55,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "routing",
        r"(?<![0-9A-Za-z])[0-9]{9}(?![0-9A-Za-z])",
        "[0-9]{9}",
        validators.is_routing_number,
        0.3,
        "routing|aba|bank|wire",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        "[0-9]{4}",
        lambda match: validators.extract_digits(match).rlike("^[2-9]..[2-9]"),
        0.3,
        "phone|telephone|tel|mobile|cell|call|fax",
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTRA_RECOGNIZERS


def personal_data_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of ``kind, start, end, score`` spans, sorted by start and recognizer order.

    Each recognizer takes its leftmost non-overlapping matches and drops those that fail validation
    without retrying a shorter match. Spans of different kinds may overlap. Null or empty text has
    no spans.
    """
    spans_by_kind = [
        _recognize(text, recognizer, rank)
        for rank, recognizer in enumerate(recognizers)
    ]
    filtered_spans = F.filter(
        concat(*spans_by_kind), lambda span: span.score >= min_score
    )
    return transform(
        sort_array(filtered_spans),
        lambda span: struct(
            *[span[f].alias(f) for f in ("kind", "start", "end", "score")]
        ),
    )


def find_personal_data(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``doc_id, spans`` for every row, even if its id is null or duplicated."""
    spans = personal_data_spans(col("text"), min_score=min_score)
    return select_id_and_text(documents).select("doc_id", spans.alias("spans"))


def redact_personal_data(
    documents: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace personal data with placeholders such as ``[EMAIL]``, keeping all rows and columns."""
    spans = let(
        sanitize_text(col("text")),
        lambda text: personal_data_spans(text, min_score=min_score),
    )
    return documents.withColumn("text", redact(col("text"), spans))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the personal data in every document."""
    detections = find_personal_data(read_documents(spark, data_dir))
    return span_report(detections, [recognizer.kind for recognizer in BASE_RECOGNIZERS])


def _recognize(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the validated spans for one recognizer.

    Spark's regex functions do not return the offsets of all matches. Since the text alternates
    between gaps and matches, the cumulative sum of their lengths gives each match's end offset.
    """

    def build_valid_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, idx: Column) -> Column:
            fields = struct(
                (ends[idx] - length(match)).alias("start"),
                lit(rank).alias("rank"),
                ends[idx].alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score_with_context(recognizer, gaps[idx], gaps[idx + 1]).alias(
                    "score"
                ),
            )
            return when(recognizer.confirm(match), fields)

        return F.filter(transform(matches, build_span), lambda span: span.isNotNull())

    def locate_spans(parts: Column) -> Column:
        lengths = transform(
            parts.matches, lambda match, idx: length(parts.gaps[idx]) + length(match)
        )
        ends = prefix_scan(lengths, lambda a, b: a + b)
        return let(
            ends,
            lambda end_offsets: build_valid_spans(
                parts.matches, parts.gaps, end_offsets
            ),
        )

    parts = struct(
        regexp_extract_all(text, lit(recognizer.pattern), 0).alias("matches"),
        split(text, recognizer.pattern).alias("gaps"),
    )
    return when(text.rlike(recognizer.needs), let(parts, locate_spans)).otherwise(
        array().cast(_SPANS_TYPE)
    )


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    """Adjust the base score using nearby context words.

    The context window never extends past the adjacent matches of the same pattern.
    """
    window_size = lit(CONTEXT_CHARACTERS)
    context = concat_ws(" ", right(before, window_size), left(after, window_size))

    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?i)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    bonus = POSITIVE_CONTEXT_BONUS * contains_any(recognizer.supporting_words)
    penalty = NEGATIVE_CONTEXT_PENALTY * contains_any(_NEGATIVE_CONTEXT_WORDS)
    return F.round(least(recognizer.score + bonus - penalty, lit(1.0)), 2)
