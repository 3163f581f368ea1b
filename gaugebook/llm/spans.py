"""Column expressions over spans: arrays of ``kind, start, end, ...`` sorted by ``start``.

Positions are zero-based code point offsets, and ``end`` is exclusive.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    element_at,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers, doubling the stride each pass.

    Appending one element at a time would copy the array at every step and take quadratic time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")

        def combine_at_stride(item: Column, i: Column) -> Column:
            return when(i >= stride, combine(item, acc[i - stride])).otherwise(item)

        return transform(acc, combine_at_stride)

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(items) + 1))), items, scan_step
        )

    return let(values, scan)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a marker for its kind, such as ``[EMAIL]``.

    Overlapping spans share the first one's marker. Null texts and texts without spans are unchanged.
    """

    def replace_spans(bound_spans: Column, chars: Column, max_ends: Column) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            prefix = array_join(
                F.slice(chars, max_ends[i] + 1, span.start - max_ends[i]), ""
            )
            marker = concat(lit("["), upper(span.kind), lit("]"))
            return when(span.start >= max_ends[i], concat(prefix, marker))

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(bound_spans, render_segment), ""), suffix)

    def replace_spans_if_any(bound_spans: Column) -> Column:
        max_ends = prefix_scan(
            array_prepend(bound_spans["end"], 0), lambda a, b: greatest(a, b)
        )
        inputs = struct(split(text, "").alias("letters"), max_ends.alias("covered"))
        redacted = let(
            inputs,
            lambda bound: replace_spans(bound_spans, bound.letters, bound.covered),
        )
        return when(size(bound_spans) > 0, redacted).otherwise(text)

    return let(spans, replace_spans_if_any)


def span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarize ``doc_id, spans`` as a count per base kind, ``base_sha256`` and a ``spans`` string.

    The string is a comma-separated list of ``kind:start:end``. The digest hashes that list for the
    base kinds only. Their rules are fixed, so it is comparable across runs with different thresholds.
    """

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return spans_df.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
