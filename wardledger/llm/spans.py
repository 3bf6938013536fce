"""Row-level Spark expressions for finding, formatting and redacting text spans.

A span is a struct with ``kind``, ``start`` and ``end``. Offsets are in code points and ``end`` is exclusive. Runtime
stays near linear even for texts with many spans, because no step rescans the text or the span array for each span.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    left,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from wardledger.llm.frames import unique_column_name, sanitized_text

_CODE_POINT_BYTES = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it wherever a lambda uses it."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative integers, doubling the stride on each pass."""

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            totals,
            lambda total, i: combine(total, coalesce(get(totals, i - stride), lit(0))),
        )

    def scan(bound: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(bound) + 1).cast("int")), bound, scan_step
        )

    return let(values, scan)


def find_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Return the leftmost non-overlapping matches as ``start``, ``end``, ``value``, ``before`` and ``after``.

    ``before`` and ``after`` hold up to ``context_chars`` characters of context, stopping at the adjacent match. The
    pattern must not match the empty string.
    """

    def build_matches(gaps: Column, values: Column) -> Column:
        strides = transform(
            values, lambda value, i: F.length(get(gaps, i)) + F.length(value)
        )
        return transform(
            prefix_scan(strides, lambda acc, x: acc + x),
            lambda end, i: struct(
                (end - F.length(get(values, i))).alias("start"),
                end.alias("end"),
                get(values, i).alias("value"),
                right(get(gaps, i), lit(context_chars)).alias("before"),
                left(get(gaps, i + 1), lit(context_chars)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        return let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: build_matches(gaps, values),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def max_preceding_end(spans: Column) -> Column:
    """Return the maximum ``end`` before each span, followed by the overall maximum. Spans must be sorted by start."""
    return array_prepend(prefix_scan(spans["end"], greatest), lit(0))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its kind in brackets. Overlapping spans are merged and take the first span's kind."""

    def build_redacted_text(
        utf32: Column, sorted_spans: Column, prev_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = substring(
                utf32, start * _CODE_POINT_BYTES + 1, (end - start) * _CODE_POINT_BYTES
            )
            # The decoder strips one leading BOM, so prepend one to preserve any that belongs to the text.
            return decode(concat(lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            segment = concat(
                slice_text(get(prev_ends, i), span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )
            return when(span["start"] >= get(prev_ends, i), segment)

        tail = slice_text(element_at(prev_ends, -1), F.length(text))
        return concat(array_join(transform(sorted_spans, render_segment), ""), tail)

    def replace_spans(sorted_spans: Column) -> Column:
        # UTF-32 allows constant-time indexing, whereas UTF-8 must be scanned from the start.
        utf32 = encode(text, "UTF-32")
        prev_ends = max_preceding_end(sorted_spans)
        redacted = let(
            utf32,
            lambda utf32: let(
                prev_ends,
                lambda prev_ends: build_redacted_text(utf32, sorted_spans, prev_ends),
            ),
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(text)

    sortable_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return let(sort_array(sortable_spans), replace_spans)


def redact_documents(docs: DataFrame, spans: Column) -> DataFrame:
    """Redact the spans in ``text`` and update ``n_chars``, if present, for changed rows. Null text stays null."""
    spans_col = unique_column_name(docs, "spans")
    has_spans = size(spans_col) > 0
    redacted = docs.withColumn(spans_col, spans).withColumn(
        "text",
        when(has_spans, redact_spans(sanitized_text(), col(spans_col))).otherwise(
            col("text")
        ),
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        redacted = redacted.withColumn(
            "n_chars", when(has_spans, length).otherwise(col("n_chars"))
        )
    return redacted.drop(spans_col)


def format_spans(spans: Column) -> Column:
    """Format the spans as a comma-separated list of ``kind:start:end``."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
