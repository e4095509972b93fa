"""Find, extract and replace text spans using built-in Spark functions.

A span is a struct with zero-based ``start`` (inclusive) and ``end`` (exclusive) code point offsets.
All operations run in near-linear time, regardless of the number of spans in a text.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_prepend,
    concat,
    decode,
    encode,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cargomix.llm.expressions import let, running

TextSlicer = Callable[[Column, Column], Column]

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with their ``value``."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        spans = zip_with(
            matches,
            running(segment_lengths, operator.add),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def with_text_slicer(text: Column, body: Callable[[TextSlicer], Column]) -> Column:
    """Call ``body`` with a function that returns ``text[start:end]`` without scanning the prefix."""

    def apply_body(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            span_bytes = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            # Decoding strips one leading BOM, so prepend one to preserve any U+FEFF in the text.
            return decode(concat(lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

        return body(slice_text)

    return let(encode(text, "UTF-32"), apply_body)


def running_max_end(sorted_spans: Column) -> Column:
    """Return the maximum ``end`` preceding each span, followed by the maximum over all spans."""
    return running(array_prepend(sorted_spans["end"], 0), greatest)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans in ``text``.

    Overlapping spans are merged and use the replacement for the earliest one (the longest on ties).
    """
    with_sort_keys = transform(
        spans, lambda span: struct(span.start, -span.end, span.alias("span"))
    )

    def rebuild_text(
        sorted_spans: Column, max_ends: Column, slice_text: TextSlicer
    ) -> Column:
        parts = transform(
            sorted_spans,
            lambda span, i: when(
                span.start >= max_ends[i],
                concat(slice_text(max_ends[i], span.start), replacement(span)),
            ),
        )
        return concat(
            array_join(parts, ""), slice_text(array_max(max_ends), length(text))
        )

    replaced = let(
        sort_array(with_sort_keys)["span"],
        lambda sorted_spans: let(
            running_max_end(sorted_spans),
            lambda max_ends: with_text_slicer(
                text,
                lambda slice_text: rebuild_text(sorted_spans, max_ends, slice_text),
            ),
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
