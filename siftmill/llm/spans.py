"""Spark SQL expressions for finding and replacing text spans.

A *span* is a struct of ``start``, ``end`` (zero-based code point offsets, end exclusive), ``kind``
and ``value``. The text is never rescanned per span, so long texts with many spans stay cheap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    concat_ws,
    greatest,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from siftmill.llm.columns import let, extract_matches, prefix_scan


def find_spans(text: Column, pattern: str, kind: str) -> Column:
    """Return spans for the leftmost, non-overlapping matches of ``pattern``.

    The pattern must not produce zero-length matches.
    """

    def locate_matches(matches: Column) -> Column:
        def build_span(value: Column, end: Column) -> Column:
            return struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                lit(kind).alias("kind"),
                value.alias("value"),
            )

        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_deltas = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        spans = let(
            prefix_scan(end_deltas, lambda acc, delta: acc + delta),
            lambda ends: transform(
                matches, lambda value, i: build_span(value, ends[i + 1])
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(extract_matches(text, pattern), locate_matches)


def drop_nested_spans(spans: Column) -> Column:
    """Sort spans by position and drop nested ones, keeping the first of any with the same range."""
    keyed_spans = transform(
        spans,
        lambda span, i: struct(
            span.start.alias("start"),
            (-span.end).alias("back"),
            i.alias("i"),
            span.alias("span"),
        ),
    )

    def keep_outermost(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans.end, lambda acc, end: greatest(acc, end)),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: span.end > max_ends[i]
            ),
        )

    return let(sort_array(keyed_spans).span, keep_outermost)


def text_between_spans(text: Column, spans: Column) -> Column:
    """Return the text before each span and after the last one.

    ``spans`` must be sorted and not nested, as returned by ``drop_nested_spans``.
    """
    starts = array_prepend(spans.end, 0)

    def extract_gaps(chars: Column) -> Column:
        return zip_with(
            starts,
            array_append(spans.start, size(chars)),
            lambda start, end: concat_ws(
                "", F.slice(chars, start + 1, greatest(end - start, lit(0)))
            ),
        )

    return when(size(spans) > 0, let(split(text, ""), extract_gaps)).otherwise(
        array(text)
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with the span's ``value``.

    ``spans`` must be sorted and not nested, as returned by ``drop_nested_spans``.
    """
    pieces = zip_with(
        text_between_spans(text, spans),
        spans.value,
        lambda gap, value: concat_ws("", gap, value),
    )
    return concat_ws("", pieces)
