"""Column expressions that find, slice and replace text spans in time linear in the text length.

A span is a struct whose first fields are ``start``, ``rank`` and ``end``. Offsets are in code
points, ``end`` is exclusive, and ``rank`` breaks ties between spans with the same start.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import let
from tarnhouse.llm.arrays import running

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def matches(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Return the leftmost non-overlapping ``pattern`` matches as spans with ``kind`` and ``value``."""

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            value.alias("value"),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        segment_lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            values, running(segment_lengths, lambda acc, x: acc + x), build_span
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(F.size(values) > 0, locate_matches(values)).otherwise(
            F.array()
        ),
    )


def with_slicer(
    text: Column, body: Callable[[Callable[..., Column]], Column]
) -> Column:
    """Return ``body(slice_text)``, where ``slice_text(start, end)`` slices ``text`` by random access."""

    def apply_body(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        return body(slice_text)

    return let(F.encode(text, "UTF-32"), apply_body)


def with_max_previous_end(spans: Column) -> Column:
    """Add ``reach``, the maximum end offset of all preceding spans, to each of the sorted ``spans``."""

    def add_max_previous_end(sorted_spans: Column) -> Column:
        previous_ends = F.slice(
            F.array_prepend(sorted_spans["end"], 0), 1, F.size(sorted_spans)
        )
        max_ends = running(previous_ends, lambda acc, x: F.greatest(acc, x))
        return F.zip_with(
            sorted_spans,
            max_ends,
            lambda span, max_end: span.withField("reach", max_end),
        )

    return let(spans, add_max_previous_end)


def replaced(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its ``mask``. Overlapping spans share the first one's mask.

    ``spans`` must be non-empty and come from ``with_max_previous_end``.
    """

    def build_masked_text(slice_text: Callable[..., Column]) -> Column:
        leading_spans = F.filter(spans, lambda span: span.start >= span.reach)
        parts = F.transform(
            leading_spans,
            lambda span: F.concat(slice_text(span.reach, span.start), span.mask),
        )
        return F.concat(
            F.array_join(parts, ""),
            slice_text(F.array_max(spans["end"]), F.length(text)),
        )

    return with_slicer(text, build_masked_text)
