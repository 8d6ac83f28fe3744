"""Column expressions on arrays of spans: structs with a ``start`` and an exclusive ``end``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    def merge_sorted(bounds: Column) -> Column:
        # With starts and ends sorted separately, a span closes where the next start exceeds its end.
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: _is_gap(get(ends, i - 1), start)
        )
        merged_ends = F.filter(ends, lambda end, i: _is_gap(end, get(starts, i + 1)))
        return zip_with(merged_starts, merged_ends, span)

    bounds = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return transform(array(bounds), merge_sorted)[0]


def span(start: Column, end: Column) -> Column:
    """Build a span struct from ``start`` and an exclusive ``end``."""
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span with ``replacement``. Spans must be sorted, disjoint code point ranges."""
    replaced = array_join(_split_around_spans(text, spans), replacement)
    return when(size(spans) > 0, replaced).otherwise(text)


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Remove the spans from a binary column. Spans must be sorted and disjoint."""
    # array_join only accepts strings. Casting to string and back preserves every byte.
    return array_join(_split_around_spans(data, spans).cast("array<string>"), "").cast(
        "binary"
    )


def _split_around_spans(text: Column, spans: Column) -> Column:
    starts = concat(array(lit(0).cast("long")), spans["end"])
    ends = concat(spans["start"], array(length(text).cast("long")))
    return zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )


def _is_gap(end: Column, start: Column) -> Column:
    return coalesce(end < start, lit(True))
