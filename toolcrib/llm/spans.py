"""Column expressions for merging and replacing half-open ``[start, end)`` byte spans in text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from toolcrib.functions.binding import let

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def span(start: Column | str, end: Column | str) -> Column:
    return F.named_struct(F.lit("start"), start, F.lit("end"), end)


def empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def union_of(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of disjoint spans.

    Starts and ends are sorted independently. A merged span closes wherever an end is less than the next start.
    """

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return let(
        starts,
        lambda sorted_starts: let(
            ends, lambda sorted_ends: merge(sorted_starts, sorted_ends)
        ),
    )


def align_to_utf8_boundaries(content: Column, spans: Column) -> Column:
    """Expand ``spans`` to the nearest UTF-8 character boundaries in ``content``, then merge them."""

    def find_boundary(position: Column, direction: int) -> Column:
        boundary = position + 3 * direction
        for distance in (2, 1, 0):
            offset = position + distance * direction
            is_continuation = F.substring(content, (offset + 1).cast("int"), 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )
            boundary = F.when(is_continuation, boundary).otherwise(offset)
        return boundary

    aligned = F.transform(
        spans, lambda s: span(find_boundary(s["start"], -1), find_boundary(s["end"], 1))
    )
    return let(aligned, union_of)


def replace_spans(content: Column, runs: Column, replacement: str = "") -> Column:
    """Return the bytes of ``content`` with each span in ``runs`` replaced. Spans must be sorted and disjoint."""
    starts = F.array_prepend(runs["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(runs["start"], F.length(content).cast("bigint"))

    def extract_gaps(data: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")),
        )

    return F.array_join(
        let(content, extract_gaps).cast("array<string>"), replacement
    ).cast("binary")
