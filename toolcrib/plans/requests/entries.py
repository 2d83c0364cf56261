"""Split free-text requests into entries and extract explicitly labeled fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.text import clean, null_if_empty

_MARKER_TEMPLATE = "(?<![A-Z0-9])(?:{}):? ?"
_REFERENCE_NUMBER_PATTERN = "([A-Z0-9./-]+)"
SIZE_PATTERN = r"(?<![0-9])([0-9]++(?:\.[0-9]++|(?:[ -][0-9]++)?/[0-9]++)?)"

# Field name -> regex that extracts it from an upper-cased entry.
FIELD_PATTERNS = {
    "quantity": _MARKER_TEMPLATE.format("QTY") + "([0-9]+)",
    "part_ref": _MARKER_TEMPLATE.format("P/N|PN") + _REFERENCE_NUMBER_PATTERN,
    "assembly_ref": _MARKER_TEMPLATE.format("CA ?#") + _REFERENCE_NUMBER_PATTERN,
    "size_text": SIZE_PATTERN + '"',
}


def entries(
    distinct_lines: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Split each line on line breaks and semicolons into one row per non-blank entry, with its extracted fields."""
    segments = F.transform(
        F.split("line_text", "[\n\r;]"), lambda segment: F.upper(clean(segment))
    )
    fields = [
        null_if_empty(F.regexp_extract("entry_text", pattern, 1)).alias(name)
        for name, pattern in FIELD_PATTERNS.items()
    ]
    exploded = distinct_lines.select(
        "line_id",
        *passthrough_cols,
        F.posexplode(F.array_remove(segments, "")).alias("at", "entry_text")
    )
    return exploded.select(
        "line_id",
        F.expr("at + 1 AS entry_no"),
        "entry_text",
        *fields,
        *passthrough_cols
    )
