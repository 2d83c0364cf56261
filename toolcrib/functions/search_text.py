"""Build the labelled search text for an item."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from toolcrib.functions.numbers import (
    PLACEHOLDERS,
    is_placeholder,
    normalize_cleaned_text,
)
from toolcrib.functions.text import truncate, string_array
from toolcrib.model.fields import SEARCH_TEXT_LABELS

_PLACEHOLDER_FIRST_CHARS = sorted(
    {
        " ",
        *[
            convert_case(word[:1])
            for word in PLACEHOLDERS
            for convert_case in (str.upper, str.lower)
        ],
    }
)


def _is_placeholder(value: Column) -> Column:
    """Check for a placeholder, prefiltering on the first character to avoid uppercasing and copying most values."""
    return truncate(value, 1).isin(*_PLACEHOLDER_FIRST_CHARS) & is_placeholder(
        normalize_cleaned_text(value)
    )


def search_text(labels: Mapping[str, str] = SEARCH_TEXT_LABELS) -> Column:
    """Format a row's cleaned fields as ``Label: value | Label: value``, skipping blanks and placeholders."""
    labelled_values = F.zip_with(
        string_array(f"{label}: " for label in labels.values()),
        F.array(*labels),
        lambda label, value: F.when(
            (value != "") & ~_is_placeholder(value), F.concat(label, value)
        ),
    )
    return F.array_join(labelled_values, " | ")
