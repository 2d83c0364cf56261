"""Part and assembly numbers: their comparable forms, and what does not count as a number."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from toolcrib.functions.text import clean, column, string_array

# Normalized values that indicate a missing number.
PLACEHOLDERS = ("", "N/A", "NA", "NONE", "NULL", "-", "--", "TBD", "NIL")

# Phrases that customers add around an assembly number, in removal order.
ASSEMBLY_QUERY_WORDS = ("COMPLETE ASSEMBLY NUMBER", "ASSEMBLY NUMBER", "BOWEN")

# The characters ignored in a stored assembly number, and the prefix that means "complete assembly".
ASSEMBLY_PUNCTUATION = " #-/.\t"
ASSEMBLY_PREFIX = "CA"


def normalize_cleaned_text(cleaned: Column | str) -> Column:
    """Uppercase cleaned text and remove spaces, preserving hyphens, slashes, dots and leading zeros."""
    return F.replace(F.upper(cleaned), F.lit(" "), F.lit(""))


def normalize_number(text: Column | str) -> Column:
    """Normalize a part number for comparison. Null or blank text becomes ``''``."""
    return normalize_cleaned_text(clean(text))


def normalize_numbers(numbers: Column | str) -> Column:
    """Normalize each number in an array, preserving order. A null array becomes empty."""
    return F.coalesce(F.transform(numbers, normalize_number), string_array([]))


def is_placeholder(normalized: Column | str) -> Column:
    """Return whether a normalized number is a placeholder."""
    return column(normalized).isin(*PLACEHOLDERS)


def invalid_reason(normalized: Column | str, description: Column | str) -> Column:
    """Return the reason a row cannot be offered to a customer, or ``''`` if valid. Expects a cleaned description."""
    return (
        F.when(column(normalized) == "", "blank_part_number")
        .when(is_placeholder(normalized), "placeholder_part_number")
        .when(column(description) == "", "blank_description")
        .otherwise("")
    )


def normalize_assembly_query(text: Column | str) -> Column:
    """The letters and digits of a loosely written assembly number: ``ca# 47-11`` gives ``4711``."""
    query = F.upper(clean(text))
    for phrase in ASSEMBLY_QUERY_WORDS:
        query = F.replace(query, F.lit(phrase), F.lit(""))
    return F.regexp_replace(
        F.regexp_replace(query, "[^A-Z0-9]+", ""),
        f"^{ASSEMBLY_PREFIX}(?=[A-Z]*+[0-9])",
        "",
    )


def normalize_stored_assembly(text: Column | str) -> Column:
    """A stored assembly number as searches see it. It keeps more than a query does, such as underscores."""
    return F.upper(F.translate(text, ASSEMBLY_PUNCTUATION, ""))


def all_numbers_grounded(proposed: Column | str, retrieved: Column | str) -> Column:
    """Return whether every non-blank proposed number appears in the retrieved numbers."""
    return (
        F.size(
            F.array_except(
                F.array_remove(normalize_numbers(proposed), ""),
                normalize_numbers(retrieved),
            )
        )
        == 0
    )
