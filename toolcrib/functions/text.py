"""Text cleaning, with the canonical definitions of whitespace, blanks, boolean flags and words."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Body of a regex character class for whitespace: the whitespace control characters plus Unicode's space,
# line and paragraph separators. Java matches this form several times faster than a list of ranges.
WHITE_SPACE = r"\t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85\p{Z}"

# Null literals that spreadsheet exports write for empty cells (case-insensitive).
NULL_LITERAL_PATTERN = "(?i:nan|none)"

# Lowercase flag values treated as true.
TRUE_FLAGS = ("true", "1", "yes", "y")

WORD_SEPARATORS = f'[,;:|()"{WHITE_SPACE}]+'

# Matches a run of letters, capturing its first letter and next three consonants.
CONSONANT_SKELETON_PATTERN = "([a-z])" + "(?:[aeiou-]*+([a-z]))?+" * 3 + "[a-z-]*+"

# Matches text whose only whitespace is inner spaces and that does not start like a null literal. Java scans printable
# ASCII fastest as a greedy repeat of one range; the atomic groups prevent backtracking.
_ALREADY_CLEAN_PATTERN = (
    rf"^(?! |[nN][aAoO][nN])(?>[ -~]*)(?:[^{WHITE_SPACE}](?>[ -~]*))*+(?<! )\z"
)


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def string_array(values: Iterable[str]) -> Column:
    """Build a literal ``array<string>`` column."""
    return F.lit(list(values)).cast("array<string>")


def collapse(text: Column | str) -> Column:
    """Collapse each whitespace run to a single space and trim the result. Null becomes ``''``."""
    return F.coalesce(
        F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " ")), F.lit("")
    )


def clean(text: Column | str) -> Column:
    """Collapse whitespace and map the values ``nan`` and ``none`` to ``''``. Never returns null.

    Most values are already clean, and detecting them is several times cheaper than rewriting them.
    """
    text = column(text)
    rewritten = F.regexp_replace(collapse(text), rf"^{NULL_LITERAL_PATTERN}\z", "")
    is_clean = ~text.contains("  ") & text.rlike(_ALREADY_CLEAN_PATTERN)
    return F.coalesce(
        F.when(text.isNull() | (text == ""), "").when(is_clean, text),
        rewritten,
        F.lit(""),
    )


def clean_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clean multiple columns with a single expression to keep query plans and generated code small."""
    cleaned_df = df.withColumn("_cleaned", F.transform(F.array(*columns), clean))
    return cleaned_df.withColumns(
        {name: F.expr(f"_cleaned[{i}]") for i, name in enumerate(columns)}
    ).drop("_cleaned")


def is_blank(text: Column | str) -> Column:
    """Return whether the text would be empty after cleaning, checking its leading characters without cleaning it."""
    return F.coalesce(
        column(text).rlike(
            rf"^[{WHITE_SPACE}]*+{NULL_LITERAL_PATTERN}?[{WHITE_SPACE}]*+\z"
        ),
        F.lit(True),
    )


def has_text(text: Column | str) -> Column:
    """Return whether the text has a non-whitespace character. Unlike ``is_blank``, this treats ``nan`` as text."""
    return F.coalesce(column(text).rlike(f"[^{WHITE_SPACE}]"), F.lit(False))


def text_key(text: Column | str) -> Column:
    """Clean and lowercase text to build the comparison key for names and aliases."""
    return F.lower(clean(text))


def null_if_empty(text: Column | str) -> Column:
    """Convert ``''`` to null, which is how tables store blank values."""
    return F.nullif(column(text), F.lit(""))


def truncate(text: Column | str, length: int) -> Column:
    """Return the first ``length`` code points."""
    return F.substring(text, 1, length)


def is_true_flag(cleaned: Column | str) -> Column:
    """Return whether a cleaned flag is one of ``TRUE_FLAGS``, ignoring case."""
    return F.lower(cleaned).isin(*TRUE_FLAGS)


def words(text: Column | str) -> Column:
    """Split text into lowercase words, preserving order and duplicates. Null becomes an empty array."""
    return F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_SEPARATORS), ""
    )


def base_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def parse_row_number(text: Column | str) -> Column:
    """Parse ASCII digits as an integer, ignoring surrounding whitespace. Returns null on invalid input or overflow."""
    digits = F.regexp_extract_all(
        text, F.lit(rf"^[{WHITE_SPACE}]*+0*([0-9]{{1,10}})[{WHITE_SPACE}]*+\z"), 1
    )
    return F.get(digits, 0).cast("bigint").try_cast("int")


def _abbreviate_words(lowercase_text: Column) -> Column:
    return F.regexp_replace(lowercase_text, CONSONANT_SKELETON_PATTERN, "$1$2$3$4")


def skeletons(text: Column | str) -> Column:
    """Return the distinct consonant skeletons of a text: each word's first letter and next three consonants.

    A word shares its skeleton with most of its abbreviations: ``washer`` and ``wshr`` both become ``wshr``.
    """
    return F.array_distinct(words(_abbreviate_words(F.lower(text))))


def terms(text: Column | str) -> Column:
    """Return the distinct words of a text, plus their consonant skeletons for matching abbreviations.

    The text is tokenized only once, and words are deduplicated before they are abbreviated.
    """
    distinct_words = F.array_distinct(words(text))
    return F.array_union(
        distinct_words,
        F.array_remove(
            F.split(_abbreviate_words(F.concat_ws(" ", distinct_words)), " "), ""
        ),
    )
