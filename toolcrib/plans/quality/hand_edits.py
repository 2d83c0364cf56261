"""Detect derived columns that are out of sync with their source fields. The loader does not recompute them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.search_text import search_text
from toolcrib.functions.text import clean_columns, is_true_flag
from toolcrib.model.fields import RECORD_KEYS, SHEET_HEADERS
from toolcrib.plans.workbooks.records import classify_rows

DERIVED_COLUMNS = (
    "part_number_normalized",
    "is_valid_candidate",
    "invalid_reason",
    "search_text",
)


def find_stale_values(records: DataFrame) -> DataFrame:
    """Return one row per record and derived column whose stored value differs from the recomputed value.

    Both values are normalized as in the loader, so differences in whitespace or flag spelling are ignored.
    """
    string_values = F.array(*[F.col(name).cast("string") for name in DERIVED_COLUMNS])
    stored = (
        clean_columns(records, [*SHEET_HEADERS, *DERIVED_COLUMNS])
        .withColumn("is_valid_candidate", is_true_flag("is_valid_candidate"))
        .withColumn("stated_value", string_values)
    )
    recomputed = (
        classify_rows(stored)
        .withColumn("search_text", search_text())
        .withColumn("derived_value", string_values)
    )
    comparisons = F.arrays_zip(
        F.lit(list(DERIVED_COLUMNS)).alias("column_name"),
        "stated_value",
        "derived_value",
    )
    return recomputed.select(*RECORD_KEYS, F.inline(comparisons)).filter(
        "stated_value <> derived_value"
    )
