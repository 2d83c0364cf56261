"""Clean, truncate and cast item records to the catalog's storage format.

Cleaning is the expensive part of a load, so it runs once here. Downstream steps read only the prepared
columns they need.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.text import (
    clean,
    truncate,
    is_blank,
    is_true_flag,
    parse_row_number,
)
from toolcrib.model.fields import ATTRIBUTES, RECORD_KEYS, SECTION_DEFAULTS
from toolcrib.model.rules import MAX_LENGTHS

SECTION_NAMES = ("section_number", "sheet_number", "title")
ITEM_TEXTS = (
    "description",
    "logan_part_number",
    "logan_description",
    "complete_assembly_number",
)

# Prepared columns, grouped by the step that reads them.
GUARD_COLUMNS = (
    *RECORD_KEYS,
    "faults",
    "source_workbook",
    "source_sheet",
    "source_row_number",
)
SECTION_COLUMNS = tuple(
    column for name in SECTION_NAMES for column in (name, f"{name}_normalized")
)
PART_COLUMNS = ("part_number", "part_number_normalized", "invalid_reason")
ITEM_COLUMNS = (*SECTION_COLUMNS, *PART_COLUMNS, *ITEM_TEXTS, "is_valid_candidate")
ATTRIBUTE_COLUMNS = ("attribute_values", "attribute_count")
SEARCH_COLUMNS = ("search_text", "is_searchable")
COUNTED_COLUMNS = (
    *SECTION_COLUMNS,
    "uncut_number",
    "is_valid_candidate",
    "attribute_count",
    "is_searchable",
)
ALL_COLUMNS = (*ITEM_COLUMNS, *ATTRIBUTE_COLUMNS, *SEARCH_COLUMNS, "uncut_number")

# A record's attribute values are packed into one delimited string. Tab is safe because cleaned values contain none.
VALUE_SEPARATOR = "\t"

_LENGTHS = {
    **MAX_LENGTHS["pricebook_sections"],
    **MAX_LENGTHS["catalog_parts"],
    **MAX_LENGTHS["pricebook_items"],
}


def _build_fault_array(
    blank_check: Callable[[str], Column], row_number: Column
) -> Column:
    checks = {
        "blank_part_number": blank_check("part_number"),
        "blank_normalized_number": blank_check("part_number_normalized"),
        "blank_source_workbook": blank_check("source_workbook"),
        "bad_row_number": row_number.isNull(),
    }
    return F.array_remove(
        F.array(
            *[
                F.when(condition, name).otherwise("")
                for name, condition in checks.items()
            ]
        ),
        "",
    )


def get_record_faults() -> Column:
    """Return an array naming the row-level checks that a raw record fails. Cross-record checks are not included."""
    return _build_fault_array(is_blank, parse_row_number("source_row_number"))


def is_valid() -> Column:
    """Return whether the source flagged a raw record as a valid candidate."""
    return is_true_flag(clean("is_valid_candidate"))


def to_stored_part_number(name: str) -> Column:
    """Clean and truncate a raw ``part_number`` or ``part_number_normalized`` to match the part table."""
    return truncate(clean(name), _LENGTHS[name])


def _truncate_sql(name: str) -> str:
    """Build SQL to truncate a column to its maximum length. Checking byte length first avoids copying most strings."""
    return f"IF(octet_length({name}) > {_LENGTHS[name]}, left({name}, {_LENGTHS[name]}), {name})"


def prepare_records(records: DataFrame) -> DataFrame:
    """Return one prepared row per record. Blank item text fields become null; blank section fields get defaults.

    Invalid records are kept as items for auditing, but are not searchable.
    """
    nullable_columns = (*ITEM_TEXTS, "invalid_reason", "source_workbook")
    text_columns = (
        *SECTION_DEFAULTS,
        *PART_COLUMNS,
        *ITEM_TEXTS,
        *ATTRIBUTES,
        "source_workbook",
        "search_text",
    )
    typed_columns = {
        "source_row_number": parse_row_number("source_row_number"),
        "is_valid_candidate": is_valid(),
    }
    cleaned = records.withColumns(
        {**typed_columns, **{name: clean(name) for name in text_columns}}
    ).withColumns(
        {
            "faults": _build_fault_array(
                lambda name: F.col(name) == "", F.col("source_row_number")
            ),
            "attribute_values": F.concat_ws(VALUE_SEPARATOR, *ATTRIBUTES),
        }
    )
    section_exprs = {
        name: f"IF({name} = '', '{default}', {_truncate_sql(name)})"
        for name, default in SECTION_DEFAULTS.items()
    }
    # Avoid ``nullif``: it adds a projection, and each extra projection copies the entire wide row.
    return cleaned.selectExpr(
        *RECORD_KEYS,
        "faults",
        "source_row_number",
        *[f"{expr} AS {name}" for name, expr in section_exprs.items()],
        *[
            f"IF({name} = '', NULL, {_truncate_sql(name)}) AS {name}"
            for name in nullable_columns
        ],
        *[f"{_truncate_sql(name)} AS {name}" for name in MAX_LENGTHS["catalog_parts"]],
        "part_number_normalized AS uncut_number",
        "is_valid_candidate",
        "attribute_values",
        " + ".join(f"INT({name} <> '')" for name in ATTRIBUTES) + " AS attribute_count",
        "search_text",
        "is_valid_candidate AND search_text <> '' AS is_searchable",
        *[
            f"left(lower(trim({section_exprs[name]})), {_LENGTHS[name]}) AS {name}_normalized"
            for name in SECTION_NAMES
        ],
    )
