"""Build the rows for each catalog table from accepted, prepared records.

IDs are contiguous and follow record order, as if rows were inserted one at a time. When several records
describe the same section or part, the first record's spelling is kept.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.errors import DataQualityError
from toolcrib.functions.numbers import is_placeholder, normalize_cleaned_text
from toolcrib.functions.text import string_array
from toolcrib.model.fields import ATTRIBUTES, SEARCH_TEXT_VERSION
from toolcrib.model.rules import MAX_LENGTHS, SECTION_CONTEXT
from toolcrib.model.schemas import ITEM_ID, VERSION_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.numbering import add_sequential_ids, add_running_counts
from toolcrib.plans.loading.prepared import (
    ITEM_TEXTS,
    PART_COLUMNS,
    SECTION_COLUMNS,
    SECTION_NAMES,
    VALUE_SEPARATOR,
)
from toolcrib.sources.scratch import materialize

ATTRIBUTE_IDS = {
    name: definition_id for definition_id, name in enumerate(ATTRIBUTES, 1)
}

# Surrogate keys assigned in record order: column -> (SQL for the number of IDs a record uses, maximum per record).
IDS_PER_RECORD = {
    ITEM_ID: ("1", 1),
    "item_attribute_id": ("attribute_count", len(ATTRIBUTES)),
    "item_search_index_id": ("INT(is_searchable)", 1),
}


def _aggregate_variants(records: DataFrame, *columns: str) -> DataFrame:
    """Group by ``columns`` and return each group's first ``record_id`` and its ``record_count``.

    Picking a string per group requires a sort aggregate. Running this hash aggregate first leaves fewer rows to sort.
    """
    return records.groupBy(*columns).agg(
        F.expr("min(record_id) AS record_id"), F.expr("count(*) AS record_count")
    )


def sections(records: DataFrame, after: int = 0) -> DataFrame:
    """Build one row per section context, with IDs starting at ``after + 1``."""
    first_spellings = [
        F.expr(f"min_by({name}, record_id) AS {name}") for name in SECTION_NAMES
    ]
    by_context = _aggregate_variants(records, *SECTION_CONTEXT, *SECTION_NAMES).groupBy(
        *SECTION_CONTEXT
    )
    unique_sections = by_context.agg(
        *first_spellings, F.expr("min(record_id) AS first_record_id")
    )
    keyed_sections = add_sequential_ids(
        materialize(unique_sections, "sections"), "first_record_id", "section_id", after
    )
    return keyed_sections.selectExpr(
        "section_id", VERSION_ID, *SECTION_COLUMNS, "source_sheet", "first_record_id"
    )


def deduplicate_parts(records: DataFrame) -> DataFrame:
    """Return one row per normalized part number, without assigning IDs."""
    placeholder = F.expr(
        "invalid_reason <=> 'placeholder_part_number'"
    ) | is_placeholder(normalize_cleaned_text("part_number"))
    return (
        _aggregate_variants(records, *PART_COLUMNS)
        .groupBy("part_number_normalized")
        .agg(
            F.expr("min_by(part_number, record_id) AS part_number"),
            F.expr("min_by(invalid_reason, record_id) AS invalid_reason"),
            F.expr("min(record_id) AS first_record_id"),
            F.expr("sum(record_count) AS incoming_count"),
        )
        .withColumn("is_placeholder", placeholder)
    )


def parts(
    records: DataFrame, existing_parts: DataFrame | None = None, after: int = 0
) -> DataFrame:
    """Build one row per normalized part number not in ``existing_parts``, with IDs starting at ``after + 1``."""
    new_parts = deduplicate_parts(records)
    if existing_parts is not None:
        new_parts = new_parts.join(
            existing_parts, "part_number_normalized", "left_anti"
        )
    keyed_parts = add_sequential_ids(
        materialize(new_parts, "parts"), "first_record_id", "part_id", after
    )
    return keyed_parts.selectExpr(
        "part_id",
        "part_number",
        "part_number_normalized",
        "is_placeholder",
        "first_record_id",
    )


def assign_surrogate_keys(
    records: DataFrame,
    id_columns: Sequence[str] = tuple(IDS_PER_RECORD),
    after: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add the last ID allocated to each record for each of ``id_columns``, using a single counting pass."""
    id_counts = {
        name: (F.expr(count_sql), max_count)
        for name, (count_sql, max_count) in IDS_PER_RECORD.items()
        if name in id_columns
    }
    keyed_records = add_running_counts(records, "record_id", id_counts)
    return (
        keyed_records.withColumns(
            {name: F.expr(f"{name} + {after[name]}") for name in id_columns}
        )
        if after
        else keyed_records
    )


def items(
    keyed_records: DataFrame, section_table: DataFrame, part_table: DataFrame
) -> DataFrame:
    """Build one item row per record, with foreign keys to its section and part."""
    joined = skew_join(
        keyed_records,
        section_table.select(*SECTION_CONTEXT, "section_id"),
        SECTION_CONTEXT,
        "left",
    )
    joined = skew_join(
        joined,
        part_table.select("part_number_normalized", "part_id"),
        "part_number_normalized",
        "left",
    )
    return joined.selectExpr(
        ITEM_ID,
        "record_id",
        VERSION_ID,
        "section_id",
        "part_id",
        *ITEM_TEXTS,
        "is_valid_candidate",
        "invalid_reason",
        "source_workbook",
        "source_sheet",
        "source_row_number",
    )


def attributes(
    keyed_records: DataFrame, definition_ids: Mapping[str, int] = ATTRIBUTE_IDS
) -> DataFrame:
    """Explode each record into one row per non-empty attribute. Placeholders such as ``-`` are kept."""
    undefined = [name for name in ATTRIBUTES if name not in definition_ids]
    if undefined:
        raise DataQualityError(
            f"attributes without a definition: {', '.join(undefined)}"
        )
    entries = F.arrays_zip(
        F.lit([definition_ids[name] for name in ATTRIBUTES])
        .cast("array<bigint>")
        .alias("id"),
        string_array(ATTRIBUTES).alias("name"),
        F.split("attribute_values", VALUE_SEPARATOR).alias("value"),
    )
    non_empty_entries = F.reverse(F.filter(entries, lambda entry: entry["value"] != ""))
    max_length = MAX_LENGTHS["item_attributes"]["attribute_value_text"]
    with_attributes = keyed_records.filter("attribute_count > 0")
    return with_attributes.select(
        ITEM_ID,
        "item_attribute_id",
        F.posexplode(non_empty_entries).alias("from_last", "entry"),
    ).selectExpr(
        ITEM_ID,
        "entry.id AS attribute_definition_id",
        "item_attribute_id - from_last AS item_attribute_id",
        "entry.name AS attribute_name",
        f"left(entry.value, {max_length}) AS attribute_value_text",
        f"left(lower(entry.value), {max_length}) AS attribute_value_normalized",
    )


def search_rows(
    keyed_records: DataFrame, search_text_version: str = SEARCH_TEXT_VERSION
) -> DataFrame:
    """Build one search index row per valid record with non-empty search text."""
    version = F.lit(search_text_version).alias("search_text_version")
    return keyed_records.filter("is_searchable").select(
        ITEM_ID, "item_search_index_id", "search_text", version
    )


def compute_load_counts(records: DataFrame) -> DataFrame:
    """Count the rows each version would add to each table."""
    max_length = MAX_LENGTHS["catalog_parts"]["part_number_normalized"]
    valid_number = "IF(is_valid_candidate, uncut_number, NULL)"
    return records.groupBy(VERSION_ID).agg(
        F.expr(
            f"count(DISTINCT {', '.join(SECTION_CONTEXT[1:])}) AS unique_section_count"
        ),
        F.expr(
            f"count(DISTINCT left(uncut_number, {max_length})) AS unique_part_count"
        ),
        F.expr("count_if(is_valid_candidate) AS valid_candidate_count"),
        F.expr("count_if(NOT is_valid_candidate) AS invalid_candidate_count"),
        F.expr(
            f"count({valid_number}) - count(DISTINCT {valid_number}) AS duplicate_valid_part_context_count"
        ),
        F.expr("sum(attribute_count) AS attribute_row_count"),
        F.expr("count_if(is_searchable) AS search_row_count"),
    )
