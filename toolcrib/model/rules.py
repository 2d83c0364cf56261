"""Declarative catalog integrity constraints. File storage does not enforce them, so the audit jobs check them."""

from typing import NamedTuple

from toolcrib.model.schemas import ITEM_ID, VERSION_ID, get_table_columns


class Unique(NamedTuple):
    """Unique constraint on ``columns`` for rows matching the ``among`` predicate; nulls compare as equal."""

    name: str
    table: str
    columns: tuple[str, ...]
    among: str = "true"


class ForeignKey(NamedTuple):
    """Foreign key constraint: every non-null value of ``column`` must exist in ``target_column`` of ``target``."""

    table: str
    column: str
    target: str
    target_column: str


class Check(NamedTuple):
    """Check constraint: ``condition`` must not be false for any row; a null result passes."""

    name: str
    table: str
    condition: str


# Nullable columns; all others are required.
OPTIONAL_COLUMNS = {
    "pricebook_versions": ("source_file_hash", "ingestion_runs"),
    "pricebook_items": (
        "section_id",
        "description",
        "logan_part_number",
        "logan_description",
        "complete_assembly_number",
        "invalid_reason",
    ),
    "item_attributes": ("attribute_value_normalized",),
    "item_search_index": ("embedding",),
    "ingestion_runs": (
        VERSION_ID,
        "source_file_hash",
        "duplicate_context_count",
        "error_message",
        "finished_at",
    ),
    "attribute_definitions": ("unit_hint",),
    "relationship_type_definitions": ("description",),
    "part_relationships": (
        "parent_pricebook_item_id",
        "child_pricebook_item_id",
        "source_sheet",
        "source_row_number",
    ),
    "item_aliases": ("part_id", ITEM_ID, "alias_type", "source"),
    "domain_synonyms": ("synonym_type", "applies_to_tool_family"),
}

# Maximum string column lengths, in code points.
MAX_LENGTHS = {
    "pricebook_versions": {
        "product_family": 100,
        "version_code": 100,
        "version_name": 255,
        "source_workbook_name": 255,
        "source_file_hash": 128,
    },
    "pricebook_sections": {
        "section_number": 50,
        "section_number_normalized": 50,
        "sheet_number": 50,
        "sheet_number_normalized": 50,
        "title": 255,
        "title_normalized": 255,
        "source_sheet": 255,
    },
    "catalog_parts": {"part_number": 100, "part_number_normalized": 100},
    "pricebook_items": {
        "description": 1000,
        "logan_part_number": 100,
        "logan_description": 1000,
        "complete_assembly_number": 100,
        "invalid_reason": 100,
        "source_workbook": 255,
        "source_sheet": 255,
    },
    "item_attributes": {"attribute_value_text": 500, "attribute_value_normalized": 500},
    "item_search_index": {"search_text_version": 50},
    "ingestion_runs": {
        "source_workbook_name": 255,
        "source_file_hash": 128,
        "status": 50,
    },
    "attribute_definitions": {
        "attribute_name": 100,
        "display_name": 255,
        "unit_hint": 50,
    },
    "relationship_type_definitions": {
        "relationship_type_code": 100,
        "display_name": 255,
        "description": 1000,
    },
    "part_relationships": {
        "relationship_type_code": 100,
        "relationship_source": 100,
        "source_sheet": 255,
        "confidence_level": 50,
    },
    "item_aliases": {
        "alias_text": 255,
        "alias_text_normalized": 255,
        "alias_type": 50,
        "source": 100,
    },
    "domain_synonyms": {
        "term": 100,
        "term_normalized": 100,
        "canonical_term": 100,
        "canonical_term_normalized": 100,
        "scope_key": 100,
        "synonym_type": 50,
        "applies_to_tool_family": 255,
    },
}

SECTION_CONTEXT = (
    VERSION_ID,
    "section_number_normalized",
    "sheet_number_normalized",
    "title_normalized",
    "source_sheet",
)
SOURCE_ROW = (VERSION_ID, "source_workbook", "source_sheet", "source_row_number")
RELATIONSHIP_CONTEXT = (
    VERSION_ID,
    "parent_part_id",
    "child_part_id",
    "relationship_type_code",
    "relationship_source",
    "source_sheet",
    "source_row_number",
)

# Unique constraints on manually maintained data: the curated tables and the choice of active versions.
CURATED_UNIQUE_RULES = (
    Unique("relationship_id", "part_relationships", ("relationship_id",)),
    Unique("relationship_context", "part_relationships", RELATIONSHIP_CONTEXT),
    Unique("item_alias_id", "item_aliases", ("item_alias_id",)),
    Unique(
        "part_alias",
        "item_aliases",
        ("part_id", "alias_text_normalized"),
        "part_id IS NOT NULL",
    ),
    Unique(
        "item_alias",
        "item_aliases",
        (ITEM_ID, "alias_text_normalized"),
        f"{ITEM_ID} IS NOT NULL",
    ),
    Unique("synonym_id", "domain_synonyms", ("synonym_id",)),
    Unique(
        "active_synonym",
        "domain_synonyms",
        ("term_normalized", "canonical_term_normalized", "scope_key"),
        "is_active",
    ),
    Unique("active_version", "pricebook_versions", ("product_family",), "is_active"),
)

# Unique constraints that registration and loading are expected to guarantee.
LOADED_UNIQUE_RULES = (
    Unique("version_id", "pricebook_versions", (VERSION_ID,)),
    Unique("version_code", "pricebook_versions", ("version_code",)),
    Unique("section_id", "pricebook_sections", ("section_id",)),
    Unique("section_context", "pricebook_sections", SECTION_CONTEXT),
    Unique("part_id", "catalog_parts", ("part_id",)),
    Unique("part_number", "catalog_parts", ("part_number_normalized",)),
    Unique("item_id", "pricebook_items", (ITEM_ID,)),
    Unique("item_source_row", "pricebook_items", SOURCE_ROW),
    Unique("item_attribute_id", "item_attributes", ("item_attribute_id",)),
    Unique("item_attribute", "item_attributes", (ITEM_ID, "attribute_name")),
    Unique("search_row_id", "item_search_index", ("item_search_index_id",)),
    Unique("search_row_item", "item_search_index", (ITEM_ID,)),
    Unique("run_id", "ingestion_runs", ("ingestion_run_id",)),
    Unique(
        "attribute_definition_id", "attribute_definitions", ("attribute_definition_id",)
    ),
    Unique("attribute_name", "attribute_definitions", ("attribute_name",)),
    Unique(
        "relationship_type_code",
        "relationship_type_definitions",
        ("relationship_type_code",),
    ),
)

_VERSIONS = ("pricebook_versions", VERSION_ID)
_PARTS = ("catalog_parts", "part_id")
_ITEMS = ("pricebook_items", ITEM_ID)
FOREIGN_KEYS = (
    ForeignKey("pricebook_sections", VERSION_ID, *_VERSIONS),
    ForeignKey("pricebook_items", VERSION_ID, *_VERSIONS),
    ForeignKey("pricebook_items", "section_id", "pricebook_sections", "section_id"),
    ForeignKey("pricebook_items", "part_id", *_PARTS),
    ForeignKey("item_attributes", ITEM_ID, *_ITEMS),
    ForeignKey(
        "item_attributes", "attribute_name", "attribute_definitions", "attribute_name"
    ),
    ForeignKey("item_search_index", ITEM_ID, *_ITEMS),
    ForeignKey("ingestion_runs", VERSION_ID, *_VERSIONS),
    ForeignKey("part_relationships", VERSION_ID, *_VERSIONS),
    ForeignKey("part_relationships", "parent_part_id", *_PARTS),
    ForeignKey("part_relationships", "child_part_id", *_PARTS),
    ForeignKey("part_relationships", "parent_pricebook_item_id", *_ITEMS),
    ForeignKey("part_relationships", "child_pricebook_item_id", *_ITEMS),
    ForeignKey(
        "part_relationships",
        "relationship_type_code",
        "relationship_type_definitions",
        "relationship_type_code",
    ),
    ForeignKey("item_aliases", "part_id", *_PARTS),
    ForeignKey("item_aliases", ITEM_ID, *_ITEMS),
)

CHECKS = (
    Check("run_status", "ingestion_runs", "status IN ('started', 'success', 'failed')"),
    Check(
        "confidence_level",
        "part_relationships",
        "confidence_level IN ('derived', 'verified', 'manual')",
    ),
    Check("self_reference", "part_relationships", "parent_part_id <> child_part_id"),
    Check(
        "same_item",
        "part_relationships",
        "parent_pricebook_item_id <> child_pricebook_item_id",
    ),
    Check(
        "alias_target", "item_aliases", f"part_id IS NOT NULL OR {ITEM_ID} IS NOT NULL"
    ),
)


def get_required_columns(table: str) -> list[str]:
    """Return the non-nullable columns of a table."""
    return [
        column
        for column in get_table_columns(table)
        if column not in OPTIONAL_COLUMNS.get(table, ())
    ]
