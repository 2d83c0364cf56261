"""Explicit table schemas. Schema inference is never used, so part numbers cannot be parsed as numeric values."""

from toolcrib.model.fields import RECORD_COLUMNS

VERSION_ID = "pricebook_version_id"
ITEM_ID = "pricebook_item_id"

RUN_LOG_ENTRY = (
    "struct<status:string,input_row_count:int,output_row_count:int,valid_candidate_count:int,"
    "invalid_candidate_count:int,error_message:string,started_at:timestamp_ntz,finished_at:timestamp_ntz>"
)

# Table -> column -> type. The first column of a catalog table is its primary key.
COLUMN_TYPES: dict[str, dict[str, str]] = {
    "workbook_files": {
        "file_id": "bigint",
        "workbook_path": "string",
        "received_at": "timestamp_ntz",
        "content": "binary",
        "product_family": "string",
        "version_code": "string",
        "version_name": "string",
    },
    "sheet_rows": {
        VERSION_ID: "bigint",
        "workbook_path": "string",
        "sheet_name": "string",
        "sheet_state": "string",
        "row_idx": "bigint",
        "cells": "array<string>",
    },
    "item_records": {
        "record_id": "bigint",
        VERSION_ID: "bigint",
        **dict.fromkeys(RECORD_COLUMNS, "string"),
    },
    "pricebook_versions": {
        VERSION_ID: "bigint",
        "product_family": "string",
        "version_code": "string",
        "version_name": "string",
        "source_workbook_name": "string",
        "source_file_hash": "string",
        "is_active": "boolean",
        "created_at": "timestamp_ntz",
        "ingestion_runs": f"array<{RUN_LOG_ENTRY}>",
    },
    "pricebook_sections": {
        "section_id": "bigint",
        VERSION_ID: "bigint",
        "section_number": "string",
        "section_number_normalized": "string",
        "sheet_number": "string",
        "sheet_number_normalized": "string",
        "title": "string",
        "title_normalized": "string",
        "source_sheet": "string",
        "created_at": "timestamp_ntz",
    },
    "catalog_parts": {
        "part_id": "bigint",
        "part_number": "string",
        "part_number_normalized": "string",
        "is_placeholder": "boolean",
        "created_at": "timestamp_ntz",
    },
    "pricebook_items": {
        ITEM_ID: "bigint",
        VERSION_ID: "bigint",
        "section_id": "bigint",
        "part_id": "bigint",
        "description": "string",
        "logan_part_number": "string",
        "logan_description": "string",
        "complete_assembly_number": "string",
        "is_valid_candidate": "boolean",
        "invalid_reason": "string",
        "source_workbook": "string",
        "source_sheet": "string",
        "source_row_number": "int",
        "created_at": "timestamp_ntz",
    },
    "item_attributes": {
        "item_attribute_id": "bigint",
        ITEM_ID: "bigint",
        "attribute_name": "string",
        "attribute_value_text": "string",
        "attribute_value_normalized": "string",
        "created_at": "timestamp_ntz",
    },
    "item_search_index": {
        "item_search_index_id": "bigint",
        ITEM_ID: "bigint",
        "search_text": "string",
        "search_text_version": "string",
        "embedding": "array<float>",
        "created_at": "timestamp_ntz",
    },
    "ingestion_runs": {
        "ingestion_run_id": "bigint",
        VERSION_ID: "bigint",
        "source_workbook_name": "string",
        "source_file_hash": "string",
        "input_row_count": "bigint",
        "output_row_count": "bigint",
        "valid_candidate_count": "bigint",
        "invalid_candidate_count": "bigint",
        "duplicate_context_count": "bigint",
        "status": "string",
        "error_message": "string",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
    },
    "attribute_definitions": {
        "attribute_definition_id": "bigint",
        "attribute_name": "string",
        "display_name": "string",
        "unit_hint": "string",
        "created_at": "timestamp_ntz",
    },
    "relationship_type_definitions": {
        "relationship_type_code": "string",
        "display_name": "string",
        "description": "string",
        "is_active": "boolean",
        "created_at": "timestamp_ntz",
    },
    "part_relationships": {
        "relationship_id": "bigint",
        VERSION_ID: "bigint",
        "parent_part_id": "bigint",
        "child_part_id": "bigint",
        "parent_pricebook_item_id": "bigint",
        "child_pricebook_item_id": "bigint",
        "relationship_type_code": "string",
        "relationship_source": "string",
        "source_sheet": "string",
        "source_row_number": "int",
        "confidence_level": "string",
        "is_verified": "boolean",
        "created_at": "timestamp_ntz",
    },
    "part_alternates": {
        "alternate_id": "bigint",
        "part_id": "bigint",
        "alternate_part_id": "bigint",
        "source": "string",
        "is_verified": "boolean",
        "created_at": "timestamp_ntz",
    },
    "item_aliases": {
        "item_alias_id": "bigint",
        "part_id": "bigint",
        ITEM_ID: "bigint",
        "alias_text": "string",
        "alias_text_normalized": "string",
        "alias_type": "string",
        "source": "string",
        "is_active": "boolean",
        "created_at": "timestamp_ntz",
    },
    "domain_synonyms": {
        "synonym_id": "bigint",
        "term": "string",
        "term_normalized": "string",
        "canonical_term": "string",
        "canonical_term_normalized": "string",
        "scope_key": "string",
        "synonym_type": "string",
        "applies_to_tool_family": "string",
        "is_active": "boolean",
        "created_at": "timestamp_ntz",
    },
    "request_lines": {
        "line_id": "bigint",
        "request_id": "bigint",
        "customer_id": "bigint",
        "received_at": "timestamp_ntz",
        "product_family": "string",
        "scope_key": "string",
        "line_text": "string",
        "part_query": "string",
        "assembly_query": "string",
        "wanted_attributes": "array<struct<name:string,value:string>>",
        "embedding": "array<float>",
        "retrieval_version": "string",
        "latency_ms": "int",
        "cost_micros": "bigint",
        "retrieved_numbers": "array<string>",
        "proposed_numbers": "array<string>",
        "feedback": "string",
        "expected_part_number": "string",
        "expected_tool_family": "string",
        "difficulty": "string",
        "reviewer": "string",
        "golden_set": "string",
    },
}

# The seven tables that a load populates and publishes together.
LOADED_TABLES = (
    "pricebook_versions",
    "pricebook_sections",
    "catalog_parts",
    "pricebook_items",
    "item_attributes",
    "item_search_index",
    "ingestion_runs",
)
SEED_TABLES = ("attribute_definitions", "relationship_type_definitions")
CURATED_TABLES = ("part_relationships", "item_aliases", "domain_synonyms")
CATALOG_TABLES = (*LOADED_TABLES, *SEED_TABLES, *CURATED_TABLES)


def get_table_columns(table: str) -> list[str]:
    """Return the declared columns of a table, in order."""
    return list(COLUMN_TYPES[table])


def get_primary_key(table: str) -> str:
    """Return the primary key column of a catalog table."""
    return get_table_columns(table)[0]


def get_schema_ddl(table: str) -> str:
    """Return the declared schema of a table as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in COLUMN_TYPES[table].items()
    )


def find_schema_mismatches(
    table: str, actual_dtypes: list[tuple[str, str]]
) -> list[str]:
    """Return the declared columns of a table that are missing from ``actual_dtypes`` or have a different type."""
    return [
        column
        for column, dtype in COLUMN_TYPES[table].items()
        if (column, dtype) not in actual_dtypes
    ]
