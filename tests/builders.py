"""Test data builders. Each builder returns a valid row, so tests override only the fields they exercise."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from toolcrib.model.schemas import COLUMN_TYPES, SEED_TABLES, get_schema_ddl

INPUT_TABLES = [
    table for table in COLUMN_TYPES if table not in (*SEED_TABLES, "ingestion_runs")
]
DEFAULT_TIMESTAMP = datetime(2024, 1, 1)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(get_schema_ddl(table)))
        ),
        path,
    )


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> Path:
    for table in INPUT_TABLES:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return folder


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def workbook_file(number: int, name: str, content: bytes | None, **changes) -> dict:
    return {
        "file_id": number,
        "workbook_path": f"drop/{name}",
        "received_at": DEFAULT_TIMESTAMP,
        "content": content,
        **changes,
    }


def sheet(version_id: int, rows: list, name: str = "Data") -> list[dict]:
    metadata = {
        "pricebook_version_id": version_id,
        "workbook_path": f"drop/book{version_id}.xlsx",
        "sheet_name": name,
    }
    return [
        {**metadata, "sheet_state": "visible", "row_idx": i, "cells": cells}
        for i, cells in enumerate(rows)
    ]


def version(number: int, **changes) -> dict:
    return {
        "pricebook_version_id": number,
        "product_family": "Tools",
        "version_code": f"v{number}",
        "version_name": f"Book {number}",
        "source_workbook_name": f"book{number}.xlsx",
        "is_active": True,
        "created_at": DEFAULT_TIMESTAMP,
        **changes,
    }


def record(number: int, part_number: str, version_id: int = 1, **changes) -> dict:
    return {
        "record_id": number,
        "pricebook_version_id": version_id,
        "pricebook_version": f"Book {version_id}",
        "source_workbook": f"book{version_id}.xlsx",
        "source_sheet": "Data",
        "source_row_number": str(number),
        "title": "Overshots",
        "description": "Top Sub",
        "part_number": part_number,
        "part_number_normalized": part_number,
        "size": "4",
        "is_valid_candidate": "true",
        "search_text": f"Part Number: {part_number}",
        **changes,
    }


def section(number: int, version_id: int = 1, **changes) -> dict:
    fields = {
        "section_number": "10",
        "sheet_number": "1",
        "title": "Overshots",
        **changes,
    }
    normalized = {f"{name}_normalized": value.lower() for name, value in fields.items()}
    metadata = {
        "section_id": number,
        "pricebook_version_id": version_id,
        "source_sheet": "Data",
        "created_at": DEFAULT_TIMESTAMP,
    }
    return {**metadata, **fields, **normalized}


def part(number: int, text: str, **changes) -> dict:
    fields = {
        "part_number": text,
        "part_number_normalized": text.upper().replace(" ", ""),
    }
    return {
        "part_id": number,
        **fields,
        "is_placeholder": False,
        "created_at": DEFAULT_TIMESTAMP,
        **changes,
    }


def item(number: int, part_id: int, version_id: int = 1, **changes) -> dict:
    return {
        "pricebook_item_id": number,
        "pricebook_version_id": version_id,
        "part_id": part_id,
        "description": "Top Sub",
        "is_valid_candidate": True,
        "source_workbook": f"book{version_id}.xlsx",
        "source_sheet": "Data",
        "source_row_number": number % 100_000,
        "created_at": DEFAULT_TIMESTAMP,
        **changes,
    }


def attribute(number: int, item_id: int, name: str, value: str, **changes) -> dict:
    fields = {
        "attribute_name": name,
        "attribute_value_text": value,
        "attribute_value_normalized": value.lower(),
    }
    return {
        "item_attribute_id": number,
        "pricebook_item_id": item_id,
        **fields,
        "created_at": DEFAULT_TIMESTAMP,
        **changes,
    }


def search_row(item_id: int, text: str, **changes) -> dict:
    ids = {"item_search_index_id": item_id, "pricebook_item_id": item_id}
    return {
        **ids,
        "search_text": text,
        "search_text_version": "v1",
        "created_at": DEFAULT_TIMESTAMP,
        **changes,
    }


def relationship(
    number: int, parent_id: int | None, child_id: int | None, **changes
) -> dict:
    return {
        "relationship_id": number,
        "pricebook_version_id": 1,
        "parent_part_id": parent_id,
        "child_part_id": child_id,
        "relationship_type_code": "assembly_contains_component",
        "relationship_source": "drawing",
        "confidence_level": "manual",
        "is_verified": True,
        "created_at": DEFAULT_TIMESTAMP,
        **changes,
    }


def alias(number: int, text: str | None, **changes) -> dict:
    fields = {"alias_text": text, "alias_text_normalized": text and text.lower()}
    return {
        "item_alias_id": number,
        **fields,
        "is_active": True,
        "created_at": DEFAULT_TIMESTAMP,
        **changes,
    }


def synonym(number: int, term: str | None, canonical: str | None, **changes) -> dict:
    fields = {
        "term": term,
        "term_normalized": term,
        "canonical_term": canonical,
        "canonical_term_normalized": canonical,
    }
    return {
        "synonym_id": number,
        **fields,
        "scope_key": "global",
        "is_active": True,
        "created_at": DEFAULT_TIMESTAMP,
        **changes,
    }


def request_line(number: int, **changes) -> dict:
    ids = {"line_id": number, "request_id": number, "customer_id": 1}
    return {
        **ids,
        "received_at": DEFAULT_TIMESTAMP,
        "product_family": "Tools",
        "retrieval_version": "r1",
        **changes,
    }
