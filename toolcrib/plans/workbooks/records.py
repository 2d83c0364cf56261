"""Canonical item records with classification, search text and lineage. No data rows are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.numbers import (
    invalid_reason,
    is_placeholder,
    normalize_cleaned_text,
)
from toolcrib.functions.search_text import search_text
from toolcrib.functions.text import base_name, clean
from toolcrib.model.fields import DATA_SHEET, RECORD_COLUMNS
from toolcrib.model.schemas import VERSION_ID, get_table_columns
from toolcrib.operators.joins import skew_join
from toolcrib.operators.numbering import add_running_totals
from toolcrib.operators.ranking import collect_ordered_list, top_k
from toolcrib.plans.workbooks import sheets
from toolcrib.sources.scratch import materialize

CLASSIFICATION_FIELDS = ("part_number", "description")

# Columns included in the sample records of a build report.
SAMPLE_COLUMNS = (
    "source_row_number",
    "section_number",
    "title",
    "description",
    "part_number",
    "complete_assembly_number",
    "is_valid_candidate",
    "invalid_reason",
    "search_text",
)


def classify_rows(field_rows: DataFrame) -> DataFrame:
    """Add each row's normalized part number, placeholder flag, invalid reason and validity flag."""
    return (
        field_rows.withColumn(
            "part_number_normalized", normalize_cleaned_text("part_number")
        )
        .withColumn("is_placeholder", is_placeholder("part_number_normalized"))
        .withColumn(
            "invalid_reason", invalid_reason("part_number_normalized", "description")
        )
        .withColumn("is_valid_candidate", F.expr("invalid_reason = ''"))
    )


def item_records(field_rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Convert each data row to an item record of 27 string columns, keyed by workbook and ``row_idx``."""
    version_names = versions.select(
        VERSION_ID, clean("version_name").alias("pricebook_version")
    )
    numbered_rows = sheets.with_source_row_numbers(field_rows)
    enriched_rows = skew_join(numbered_rows, version_names, VERSION_ID, "left").fillna(
        {"pricebook_version": ""}
    )
    string_columns = {
        "source_workbook": base_name("workbook_path"),
        "source_sheet": F.lit(DATA_SHEET),
        "source_row_number": F.expr("CAST(source_row_number AS STRING)"),
        "is_valid_candidate": F.expr("CAST(is_valid_candidate AS STRING)"),
        "search_text": search_text(),
    }
    return (
        classify_rows(enriched_rows)
        .withColumns(string_columns)
        .selectExpr(VERSION_ID, "row_idx", *RECORD_COLUMNS)
    )


def build_record_table(
    sheet_rows: DataFrame, distinct_rows: DataFrame, versions: DataFrame
) -> DataFrame:
    """Build item records from ``distinct_rows`` (deduplicated ``sheet_rows``), with IDs in workbook and row order.

    Source row numbers are already consecutive within a workbook, so one offset per workbook is enough. The offsets
    come from sheet row counts, so the records do not have to be materialized before IDs are assigned.
    """
    headers = materialize(
        sheets.detect_headers(sheets.filter_data_sheets(sheet_rows)), "headers"
    )
    extents = materialize(sheets.compute_data_extents(sheet_rows, headers), "extents")
    running_totals = add_running_totals(
        extents, VERSION_ID, {"last_id": F.col("row_count")}
    )
    records = item_records(sheets.extract_field_rows(distinct_rows, headers), versions)
    records_with_offsets = skew_join(
        records,
        running_totals.selectExpr(VERSION_ID, "last_id - last_row AS shift"),
        VERSION_ID,
        "left",
    )
    record_id = F.col("source_row_number").cast("bigint") + F.col("shift")
    return records_with_offsets.withColumn("record_id", record_id).selectExpr(
        *get_table_columns("item_records")
    )


def build_summary(classified: DataFrame) -> DataFrame:
    """Count valid rows, invalid rows by reason, and placeholder and duplicate part numbers per workbook."""
    part_number_expr = "nullif(part_number_normalized, '')"
    return classified.groupBy(VERSION_ID).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(invalid_reason = '') AS valid_candidate_count"),
        F.expr("count_if(invalid_reason <> '') AS invalid_candidate_count"),
        F.expr(
            "count_if(invalid_reason = 'blank_part_number') AS blank_part_number_count"
        ),
        F.expr(
            "count_if(invalid_reason = 'placeholder_part_number') AS placeholder_reason_count"
        ),
        F.expr(
            "count_if(invalid_reason = 'blank_description') AS blank_description_count"
        ),
        F.count_if(is_placeholder("part_number_normalized")).alias(
            "placeholder_part_number_count"
        ),
        F.expr(
            f"count({part_number_expr}) - count(DISTINCT {part_number_expr}) AS duplicate_part_number_count"
        ),
    )


def build_report(records: DataFrame, sample_limit: int) -> DataFrame:
    """Return each workbook's build summary with its first ``sample_limit`` records."""
    samples = (
        top_k(records, [VERSION_ID], ["row_idx"], sample_limit)
        .groupBy(VERSION_ID)
        .agg(
            F.expr("min(pricebook_version) AS pricebook_version"),
            F.expr("min_by(source_workbook, row_idx) AS source_workbook"),
            collect_ordered_list("row_idx", F.struct(*SAMPLE_COLUMNS)).alias(
                "sample_records"
            ),
        )
    )
    return build_summary(records).join(samples, VERSION_ID, "left")
