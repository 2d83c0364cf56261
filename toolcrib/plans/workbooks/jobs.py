"""Job entry points that read ingested workbooks from the ``sheet_rows`` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from toolcrib.functions.search_text import search_text
from toolcrib.model.fields import RECORD_COLUMNS, SHEET_HEADERS
from toolcrib.model.schemas import VERSION_ID
from toolcrib.plans.workbooks import previews, profiles, records, sheets
from toolcrib.session import run_concurrently
from toolcrib.sources.publication import Location, open_output
from toolcrib.sources.scratch import materialize
from toolcrib.sources.tables import Source, Tables

ROW = [VERSION_ID, "row_idx"]


def _read_data_headers(tables: Tables) -> DataFrame:
    """Detect Data sheet headers. Duplicate rows do not affect detection, so deduplication is skipped."""
    return sheets.detect_headers(sheets.filter_data_sheets(tables.read("sheet_rows")))


def read_field_rows(
    tables: Tables, fields: Sequence[str] = tuple(SHEET_HEADERS)
) -> DataFrame:
    """Read the data rows of all Data sheets, with one cleaned column per field."""
    return sheets.extract_field_rows(
        tables.read_distinct("sheet_rows"), _read_data_headers(tables), fields
    )


def _read_data_layouts(tables: Tables) -> DataFrame:
    return sheets.detect_sheet_layouts(
        sheets.filter_data_sheets(tables.read("sheet_rows"))
    )


def profile_workbooks(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Profile every sheet of every workbook: dimensions, visibility and the likely header of the Data sheet.

    Writes ``workbook_profiles``, one JSON document per workbook.
    """
    sheet_rows = Tables(spark, source).read("sheet_rows")
    sheet_profiles = materialize(
        profiles.build_sheet_profiles(sheet_rows), "sheet-profiles"
    )
    documents = profiles.build_workbook_documents(sheet_profiles, sheet_rows)
    open_output(spark, output, "profile_workbooks").publish(
        "workbook_profiles", documents, "json"
    )
    return sheet_profiles


def preview_data_sheets(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    preview_limit: int = 10,
) -> DataFrame:
    """Preview each Data sheet for extraction: header position, columns, size and first part numbers.

    Writes ``data_sheet_previews``, one JSON document per workbook, with fill counts and the first rows.
    """
    tables = Tables(spark, source)
    layouts = materialize(_read_data_layouts(tables), "layouts")
    documents = materialize(
        previews.build_previews(
            tables.read_distinct("sheet_rows"), layouts, preview_limit
        ),
        "previews",
    )
    open_output(spark, output, "preview_data_sheets").publish(
        "data_sheet_previews", documents, "json"
    )
    return documents.drop("fill_counts", "preview_rows")


def workbook_fingerprints(spark: SparkSession, source: Source) -> DataFrame:
    """Hash each workbook's content and detect duplicates resubmitted under a new version."""
    fingerprints = profiles.compute_fingerprints(
        Tables(spark, source).read("sheet_rows")
    )
    return profiles.with_duplicate_info(materialize(fingerprints, "fingerprints"))


def clean_sheet_cells(spark: SparkSession, source: Source) -> DataFrame:
    """List every non-empty cell of every sheet, before and after cleaning."""
    return sheets.extract_cleaned_cells(
        Tables(spark, source).read_distinct("sheet_rows")
    )


def detect_header_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Find the header row of every sheet among titles, banners and blank rows."""
    return sheets.detect_sheet_layouts(Tables(spark, source).read("sheet_rows")).drop(
        "header", "width"
    )


def name_sheet_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Assign a name to every column of each Data sheet, handling blank and duplicate headers."""
    return sheets.column_names(_read_data_layouts(Tables(spark, source))).drop(
        "sheet_name"
    )


def parse_data_sheets(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the cleaned, non-blank data rows of each Data sheet, with source and physical row numbers."""
    tables = Tables(spark, source)
    return sheets.parse_data_rows(
        tables.read_distinct("sheet_rows"), _read_data_layouts(tables)
    )


def map_sheet_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Map Data sheets with different column layouts to a common schema of 19 string fields."""
    return read_field_rows(Tables(spark, source)).selectExpr(*ROW, *SHEET_HEADERS)


def classify_item_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize each data row's part number, flag valid candidates and record why other rows are invalid."""
    classified = records.classify_rows(
        read_field_rows(Tables(spark, source), records.CLASSIFICATION_FIELDS)
    )
    return classified.select(
        *ROW,
        "part_number_normalized",
        "is_placeholder",
        "invalid_reason",
        "is_valid_candidate",
    )


def build_search_text(spark: SparkSession, source: Source) -> DataFrame:
    """Build the labelled search text for every data row."""
    return read_field_rows(Tables(spark, source)).select(
        *ROW, search_text().alias("search_text")
    )


def column_fill_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the non-empty cells in each important column of each Data sheet."""
    tables = Tables(spark, source)
    return previews.fill_counts(
        tables.read_distinct("sheet_rows"), _read_data_headers(tables)
    )


def misnamed_sheet_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Find columns whose values are lost to a minor header mismatch, such as ``PART#`` for ``Part #``."""
    tables = Tables(spark, source)
    return previews.find_misnamed_columns(
        tables.read_distinct("sheet_rows"),
        materialize(_read_data_headers(tables), "headers"),
    )


def item_build_report(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Summarize the row classification results for each workbook. Writes ``item_build_report`` as JSON."""
    classified = records.classify_rows(
        read_field_rows(Tables(spark, source), records.CLASSIFICATION_FIELDS)
    )
    summary = records.build_summary(classified)
    return open_output(spark, output, "item_build_report").publish(
        "item_build_report", summary, "json"
    )


def build_item_records(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    report: Location | None = None,
    sample_limit: int = 10,
) -> DataFrame:
    """Transform workbooks into 27-column item records with lineage, validity and search text.

    Writes ``item_records`` as CSV for the loader, in sheet order and partitioned by version, and ``item_build_report``
    as JSON with each workbook's first records. The report is written to ``report``, or to the records' location by default.
    """
    tables = Tables(spark, source)
    item_records = materialize(
        records.item_records(
            read_field_rows(tables), tables.read("pricebook_versions")
        ),
        "records",
    )
    target = open_output(spark, output, "build_item_records")
    sorted_records = item_records.orderBy(*ROW).selectExpr(*RECORD_COLUMNS, VERSION_ID)
    with target.draft() as draft:
        _, summary = run_concurrently(
            spark,
            lambda: draft.store(
                "item_records", sorted_records, "csv", partition_by=[VERSION_ID]
            ),
            lambda: materialize(
                records.build_report(item_records, sample_limit), "build-report"
            ),
        )
    open_output(spark, report or target.location, "build_item_records").publish(
        "item_build_report", summary, "json"
    )
    return item_records
