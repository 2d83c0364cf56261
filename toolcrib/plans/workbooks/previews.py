"""Pre-extraction checks for Data sheets: column names, fill counts and preview rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.text import is_blank, string_array
from toolcrib.model.fields import (
    DATA_SHEET,
    OPTIONAL_IMPORTANT_FIELDS,
    REQUIRED_FIELDS,
    SHEET_HEADERS,
)
from toolcrib.model.schemas import VERSION_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.ranking import collect_ordered_list, top_k
from toolcrib.plans.workbooks.sheets import (
    column_names,
    extract_data_rows,
    filter_data_sheets,
    extract_field_cells,
    resolve_field_positions,
    header_names,
)

IMPORTANT_FIELDS = (*REQUIRED_FIELDS, *OPTIONAL_IMPORTANT_FIELDS)

# A preview row has the lineage columns, followed by the preview fields present in the sheet.
LINEAGE_COLUMNS = ("__source_sheet", "__source_row_number")
PREVIEW_FIELDS = (
    *REQUIRED_FIELDS,
    "logan_part_number",
    "logan_description",
    "size",
    "complete_assembly_number",
)


def _filter_map_by_keys(map_col: Column, keys_col: str) -> Column:
    """Keep the map entries whose key is in the array column ``keys_col``."""
    return F.map_filter(map_col, lambda key, _: F.array_contains(keys_col, key))


def with_fill_counts(distinct_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Add each sheet's data row count and non-empty cell counts per important column to ``headers``."""
    fill_counts = F.array(
        *[
            F.expr(f"count_if(NOT blanks[{position}])")
            for position in range(len(IMPORTANT_FIELDS))
        ]
    )
    counts = (
        extract_data_rows(
            distinct_rows, resolve_field_positions(headers, IMPORTANT_FIELDS)
        )
        .withColumn("blanks", extract_field_cells(len(IMPORTANT_FIELDS), is_blank))
        .groupBy(VERSION_ID)
        .agg(F.expr("count(*) AS row_count"), fill_counts.alias("filled"))
    )
    fill_counts = F.coalesce("filled", F.array_repeat(F.lit(0), len(IMPORTANT_FIELDS)))
    return (
        headers.join(counts, VERSION_ID, "left")
        .fillna({"row_count": 0})
        .withColumn(
            "fill_counts",
            _filter_map_by_keys(
                F.map_from_arrays(header_names(IMPORTANT_FIELDS), fill_counts), "header"
            ),
        )
    )


def fill_counts(distinct_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Count non-empty cells, returning one row per important column present in each Data sheet."""
    return with_fill_counts(distinct_rows, headers).select(
        VERSION_ID,
        F.explode("fill_counts").alias("column_name", "non_empty_count"),
        "row_count",
    )


def find_misnamed_columns(distinct_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Find columns that extraction skips because of a header mismatch in case, spacing or punctuation only."""

    def normalize_header(name: Column) -> Column:
        return F.regexp_replace(F.lower(name), "[^a-z]+", "")

    expected_headers = header_names(SHEET_HEADERS)
    misnamed_columns = (
        headers.select(
            VERSION_ID,
            "header_row_idx",
            "header",
            F.posexplode("header").alias("at", "column_name"),
        )
        .withColumn(
            "expected_name",
            F.map_from_arrays(
                F.transform(expected_headers, normalize_header), expected_headers
            )[normalize_header(F.col("column_name"))],
        )
        .filter("NOT array_contains(header, expected_name)")
    )
    misnamed_positions = misnamed_columns.groupBy(VERSION_ID, "header_row_idx").agg(
        F.collect_list("at").alias("positions")
    )
    lost_value_counts = (
        skew_join(filter_data_sheets(distinct_rows), misnamed_positions, VERSION_ID)
        .filter("row_idx > header_row_idx")
        .withColumn("at", F.explode("positions"))
        .groupBy(VERSION_ID, "at")
        .agg(F.count_if(~is_blank(F.expr("get(cells, at)"))).alias("lost"))
    )
    return misnamed_columns.join(
        lost_value_counts, [VERSION_ID, "at"], "left"
    ).selectExpr(
        VERSION_ID,
        "at + 1 AS col_idx",
        "column_name",
        "expected_name",
        "coalesce(lost, 0) AS lost_value_count",
    )


def _collect_preview_rows(
    distinct_rows: DataFrame, layouts: DataFrame, limit: int
) -> DataFrame:
    data_rows = extract_data_rows(
        distinct_rows, resolve_field_positions(layouts, PREVIEW_FIELDS)
    )
    data_rows = top_k(data_rows, [VERSION_ID], ["row_idx"], limit, "data_row")
    lineage = F.array(
        F.lit(DATA_SHEET), F.expr("CAST(header_row_idx + 1 + data_row AS STRING)")
    )
    keys = F.concat(string_array(LINEAGE_COLUMNS), header_names(PREVIEW_FIELDS))
    row_map = F.map_from_arrays(
        keys, F.concat(lineage, extract_field_cells(len(PREVIEW_FIELDS)))
    )
    return data_rows.groupBy(VERSION_ID).agg(
        collect_ordered_list("data_row", F.map_entries(row_map)).alias("first_rows")
    )


def build_previews(
    distinct_rows: DataFrame, layouts: DataFrame, limit: int
) -> DataFrame:
    """Build one preview document per Data sheet, including its first ``limit`` rows."""
    sheet_columns = (
        column_names(layouts)
        .groupBy(VERSION_ID)
        .agg(collect_ordered_list("col_idx", "column_name").alias("names"))
    )
    preview_rows = F.transform(
        F.expr("coalesce(first_rows, array())"),
        lambda row: _filter_map_by_keys(F.map_from_entries(row), "column_names"),
    )
    required_headers = header_names(REQUIRED_FIELDS)
    part_numbers = F.transform(
        "preview_rows", lambda row: row[SHEET_HEADERS["part_number"]]
    )
    return (
        with_fill_counts(distinct_rows, layouts)
        .join(sheet_columns, VERSION_ID, "left")
        .join(_collect_preview_rows(distinct_rows, layouts, limit), VERSION_ID, "left")
        .withColumn(
            "column_names",
            F.concat(string_array(LINEAGE_COLUMNS), F.expr("coalesce(names, array())")),
        )
        .withColumn("preview_rows", preview_rows)
        .select(
            VERSION_ID,
            F.expr("header_row_idx + 1 AS header_row_number"),
            "row_count",
            F.size("column_names").alias("column_count"),
            "column_names",
            F.array_intersect(required_headers, "column_names").alias(
                "required_present"
            ),
            F.array_except(required_headers, "column_names").alias("required_missing"),
            F.array_compact(part_numbers).alias("preview_part_numbers"),
            "fill_counts",
            "preview_rows",
        )
    )
