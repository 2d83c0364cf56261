"""Workbook profiling and content fingerprinting, run before extraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.text import base_name, collapse, string_array
from toolcrib.model.fields import DATA_SHEET
from toolcrib.model.schemas import VERSION_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.ranking import collect_ordered_list
from toolcrib.plans.workbooks.sheets import SHEET_KEY, filter_data_sheets, sheet_width

PROFILE_SCAN_ROWS = 20

# Each SHA-256 digest is split into this many lanes of 16 hex digits, which are summed separately.
DIGEST_LANES = 4


def find_most_populated_rows(sheet_rows: DataFrame) -> DataFrame:
    """Infer each Data sheet's header as the non-empty cells of its most populated leading row, without name matching."""
    return (
        filter_data_sheets(sheet_rows)
        .filter(F.col("row_idx") < PROFILE_SCAN_ROWS)
        .withColumn("filled", F.array_remove(F.transform("cells", collapse), ""))
        .groupBy(*SHEET_KEY)
        .agg(
            F.expr(
                "max_by(filled, struct(array_size(filled), -row_idx)) AS data_sheet_headers"
            )
        )
    )


def build_sheet_profiles(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per sheet with its dimensions, visibility and workbook-level statistics."""
    sheet_stats = sheet_rows.groupBy(*SHEET_KEY).agg(
        F.expr("max(row_idx) + 1 AS max_row"),
        sheet_width().alias("max_column"),
        F.expr("bool_and(sheet_state = 'visible') AS is_visible"),
    )
    workbook_stats = sheet_stats.groupBy(VERSION_ID).agg(
        F.expr("count(*) AS sheet_count"),
        F.expr("count_if(NOT is_visible) AS hidden_sheet_count"),
        F.bool_or(F.col("sheet_name") == DATA_SHEET).alias("data_sheet_exists"),
    )
    return (
        skew_join(sheet_stats, workbook_stats, VERSION_ID)
        .join(find_most_populated_rows(sheet_rows), SHEET_KEY, "left")
        .withColumn(
            "data_sheet_headers", F.coalesce("data_sheet_headers", string_array([]))
        )
    )


def build_workbook_documents(profiles: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Aggregate the sheet profiles into one document per workbook."""
    paths = sheet_rows.select(VERSION_ID, "workbook_path").distinct()
    paths = paths.groupBy(VERSION_ID).agg(F.min("workbook_path").alias("workbook_path"))
    documents = profiles.groupBy(
        VERSION_ID, "sheet_count", "hidden_sheet_count", "data_sheet_exists"
    ).agg(
        F.expr("count_if(is_visible) AS visible_sheet_count"),
        F.expr("sort_array(collect_list(sheet_name)) AS sheet_names"),
        F.expr("max(data_sheet_headers) AS data_sheet_headers"),
        collect_ordered_list(
            "sheet_name", F.struct("sheet_name", "is_visible", "max_row", "max_column")
        ).alias("sheets"),
    )
    return paths.withColumn("workbook_name", base_name("workbook_path")).join(
        documents, VERSION_ID
    )


def compute_fingerprints(sheet_rows: DataFrame) -> DataFrame:
    """Compute a content hash per workbook, independent of its path, ingestion order and duplicate rows.

    Rows are hashed before the shuffle and the distinct digests are summed. The sum is order-independent and
    supports partial aggregation, so no workbook has to be sorted or collected into one partition.
    """
    digests = sheet_rows.selectExpr(
        VERSION_ID, "sha2(to_json(struct(sheet_name, row_idx, cells)), 256) AS digest"
    )
    lane_sums = [
        F.sum(
            F.conv(F.substring("digest", 16 * lane + 1, 16), 16, 10).cast(
                "decimal(28,0)"
            )
        ).cast("string")
        for lane in range(DIGEST_LANES)
    ]
    return (
        digests.distinct()
        .groupBy(VERSION_ID)
        .agg(
            F.sha2(F.concat_ws(":", *lane_sums), 256).alias("fingerprint"),
            F.expr("count(*) AS row_count"),
        )
    )


def with_duplicate_info(workbooks: DataFrame) -> DataFrame:
    """Add the number of workbooks sharing each fingerprint and the lowest version ID among them."""
    duplicate_stats = workbooks.groupBy("fingerprint").agg(
        F.expr("count(*) AS copy_count"), F.min(VERSION_ID).alias("first_version_id")
    )
    return skew_join(workbooks, duplicate_stats, "fingerprint").select(
        *workbooks.columns, "copy_count", "first_version_id"
    )
