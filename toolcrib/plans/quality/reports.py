"""Data quality metrics per version. Values are checked exactly as stored so that manual edits remain visible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.text import has_text, string_array
from toolcrib.model.fields import RECORD_COLUMNS
from toolcrib.model.schemas import VERSION_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.ranking import collect_ordered_list, top_k
from toolcrib.sources.scratch import materialize

# Columns required to validate a record file.
REQUIRED_COLUMNS = (
    "pricebook_version",
    "source_workbook",
    "source_sheet",
    "source_row_number",
    "sheet_number",
    "section_number",
    "title",
    "description",
    "part_number",
    "part_number_normalized",
    "is_valid_candidate",
    "invalid_reason",
    "search_text",
)

# Fields to profile, columns to include in sample records, and size limits for each report section.
COUNTED_FIELDS = ("invalid_reason", "section_number", "title")
CONTEXT_COLUMNS = (
    "source_row_number",
    "section_number",
    "title",
    "description",
    "part_number",
)
DUPLICATE_COLUMNS = (*CONTEXT_COLUMNS, "complete_assembly_number")
INVALID_COLUMNS = (*CONTEXT_COLUMNS, "invalid_reason", "search_text")
TOP_VALUES = 20
DUPLICATE_GROUPS = 25
EXAMPLES_PER_GROUP = 5
INVALID_SAMPLES = 25


def _coalesce_to_empty(columns: Sequence[str]) -> list[str]:
    return [f"coalesce({column}, '') AS {column}" for column in columns]


def aggregate_by_part_number(records: DataFrame) -> DataFrame:
    """Aggregate records by version and normalized part number, as input to the summary and duplicate reports."""
    return records.groupBy(VERSION_ID, "part_number_normalized").agg(
        F.expr("count(*) AS context_count"),
        F.expr("min(record_id) AS first_seen"),
        F.expr("count_if(is_valid_candidate = 'true') AS valid"),
        F.expr("count_if(is_valid_candidate = 'false') AS invalid"),
        F.count_if(~has_text("search_text")).alias("without_text"),
    )


def summary(part_counts: DataFrame) -> DataFrame:
    """Count valid and invalid records, distinct and duplicate valid part numbers, and empty search text per version."""
    is_valid_number = has_text("part_number_normalized") & (F.col("valid") > 0)
    return part_counts.groupBy(VERSION_ID).agg(
        F.sum("context_count").alias("row_count"),
        F.sum("valid").alias("valid_candidate_count"),
        F.sum("invalid").alias("invalid_candidate_count"),
        F.count_if(is_valid_number).alias("unique_valid_part_number_count"),
        F.sum(F.when(is_valid_number, F.col("valid") - 1).otherwise(0)).alias(
            "duplicate_valid_part_context_count"
        ),
        F.sum("without_text").alias("empty_search_text_count"),
    )


def top_values(
    records: DataFrame, fields: Sequence[str] = COUNTED_FIELDS, limit: int = TOP_VALUES
) -> DataFrame:
    """Return the most frequent values of ``fields`` per version, breaking ties by first occurrence."""
    value_counts = (
        records.unpivot(["record_id", VERSION_ID], list(fields), "field_name", "value")
        .filter(has_text("value"))
        .groupBy(VERSION_ID, "field_name", "value")
        .agg(F.expr("count(*) AS row_count"), F.expr("min(record_id) AS first_seen"))
    )
    ranked = top_k(
        value_counts,
        [VERSION_ID, "field_name"],
        [F.desc("row_count"), "first_seen"],
        limit,
        "value_rank",
    )
    return ranked.select(VERSION_ID, "field_name", "value_rank", "value", "row_count")


def get_top_duplicate_groups(
    part_counts: DataFrame, limit: int = DUPLICATE_GROUPS
) -> DataFrame:
    """Return the most duplicated part numbers in each version."""
    duplicate_groups = part_counts.filter(
        has_text("part_number_normalized") & (F.col("context_count") > 1)
    )
    ranked = top_k(
        duplicate_groups,
        [VERSION_ID],
        [F.desc("context_count"), "first_seen"],
        limit,
        "group_rank",
    )
    return ranked.select(
        VERSION_ID, "part_number_normalized", "context_count", "group_rank"
    )


def get_duplicate_examples(
    records: DataFrame, part_counts: DataFrame, max_examples: int = EXAMPLES_PER_GROUP
) -> DataFrame:
    """Return the first ``max_examples`` records for each of the most duplicated part numbers."""
    group_keys = [VERSION_ID, "part_number_normalized"]
    duplicate_records = skew_join(
        records, get_top_duplicate_groups(part_counts), group_keys
    )
    return top_k(
        duplicate_records, group_keys, ["record_id"], max_examples, "example_rank"
    ).selectExpr(
        "record_id",
        VERSION_ID,
        "group_rank",
        "part_number_normalized",
        "context_count",
        "example_rank",
        *_coalesce_to_empty(DUPLICATE_COLUMNS),
    )


def get_invalid_samples(records: DataFrame, limit: int = INVALID_SAMPLES) -> DataFrame:
    """Return the first ``limit`` records flagged as invalid in each version."""
    samples = top_k(
        records.filter("is_valid_candidate = 'false'"),
        [VERSION_ID],
        ["record_id"],
        limit,
        "sample_rank",
    )
    return samples.selectExpr(
        "record_id", VERSION_ID, "sample_rank", *_coalesce_to_empty(INVALID_COLUMNS)
    )


def build_quality_documents(
    records: DataFrame,
    missing_columns: Sequence[str] = (),
    column_count: int = len(RECORD_COLUMNS),
) -> DataFrame:
    """Build the full quality report as one document per version. Every array in it is bounded in size."""
    part_counts = materialize(aggregate_by_part_number(records), "number-counts")
    frequent_values = top_values(records).groupBy(VERSION_ID)
    frequent_values = frequent_values.agg(
        F.expr(
            "sort_array(collect_list(struct(field_name, value_rank, value, row_count))) AS top_values"
        )
    )
    duplicates = (
        get_duplicate_examples(records, part_counts)
        .groupBy(VERSION_ID, "group_rank", "part_number_normalized", "context_count")
        .agg(
            collect_ordered_list("example_rank", F.struct(*DUPLICATE_COLUMNS)).alias(
                "examples"
            )
        )
        .withColumn(
            "group", F.struct("part_number_normalized", "context_count", "examples")
        )
        .groupBy(VERSION_ID)
        .agg(
            collect_ordered_list("group_rank", "group").alias("duplicate_part_examples")
        )
    )
    invalid_samples = get_invalid_samples(records).groupBy(VERSION_ID)
    invalid_samples = invalid_samples.agg(
        collect_ordered_list("sample_rank", F.struct(*INVALID_COLUMNS)).alias(
            "invalid_row_samples"
        )
    )

    missing_required = string_array(
        column for column in REQUIRED_COLUMNS if column in missing_columns
    )
    documents = summary(part_counts).withColumns(
        {
            "column_count": F.lit(column_count),
            "missing_required_columns": missing_required,
        }
    )
    for section in (frequent_values, duplicates, invalid_samples):
        section_col = section.columns[-1]
        documents = documents.join(section, VERSION_ID, "left").withColumn(
            section_col, F.coalesce(section_col, F.array())
        )
    return documents
