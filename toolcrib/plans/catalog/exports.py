"""Denormalized exports, row counts and summaries of the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.text import clean, is_blank
from toolcrib.model.fields import ATTRIBUTES
from toolcrib.model.schemas import ITEM_ID, LOADED_TABLES
from toolcrib.operators.reshape import union_all
from toolcrib.sources.catalog import Catalog

SOURCE_COLUMNS = ("source_workbook", "source_sheet", "source_row_number")
TRACEABILITY_SAMPLE_ROWS = 20
SEARCH_SAMPLE_ROWS = 10
SEARCH_SAMPLE_CHARACTERS = 300


def with_attribute_columns(items: DataFrame, attributes: DataFrame) -> DataFrame:
    """Pivot attributes into one column each and join them to the items, leaving missing values null."""
    pivot_columns = [
        F.expr(
            f"min(IF(attribute_name = '{name}', attribute_value_text, NULL)) AS {name}"
        )
        for name in ATTRIBUTES
    ]
    return items.join(attributes.groupBy(ITEM_ID).agg(*pivot_columns), ITEM_ID, "left")


def denormalize_items(catalog: Catalog) -> DataFrame:
    """Join the catalog tables into one row per item, valid or invalid, including its source lineage."""
    items = catalog.with_section(
        catalog.described_items(include_invalid=True, include_inactive=True)
    )
    return catalog.with_preview(
        with_attribute_columns(items, catalog.attributes)
    ).selectExpr(
        ITEM_ID,
        "part_number",
        "description",
        "complete_assembly_number",
        "is_valid_candidate",
        "product_family",
        "version_name",
        "is_active",
        "section_number",
        "sheet_number",
        "section_title",
        *SOURCE_COLUMNS,
        "created_at AS loaded_at",
        *ATTRIBUTES,
        "search_text_preview",
    )


def traceability_sample(export_df: DataFrame) -> DataFrame:
    """Return the first items by id with their source columns, for manual spot checks against the workbook."""
    return (
        export_df.select(ITEM_ID, "part_number", "description", *SOURCE_COLUMNS)
        .orderBy(ITEM_ID)
        .limit(TRACEABILITY_SAMPLE_ROWS)
    )


def search_sample(export_df: DataFrame, search_index: DataFrame) -> DataFrame:
    """Return the first search index rows joined to their items, with null item columns for unmatched rows."""
    index_sample = search_index.orderBy("item_search_index_id").limit(
        SEARCH_SAMPLE_ROWS
    )
    return index_sample.join(
        export_df.join(index_sample, ITEM_ID, "left_semi"), ITEM_ID, "left"
    ).selectExpr(
        "item_search_index_id",
        ITEM_ID,
        "part_number",
        "description",
        f"left(search_text, {SEARCH_SAMPLE_CHARACTERS}) AS search_text_preview",
    )


def count_table_rows(catalog: Catalog) -> DataFrame:
    """Return row counts for the seven loaded tables, plus the valid and invalid item counts."""
    count_exprs = {
        table: {table: "count(*)"}
        for table in LOADED_TABLES
        if table != "ingestion_runs"
    }
    count_exprs["pricebook_versions"][
        "ingestion_runs"
    ] = "coalesce(sum(array_size(ingestion_runs)), 0)"
    count_exprs["pricebook_items"]["valid_items"] = "count_if(is_valid_candidate)"
    count_exprs["pricebook_items"]["invalid_items"] = "count_if(NOT is_valid_candidate)"

    def compute_counts(table: str) -> DataFrame:
        entries = ", ".join(
            f"'{name}', {count_expr}" for name, count_expr in count_exprs[table].items()
        )
        return catalog.read(table).selectExpr(f"map({entries}) AS counts")

    counts = union_all(map(compute_counts, count_exprs)).select(
        F.explode("counts").alias("name", "row_count")
    )
    return counts.withColumn(
        "blocks_first_load",
        F.col("name").isin(*LOADED_TABLES) & (F.col("row_count") > 0),
    )


def select_standard_descriptions(candidates: DataFrame) -> DataFrame:
    """Return the most frequent description for each part, with variant and item counts."""
    variants = (
        candidates.filter(~is_blank("description"))
        .withColumn("description", clean("description"))
        .groupBy("part_id", "part_number", F.lower("description"))
        .agg(
            F.min_by("description", ITEM_ID).alias("standard_description"),
            F.min(ITEM_ID).alias("source_item_id"),
            F.count("*").alias("support_count"),
        )
    )
    variant_sql = "struct(standard_description, source_item_id, support_count)"
    most_frequent_sql = f"max_by({variant_sql}, struct(support_count, -source_item_id))"
    return (
        variants.groupBy("part_id", "part_number")
        .agg(
            F.expr(f"{most_frequent_sql} AS winner"),
            F.expr("count(*) AS variant_count"),
            F.expr("sum(support_count) AS context_count"),
        )
        .select("part_id", "part_number", "winner.*", "variant_count", "context_count")
    )
