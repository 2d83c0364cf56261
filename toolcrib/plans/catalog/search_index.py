"""Synchronize the search index with the current catalog items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.clock import utc_now
from toolcrib.functions.search_text import search_text
from toolcrib.functions.text import clean_columns, null_if_empty
from toolcrib.model.fields import SEARCH_TEXT_LABELS, SECTION_DEFAULTS
from toolcrib.model.schemas import ITEM_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.numbering import add_sequential_ids, highest_id
from toolcrib.operators.reshape import conform_to_schema
from toolcrib.plans.catalog.exports import with_attribute_columns
from toolcrib.sources.catalog import Catalog

INDEX_ID = "item_search_index_id"


def build_expected_search_texts(catalog: Catalog) -> DataFrame:
    """Build ``wanted_text`` for each valid item from the current catalog, or null if all its fields are empty."""
    parts = catalog.parts.select("part_id", "part_number")
    items = catalog.with_section(
        skew_join(catalog.items.filter("is_valid_candidate"), parts, "part_id")
    )
    items = with_attribute_columns(
        items.withColumnRenamed("section_title", "title"), catalog.attributes
    )
    field_exprs = [
        (
            f"nullif({name}, '{SECTION_DEFAULTS[name]}') AS {name}"
            if name in SECTION_DEFAULTS
            else name
        )
        for name in SEARCH_TEXT_LABELS
    ]
    fields = clean_columns(
        items.selectExpr(ITEM_ID, *field_exprs), list(SEARCH_TEXT_LABELS)
    )
    return fields.select(ITEM_ID, null_if_empty(search_text()).alias("wanted_text"))


def compute_index_changes(catalog: Catalog, text_version: str) -> DataFrame:
    """Return the items whose index row needs an insert, update or delete, with the new search text."""
    is_stale = (F.col("wanted_text") != F.col("search_text")) | (
        F.col("search_text_version") != text_version
    )
    action = (
        F.when(
            F.col("wanted_text").isNull(), F.when(F.col(INDEX_ID).isNotNull(), "delete")
        )
        .when(F.col(INDEX_ID).isNull(), "insert")
        .when(is_stale, "update")
    )
    return (
        build_expected_search_texts(catalog)
        .join(catalog.search_rows, ITEM_ID, "full")
        .select(
            ITEM_ID, action.alias("action"), F.col("wanted_text").alias("search_text")
        )
        .dropna(subset=["action"])
    )


def apply_changes(catalog: Catalog, changes: DataFrame, text_version: str) -> DataFrame:
    """Merge ``changes`` into the index, preserving row IDs and clearing embeddings whose text changed."""
    retained = (
        catalog.search_rows.join(
            changes.withColumnRenamed("search_text", "new_text"), ITEM_ID, "left"
        )
        .filter("action IS DISTINCT FROM 'delete'")
        .withColumns(
            {
                "embedding": F.expr("IF(new_text <> search_text, NULL, embedding)"),
                "search_text": F.coalesce("new_text", "search_text"),
            }
        )
    )
    inserted = add_sequential_ids(
        changes.filter("action = 'insert'"),
        ITEM_ID,
        INDEX_ID,
        highest_id(catalog.search_index, INDEX_ID),
    )
    merged = retained.unionByName(
        inserted.withColumn("created_at", utc_now()), allowMissingColumns=True
    )
    return conform_to_schema(
        merged.withColumn("search_text_version", F.lit(text_version)),
        "item_search_index",
    )
