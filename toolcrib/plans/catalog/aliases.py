"""Part aliases extracted from the price books."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.clock import utc_now
from toolcrib.functions.numbers import is_placeholder, normalize_cleaned_text
from toolcrib.functions.text import clean
from toolcrib.model.schemas import ITEM_ID
from toolcrib.operators.numbering import add_sequential_ids, highest_id
from toolcrib.operators.reshape import conform_to_schema

ALIAS_KEY_COLUMNS = ["part_id", "alias_text_normalized"]


def find_new_workbook_aliases(candidates: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the item cross-reference numbers that are not already an active or inactive alias of their part."""
    return (
        candidates.withColumn("alias_text", clean("logan_part_number"))
        .groupBy("part_id", F.lower("alias_text").alias("alias_text_normalized"))
        .agg(
            F.min_by("alias_text", ITEM_ID).alias("alias_text"),
            F.lit("logan_cross_reference").alias("alias_type"),
            F.lit("workbook").alias("source"),
            F.count("*").alias("item_count"),
            F.min(ITEM_ID).alias("first_item_id"),
        )
        .filter(~is_placeholder(normalize_cleaned_text("alias_text")))
        .join(
            aliases.select(ALIAS_KEY_COLUMNS).distinct(), ALIAS_KEY_COLUMNS, "left_anti"
        )
    )


def append_aliases(aliases: DataFrame, new_aliases: DataFrame) -> DataFrame:
    """Return the alias table with ``new_aliases`` appended as active rows with new sequential ids."""
    new_rows = add_sequential_ids(
        new_aliases,
        "first_item_id",
        "item_alias_id",
        highest_id(aliases, "item_alias_id"),
    )
    return aliases.union(
        conform_to_schema(
            new_rows.withColumns({"is_active": F.lit(True), "created_at": utc_now()}),
            "item_aliases",
        )
    )
