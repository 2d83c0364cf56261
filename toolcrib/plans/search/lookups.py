"""Normalize and validate the part and assembly numbers entered in the search form."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.numbers import normalize_assembly_query, normalize_number
from toolcrib.functions.text import is_blank, null_if_empty
from toolcrib.model.schemas import VERSION_ID
from toolcrib.operators.joins import skew_join
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.scratch import materialize

NORMALIZERS = {"part": normalize_number, "assembly": normalize_assembly_query}


def extract_queries(lines: DataFrame, field: str, query: Column) -> DataFrame:
    """Return one row per line whose ``field`` yields a non-empty ``query``.

    The result is materialized because a search reads it several times.
    """
    line_queries = (
        lines.filter(f"{field} IS NOT NULL")
        .groupBy("line_id")
        .agg(F.first(query).alias("query"))
    )
    return materialize(line_queries.filter("query <> ''"), "asked")


def extract_part_queries(lines: DataFrame) -> DataFrame:
    return extract_queries(lines, "part_query", normalize_number("part_query"))


def extract_assembly_queries(lines: DataFrame) -> DataFrame:
    return extract_queries(
        lines, "assembly_query", normalize_assembly_query("assembly_query")
    )


def validate_queries(lines: DataFrame, kind: str) -> DataFrame:
    """Return a ``normalized_query`` or ``query_error`` for each line's query of ``kind`` (``part`` or ``assembly``)."""
    field = f"{kind}_query"
    error = F.when(is_blank(field), "blank").when(
        F.col("normalized_query").isNull(), "blank_after_normalization"
    )
    return (
        lines.filter(F.col(field).isNotNull())
        .withColumn("normalized_query", null_if_empty(NORMALIZERS[kind](field)))
        .select(
            "line_id",
            F.lit(kind).alias("kind"),
            "normalized_query",
            error.alias("query_error"),
        )
        .distinct()
    )


def find_unmatched_part_numbers(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return requested part numbers with no valid item in an active price book, with the reason and demand metrics."""
    demand = (
        lines.filter(~is_blank("part_query"))
        .select(
            "line_id",
            "customer_id",
            "received_at",
            normalize_number("part_query").alias("normalized_query"),
        )
        .distinct()
        .groupBy("normalized_query")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.min("received_at").alias("first_asked"),
            F.max("received_at").alias("last_asked"),
        )
    )
    part_availability = (
        skew_join(
            catalog.items.filter("is_valid_candidate"),
            catalog.versions.drop("created_at"),
            VERSION_ID,
            "left",
        )
        .groupBy("part_id")
        .agg(F.expr("bool_or(is_active IS TRUE) AS is_offered"))
    )
    part_numbers = (
        catalog.parts.join(part_availability, "part_id", "left")
        .groupBy(F.col("part_number_normalized").alias("normalized_query"))
        .agg(
            F.expr("count(*) AS part_count"),
            F.expr("bool_or(is_offered) AS is_offered"),
        )
    )
    reason_expr = """CASE WHEN part_count IS NULL THEN 'unknown_number'
                     WHEN is_offered IS NULL THEN 'no_valid_item' ELSE 'not_active' END AS reason"""
    unmatched = demand.join(part_numbers, "normalized_query", "left").filter(
        "is_offered IS NOT TRUE"
    )
    return unmatched.selectExpr("normalized_query", reason_expr, *demand.columns[1:])
