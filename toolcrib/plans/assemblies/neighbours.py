"""Look up the parts directly linked to a requested part. Only recorded links are used; none are inferred."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.model.schemas import VERSION_ID
from toolcrib.operators.joins import salted_join, skew_join
from toolcrib.operators.ranking import top_k
from toolcrib.plans.search.answers import (
    DEFAULT_LIMIT,
    SearchResults,
    filter_by_queries,
)
from toolcrib.plans.search.lookups import extract_assembly_queries, extract_part_queries
from toolcrib.sources.catalog import Catalog


def _find_linked_parts(
    queries: DataFrame, links: DataFrame, catalog: Catalog, from_col: str, to_col: str
) -> DataFrame:
    """Return one row per requested part and linked ``part_id``, following links from ``from_col`` to ``to_col``."""
    requested_parts = filter_by_queries(
        catalog.parts_by_number, F.col("part_number_normalized"), queries
    )
    pairs = (
        skew_join(
            links,
            requested_parts.selectExpr("query", f"part_id AS {from_col}"),
            from_col,
        )
        .groupBy(
            "query",
            F.col(from_col).alias("asked_part_id"),
            F.col(to_col).alias("part_id"),
        )
        .agg(
            F.bool_or("is_verified").alias("is_verified"),
            F.count_distinct(VERSION_ID).alias("version_count"),
        )
    )
    return skew_join(pairs, catalog.parts.select("part_id", "part_number"), "part_id")


def find_components(
    lines: DataFrame, links: DataFrame, catalog: Catalog
) -> SearchResults:
    """Find all direct components of each requested assembly."""
    queries = extract_assembly_queries(lines)
    return SearchResults(
        queries,
        _find_linked_parts(queries, links, catalog, "src", "dst"),
        has_limit=False,
    )


def find_parent_assemblies(
    lines: DataFrame, links: DataFrame, catalog: Catalog, limit: int = DEFAULT_LIMIT
) -> SearchResults:
    """Find each requested part's direct parents, verified first; ``assembly_count`` is the total before ``limit``."""
    queries = extract_part_queries(lines)
    parents = _find_linked_parts(queries, links, catalog, "dst", "src")
    counts = parents.groupBy("query").agg(F.count("*").alias("assembly_count"))
    return SearchResults(
        queries,
        top_k(parents, ["query"], [F.desc("is_verified"), "part_id"], limit).join(
            counts, "query"
        ),
    )


def find_direct_relationships(
    parts: DataFrame, links: DataFrame, catalog: Catalog
) -> DataFrame:
    """Join each row of ``parts`` to its direct components and parent assemblies in the same version."""
    keys = [VERSION_ID, "part_id"]
    relations_sql = "stack(2, 'component', src, dst, 'assembly', dst, src) AS (relation, part_id, related_part_id)"
    related = (
        skew_join(
            links.selectExpr(VERSION_ID, "is_verified", relations_sql),
            parts.select(keys).distinct(),
            keys,
        )
        .groupBy(*keys, "relation", "related_part_id")
        .agg(F.bool_or("is_verified").alias("is_verified"))
    )
    part_numbers = catalog.parts.selectExpr(
        "part_id AS related_part_id", "part_number AS related_part_number"
    )
    return salted_join(
        parts, skew_join(related, part_numbers, "related_part_id"), keys, unbounded=True
    )
