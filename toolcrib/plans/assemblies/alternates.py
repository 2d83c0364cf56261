"""Group interchangeable parts and find replacements for discontinued ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.model.schemas import ITEM_ID
from toolcrib.operators.graph import connected_components, find_nearest_sources
from toolcrib.operators.joins import skew_join
from toolcrib.plans.search.lookups import extract_part_queries
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.scratch import materialize

INTERCHANGE_TYPES = ("alternate_part", "cross_reference")


def _get_interchange_links(relationships: DataFrame) -> DataFrame:
    links = relationships.filter(
        F.col("relationship_type_code").isin(*INTERCHANGE_TYPES)
    )
    return links.selectExpr(
        "parent_part_id AS src",
        "child_part_id AS dst",
        "is_verified IS TRUE AS is_verified",
    )


def _filter_links_to_known_parts(links: DataFrame, catalog: Catalog) -> DataFrame:
    for end in ("src", "dst"):
        links = skew_join(
            links, catalog.parts.selectExpr(f"part_id AS {end}"), end, "left_semi"
        )
    return links


def build_alternate_groups(relationships: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each part that has an alternate, with its group and the group's lowest part id that is still listed."""
    links = _filter_links_to_known_parts(_get_interchange_links(relationships), catalog)
    listed_parts = catalog.candidates.selectExpr(
        "part_id", "true AS is_listed"
    ).distinct()
    members = (
        connected_components(links)
        .selectExpr("node AS part_id", "component AS group_id")
        .join(catalog.parts.select("part_id", "part_number"), "part_id")
        .join(listed_parts, "part_id", "left")
        .fillna({"is_listed": False})
    )
    groups = members.groupBy("group_id").agg(
        F.expr("count(*) AS group_size"),
        F.expr("min(IF(is_listed, part_id, NULL)) AS listed_part_id"),
    )
    return skew_join(members, groups, "group_id").select(
        "part_id",
        "part_number",
        "group_id",
        "group_size",
        "is_listed",
        "listed_part_id",
    )


def find_replacements(
    lines: DataFrame, relationships: DataFrame, alternates: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return discontinued non-placeholder parts with their demand and nearest alternate that has a traceable offer."""
    offer_sql = f"""min(IF(trim(source_workbook) <> '' AND trim(source_sheet) <> '',
        struct({ITEM_ID} AS replacement_item_id, source_workbook, source_sheet, source_row_number), NULL)) AS offer"""
    listed_parts = materialize(
        catalog.candidates.groupBy("part_id", "part_number").agg(F.expr(offer_sql)),
        "offers",
    )
    quotable = listed_parts.filter("offer IS NOT NULL").selectExpr(
        "part_id AS source", "part_number AS number", "offer"
    )
    curated_links = alternates.selectExpr(
        "part_id", "alternate_part_id", "is_verified IS TRUE"
    )
    links = _filter_links_to_known_parts(
        _get_interchange_links(relationships).union(curated_links), catalog
    )
    nearest = skew_join(
        find_nearest_sources(links, quotable.select("source")), quotable, "source"
    )
    demand = (
        extract_part_queries(lines)
        .groupBy(F.col("query").alias("part_number_normalized"))
        .count()
    )
    return (
        catalog.parts.filter("NOT is_placeholder")
        .join(listed_parts, "part_id", "left_anti")
        .join(nearest.withColumnRenamed("node", "part_id"), "part_id", "left")
        .join(demand, "part_number_normalized", "left")
        .selectExpr(
            "part_id",
            "part_number",
            "coalesce(count, 0) AS line_count",
            "source AS replacement_part_id",
            "number AS replacement_part_number",
            "depth AS link_count",
            "is_verified",
            "offer.*",
        )
    )
