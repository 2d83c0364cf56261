"""Graph queries over parent-child assembly links. Each price-book version is a separate graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.model.fields import CONTAINS_COMPONENT
from toolcrib.model.schemas import VERSION_ID
from toolcrib.operators.graph import shortest_paths, strong_components
from toolcrib.operators.joins import skew_join
from toolcrib.sources.scratch import materialize


def get_containment_links(relationships: DataFrame) -> DataFrame:
    """Return the valid "assembly contains component" links as edges from ``src`` to ``dst``."""
    return (
        relationships.filter(F.col("relationship_type_code") == CONTAINS_COMPONENT)
        .filter(f"parent_part_id <> child_part_id AND {VERSION_ID} IS NOT NULL")
        .selectExpr(
            VERSION_ID,
            "parent_part_id AS src",
            "child_part_id AS dst",
            "is_verified IS TRUE AS is_verified",
        )
    )


def get_active_links(relationships: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the containment links that belong to active versions."""
    return skew_join(
        get_containment_links(relationships),
        versions.filter("is_active"),
        VERSION_ID,
        "left_semi",
    )


def explode_assemblies(links: DataFrame) -> DataFrame:
    """Return each assembly's components at any depth, flagging those reachable through verified links alone.

    The verified links form a second graph that is traversed in the same iterations.
    """
    edges = links.withColumn(
        "verified_only", F.expr("explode(array_distinct(array(false, is_verified)))")
    )
    return (
        shortest_paths(edges, [VERSION_ID, "verified_only"])
        .groupBy(
            VERSION_ID,
            F.col("src").alias("assembly_part_id"),
            F.col("dst").alias("component_part_id"),
        )
        .agg(
            F.min("depth").alias("depth"),
            F.bool_or("verified_only").alias("is_verified"),
        )
    )


def summarize_component_usage(links: DataFrame) -> DataFrame:
    """Count the assemblies and top-level products that use each component, and report its maximum depth."""
    paths = shortest_paths(links, [VERSION_ID])
    child_parts = (
        paths.filter("depth = 1")
        .selectExpr(VERSION_ID, "dst AS src", "true AS has_parent")
        .distinct()
    )
    usage_counts = (
        skew_join(paths, child_parts, [VERSION_ID, "src"], "left")
        .groupBy("dst", "src")
        .agg(
            F.expr("min(depth) = 1 AS is_direct"),
            F.expr("bool_or(has_parent IS NULL) AS is_top_level"),
            F.expr("max(depth) AS depth"),
        )
        .groupBy(F.col("dst").alias("part_id"))
        .agg(
            F.expr("count_if(is_direct) AS direct_count"),
            F.expr("count(*) AS assembly_count"),
            F.expr("count_if(is_top_level) AS top_level_count"),
            F.expr("max(depth) AS max_depth"),
        )
    )
    version_counts = child_parts.groupBy(F.col("src").alias("part_id")).agg(
        F.count("*").alias("version_count")
    )
    return usage_counts.join(version_counts, "part_id").select(
        "part_id",
        "direct_count",
        "assembly_count",
        "top_level_count",
        "version_count",
        "max_depth",
    )


def find_cycles(links: DataFrame) -> DataFrame:
    """Return the parts in containment cycles, grouped by strongly connected component."""
    members = (
        strong_components(links, VERSION_ID)
        .groupBy(
            VERSION_ID,
            F.col("src").alias("part_id"),
            F.col("component").alias("group_id"),
        )
        .agg(F.count("*").alias("links"))
    )
    members = materialize(members, "cycle-members")
    group_keys = [VERSION_ID, "group_id"]
    groups = members.groupBy(group_keys).agg(
        F.count("*").alias("group_size"), F.sum("links").alias("link_count")
    )
    return skew_join(members, groups, group_keys).select(
        VERSION_ID, "part_id", "group_id", "group_size", "link_count"
    )
