"""Links between parts: derived from assembly numbers, or kept by hand and admitted rule by rule."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.numbers import (
    is_placeholder,
    normalize_assembly_query,
    normalize_number,
    normalize_stored_assembly,
)
from toolcrib.model import rules
from toolcrib.model.fields import CONTAINS_COMPONENT, RELATIONSHIP_TYPES
from toolcrib.model.schemas import ITEM_ID, SEED_TABLES, VERSION_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.reshape import union_all
from toolcrib.plans.audit.constraints import get_failed_checks
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.scratch import materialize

TABLE = "part_relationships"
PUBLISHED = "published"


def _get_component_items(catalog: Catalog) -> DataFrame:
    """Return valid items that reference an assembly, with the normalized assembly number as ``assembly``."""
    components = catalog.items.filter(
        "is_valid_candidate AND complete_assembly_number IS NOT NULL"
    )
    return components.withColumn(
        "assembly", normalize_assembly_query("complete_assembly_number")
    )


def _get_part_number_variants(catalog: Catalog) -> DataFrame:
    """Return the lowest non-placeholder part ID per ``spelling``, with the unpunctuated number as ``assembly``."""
    by_spelling = catalog.parts.filter("NOT is_placeholder").groupBy(
        F.col("part_number_normalized").alias("spelling")
    )
    variants = by_spelling.agg(F.min("part_id").alias("spelled_part_id"))
    return variants.withColumn(
        "assembly", normalize_stored_assembly("spelling")
    ).filter("assembly <> ''")


def _build_assembly_lookup(catalog: Catalog) -> DataFrame:
    """Map each ``assembly`` to a fallback part, used when no spelling matches exactly.

    Prefers the part with an unpunctuated number, then the lowest part ID.
    """
    fallback_expr = "min_by(spelled_part_id, struct(spelling <> assembly, spelled_part_id)) AS usual_part_id"
    return (
        _get_part_number_variants(catalog)
        .groupBy("assembly")
        .agg(F.expr(fallback_expr))
    )


def find_unresolved_assemblies(catalog: Catalog) -> DataFrame:
    """The assembly numbers on valid items that are no part of the catalog, so that no link can be derived."""
    components = _get_component_items(catalog).filter(
        ~is_placeholder(normalize_number("complete_assembly_number"))
    )
    return (
        components.groupBy("assembly")
        .agg(
            F.min_by("complete_assembly_number", ITEM_ID).alias("first_spelling"),
            F.min(ITEM_ID).alias("first_item_id"),
            F.count("*").alias("item_count"),
            F.count_distinct(VERSION_ID).alias("version_count"),
        )
        .join(_build_assembly_lookup(catalog), "assembly", "left_anti")
        .withColumnRenamed("assembly", "assembly_number_normalized")
    )


def derive_links(catalog: Catalog) -> DataFrame:
    """One unverified link per valid item whose assembly number is, punctuation apart, another real part."""
    items = catalog.items.filter("is_valid_candidate")
    parent_items = items.groupBy(
        VERSION_ID, F.col("part_id").alias("parent_part_id")
    ).agg(F.min(ITEM_ID).alias("parent_pricebook_item_id"))
    components = skew_join(
        _get_component_items(catalog), _build_assembly_lookup(catalog), "assembly"
    )
    components = components.withColumn(
        "spelling", normalize_number("complete_assembly_number")
    )
    links = (
        skew_join(
            components,
            _get_part_number_variants(catalog),
            ["assembly", "spelling"],
            "left",
        )
        .withColumn("parent_part_id", F.coalesce("spelled_part_id", "usual_part_id"))
        .filter("parent_part_id <> part_id")
    )
    return skew_join(
        links, parent_items, [VERSION_ID, "parent_part_id"], "left"
    ).selectExpr(
        f"{ITEM_ID} AS child_pricebook_item_id",
        VERSION_ID,
        "parent_part_id",
        "part_id AS child_part_id",
        "parent_pricebook_item_id",
        f"'{CONTAINS_COMPONENT}' AS relationship_type_code",
        "'complete_assembly_number' AS relationship_source",
        "source_sheet",
        "source_row_number",
        "'derived' AS confidence_level",
        "false AS is_verified",
    )


def _find_orphan_link_ids(links: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one ``relationship_id`` row per foreign key violation, excluding keys to seed tables."""
    columns_by_target = defaultdict(list)
    for key in rules.FOREIGN_KEYS:
        if key.table == TABLE and key.target not in SEED_TABLES:
            columns_by_target[key.target, key.target_column].append(key.column)
    orphan_dfs = []
    for (target, target_column), columns in columns_by_target.items():
        references = links.select(
            "relationship_id", F.explode(F.array(*columns)).alias("value")
        ).dropna()
        target_keys = (
            catalog.read(target).selectExpr(f"{target_column} AS value").hint("merge")
        )
        orphan_dfs.append(
            skew_join(references, target_keys, "value", "left_anti").select(
                "relationship_id"
            )
        )
    return union_all(orphan_dfs)


def validate_curated_links(links: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each distinct curated link with its validation ``outcome`` and the ``received_count`` for its ID.

    Links are validated individually, then valid links are deduplicated by context and the lowest ID is published.
    Every lookup table grows with the catalog, so sort-merge joins are used to avoid loading one into a single task.
    """
    distinct_links = links.groupBy(*links.columns).agg(F.count("*").alias("copies"))
    orphan_ids = _find_orphan_link_ids(links, catalog).withColumn(
        "dangles", F.lit(True)
    )
    id_stats = (
        union_all(
            [distinct_links.select("relationship_id", "copies"), orphan_ids],
            allow_missing=True,
        )
        .groupBy("relationship_id")
        .agg(
            F.expr("count(copies) AS variants"),
            F.expr("sum(copies) AS received_count"),
            F.expr("count(dangles) > 0 AS dangles"),
        )
    )
    has_unknown_type = ~F.col("relationship_type_code").isin(
        [code for code, *_ in RELATIONSHIP_TYPES]
    )
    has_missing_value = " OR ".join(
        f"{name} IS NULL" for name in rules.get_required_columns(TABLE)
    )
    exceeds_max_length = " OR ".join(
        f"length({name}) > {limit}" for name, limit in rules.MAX_LENGTHS[TABLE].items()
    )
    rejection_reason = (
        F.when(F.col("variants") > 1, "id_conflict")
        .when(F.expr(has_missing_value), "null_value")
        .when(F.expr(exceeds_max_length), "too_long")
        .when(F.col("dangles") | has_unknown_type, "unknown_reference")
        .when(
            F.size(
                get_failed_checks(
                    check for check in rules.CHECKS if check.table == TABLE
                )
            )
            > 0,
            "failed_check",
        )
    )
    checked = skew_join(
        distinct_links, id_stats.hint("merge"), "relationship_id"
    ).withColumn("fault", rejection_reason)
    checked = materialize(checked, "judged-links").withColumn(
        "context", F.struct(*rules.RELATIONSHIP_CONTEXT)
    )
    published_ids = (
        checked.filter("fault IS NULL")
        .groupBy("context")
        .agg(F.min("relationship_id").alias("owner_id"))
    )
    return skew_join(
        checked, published_ids.hint("merge"), "context", "left"
    ).selectExpr(
        *links.columns,
        f"coalesce(fault, IF(relationship_id = owner_id, '{PUBLISHED}', 'duplicate_context')) AS outcome",
        "received_count",
    )
