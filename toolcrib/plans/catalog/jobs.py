"""Entry points that maintain and export a loaded catalog.

A maintenance job writes the new state of one table to ``output`` without modifying its input. If
``output`` is the published catalog itself, readers switch to the new table atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.functions.dimensions import inches
from toolcrib.model.fields import SEARCH_TEXT_VERSION
from toolcrib.model.schemas import ITEM_ID, VERSION_ID
from toolcrib.operators.reshape import conform_to_schema
from toolcrib.plans.catalog import (
    aliases,
    exports,
    relationships,
    search_index,
    versions,
)
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.publication import Location, open_output
from toolcrib.sources.scratch import materialize
from toolcrib.sources.tables import Source, Tables


def _read_catalog(spark: SparkSession, source: Source) -> Catalog:
    return Catalog(Tables(spark, source).read)


def activate_latest_versions(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Activate the latest usable version of each product family. Writes ``pricebook_versions``."""
    updated_versions = materialize(
        versions.with_latest_activated(_read_catalog(spark, source)), "versions"
    )
    target = open_output(spark, output, "activate_latest_versions")
    target.publish(
        "pricebook_versions", conform_to_schema(updated_versions, "pricebook_versions")
    )
    return updated_versions.select(
        VERSION_ID, "product_family", "was_active", "is_active", "action"
    )


def refresh_search_index(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    search_text_version: str = SEARCH_TEXT_VERSION,
) -> DataFrame:
    """Rebuild search text from the catalog and return the changes. Writes the merged ``item_search_index``."""
    tables = Tables(spark, source)
    catalog = Catalog(tables.read)
    changes = materialize(
        search_index.compute_index_changes(catalog, search_text_version),
        "index-changes",
    )
    merged = search_index.apply_changes(catalog, changes, search_text_version)
    open_output(spark, output, "refresh_search_index").publish(
        "item_search_index", merged
    )
    return changes


def merge_workbook_aliases(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Extract aliases from the cross-reference numbers in the active price books, and return the new ones.

    Writes the merged ``item_aliases``.
    """
    catalog = _read_catalog(spark, source)
    existing_aliases = catalog.read("item_aliases")
    new_aliases = materialize(
        aliases.find_new_workbook_aliases(catalog.candidates, existing_aliases),
        "new-aliases",
    )
    target = open_output(spark, output, "merge_workbook_aliases")
    target.publish(
        "item_aliases", aliases.append_aliases(existing_aliases, new_aliases)
    )
    return new_aliases.drop("first_item_id")


def derive_relationships(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Derive unverified assembly links from the assembly numbers on items. Writes ``derived_relationships``."""
    links = relationships.derive_links(_read_catalog(spark, source))
    return open_output(spark, output, "derive_relationships").publish(
        "derived_relationships", links
    )


def unresolved_assembly_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """List the assembly numbers that items name but the catalog has no part for, and how many items each affects."""
    return relationships.find_unresolved_assemblies(_read_catalog(spark, source))


def publish_relationships(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Publish the curated links that pass validation, and return the outcome for each relationship id.

    Writes ``part_relationships`` and ``quarantined_relationships`` together. Invalid links are not repaired.
    """
    catalog = _read_catalog(spark, source)
    validated = materialize(
        relationships.validate_curated_links(
            catalog.read(relationships.TABLE), catalog
        ),
        "admission",
    )
    is_valid = F.col("outcome") == relationships.PUBLISHED
    with open_output(spark, output, "publish_relationships").draft() as draft:
        draft.write_all(
            {
                relationships.TABLE: conform_to_schema(
                    validated.filter(is_valid), relationships.TABLE
                ),
                "quarantined_relationships": validated.filter(~is_valid),
            }
        )
    return validated.select("relationship_id", "outcome", "received_count").distinct()


def version_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the changes between consecutive versions of each price book."""
    return versions.diff_versions(_read_catalog(spark, source))


def part_history(spark: SparkSession, source: Source) -> DataFrame:
    """List the periods during which each part was listed in each product family."""
    return versions.compute_listing_periods(_read_catalog(spark, source))


def catalog_table_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count table rows and valid and invalid items, and flag the tables that would block an initial load."""
    return exports.count_table_rows(_read_catalog(spark, source))


def catalog_export(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Denormalize the catalog into one wide row per item.

    Writes ``catalog_export``, plus ``traceability_sample`` and ``search_sample`` for spot checks.
    """
    catalog = _read_catalog(spark, source)
    with open_output(spark, output, "catalog_export").draft() as draft:
        export_df = draft.write("catalog_export", exports.denormalize_items(catalog))
        draft.write_all(
            {
                "traceability_sample": exports.traceability_sample(export_df),
                "search_sample": exports.search_sample(export_df, catalog.search_index),
            }
        )
    return export_df


def standardize_descriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Select one standard description per part from those used in the active price books."""
    return exports.select_standard_descriptions(_read_catalog(spark, source).candidates)


def normalize_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Convert fractional, decimal and millimetre attribute values to inches; unparseable values become null."""
    attributes = Tables(spark, source).read("item_attributes")
    return attributes.select(
        "item_attribute_id",
        ITEM_ID,
        "attribute_name",
        inches("attribute_value_text").alias("inches"),
    )
