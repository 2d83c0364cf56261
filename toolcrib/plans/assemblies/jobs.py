"""Entry points for jobs that traverse the links in ``part_relationships``."""

from pyspark.sql import DataFrame, SparkSession

from toolcrib.plans.assemblies import neighbours, structure
from toolcrib.plans.assemblies.alternates import (
    build_alternate_groups,
    find_replacements,
)
from toolcrib.plans.search.answers import DEFAULT_LIMIT, validate_limit
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.tables import Source, Tables


def _read_active_links(tables: Tables) -> DataFrame:
    return structure.get_active_links(
        tables.read("part_relationships"), tables.read("pricebook_versions")
    )


def components_of_assembly(spark: SparkSession, source: Source) -> DataFrame:
    """Return the direct components of each requested assembly, and whether each link is verified."""
    tables = Tables(spark, source)
    results = neighbours.find_components(
        tables.read("request_lines"), _read_active_links(tables), Catalog(tables.read)
    )
    return results.per_line(
        "part_id AS child_part_id",
        "asked_part_id AS assembly_part_id",
        "part_number AS child_part_number",
        "is_verified",
        "version_count",
    )


def assemblies_of_part(
    spark: SparkSession, source: Source, *, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the assemblies that directly use each requested part, ranking verified links first."""
    tables = Tables(spark, source)
    lines = tables.read("request_lines")
    catalog = Catalog(tables.read)
    return neighbours.find_parent_assemblies(
        lines, _read_active_links(tables), catalog, validate_limit(limit)
    ).per_line(
        "part_id AS parent_part_id",
        "result_rank",
        "part_number AS parent_part_number",
        "is_verified",
        "assembly_count",
    )


def assembly_explosion(spark: SparkSession, source: Source) -> DataFrame:
    """Expand every assembly of every version into all its components, through subassemblies of any depth."""
    return structure.explode_assemblies(
        structure.get_containment_links(
            Tables(spark, source).read("part_relationships")
        )
    )


def where_used(spark: SparkSession, source: Source) -> DataFrame:
    """Count the assemblies and top-level products that use each component in the active versions."""
    return structure.summarize_component_usage(
        _read_active_links(Tables(spark, source))
    )


def assembly_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find assemblies that transitively contain themselves, which validating individual links cannot detect."""
    return structure.find_cycles(
        structure.get_containment_links(
            Tables(spark, source).read("part_relationships")
        )
    )


def alternate_part_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group parts connected by alternate or cross-reference links, and select a listed member of each group."""
    tables = Tables(spark, source)
    return build_alternate_groups(
        tables.read("part_relationships"), Catalog(tables.read)
    )


def discontinued_part_replacements(spark: SparkSession, source: Source) -> DataFrame:
    """Return the request count and nearest listed alternate for each part that is not in any active price book.

    Traverses alternate and cross-reference links and the expert-curated links in ``part_alternates``, to any depth.
    """
    tables = Tables(spark, source)
    inputs = map(
        tables.read, ("request_lines", "part_relationships", "part_alternates")
    )
    return find_replacements(*inputs, Catalog(tables.read))
