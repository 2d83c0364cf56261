"""Write loads to the catalog. All tables are staged in one draft, so each load is published atomically."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.errors import TargetNotEmptyError
from toolcrib.functions.clock import utc_now
from toolcrib.model.fields import ATTRIBUTES, SEARCH_TEXT_VERSION
from toolcrib.model.schemas import ITEM_ID, LOADED_TABLES, VERSION_ID, get_primary_key
from toolcrib.operators.joins import skew_join
from toolcrib.operators.reshape import conform_to_schema, union_all
from toolcrib.plans.catalog.versions import get_latest_version_per_family
from toolcrib.plans.loading import rows, runs
from toolcrib.plans.loading.guards import Intake
from toolcrib.session import run_concurrently
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.constants import build_seed_tables
from toolcrib.sources.publication import Draft, Location, Publication
from toolcrib.sources.scratch import materialize

VERSION_NAMES = (
    "product_family",
    "version_code",
    "version_name",
    "source_workbook_name",
)
INSERTED_COUNTS = tuple(
    f"{entity}_inserted"
    for entity in ("sections", "parts", "items", "attribute_rows", "search_rows")
)
SURROGATE_KEY_TABLES = tuple(
    table for table in LOADED_TABLES if table != "pricebook_versions"
)


@dataclass(frozen=True)
class LoadOptions:
    """``workbooks`` is the directory of source files to checksum; ``on_written`` is called after each table write."""

    search_text_version: str = SEARCH_TEXT_VERSION
    workbooks: Location | None = None
    on_written: Callable[[str], None] | None = None


def count_table_rows(target: Publication) -> dict[str, int]:
    """Return the row count visible to readers for each of the target's seven tables."""
    counts = [
        target.read(table).selectExpr(f"'{table}' AS name", "count(*) AS row_count")
        for table in LOADED_TABLES
        if table in target
    ]
    return {
        **dict.fromkeys(LOADED_TABLES, 0),
        **dict(union_all(counts).collect() if counts else []),
    }


def require_empty(target: Publication) -> None:
    """Raise ``TargetNotEmptyError`` with table names and row counts if the target already contains rows."""
    non_empty_counts = {
        table: count for table, count in count_table_rows(target).items() if count
    }
    if non_empty_counts:
        raise TargetNotEmptyError(non_empty_counts)


def get_max_ids(catalog: Catalog) -> dict[str, int]:
    """Return the maximum ID for each surrogate key column, or 0 if its table is empty."""
    max_id_dfs = [
        catalog.read(table).selectExpr(
            f"'{get_primary_key(table)}' AS name",
            f"coalesce(max({get_primary_key(table)}), 0) AS id",
        )
        for table in SURROGATE_KEY_TABLES
    ]
    return dict(union_all(max_id_dfs).collect())


def _get_definition_ids(target: Publication) -> Mapping[str, int]:
    """Map attribute names to definition IDs, using the seed IDs if the target has not been seeded yet."""
    if "attribute_definitions" not in target:
        return rows.ATTRIBUTE_IDS
    definitions = target.read("attribute_definitions").filter(
        F.col("attribute_name").isin(*ATTRIBUTES)
    )
    return dict(
        definitions.groupBy("attribute_name").min("attribute_definition_id").collect()
    )


def _count_inserted_rows(
    sections: DataFrame, parts: DataFrame, items: DataFrame, *item_details: DataFrame
) -> DataFrame:
    """Count rows per version in the newly written files. A new part counts toward the first version that uses it.

    Items and their detail rows share one aggregation, so each task shuffles only one row per item.
    """

    def build_counters(df: DataFrame, count_column: str, *keys: str) -> DataFrame:
        return df.select(
            *keys,
            *[F.lit(int(name == count_column)).alias(name) for name in INSERTED_COUNTS],
        )

    section_counter, part_counter, *item_counters = INSERTED_COUNTS
    totals = [F.sum(name).alias(name) for name in INSERTED_COUNTS]
    item_dfs = [items, *[df.withColumn(VERSION_ID, F.lit(None)) for df in item_details]]
    counter_rows = union_all(
        build_counters(df, name, ITEM_ID, VERSION_ID)
        for df, name in zip(item_dfs, item_counters)
    )
    per_item = (
        counter_rows.groupBy(ITEM_ID)
        .agg(F.max(VERSION_ID).alias(VERSION_ID), *totals)
        .drop(ITEM_ID)
    )
    first_versions = items.groupBy("part_id").agg(
        F.min_by(VERSION_ID, ITEM_ID).alias(VERSION_ID)
    )
    per_part = build_counters(
        parts.join(first_versions, "part_id"), part_counter, VERSION_ID
    )
    return (
        union_all(
            [build_counters(sections, section_counter, VERSION_ID), per_part, per_item]
        )
        .groupBy(VERSION_ID)
        .agg(*totals)
    )


def with_zero_inserted_counts(counts: DataFrame) -> DataFrame:
    """Add null run ID and inserted-count columns so dry-run counts match the schema of a real load."""
    return counts.withColumns(
        {
            name: F.lit(None).cast("bigint")
            for name in ("ingestion_run_id", *INSERTED_COUNTS)
        }
    )


def _append_rows(
    draft: Draft,
    intake: Intake,
    options: LoadOptions,
    max_ids: Mapping[str, int],
    existing_parts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Append the sections, parts, items, attributes and search rows.

    Each table is written after the tables it references, so a failure prevents the dependent writes.
    Returns the prepared and inserted counts and run ID per version, along with the new ingestion runs.
    """
    records = intake.accepted
    spark = draft.target.spark
    started_at = utc_now()

    def append(table: str, df: DataFrame) -> DataFrame:
        written = draft.write(
            table,
            conform_to_schema(df.withColumn("created_at", started_at), table),
            append=True,
        )
        if options.on_written:
            options.on_written(table)
        return written

    def build_counts_and_runs() -> tuple[DataFrame, DataFrame]:
        counts = materialize(rows.compute_load_counts(records), "load-counts")
        return counts, runs.build_new_runs(
            counts, intake.registry, max_ids["ingestion_run_id"]
        )

    keyed_records, sections, parts, _ = run_concurrently(
        spark,
        lambda: rows.assign_surrogate_keys(records, after=max_ids),
        lambda: append(
            "pricebook_sections", rows.sections(records, max_ids["section_id"])
        ),
        lambda: append(
            "catalog_parts", rows.parts(records, existing_parts, max_ids["part_id"])
        ),
        lambda: _write_missing_tables(draft, build_seed_tables(spark, started_at)),
    )
    all_parts = parts if existing_parts is None else parts.union(existing_parts)
    items = append("pricebook_items", rows.items(keyed_records, sections, all_parts))
    (counts, new_runs), *item_details = run_concurrently(
        spark,
        build_counts_and_runs,
        lambda: append(
            "item_attributes",
            rows.attributes(keyed_records, _get_definition_ids(draft.target)),
        ),
        lambda: append(
            "item_search_index",
            rows.search_rows(keyed_records, options.search_text_version),
        ),
    )
    inserted = _count_inserted_rows(sections, parts, items, *item_details)
    counts = counts.join(
        new_runs.select(VERSION_ID, "ingestion_run_id"), VERSION_ID
    ).join(inserted, VERSION_ID, "left")
    return counts, new_runs.withColumns(
        {"started_at": started_at, "finished_at": utc_now()}
    )


def _write_missing_tables(draft: Draft, tables: Mapping[str, DataFrame]) -> None:
    draft.write_all(
        {name: df for name, df in tables.items() if name not in draft.target}
    )


def _log_runs(draft: Draft, versions: DataFrame, new_runs: DataFrame) -> None:
    run_concurrently(
        draft.target.spark,
        lambda: draft.write("ingestion_runs", new_runs, append=True),
        lambda: draft.write(
            "pricebook_versions", runs.append_runs_to_versions(versions, new_runs)
        ),
    )


def write_initial_load(draft: Draft, intake: Intake, options: LoadOptions) -> DataFrame:
    """Load the accepted records into an empty catalog and return the counts per version.

    Only loaded versions are written to the catalog. The latest version of each product family is marked active.
    """
    counts, new_runs = _append_rows(
        draft,
        intake,
        options,
        {get_primary_key(table): 0 for table in SURROGATE_KEY_TABLES},
    )
    loaded = conform_to_schema(
        intake.registry.join(new_runs, VERSION_ID, "semi").drop("ingestion_runs"),
        "pricebook_versions",
    )
    versions = skew_join(
        loaded, get_latest_version_per_family(loaded), "product_family"
    )
    _log_runs(
        draft,
        versions.withColumn("is_active", F.expr(f"{VERSION_ID} = newest_version_id")),
        new_runs,
    )
    return counts


def write_incremental_load(
    draft: Draft,
    intake: Intake,
    options: LoadOptions,
    base: Catalog,
    max_ids: Mapping[str, int],
    activate: bool = False,
) -> DataFrame:
    """Append the accepted records to ``base``, assigning IDs above its ``max_ids``, and return counts per version.

    The draft must contain ``base`` or a copy of it. Writes are append-only except for the small version table. With
    ``activate``, the highest version ID added to a family becomes its only active version; otherwise no flags change.
    """
    counts, new_runs = _append_rows(
        draft, intake, options, max_ids, base.parts_by_number
    )
    new_versions = intake.registry.join(new_runs, VERSION_ID, "semi").join(
        base.versions, VERSION_ID, "left_anti"
    )
    versions = base.versions.unionByName(new_versions)
    if activate:
        latest_ids = new_versions.groupBy("product_family").agg(
            F.max(VERSION_ID).alias("newest_id")
        )
        is_active = F.expr(f"coalesce({VERSION_ID} = newest_id, is_active)")
        versions = skew_join(versions, latest_ids, "product_family", "left").withColumn(
            "is_active", is_active
        )
    _log_runs(draft, versions, new_runs)
    return counts


def copy_catalog(draft: Draft, base: Catalog) -> None:
    """Copy from ``base`` any tables that an incremental load appends to and that are missing from the target."""
    _write_missing_tables(
        draft, {table: base.read(table) for table in SURROGATE_KEY_TABLES}
    )


def load_report(intake: Intake, counts: DataFrame, status: str) -> DataFrame:
    """Build one report row per input version, marked ``refused``, ``already_loaded`` or the given ``status``."""
    status_expr = (
        F.when(F.expr("NOT is_accepted"), "refused")
        .when(F.col("valid_candidate_count").isNull(), "already_loaded")
        .otherwise(status)
    )
    versions = intake.verdicts.join(counts, VERSION_ID, "left").join(
        intake.registry, VERSION_ID, "left"
    )
    return versions.withColumn("status", status_expr).selectExpr(
        VERSION_ID,
        "status",
        "record_count AS csv_row_count",
        *counts.columns[1:],
        *VERSION_NAMES,
        "source_file_hash",
    )


def summarize_loaded_items(catalog: Catalog) -> DataFrame:
    """Return one summary row per item, joined to the other six catalog tables."""
    attribute_counts = catalog.attributes.groupBy(ITEM_ID).agg(
        F.expr("count(*) AS attribute_count")
    )
    run_row_counts = catalog.read("ingestion_runs").selectExpr(
        VERSION_ID, "input_row_count AS run_row_count"
    )
    versions = catalog.versions.select(VERSION_ID, "version_code", "is_active").join(
        run_row_counts, VERSION_ID
    )
    items = skew_join(catalog.items, versions, VERSION_ID)
    items = skew_join(
        items, catalog.sections.select("section_id", "title"), "section_id"
    )
    items = skew_join(items, catalog.parts.select("part_id", "part_number"), "part_id")
    return (
        items.join(attribute_counts, ITEM_ID, "left")
        .join(
            catalog.search_index.select(ITEM_ID, "item_search_index_id"),
            ITEM_ID,
            "left",
        )
        .selectExpr(
            ITEM_ID,
            "version_code",
            "is_active",
            "section_id",
            "title",
            "part_id",
            "part_number",
            "is_valid_candidate",
            "coalesce(attribute_count, 0) AS attribute_count",
            "item_search_index_id IS NOT NULL AS is_searchable",
            "run_row_count",
        )
    )
