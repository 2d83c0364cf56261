"""Ingestion run log, stored both as the ``ingestion_runs`` table and as an array on each version."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.model.schemas import RUN_LOG_ENTRY, VERSION_ID, get_table_columns
from toolcrib.operators.joins import skew_join
from toolcrib.operators.numbering import add_sequential_ids, add_running_totals
from toolcrib.operators.reshape import conform_to_schema
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.publication import Location
from toolcrib.sources.scratch import materialize
from toolcrib.sources.tables import Tables
from toolcrib.sources.workbooks import NAME, compute_file_hashes

SUCCESS = "success"
DRY_RUN_COMPLETED = "dry_run_completed"

_ENTRY_FIELDS = (
    "status",
    "input_row_count",
    "output_row_count",
    "valid_candidate_count",
    "invalid_candidate_count",
    "error_message",
    "started_at",
    "finished_at",
)


def with_hashes(versions: DataFrame, hashes: DataFrame, join_key: str) -> DataFrame:
    """Update each version's ``source_file_hash`` from ``hashes``, falling back to its existing value."""
    joined = skew_join(
        versions,
        hashes.withColumnRenamed("source_file_hash", "found_hash"),
        join_key,
        "left",
    )
    return joined.withColumn(
        "source_file_hash", F.coalesce("found_hash", "source_file_hash")
    ).select(versions.columns)


def read_registry(tables: Tables, workbooks: Location | None = None) -> DataFrame:
    """Read the version registry, updating checksums for source files found in the ``workbooks`` directory."""
    registry = tables.read("pricebook_versions")
    return (
        with_hashes(registry, compute_file_hashes(tables.spark, workbooks), NAME)
        if workbooks
        else registry
    )


def build_new_runs(
    counts: DataFrame, versions: DataFrame, max_run_id: int
) -> DataFrame:
    """Build one successful run per version in ``counts``, with its workbook checksum if known and no timestamps."""
    workbooks = versions.select(VERSION_ID, "source_workbook_name", "source_file_hash")
    row_count = F.expr("valid_candidate_count + invalid_candidate_count")
    runs = add_sequential_ids(counts, VERSION_ID, "ingestion_run_id", max_run_id).join(
        workbooks, VERSION_ID
    )
    run_columns = {
        "input_row_count": row_count,
        "output_row_count": row_count,
        "duplicate_context_count": F.col("duplicate_valid_part_context_count"),
        "status": F.lit(SUCCESS),
    }
    return materialize(
        conform_to_schema(runs.withColumns(run_columns), "ingestion_runs"), "new-runs"
    )


def explode_version_runs(versions: DataFrame) -> DataFrame:
    """Explode the per-version run arrays into a run table, assigning IDs by version and array position."""
    versions_with_runs = versions.filter("size(ingestion_runs) > 0")
    entries = add_running_totals(
        versions_with_runs, VERSION_ID, {"last_id": F.size("ingestion_runs")}
    ).selectExpr(
        VERSION_ID,
        "source_workbook_name",
        "source_file_hash",
        "last_id",
        "posexplode(reverse(ingestion_runs)) AS (from_last, run)",
    )
    return conform_to_schema(
        entries.selectExpr("*", "run.*", "last_id - from_last AS ingestion_run_id"),
        "ingestion_runs",
    )


def append_runs_to_versions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Append each version's new run, if any, to its run array and update its checksum from that run."""
    entry = F.struct(*_ENTRY_FIELDS).try_cast(RUN_LOG_ENTRY)
    new_entries = runs.select(
        VERSION_ID, entry.alias("run"), F.col("source_file_hash").alias("found_hash")
    )
    updates = {
        "ingestion_runs": F.expr(
            "IF(run IS NULL, ingestion_runs, array_append(coalesce(ingestion_runs, array()), run))"
        ),
        "source_file_hash": F.coalesce("found_hash", "source_file_hash"),
    }
    return (
        versions.join(new_entries, VERSION_ID, "left")
        .withColumns(updates)
        .select(get_table_columns("pricebook_versions"))
    )


def catalog_with_run_table(tables: Tables) -> Catalog:
    """Return a catalog that derives ``ingestion_runs`` from the per-version run arrays if the table is missing."""

    @cache
    def read(table: str) -> DataFrame:
        if table == "ingestion_runs" and table not in tables:
            return explode_version_runs(tables.read("pricebook_versions"))
        return tables.read(table)

    return Catalog(read)
