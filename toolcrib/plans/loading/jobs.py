"""Loader entry points. These jobs read ``item_records`` and the ``pricebook_versions`` registry."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.errors import JobError, TargetNotEmptyError
from toolcrib.model.fields import SEARCH_TEXT_VERSION
from toolcrib.model.schemas import ITEM_ID, VERSION_ID
from toolcrib.operators.reshape import conform_to_schema
from toolcrib.plans.loading import guards, loader, prepared, rows, runs
from toolcrib.plans.loading.guards import Intake
from toolcrib.plans.loading.loader import LoadOptions
from toolcrib.plans.loading.merging import merge_part_records
from toolcrib.session import run_concurrently
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.constants import create_local_dataframe
from toolcrib.sources.publication import Draft, Location, Publication, open_output
from toolcrib.sources.records import read_records
from toolcrib.sources.scratch import materialize
from toolcrib.sources.tables import Source, Tables

log = logging.getLogger(__name__)


def _read_and_validate(
    spark: SparkSession,
    source: Source,
    columns: Sequence[str] = prepared.ALL_COLUMNS,
    records: Location | None = None,
    workbooks: Location | None = None,
) -> Intake:
    tables = Tables(spark, source, item_records=records)
    return guards.validate_records(
        read_records(tables).complete(), runs.read_registry(tables, workbooks), columns
    )


def _write_report(
    draft: Draft, intake: Intake, counts: DataFrame, status: str
) -> DataFrame:
    return draft.write(
        "load_report", loader.load_report(intake, counts, status), "json"
    )


def _run_initial_load(
    source: Source,
    target: Publication,
    options: LoadOptions,
    records: Location | None,
    report: Location | None,
) -> None:
    loader.require_empty(target)
    intake = _read_and_validate(
        target.spark, source, records=records, workbooks=options.workbooks
    )
    with target.draft() as draft:
        counts = loader.write_initial_load(draft, intake, options)
        report_df = _write_report(draft, intake, counts, runs.SUCCESS)
    if report:
        Publication(target.spark, report).publish("load_report", report_df, "json")


def load_pricebooks(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    records: Location | None = None,
    report: Location | None = None,
    workbooks: Location | None = None,
    search_text_version: str = SEARCH_TEXT_VERSION,
    dry_run: bool = False,
) -> DataFrame:
    """Load item records into an empty catalog at ``output``, publishing all seven tables atomically.

    A version is rejected if any of its records fails validation; the other versions still load. Files in the
    ``workbooks`` directory are checksummed for the run log. The JSON ``load_report`` lists each version's checksum,
    run ID, and prepared and inserted counts; it is published with the catalog and copied to ``report``. Returns the
    items read back from the catalog. A ``dry_run`` returns the report and writes no catalog tables.
    """
    if dry_run:
        return load_dry_run(spark, source, report, records=records, workbooks=workbooks)
    target = open_output(spark, output, "catalog")
    _run_initial_load(
        source, target, LoadOptions(search_text_version, workbooks), records, report
    )
    return loader.summarize_loaded_items(Catalog(target.read))


def load_dry_run(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    records: Location | None = None,
    workbooks: Location | None = None,
) -> DataFrame:
    """Validate and checksum each version and count the rows it would insert. Writes only ``load_report``."""
    intake = _read_and_validate(
        spark, source, prepared.COUNTED_COLUMNS, records, workbooks
    )
    counts = rows.compute_load_counts(intake.accepted)
    with open_output(spark, output, "load_dry_run").draft() as draft:
        report = _write_report(
            draft,
            intake,
            loader.with_zero_inserted_counts(counts),
            runs.DRY_RUN_COMPLETED,
        )
    return report.select(VERSION_ID, "status", "csv_row_count", *counts.columns[1:])


def load_guard_findings(
    spark: SparkSession, source: Source, *, records: Location | None = None
) -> DataFrame:
    """Report every validation failure that rejects a version, with counts and the first failing record."""
    tables = Tables(spark, source, item_records=records)
    return guards.summarize_faults(
        read_records(tables).complete(), tables.read("pricebook_versions")
    )


def load_sections(spark: SparkSession, source: Source) -> DataFrame:
    """Build the section table for an initial load: one row per normalized context, keeping the first spelling."""
    return rows.sections(
        _read_and_validate(spark, source, prepared.SECTION_COLUMNS).accepted
    )


def load_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Build the part table for an initial load: one row per normalized part number, keeping the first spelling."""
    return rows.parts(_read_and_validate(spark, source, prepared.PART_COLUMNS).accepted)


def load_items(spark: SparkSession, source: Source) -> DataFrame:
    """Build the item table for an initial load: one typed row per accepted record."""
    accepted = _read_and_validate(spark, source, prepared.ITEM_COLUMNS).accepted
    inputs = run_concurrently(
        spark,
        lambda: rows.assign_surrogate_keys(accepted, [ITEM_ID]),
        lambda: rows.sections(accepted),
        lambda: rows.parts(accepted),
    )
    return rows.items(*inputs)


def load_item_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Build the attribute table for an initial load: one row per item and non-empty attribute."""
    accepted = _read_and_validate(spark, source, prepared.ATTRIBUTE_COLUMNS).accepted
    return rows.attributes(
        rows.assign_surrogate_keys(accepted, [ITEM_ID, "item_attribute_id"])
    )


def load_search_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Build the search index for an initial load. Only valid items are indexed."""
    accepted = _read_and_validate(spark, source, prepared.SEARCH_COLUMNS).accepted
    return rows.search_rows(
        rows.assign_surrogate_keys(accepted, [ITEM_ID, "item_search_index_id"])
    )


def load_increment(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    records: Location | None = None,
    workbooks: Location | None = None,
    search_text_version: str = SEARCH_TEXT_VERSION,
) -> DataFrame:
    """Incrementally load new versions into the catalog at ``output``, reusing existing parts.

    If ``output`` has no catalog, it is initialized from the one in ``source``. Loaded versions are skipped, so
    reruns add nothing. Publishes ``load_report`` with the catalog and returns the new items read back from it.
    """
    target = open_output(spark, output, "catalog")
    base = runs.catalog_with_run_table(
        Tables(spark, target.location if "pricebook_items" in target else source)
    )
    with target.draft() as draft:
        intake, max_ids, _ = run_concurrently(
            spark,
            lambda: _read_and_validate(
                spark, source, records=records, workbooks=workbooks
            ).not_yet_in(base),
            lambda: loader.get_max_ids(base),
            lambda: loader.copy_catalog(draft, base),
        )
        counts = loader.write_incremental_load(
            draft, intake, LoadOptions(search_text_version, workbooks), base, max_ids
        )
        _write_report(draft, intake, counts, runs.SUCCESS)
    return (
        target.read("pricebook_items")
        .filter(F.col(ITEM_ID) > max_ids[ITEM_ID])
        .select(
            ITEM_ID,
            VERSION_ID,
            "section_id",
            "part_id",
            (F.col("part_id") > max_ids["part_id"]).alias("is_new_part"),
        )
    )


def merge_parts(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Upsert part numbers from pending records, preserving existing IDs and spellings. Writes ``catalog_parts``."""
    catalog = Catalog(Tables(spark, source).read)
    pending_records = (
        _read_and_validate(spark, source, prepared.PART_COLUMNS)
        .not_yet_in(catalog)
        .accepted
    )
    merged = materialize(
        merge_part_records(catalog.parts, pending_records), "merged-parts"
    )
    open_output(spark, output, "merge_parts").publish(
        "catalog_parts", conform_to_schema(merged, "catalog_parts")
    )
    return merged.select(
        "part_number_normalized",
        "part_id",
        "part_number",
        "is_placeholder",
        "action",
        "incoming_count",
    )


class LoadInterrupted(JobError):
    """Injected failure used to test load recovery."""


def resume_failed_load(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    stop_after: str = "pricebook_items",
) -> DataFrame:
    """Test failure recovery at a storage location by running an interrupted load, a retry and a duplicate load.

    Returns each attempt's status and the per-table row counts visible to a new reader afterwards.
    """
    location = open_output(spark, output, "catalog").location

    def inject_failure(table: str) -> None:
        if table == stop_after:
            raise LoadInterrupted(f"stopped after {table} was written")

    def attempt_load(options: LoadOptions) -> str:
        try:
            _run_initial_load(
                source, Publication(spark, location), options, records=None, report=None
            )
        except (LoadInterrupted, TargetNotEmptyError) as error:
            log.info("load of %s did not go through: %s", location, error)
            return "failed" if isinstance(error, LoadInterrupted) else "refused"
        return runs.SUCCESS

    results = []
    for attempt, options in enumerate(
        (LoadOptions(on_written=inject_failure), LoadOptions(), LoadOptions()), 1
    ):
        status = attempt_load(options)
        counts = loader.count_table_rows(Publication(spark, location))
        results += [(attempt, table, status, count) for table, count in counts.items()]
    return create_local_dataframe(
        spark,
        results,
        "attempt int, table_name string, status string, row_count bigint",
    )
