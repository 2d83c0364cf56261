"""Entry points that read incoming files from the ``workbook_files`` table or the ``workbooks`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.errors import InvalidOptionError
from toolcrib.model.fields import SEARCH_TEXT_VERSION
from toolcrib.model.schemas import VERSION_ID
from toolcrib.plans.loading import guards, loader, rows, runs
from toolcrib.plans.loading.ingest import get_workbook_statuses
from toolcrib.plans.onboarding import registration
from toolcrib.plans.workbooks.records import build_record_table
from toolcrib.session import run_concurrently
from toolcrib.sources.publication import Location, open_output
from toolcrib.sources.scratch import materialize
from toolcrib.sources.tables import Source, Tables
from toolcrib.sources.workbooks import HASH, decode_for_versions, read_workbook_files


def _read_submissions(
    tables: Tables, workbook: Location | None, *form_values: str | None
) -> DataFrame:
    """Read all incoming files, or a single ``workbook`` with its form values added as columns."""
    if (workbook is None) != (form_values == (None,) * len(form_values)):
        raise InvalidOptionError(
            "a single submission needs a workbook and its family, code and name"
        )
    files = read_workbook_files(tables, workbook)
    form_columns = {
        name: F.lit(value).cast("string")
        for name, value in zip(registration.FORM_FIELDS, form_values)
    }
    return files if workbook is None else files.withColumns(form_columns)


def register_versions(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    workbook: Location | None = None,
    product_family: str | None = None,
    version_code: str | None = None,
    version_name: str | None = None,
) -> DataFrame:
    """Add submitted price books to the version registry, each with a new ID and its file hash.

    Takes one ``workbook`` with its family, code and name, or every incoming file submitted with those fields.
    Submissions with a missing field, an overlong field or an existing code are rejected, so rerunning on the output
    is idempotent. Writes the updated ``pricebook_versions``.
    """
    tables = Tables(spark, source)
    registry = tables.read("pricebook_versions")
    files = _read_submissions(
        tables, workbook, product_family, version_code, version_name
    )
    submissions = registration.validate_submissions(files, registry)
    updated_registry = registry.unionByName(
        registration.build_new_versions(submissions)
    )
    open_output(spark, output, "register_versions").publish(
        "pricebook_versions", updated_registry
    )
    return submissions.drop("workbook_path")


def land_workbooks(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    workbooks: Location | None = None,
) -> DataFrame:
    """Decode Excel files into ``sheet_rows``, the input of the workbook jobs.

    Each version uses the latest file matching its workbook name, provided the entire file is readable. Also writes
    ``pricebook_versions`` with the hashes of the landed files, which the loader logs, and ``unlanded_files``, a JSON
    report of the skipped files and the reason for each.
    """
    tables = Tables(spark, source)
    files = read_workbook_files(tables, workbooks)
    registry = tables.read("pricebook_versions")
    version_files = registration.get_latest_version_files(files, registry)
    decoded = decode_for_versions(files, version_files)
    landed_hashes = version_files.join(decoded.problems, "file_id", "left_anti").select(
        VERSION_ID, HASH
    )
    with open_output(spark, output, "land_workbooks").draft() as draft:
        sheet_rows, *_ = run_concurrently(
            spark,
            lambda: draft.write("sheet_rows", decoded.sheet_rows),
            lambda: draft.write(
                "pricebook_versions",
                runs.with_hashes(registry, landed_hashes, VERSION_ID),
            ),
            lambda: draft.write(
                "unlanded_files",
                registration.unlanded_files(files, version_files, decoded.problems),
                "json",
            ),
        )
    return sheet_rows


def onboard_pricebooks(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    workbook: Location | None = None,
    product_family: str | None = None,
    version_code: str | None = None,
    version_name: str | None = None,
    search_text_version: str = SEARCH_TEXT_VERSION,
    dry_run: bool = False,
) -> DataFrame:
    """Register, decode, load and activate submitted price books, and return the status of each submission.

    Accepts the same submissions as ``register_versions``. Valid submissions are added atomically to the catalog at
    ``output``, which is initialized from ``source``, and the newest in each family becomes the active version. Rejected
    submissions are recorded only as a status in the JSON ``onboarding_report``. A ``dry_run`` writes only that report,
    with hashes and prepared counts but no IDs.
    """
    target = open_output(spark, output, "catalog")
    base_catalog = runs.catalog_with_run_table(
        Tables(spark, target.location if "pricebook_items" in target else source)
    )
    files = _read_submissions(
        Tables(spark, source), workbook, product_family, version_code, version_name
    )
    submissions = registration.validate_submissions(files, base_catalog.versions)
    new_versions = registration.build_new_versions(submissions)
    decoded = decode_for_versions(
        files, submissions.filter(F.col("outcome") == registration.REGISTERED)
    )
    sheet_rows = materialize(decoded.sheet_rows, "sheet-rows")
    validation = guards.validate_records(
        build_record_table(sheet_rows, sheet_rows, new_versions), new_versions
    )

    with target.draft() as draft:
        if dry_run:
            counts, success_status = (
                loader.with_zero_inserted_counts(
                    rows.compute_load_counts(validation.accepted)
                ),
                runs.DRY_RUN_COMPLETED,
            )
        else:
            max_ids, _ = run_concurrently(
                spark,
                lambda: loader.get_max_ids(base_catalog),
                lambda: loader.copy_catalog(draft, base_catalog),
            )
            options = loader.LoadOptions(search_text_version)
            counts, success_status = (
                loader.write_incremental_load(
                    draft, validation, options, base_catalog, max_ids, activate=True
                ),
                runs.SUCCESS,
            )
        version_results = get_workbook_statuses(
            sheet_rows, validation.verdicts, success_status
        ).join(counts, VERSION_ID, "left")
        status_sql = f"""CASE WHEN outcome <> '{registration.REGISTERED}' THEN outcome
                          WHEN problem IS NOT NULL THEN 'unreadable' ELSE coalesce(status, 'no_data_sheet') END"""
        file_results = submissions.select("file_id", VERSION_ID).join(
            version_results, VERSION_ID
        )
        report = (
            submissions.drop(VERSION_ID)
            .join(file_results, "file_id", "left")
            .join(decoded.problems, "file_id", "left")
            .withColumns(
                {
                    "status": F.expr(status_sql),
                    VERSION_ID: F.expr(f"nvl2(ingestion_run_id, {VERSION_ID}, NULL)"),
                }
            )
        )
        report = draft.write("onboarding_report", report.drop("outcome"), "json")

    version_active_flags = (
        new_versions if dry_run else target.read("pricebook_versions")
    ).select(VERSION_ID, "is_active")
    file_active_flags = (
        report.select("file_id", VERSION_ID)
        .join(version_active_flags, VERSION_ID)
        .drop(VERSION_ID)
    )
    return report.join(file_active_flags, "file_id", "left").select(
        "file_id",
        "status",
        HASH,
        VERSION_ID,
        "ingestion_run_id",
        "is_active",
        *loader.INSERTED_COUNTS,
    )
