"""End-to-end ingestion from landed workbooks to a published, validated catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.model.fields import DATA_SHEET, SEARCH_TEXT_VERSION
from toolcrib.model.schemas import VERSION_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.reshape import union_all
from toolcrib.plans.audit import post_load
from toolcrib.plans.loading import guards, loader, runs
from toolcrib.plans.loading.guards import Intake
from toolcrib.plans.quality.reports import build_quality_documents
from toolcrib.plans.workbooks.records import build_record_table
from toolcrib.session import run_concurrently
from toolcrib.sources.publication import Draft, Location, open_output
from toolcrib.sources.tables import Source, Tables

INGESTED = "ingested_content"


def _compute_content_digest(intake: Intake, options: loader.LoadOptions) -> str:
    """Hash the inputs that determine a load's output: the accepted records, their versions and the options."""
    versions = intake.registry.join(
        intake.verdicts.filter("is_accepted"), VERSION_ID, "left_semi"
    )
    json_dfs = [
        df.selectExpr("to_json(struct(*)) AS row")
        for df in (intake.accepted.drop("record_id"), versions)
    ]
    count, hash_sum = (
        union_all(json_dfs)
        .agg(F.count("*"), F.sum(F.xxhash64("row").cast("decimal(38, 0)")))
        .first()
    )
    return f"{count}:{hash_sum}:{options.search_text_version}"


def _compute_idempotency_key(draft: Draft, digest: str) -> str:
    """Combine the digest with the catalog's latest run folder, so any later load invalidates the key."""
    return f"{digest}:{draft.tables['ingestion_runs'].folders[-1] if 'ingestion_runs' in draft.tables else ''}"


def _load_workbooks(
    draft: Draft, records: DataFrame, registry: DataFrame, options: loader.LoadOptions
) -> Intake:
    """Load accepted workbooks unless identical content is already loaded, and quarantine rejected ones."""
    intake = guards.validate_records(records, registry)

    def load_accepted() -> None:
        digest = _compute_content_digest(intake, options)
        if draft.progress.get(INGESTED) != _compute_idempotency_key(draft, digest):
            loader.require_empty(draft.target)
            loader.write_initial_load(draft, intake, options)
            draft.progress[INGESTED] = _compute_idempotency_key(draft, digest)

    def quarantine_rejected() -> None:
        rejected = skew_join(
            records, intake.verdicts.filter("NOT is_accepted"), VERSION_ID, "left_semi"
        )
        draft.write(
            "load_guard_findings",
            guards.summarize_faults(draft.write("refused_records", rejected), registry),
        )

    run_concurrently(records.sparkSession, load_accepted, quarantine_rejected)
    return intake


def get_workbook_statuses(
    sheet_rows: DataFrame,
    validation_results: DataFrame,
    accepted_status: str = runs.SUCCESS,
) -> DataFrame:
    """Return each workbook's ``record_count`` and ``status``, using ``accepted_status`` if it passed validation."""
    workbooks = sheet_rows.groupBy(VERSION_ID).agg(
        F.bool_or(F.col("sheet_name") == DATA_SHEET).alias("has_data")
    )
    return workbooks.join(validation_results, VERSION_ID, "left").selectExpr(
        VERSION_ID,
        f"""CASE WHEN NOT has_data THEN 'no_data_sheet' WHEN record_count IS NULL THEN 'empty'
                 WHEN NOT is_accepted THEN 'refused' ELSE '{accepted_status}' END AS status""",
        "coalesce(record_count, 0) AS record_count",
    )


def _build_ingest_report(
    sheet_rows: DataFrame, validation_results: DataFrame, metrics: DataFrame
) -> DataFrame:
    statuses = get_workbook_statuses(sheet_rows, validation_results)
    return statuses.join(metrics, VERSION_ID, "left").selectExpr(
        *statuses.columns,
        "pricebook_sections_count AS section_count",
        "parts_count AS part_count",
        "valid_candidate_count",
        "item_attributes_count AS attribute_row_count",
        "item_search_index_count AS search_row_count",
    )


def ingest_workbooks(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    workbooks: Location | None = None,
    search_text_version: str = SEARCH_TEXT_VERSION,
) -> DataFrame:
    """Ingest landed workbooks into a published, validated catalog and return each workbook's status.

    Atomically publishes the catalog, ``item_records``, ``item_quality_report``, ``refused_records`` and
    ``load_guard_findings`` to ``output``, then validates the published tables and adds ``post_load_report``.
    A rerun with the same content and options leaves the catalog unchanged; any other rerun is rejected.
    """
    tables = Tables(spark, source)
    sheet_rows = tables.read("sheet_rows")
    registry = tables.read("pricebook_versions")
    target = open_output(spark, output, "catalog")
    options = loader.LoadOptions(search_text_version, workbooks)

    with target.draft() as draft:
        records = draft.write(
            "item_records",
            build_record_table(
                sheet_rows, tables.read_distinct("sheet_rows"), registry
            ),
        )
        intake, _ = run_concurrently(
            spark,
            lambda: _load_workbooks(draft, records, registry, options),
            lambda: draft.write(
                "item_quality_report", build_quality_documents(records), "json"
            ),
        )

    validation = post_load.validate(Tables(spark, target.location))
    validation.publish(target)
    return _build_ingest_report(sheet_rows, intake.verdicts, validation.metrics)
