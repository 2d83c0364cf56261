"""Post-load reconciliation of each catalog version against its ingestion run log."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcrib.errors import InvalidOptionError
from toolcrib.model.fields import ATTRIBUTE_DEFINITIONS, RELATIONSHIP_TYPES
from toolcrib.model.schemas import ITEM_ID, VERSION_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.reshape import union_all
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.publication import Publication
from toolcrib.sources.scratch import materialize
from toolcrib.sources.tables import Tables

MISSING_SOURCE_CONDITION = "trim(source_workbook) = '' OR trim(source_sheet) = ''"
ALLOWED_STATUSES = ("succeeded", "success")

# Version-level checks: metrics that must be positive, match a count in the run log, or equal a constant.
POSITIVE_COUNT_CHECKS = (
    "pricebook_sections_count",
    "parts_count",
    "item_attributes_count",
)
RUN_LOG_CHECKS = {
    "pricebook_items_count": "output_row_count",
    "valid_candidate_count": "valid_candidate_count",
    "invalid_candidate_count": "invalid_candidate_count",
    "item_search_index_count": "valid_candidate_count",
}
FIXED_VALUE_CHECKS = {
    "invalid_rows_in_search_index_count": 0,
    "missing_traceability_count": 0,
    "source_workbook_mismatch_count": 0,
    "ingestion_runs_count": 1,
    "active_pricebook_version_count": 1,
    "ingestion_run_summary_match_count": 1,
    "ingestion_statuses_allowed": 0,
}
VERSION_CHECKS = (*POSITIVE_COUNT_CHECKS, *RUN_LOG_CHECKS, *FIXED_VALUE_CHECKS)

# Catalog-level checks: the table to count and its default expected row count, if any.
CATALOG_CHECKS = {
    "pricebook_versions_count": ("pricebook_versions", None),
    "attribute_seed_count": ("attribute_definitions", len(ATTRIBUTE_DEFINITIONS)),
    "relationship_type_seed_count": (
        "relationship_type_definitions",
        len(RELATIONSHIP_TYPES),
    ),
}


@dataclass(frozen=True)
class Expectations:
    """Overrides for the default expectations: counts by check name, allowed run statuses, and the source workbook."""

    counts: Mapping[str, int] = field(default_factory=dict)
    allowed_statuses: Sequence[str] = ALLOWED_STATUSES
    source_workbook: str | None = None

    def __post_init__(self) -> None:
        unknown_checks = sorted(set(self.counts) - {*VERSION_CHECKS, *CATALOG_CHECKS})
        if unknown_checks:
            raise InvalidOptionError(f"no such checks: {', '.join(unknown_checks)}")


def _count_rows_per_item(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy(ITEM_ID).agg(F.count("*").alias(count_column))


def _compute_item_metrics(catalog: Catalog, expected_workbook: str | None) -> DataFrame:
    workbook = (
        F.col("source_workbook_name")
        if expected_workbook is None
        else F.lit(expected_workbook)
    )
    items = catalog.items.join(
        _count_rows_per_item(catalog.attributes, "attribute_rows"), ITEM_ID, "left"
    )
    items = items.join(
        _count_rows_per_item(catalog.search_index, "index_rows"), ITEM_ID, "left"
    )
    items = skew_join(
        items,
        catalog.versions.select(VERSION_ID, workbook.alias("workbook")),
        VERSION_ID,
    )
    return items.groupBy(VERSION_ID).agg(
        F.expr("count(DISTINCT part_id) AS parts_count"),
        F.expr("count(*) AS pricebook_items_count"),
        F.expr("count_if(is_valid_candidate) AS valid_candidate_count"),
        F.expr("count_if(NOT is_valid_candidate) AS invalid_candidate_count"),
        F.expr("coalesce(sum(attribute_rows), 0) AS item_attributes_count"),
        F.expr("coalesce(sum(index_rows), 0) AS item_search_index_count"),
        F.expr(
            "coalesce(sum(IF(is_valid_candidate, 0, index_rows)), 0) AS invalid_rows_in_search_index_count"
        ),
        F.expr(f"count_if({MISSING_SOURCE_CONDITION}) AS missing_traceability_count"),
        F.expr(
            "count_if(source_workbook <> workbook) AS source_workbook_mismatch_count"
        ),
    )


def compute_version_metrics(catalog: Catalog, expectations: Expectations) -> DataFrame:
    """Return one row per version that has items, with a metric for each check, its run statuses and its logged run."""
    section_counts = catalog.sections.groupBy(VERSION_ID).agg(
        F.expr("count(*) AS pricebook_sections_count")
    )
    active_counts = catalog.versions.groupBy("product_family").agg(
        F.expr("count_if(is_active) AS active_pricebook_version_count")
    )
    versions = catalog.versions.selectExpr(
        VERSION_ID, "product_family", "coalesce(ingestion_runs, array()) AS runs"
    )
    valid_statuses = F.filter(
        "runs.status", lambda status: status.isin(list(expectations.allowed_statuses))
    )
    run_columns = {
        "ingestion_runs_count": F.size("runs"),
        "ingestion_statuses_allowed": F.size("runs") - F.size(valid_statuses),
        "ingestion_run_summary_match_count": F.expr(
            """size(filter(runs, run -> run.input_row_count = pricebook_items_count
                AND run.output_row_count = pricebook_items_count
                AND run.valid_candidate_count = valid_candidate_count
                AND run.invalid_candidate_count = invalid_candidate_count))"""
        ),
        "ingestion_statuses": F.expr("sort_array(array_distinct(runs.status))"),
        "logged": F.expr("get(filter(runs, run -> run.status = 'success'), 0)"),
    }
    return (
        _compute_item_metrics(catalog, expectations.source_workbook)
        .join(skew_join(versions, active_counts, "product_family"), VERSION_ID)
        .join(section_counts, VERSION_ID, "left")
        .fillna({"pricebook_sections_count": 0})
        .withColumns(run_columns)
        .drop("runs")
    )


def _build_version_check(name: str, expectations: Expectations) -> Column:
    if name in expectations.counts:
        operator = "="
        expected = int(expectations.counts[name])
    elif name in POSITIVE_COUNT_CHECKS:
        operator, expected = ">", 0
    else:
        operator = "="
        expected = (
            f"logged.{RUN_LOG_CHECKS[name]}"
            if name in RUN_LOG_CHECKS
            else FIXED_VALUE_CHECKS[name]
        )
    has_runs_clause = (
        " AND ingestion_runs_count > 0" if name == "ingestion_statuses_allowed" else ""
    )
    return F.expr(
        f"""struct('{name}' AS check_name, '{operator} ' || {expected} AS expected, CAST({name} AS BIGINT) AS actual,
            coalesce({name} {operator} {expected}{has_runs_clause}, false) AS passed)"""
    )


def _build_catalog_checks(
    tables: Tables, expectations: Expectations
) -> DataFrame | None:
    checks = [
        tables.read(table).selectExpr(
            f"'{name}' AS check_name",
            f"'= {count}' AS expected",
            "count(*) AS actual",
            f"count(*) = {count} AS passed",
        )
        for name, (table, default_count) in CATALOG_CHECKS.items()
        if (count := expectations.counts.get(name, default_count)) is not None
        and table in tables
    ]
    return union_all(checks) if checks else None


@dataclass(frozen=True)
class ValidationResult:
    """Per-version metrics with a ``checks`` array, plus the catalog-level checks if any apply."""

    metrics: DataFrame
    catalog_checks: DataFrame | None

    def version_checks(self) -> DataFrame:
        return self.metrics.select(VERSION_ID, F.inline("checks"))

    def failure_count(self) -> int:
        check_dfs = [self.version_checks(), self.catalog_checks]
        return sum(
            df.filter("NOT passed").count() for df in check_dfs if df is not None
        )

    def publish(self, target: Publication) -> None:
        """Write one JSON document per version. A version passes only if all its checks pass."""
        report = self.metrics.select(
            VERSION_ID,
            "product_family",
            F.array_min("checks.passed").alias("passed"),
            F.struct(*VERSION_CHECKS, "ingestion_statuses").alias("metrics"),
            "checks",
        )
        with target.draft() as draft:
            draft.write("post_load_report", report, "json")
            if self.catalog_checks is not None:
                draft.write("post_load_catalog_checks", self.catalog_checks, "json")


def validate(
    tables: Tables, expectations: Expectations | None = None
) -> ValidationResult:
    """Compute the catalog metrics once and evaluate them against the expectations."""
    expectations = expectations or Expectations()
    metrics = materialize(
        compute_version_metrics(Catalog(tables.read), expectations), "post-load-metrics"
    )
    checks = F.array(
        *[_build_version_check(name, expectations) for name in VERSION_CHECKS]
    )
    return ValidationResult(
        metrics.withColumn("checks", checks),
        _build_catalog_checks(tables, expectations),
    )


def find_item_violations(catalog: Catalog) -> DataFrame:
    """Return the individual items that fail the traceability and search index checks."""
    conditions = {
        "missing_traceability": MISSING_SOURCE_CONDITION,
        "workbook_mismatch": "source_workbook <> source_workbook_name",
        "unknown_version": "is_active IS NULL",
        "invalid_but_searchable": "NOT is_valid_candidate AND index_rows IS NOT NULL",
        "valid_but_unsearchable": "is_valid_candidate AND index_rows IS NULL",
    }
    findings = F.array_compact(
        F.array(
            *[F.when(F.expr(condition), name) for name, condition in conditions.items()]
        )
    )
    versions = catalog.versions.select(VERSION_ID, "source_workbook_name", "is_active")
    return (
        skew_join(catalog.items, versions, VERSION_ID, "left")
        .join(_count_rows_per_item(catalog.search_index, "index_rows"), ITEM_ID, "left")
        .select(
            ITEM_ID,
            F.explode(findings).alias("finding"),
            VERSION_ID,
            "source_workbook",
            "source_sheet",
            "source_row_number",
        )
    )
