"""Entry points for catalog validation jobs."""

from collections.abc import Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.errors import DataQualityError
from toolcrib.functions.clock import utc_now
from toolcrib.model import rules
from toolcrib.model.schemas import (
    CATALOG_TABLES,
    CURATED_TABLES,
    SEED_TABLES,
    VERSION_ID,
    get_primary_key,
)
from toolcrib.operators.reshape import union_all
from toolcrib.plans.audit import constraints, post_load
from toolcrib.plans.audit.scorecard import table_scorecard
from toolcrib.plans.loading.runs import catalog_with_run_table
from toolcrib.session import run_concurrently
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.constants import create_local_dataframe, build_seed_tables
from toolcrib.sources.publication import Location, open_output
from toolcrib.sources.tables import Source, Tables


def _make_table_reader(tables: Tables) -> constraints.TableReader:
    """Return a catalog table reader that builds missing seed tables from code and a missing run table from versions."""
    catalog = catalog_with_run_table(tables)

    @cache
    def read(table: str) -> DataFrame:
        if table in SEED_TABLES and table not in tables:
            return build_seed_tables(tables.spark, utc_now())[table]
        return catalog.read(table)

    return read


def validate_post_load(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    expected_counts: Mapping[str, int] | None = None,
    expected_workbook: str | None = None,
    allowed_statuses: Sequence[str] = post_load.ALLOWED_STATUSES,
    strict: bool = False,
) -> DataFrame:
    """Validate each loaded version against its run log and the catalog rules, returning one row per check.

    Writes ``post_load_report`` as JSON, and ``post_load_catalog_checks`` if seed tables exist.
    ``expected_counts`` overrides expected values by check name. With ``strict``, any failed check
    raises ``DataQualityError`` after the report is written.
    """
    expectations = post_load.Expectations(
        expected_counts or {}, allowed_statuses, expected_workbook
    )
    validation = post_load.validate(Tables(spark, source), expectations)
    target = open_output(spark, output, "validate_post_load")
    validation.publish(target)
    if strict and (failure_count := validation.failure_count()):
        raise DataQualityError(
            f"{failure_count} checks failed; see post_load_report at {target.location}"
        )
    return validation.version_checks().drop("expected")


def traceability_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the individual items that fail post-load checks, so that they can be repaired."""
    return post_load.find_item_violations(Catalog(Tables(spark, source).read))


def violations_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls in each required column of the curated tables."""
    return constraints.count_nulls(Tables(spark, source).read, CURATED_TABLES)


def violations_length(spark: SparkSession, source: Source) -> DataFrame:
    """Count the strings in the curated tables that exceed the catalog's column length limits."""
    return constraints.count_length_violations(
        Tables(spark, source).read, CURATED_TABLES
    )


def violations_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate ids and contexts in the curated tables, and product families with multiple active versions."""
    read = _make_table_reader(Tables(spark, source))
    return union_all(
        constraints.find_duplicate_groups(read(rule.table), rule)
        for rule in rules.CURATED_UNIQUE_RULES
    )


def violations_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign key values that reference a nonexistent version, section, part, item or definition."""
    tables = Tables(spark, source)
    foreign_keys = [
        key
        for key in rules.FOREIGN_KEYS
        if key.table != "ingestion_runs" or key.table in tables
    ]
    return constraints.find_foreign_key_violations(
        _make_table_reader(tables), foreign_keys
    )


def violations_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find self-referencing links, unknown confidence levels and run statuses, and aliases without a target.

    An ingestion run is reported under the id of its version.
    """
    tables = Tables(spark, source)
    inputs = {
        table: (tables.read(table), get_primary_key(table))
        for table in ("part_relationships", "item_aliases")
    }
    runs = tables.read("pricebook_versions").select(
        VERSION_ID, F.inline("ingestion_runs")
    )
    inputs["ingestion_runs"] = (runs, VERSION_ID)
    return union_all(
        constraints.count_check_violations(
            df, key, [check for check in rules.CHECKS if check.table == table]
        )
        for table, (df, key) in inputs.items()
    )


def catalog_rule_scorecard(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate every catalog table against its schema rules, returning one row per rule, including those that pass.

    Covers what a database would enforce on insert: column types and not-null, length, unique, foreign key and check
    constraints. Writes ``catalog_rule_scorecard`` as JSON. With ``strict``, any violation raises ``DataQualityError``.
    """
    tables = Tables(spark, source)
    read = _make_table_reader(tables)
    table_names = [
        table
        for table in CATALOG_TABLES
        if table not in CURATED_TABLES or table in tables
    ]
    table_results = run_concurrently(
        spark, *[partial(table_scorecard, tables, read, table) for table in table_names]
    )
    rows = [
        (*row, row[-1] == 0) for table_result in table_results for row in table_result
    ]
    schema = "table_name string, kind string, rule string, violation_count bigint, passed boolean"
    target = open_output(spark, output, "catalog_rule_scorecard")
    scorecard = target.publish(
        "catalog_rule_scorecard",
        create_local_dataframe(spark, rows, schema).coalesce(1),
        "json",
    )
    if strict and (failure_count := sum(not row[-1] for row in rows)):
        raise DataQualityError(
            f"{failure_count} rules are broken; see catalog_rule_scorecard at {target.location}"
        )
    return scorecard
