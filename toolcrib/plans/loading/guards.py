"""Validation checks for the loader. A single invalid record causes its entire version to be rejected."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.model.rules import SOURCE_ROW
from toolcrib.model.schemas import VERSION_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.numbering import shift_to_span_offset, get_span_id
from toolcrib.plans.loading.prepared import ALL_COLUMNS, GUARD_COLUMNS, prepare_records
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.scratch import materialize


def summarize_faults(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the number of affected records and the first record ID for each version and fault."""
    prepared = materialize(
        prepare_records(records).selectExpr(*GUARD_COLUMNS), "inspected-records"
    )
    record_faults = prepared.select(
        VERSION_ID, "record_id", F.explode("faults").alias("finding")
    )
    unregistered = skew_join(prepared, registry, VERSION_ID, "left_anti")
    source_row_counts = prepared.groupBy(*SOURCE_ROW).agg(
        F.expr("min(record_id) AS owner_id"), F.expr("count(*) AS claims")
    )
    duplicates = skew_join(
        prepared, source_row_counts.filter("claims > 1"), SOURCE_ROW
    ).filter("record_id > owner_id")
    return (
        record_faults.union(
            unregistered.selectExpr(VERSION_ID, "record_id", "'unknown_version'")
        )
        .union(duplicates.selectExpr(VERSION_ID, "record_id", "'duplicate_source_row'"))
        .groupBy(VERSION_ID, "finding")
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("min(record_id) AS first_record_id"),
        )
    )


def _validate_versions(prepared: DataFrame, registry: DataFrame) -> DataFrame:
    """Accept or reject each version using the same checks as ``summarize_faults``.

    One pass is enough because invalid records need not be identified. Duplicate source rows in a sheet are detected
    with bitmasks, so each task shuffles only one row per span of row numbers.
    """
    *sheet_cols, row_col = SOURCE_ROW
    distinct_row_count = F.bit_count(F.bit_or(shift_to_span_offset(row_col))).alias(
        "claimed"
    )
    return (
        prepared.groupBy(*sheet_cols, get_span_id(row_col))
        .agg(
            F.expr("count(*) AS claims"),
            distinct_row_count,
            F.expr("max(size(faults)) AS faults"),
        )
        .groupBy(VERSION_ID)
        .agg(
            F.expr("sum(claims) AS record_count"),
            F.expr("bool_and(claims = claimed AND faults = 0) AS is_sound"),
        )
        .join(
            registry.selectExpr(VERSION_ID, "true AS is_registered"), VERSION_ID, "left"
        )
        .selectExpr(
            VERSION_ID,
            "record_count",
            "is_sound AND is_registered IS NOT NULL AS is_accepted",
        )
    )


class Intake(NamedTuple):
    """The version registry, each version's ``record_count`` and validation result, and the prepared rows to load."""

    registry: DataFrame
    verdicts: DataFrame
    accepted: DataFrame

    def not_yet_in(self, catalog: Catalog) -> "Intake":
        """Return a copy whose accepted rows exclude versions that already have items in ``catalog``."""
        loaded = (
            catalog.items.select(VERSION_ID)
            .distinct()
            .join(self.verdicts, VERSION_ID, "left_semi")
        )
        return self._replace(
            accepted=skew_join(
                self.accepted, materialize(loaded, "loaded"), VERSION_ID, "left_anti"
            )
        )


def validate_records(
    records: DataFrame, registry: DataFrame, columns: Sequence[str] = ALL_COLUMNS
) -> Intake:
    """Read the records once, keeping the prepared ``columns``, and filter out versions that fail validation."""
    prepared = materialize(
        prepare_records(records).selectExpr(*GUARD_COLUMNS, *columns),
        "prepared-records",
    )
    results = materialize(_validate_versions(prepared, registry), "verdicts")
    return Intake(
        registry,
        results,
        skew_join(prepared, results.filter("NOT is_accepted"), VERSION_ID, "left_anti"),
    )
