"""Validation, routing and aggregation of incoming item records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.text import is_blank
from toolcrib.model.schemas import VERSION_ID
from toolcrib.plans.loading.prepared import (
    is_valid,
    get_record_faults,
    to_stored_part_number,
)
from toolcrib.sources.publication import Draft
from toolcrib.streaming.upserts import KeyedTable, collect_partition_values

PART_INPUT_COLUMNS = ("record_id", VERSION_ID, "part_number", "part_number_normalized")
COUNT_COLUMNS = ("record_count", "quarantined_count", "valid_count", "invalid_count")
QUALITY_SCHEMA = ", ".join(
    f"{name} bigint" for name in (VERSION_ID, *COUNT_COLUMNS, "last_record_id")
)


def route_and_count(quality: KeyedTable, draft: Draft, batch: DataFrame) -> None:
    """Stage a batch's fault-free records, quarantine the rest, and add both to the per-version counts."""
    checked = batch.withColumn("quarantine_reasons", get_record_faults())
    passes_checks = F.size("quarantine_reasons") == 0
    outputs = {
        "staged_records": checked.filter(passes_checks).drop("quarantine_reasons"),
        "quarantined_records": checked.filter(~passes_checks),
    }
    staged, quarantined = draft.write_all(outputs, append=True).values()
    batch_counts = (
        staged.select(VERSION_ID, "record_id", is_valid().alias("is_valid"))
        .unionByName(
            quarantined.select(VERSION_ID, "record_id"), allowMissingColumns=True
        )
        .groupBy(VERSION_ID)
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("count_if(is_valid IS NULL) AS quarantined_count"),
            F.expr("count_if(is_valid) AS valid_count"),
            F.expr("count_if(NOT is_valid) AS invalid_count"),
            F.expr("max(record_id) AS last_record_id"),
        )
    )
    stored_counts = quality.read(collect_partition_values(batch, quality.partition))
    previous_counts = stored_counts.select(
        VERSION_ID, F.struct(*COUNT_COLUMNS, "last_record_id").alias("earlier")
    )
    totals = batch_counts.join(previous_counts, VERSION_ID, "left").selectExpr(
        VERSION_ID,
        *[f"{name} + coalesce(earlier.{name}, 0) AS {name}" for name in COUNT_COLUMNS],
        "greatest(last_record_id, earlier.last_record_id) AS last_record_id",
    )
    quality.upsert(draft, totals)


def aggregate_part_totals(records: DataFrame) -> DataFrame:
    """Aggregate by normalized part number. The lowest record ID sets the spelling, regardless of arrival order."""
    return (
        records.filter(~is_blank("part_number") & ~is_blank("part_number_normalized"))
        .groupBy(
            to_stored_part_number("part_number_normalized").alias(
                "part_number_normalized"
            )
        )
        .agg(
            F.min_by(to_stored_part_number("part_number"), "record_id").alias(
                "part_number"
            ),
            F.min_by(VERSION_ID, "record_id").alias("first_version_id"),
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
            F.count("*").alias("context_count"),
        )
    )
