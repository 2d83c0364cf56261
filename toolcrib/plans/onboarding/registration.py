"""Validate and register price book submissions, and select the source file for each version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.clock import utc_now
from toolcrib.functions.text import is_blank
from toolcrib.model.rules import MAX_LENGTHS
from toolcrib.model.schemas import VERSION_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.numbering import highest_id, add_group_row_numbers
from toolcrib.operators.ranking import first_row_per_group
from toolcrib.operators.reshape import conform_to_schema
from toolcrib.plans.loading.loader import VERSION_NAMES
from toolcrib.sources.scratch import materialize
from toolcrib.sources.workbooks import HASH, NAME

FORM_FIELDS = ("product_family", "version_code", "version_name")
REGISTERED = "registered"


def _latest_first_order() -> list[Column]:
    return [F.desc("received_at"), F.desc("file_id")]


def validate_submissions(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Assign an ``outcome`` to each file submitted with form values, and the next version ID to each registered one.

    If several valid submissions share a version code, only the latest is registered.
    """
    submissions = files.filter(F.coalesce(*FORM_FIELDS).isNotNull())
    submissions = materialize(
        submissions.select(
            "file_id", "workbook_path", "received_at", *VERSION_NAMES, HASH
        ),
        "forms",
    )
    max_lengths = MAX_LENGTHS["pricebook_versions"]
    rejection_reason = (
        F.when(F.greatest(*map(is_blank, VERSION_NAMES)), "incomplete")
        .when(
            F.greatest(*[F.length(name) > max_lengths[name] for name in VERSION_NAMES]),
            "too_long",
        )
        .when(F.col("is_taken"), "code_taken")
    )
    existing_codes = registry.selectExpr("version_code", "true AS is_taken").distinct()
    validated = skew_join(
        submissions, existing_codes, "version_code", "left"
    ).withColumn("fault", rejection_reason)
    latest_valid = materialize(
        first_row_per_group(
            validated.filter("fault IS NULL"), ["version_code"], _latest_first_order()
        ),
        "new-codes",
    )
    received_minute = F.expr(
        "timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01 00:00:00', received_at)"
    )
    accepted_files = latest_valid.selectExpr("file_id", "received_at", "0 AS register")
    numbered_files = add_group_row_numbers(
        accepted_files,
        "register",
        received_minute,
        ["received_at", "file_id"],
        "position",
    )
    version_ids = numbered_files.select(
        "file_id",
        (F.col("position") + highest_id(registry, VERSION_ID)).alias(VERSION_ID),
    )
    outcome = F.expr(
        f"coalesce(fault, IF({VERSION_ID} IS NULL, 'superseded', '{REGISTERED}')) AS outcome"
    )
    results = validated.join(version_ids, "file_id", "left")
    return materialize(
        results.select(
            "file_id", outcome, VERSION_ID, *VERSION_NAMES, HASH, "workbook_path"
        ),
        "judged",
    )


def build_new_versions(submissions: DataFrame) -> DataFrame:
    """Build registry rows for registered submissions. New versions are inactive and have no runs until loaded."""
    registered = submissions.filter(F.col("outcome") == REGISTERED)
    return conform_to_schema(
        registered.withColumns({"is_active": F.lit(False), "created_at": utc_now()}),
        "pricebook_versions",
    )


def get_latest_version_files(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the ID, path and hash of the latest file matching each version's workbook name, where one exists."""
    latest_files = first_row_per_group(
        files.select("file_id", "workbook_path", "received_at", NAME, HASH),
        [NAME],
        _latest_first_order(),
    )
    return materialize(
        skew_join(registry.select(VERSION_ID, NAME), latest_files, NAME),
        "version-files",
    )


def unlanded_files(
    files: DataFrame, version_files: DataFrame, decode_errors: DataFrame
) -> DataFrame:
    """Return files not loaded for any version, with the ``reason`` and, for unreadable files, the ``problem``."""
    selected_files = version_files.selectExpr(NAME, "file_id AS chosen_id").distinct()
    reason_sql = """CASE WHEN chosen_id IS NULL THEN 'no_version' WHEN chosen_id <> file_id THEN 'superseded'
                     WHEN problem IS NOT NULL THEN 'unreadable' END AS reason"""
    joined_files = skew_join(
        files.select("file_id", "workbook_path", NAME), selected_files, NAME, "left"
    )
    files_with_reason = joined_files.join(decode_errors, "file_id", "left").selectExpr(
        "file_id", "workbook_path", reason_sql, "problem"
    )
    return files_with_reason.filter("reason IS NOT NULL")
