"""Upsert part numbers into the part table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.clock import utc_now
from toolcrib.operators.numbering import add_sequential_ids, highest_id
from toolcrib.plans.loading.rows import deduplicate_parts
from toolcrib.sources.scratch import materialize


def merge_part_records(existing_parts: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the part numbers in ``records`` and return the part table with the ``action`` taken on each part.

    Existing parts keep their ID and spelling. New parts get the next sequential IDs in order of first appearance.
    """
    incoming = materialize(deduplicate_parts(records), "incoming-parts")
    retained_parts = (
        existing_parts.join(
            incoming.select("part_number_normalized", "incoming_count"),
            "part_number_normalized",
            "left",
        )
        .withColumn("action", F.expr("IF(incoming_count IS NULL, 'kept', 'matched')"))
        .fillna({"incoming_count": 0})
    )
    new_parts = incoming.join(existing_parts, "part_number_normalized", "left_anti")
    inserted_parts = add_sequential_ids(
        new_parts, "first_record_id", "part_id", highest_id(existing_parts, "part_id")
    )
    inserted_parts = inserted_parts.withColumns(
        {"action": F.lit("inserted"), "created_at": utc_now()}
    )
    return retained_parts.unionByName(inserted_parts.select(retained_parts.columns))
