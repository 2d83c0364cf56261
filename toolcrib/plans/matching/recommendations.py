"""Build and validate recommendations. Part numbers must be retrieved, approved and traceable to a source row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toolcrib.errors import DataQualityError
from toolcrib.functions.numbers import normalize_number, normalize_numbers
from toolcrib.model.schemas import ITEM_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.ranking import first_row_per_group, top_k
from toolcrib.plans.audit.post_load import MISSING_SOURCE_CONDITION

MAX_RECOMMENDATIONS = 5
ACCEPTED = "accepted"

# Item columns shown in the review table.
ITEM_DETAILS = (
    "description",
    "version_name",
    "source_workbook",
    "source_sheet",
    "source_row_number",
    "created_at",
)


def review_table(
    lines: DataFrame,
    ranking: DataFrame,
    candidates: DataFrame,
    limit: int = MAX_RECOMMENDATIONS,
) -> DataFrame:
    """Return the top parts per line, with one traceable item per part. Lines with none get a ``no_match`` row.

    Items are selected using only IDs and ranks; their text columns are joined to the selected rows afterwards.
    """
    traceable = (
        candidates.filter(f"NOT ({MISSING_SOURCE_CONDITION})")
        .drop("part_id", "part_number")
        .hint("merge")
    )
    best_part_rank = F.min("result_rank").over(Window.partitionBy("line_id", "part_id"))
    best_per_part = (
        skew_join(ranking, traceable.select(ITEM_ID), ITEM_ID)
        .repartition("line_id")
        .withColumn("best_of_part", best_part_rank)
        .filter("result_rank = best_of_part")
    )
    top_parts = top_k(
        best_per_part, ["line_id"], ["result_rank"], limit, "recommendation_rank"
    )
    line_parts = lines.select("line_id", "request_id").join(
        top_parts, "line_id", "left"
    )
    return skew_join(
        line_parts,
        first_row_per_group(traceable, [ITEM_ID], ["created_at"]),
        ITEM_ID,
        "left",
    ).selectExpr(
        "line_id",
        "coalesce(recommendation_rank, 0) AS recommendation_rank",
        "request_id",
        "IF(recommendation_rank IS NULL, 'no_match', 'for_review') AS status",
        ITEM_ID,
        "part_number",
        "total_score",
        "description",
        "version_name",
        "source_workbook",
        "source_sheet",
        "source_row_number",
        "created_at AS loaded_at",
    )


def require_retrieved(review: DataFrame, ranking: DataFrame) -> None:
    """Raise ``DataQualityError`` if a recommended part number is not among its line's retrieved candidates."""
    ungrounded_count = (
        review.filter("status = 'for_review'")
        .join(ranking, ["line_id", "part_number"], "left_anti")
        .count()
    )
    if ungrounded_count:
        raise DataQualityError(
            f"{ungrounded_count} recommended numbers were never retrieved for their line"
        )


def validate_proposals(distinct_lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Classify each part number proposed by the matching service as blank, not retrieved, not approved or accepted."""
    proposals = (
        distinct_lines.withColumn("retrieved", normalize_numbers("retrieved_numbers"))
        .select(
            "line_id",
            "retrieved",
            F.posexplode("proposed_numbers").alias("at", "proposed_number"),
        )
        .withColumn("number", normalize_number("proposed_number"))
        .withColumn("was_retrieved", F.array_contains("retrieved", F.col("number")))
    )
    approved_numbers = candidates.selectExpr(
        "part_number_normalized AS number", "true AS is_approved"
    ).distinct()
    return skew_join(proposals, approved_numbers, "number", "left").selectExpr(
        "line_id",
        "at + 1 AS position",
        "proposed_number",
        f"""CASE WHEN number = '' THEN 'blank' WHEN NOT was_retrieved THEN 'not_retrieved'
                 WHEN is_approved THEN '{ACCEPTED}' ELSE 'not_approved' END AS verdict""",
    )
