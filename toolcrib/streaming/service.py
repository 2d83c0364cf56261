"""Part number lookups and matching service metrics for incoming request lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.numbers import all_numbers_grounded, normalize_number
from toolcrib.model.schemas import ITEM_ID
from toolcrib.session import get_shuffle_partitions

LOOKUP_INPUT_COLUMNS = ("line_id", "part_query")
METRIC_INPUT_COLUMNS = (
    "line_id",
    "retrieval_version",
    "received_at",
    "latency_ms",
    "cost_micros",
    "feedback",
    "proposed_numbers",
    "retrieved_numbers",
)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by ``line_id``, keeping the first line to arrive. Only the ID is kept in state."""
    return lines.dropDuplicates(["line_id"])


def part_lookups(lines: DataFrame) -> DataFrame:
    """Return the normalized part number query for each distinct line that has one."""
    lines_with_query = lines.filter("part_query IS NOT NULL")
    return deduplicate_lines(
        lines_with_query.select(
            "line_id", normalize_number("part_query").alias("normalized_query")
        )
    )


def build_lookup_table(candidates: DataFrame) -> DataFrame:
    """Precompute the match count and best match per normalized part number, so a lookup joins to at most one row."""
    best_match_sql = f"max_by(struct({ITEM_ID} AS best_item_id, part_number), struct(version_created_at, -{ITEM_ID})) AS best"
    return (
        candidates.filter("part_number_normalized <> ''")
        .groupBy(F.col("part_number_normalized").alias("normalized_query"))
        .agg(F.expr("count(*) AS match_count"), F.expr(best_match_sql))
    )


def resolve_lookups(lookups: DataFrame, lookup_table: DataFrame) -> DataFrame:
    """Return each lookup with its status and best match.

    The lookup table is first filtered to the requested part numbers. Matches are then replicated once per salt in
    use, so that the lines for a hot key are spread across all tasks.
    """
    join_keys = ["normalized_query", "salt"]
    salted = lookups.withColumn(
        "salt",
        F.pmod(
            F.xxhash64("line_id"),
            F.lit(get_shuffle_partitions(lookup_table.sparkSession)),
        ),
    )
    matches = lookup_table.join(
        lookups.select("normalized_query").distinct(), "normalized_query", "left_semi"
    )
    salted_matches = (
        salted.select(join_keys).distinct().join(matches, "normalized_query")
    )
    return salted.join(salted_matches, join_keys, "left").selectExpr(
        "line_id",
        "normalized_query",
        "CASE WHEN normalized_query = '' THEN 'blank' WHEN match_count > 0 THEN 'found' ELSE 'not_found' END AS status",
        "coalesce(match_count, 0) AS match_count",
        "best.*",
    )


def aggregate_hourly_metrics(lines: DataFrame) -> DataFrame:
    """Aggregate volume, latency, cost, feedback and grounding per retrieval version and hour. Keeps no request text."""
    line_metrics = lines.select(
        "line_id",
        "retrieval_version",
        "received_at",
        "latency_ms",
        "cost_micros",
        F.expr("IF(feedback IN ('accepted', 'rejected'), 1D, 0D) AS has_feedback"),
        all_numbers_grounded("proposed_numbers", "retrieved_numbers")
        .cast("double")
        .alias("invents_nothing"),
    )
    hourly_metrics = (
        deduplicate_lines(line_metrics)
        .groupBy("retrieval_version", F.window("received_at", "1 hour"))
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("avg(latency_ms) AS mean_latency_ms"),
            F.expr("coalesce(sum(cost_micros), 0) AS cost_micros"),
            F.expr("avg(has_feedback) AS feedback_rate"),
            F.expr("avg(invents_nothing) AS no_invention_rate"),
        )
    )
    return hourly_metrics.selectExpr(
        "retrieval_version", "window.start AS hour_start", *hourly_metrics.columns[2:]
    )
