"""Evaluate retrieval against the golden set: request lines that an expert has labeled with the correct part."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.numbers import (
    all_numbers_grounded,
    normalize_number,
    normalize_numbers,
)
from toolcrib.functions.text import is_blank, string_array
from toolcrib.model.schemas import ITEM_ID
from toolcrib.operators.joins import skew_join
from toolcrib.plans.matching.evidence import METHODS, RetrievalResult

COMBINED = "combined"

# Metric name -> rank cutoff k (inclusive) for a hit.
HIT_RATES = {"accuracy_at_1": 1, "recall_at_3": 3, "recall_at_5": 5}


def get_golden_lines(distinct_lines: DataFrame) -> DataFrame:
    """Return the labeled lines, with the normalized expected part number in ``expected``."""
    labeled_lines = distinct_lines.filter(~is_blank("expected_part_number"))
    return labeled_lines.withColumn(
        "expected", normalize_number("expected_part_number")
    )


def _build_rank_metrics() -> list[Column]:
    """Build hit rate and MRR aggregates over one row per line, where a null ``rank`` is a miss."""
    hit_rates = [
        F.expr(f"avg(IF(rank <= {k}, 1D, 0D)) AS {name}")
        for name, k in HIT_RATES.items()
    ]
    return [*hit_rates, F.expr("avg(coalesce(1D / rank, 0D)) AS mean_reciprocal_rank")]


def compute_logged_metrics(distinct_lines: DataFrame) -> DataFrame:
    """Score the service's logged proposals by retrieval version and difficulty, with a total per version."""
    scored_lines = get_golden_lines(distinct_lines).select(
        "retrieval_version",
        F.expr("coalesce(difficulty, 'unrated') AS difficulty"),
        F.nullif(
            F.array_position(normalize_numbers("proposed_numbers"), F.col("expected")),
            F.lit(0),
        ).alias("rank"),
        all_numbers_grounded("proposed_numbers", "retrieved_numbers")
        .cast("double")
        .alias("invents_nothing"),
    )
    grouping_sets = [["retrieval_version", "difficulty"], ["retrieval_version"]]
    return (
        scored_lines.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.expr("grouping(difficulty) = 1 AS is_total"),
            F.expr("count(*) AS line_count"),
            *_build_rank_metrics(),
            F.expr("avg(invents_nothing) AS no_invention_rate"),
        )
        .fillna({"difficulty": "all"})
    )


def _filter_results_for_metrics(
    results: DataFrame, golden_lines: DataFrame, part_numbers: DataFrame
) -> DataFrame:
    """Keep the results that can affect a metric and add their line's ``expected`` part number.

    A method's top result is needed to count the line as answered. Other results matter only if the item has the
    expected part number, so its ID must be the min or max ID for that number or, with more than two items, fall
    between them. This range filter needs only one row per part number, however many items share it.
    """
    id_ranges = part_numbers.groupBy(
        F.col("part_number_normalized").alias("expected")
    ).agg(
        F.min(ITEM_ID).alias("lowest_id"),
        F.max(ITEM_ID).alias("highest_id"),
        F.expr("count(*) > 2 AS has_more"),
    )
    line_ranges = skew_join(
        golden_lines.select("line_id", "expected"),
        id_ranges.hint("merge"),
        "expected",
        "left",
    )
    in_id_range = f"{ITEM_ID} IN (lowest_id, highest_id) OR has_more AND {ITEM_ID} BETWEEN lowest_id AND highest_id"
    filtered_results = results.join(line_ranges.hint("merge"), "line_id").filter(
        f"method_rank = 1 OR {in_id_range}"
    )
    return filtered_results.select(*results.columns, "expected")


def compute_method_metrics(
    golden_lines: DataFrame, retrieval: RetrievalResult
) -> DataFrame:
    """Compute rank metrics for each retrieval method and for the combined ranking."""
    method_column = F.explode(string_array([*METHODS, COMBINED])).alias(
        "retrieval_method"
    )
    results = retrieval.evidence.select(
        "line_id", ITEM_ID, "retrieval_method", "method_rank"
    ).union(
        retrieval.ranking(with_part=False).select(
            "line_id", ITEM_ID, F.lit(COMBINED), "result_rank"
        )
    )
    part_numbers = retrieval.candidates.select(ITEM_ID, "part_number_normalized")
    line_ranks = (
        skew_join(
            _filter_results_for_metrics(results, golden_lines, part_numbers),
            part_numbers.hint("merge"),
            ITEM_ID,
        )
        .filter("method_rank = 1 OR part_number_normalized = expected")
        .groupBy("line_id", "retrieval_method")
        .agg(
            F.expr(
                "min(IF(part_number_normalized = expected, method_rank, NULL)) AS rank"
            ),
            F.expr("count(*) AS results"),
        )
    )
    metrics = (
        golden_lines.select("line_id", method_column)
        .join(line_ranks, ["line_id", "retrieval_method"], "left")
        .groupBy("retrieval_method")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(results) AS answered_count"),
            *_build_rank_metrics(),
        )
    )
    all_methods = golden_lines.sparkSession.range(1, numPartitions=1).select(
        method_column
    )
    return all_methods.join(metrics, "retrieval_method", "left").fillna(
        {"line_count": 0, "answered_count": 0}
    )
