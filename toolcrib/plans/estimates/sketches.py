"""Approximate distinct counts, percentiles and frequent items using mergeable sketches built map-side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.text import clean, is_blank
from toolcrib.model.schemas import VERSION_ID
from toolcrib.session import get_shuffle_partitions

# 2 ** 14 registers give a standard error below 1%.
HLL_PRECISION = 14

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# This many counters give a count error of about 0.02% of all rows, well within the gap between the frequency
# at which a part number must be reported (0.2%) and the frequency below which it must not be (0.1%).
MAX_TRACKED_NUMBERS = 10_000
MIN_REPORTED_SHARE = 0.0015


def _select_part_numbers(records: DataFrame) -> DataFrame:
    non_blank = records.filter(~is_blank("part_number_normalized"))
    return non_blank.select(VERSION_ID, clean("part_number_normalized").alias("number"))


def estimate_distinct_parts(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Count records and estimate distinct part numbers, per family and overall.

    Records are pre-aggregated into sketches before the join with the version table.
    """
    merge_aggs = (
        F.expr("coalesce(sum(record_count), 0) AS record_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    family_sketches = (
        _select_part_numbers(records)
        .groupBy(VERSION_ID)
        .agg(
            F.count("*").alias("record_count"),
            F.hll_sketch_agg("number", HLL_PRECISION).alias("sketch"),
        )
        .join(versions, VERSION_ID)
        .groupBy("product_family", F.lit(False).alias("is_total"))
        .agg(*merge_aggs)
    )
    total = family_sketches.agg(
        F.lit("").alias("product_family"), F.lit(True).alias("is_total"), *merge_aggs
    )
    return family_sketches.union(total).selectExpr(
        "product_family",
        "is_total",
        "record_count",
        "hll_sketch_estimate(sketch) AS distinct_estimate",
    )


def estimate_latency_percentiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Return one row per retrieval version and percentile. Latencies are observed values, not interpolated."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        lines.select("line_id", "retrieval_version", "latency_ms")
        .dropna(subset=["latency_ms"])
        .distinct()
        .groupBy("retrieval_version")
        .agg(
            F.count("*").alias("line_count"),
            F.percentile_approx("latency_ms", quantiles, PERCENTILE_ACCURACY).alias(
                "at"
            ),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "at")).alias(
                "percentile", "latency_ms"
            ),
        )
        .select("retrieval_version", "percentile", "line_count", "latency_ms")
    )


def estimate_frequent_parts(records: DataFrame) -> DataFrame:
    """Return part numbers whose estimated share of records is at least ``MIN_REPORTED_SHARE``.

    Sketches are merged in two stages to avoid a single-task bottleneck.
    """
    max_frequent_parts = int(1 / MIN_REPORTED_SHARE) + 1
    return (
        _select_part_numbers(records)
        .withColumn(
            "shard",
            F.spark_partition_id() % get_shuffle_partitions(records.sparkSession),
        )
        .groupBy("shard")
        .agg(
            F.expr("count(*) AS total_count"),
            F.expr(f"approx_top_k_accumulate(number, {MAX_TRACKED_NUMBERS}) AS sketch"),
        )
        .groupBy(F.lit(True))
        .agg(
            F.expr("sum(total_count) AS total_count"),
            F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_NUMBERS}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * max_frequent_parts}))",
            "total_count",
        )
        .filter(F.col("count") >= F.col("total_count") * MIN_REPORTED_SHARE)
        .selectExpr(
            "item AS part_number_normalized", "count AS count_estimate", "total_count"
        )
    )
