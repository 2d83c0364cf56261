"""Entry points for the approximate aggregation jobs."""

from pyspark.sql import DataFrame, SparkSession

from toolcrib.plans.estimates import sketches
from toolcrib.sources.tables import Source, Tables


def approx_distinct_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the count of distinct part numbers in staged records, per product family and overall."""
    tables = Tables(spark, source)
    return sketches.estimate_distinct_parts(
        tables.read("item_records"), tables.read("pricebook_versions")
    )


def approx_latency_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and tail latency of each retrieval version."""
    return sketches.estimate_latency_percentiles(
        Tables(spark, source).read("request_lines")
    )


def approx_frequent_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the most frequent part numbers in staged records, such as placeholders and standard parts."""
    return sketches.estimate_frequent_parts(Tables(spark, source).read("item_records"))
