"""Entry points for data quality checks on ``item_records``. The ``records`` option is a record file or directory."""

from pyspark.sql import DataFrame, SparkSession

from toolcrib.plans.quality import hand_edits, reports
from toolcrib.sources.publication import Location, open_output
from toolcrib.sources.records import InputRecords, read_records
from toolcrib.sources.tables import Source, Tables


def _load_records(
    spark: SparkSession, source: Source, records: Location | None
) -> InputRecords:
    return read_records(Tables(spark, source, item_records=records))


def item_quality_report(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    records: Location | None = None
) -> DataFrame:
    """Report data quality metrics for each version: validity, duplicate part numbers and empty search text.

    Writes ``item_quality_report``, one JSON document per version, which also lists missing columns,
    frequent values, duplicate part numbers and invalid records. Missing columns are treated as blank.
    """
    input_records = _load_records(spark, source, records)
    documents = reports.build_quality_documents(
        input_records.rows, input_records.missing_columns, input_records.column_count
    )
    published_report = open_output(spark, output, "item_quality_report").publish(
        "item_quality_report", documents, "json"
    )
    return published_report.select(
        reports.summary(reports.aggregate_by_part_number(input_records.rows)).columns
    )


def quality_top_values(
    spark: SparkSession, source: Source, *, records: Location | None = None
) -> DataFrame:
    """Return each version's 20 most frequent invalid reasons, sections and titles."""
    return reports.top_values(_load_records(spark, source, records).rows)


def duplicate_part_examples(
    spark: SparkSession, source: Source, *, records: Location | None = None
) -> DataFrame:
    """Return each version's 25 most duplicated part numbers, with the first five records for each."""
    item_records = _load_records(spark, source, records).rows
    return reports.get_duplicate_examples(
        item_records, reports.aggregate_by_part_number(item_records)
    )


def invalid_row_samples(
    spark: SparkSession, source: Source, *, records: Location | None = None
) -> DataFrame:
    """Return the first 25 invalid records of each version."""
    return reports.get_invalid_samples(_load_records(spark, source, records).rows)


def stale_record_values(
    spark: SparkSession, source: Source, *, records: Location | None = None
) -> DataFrame:
    """Find edited records with a stale normalized part number, validity flag, invalid reason or search text."""
    return hand_edits.find_stale_values(
        _load_records(spark, source, records).complete()
    )


def item_records_csv_roundtrip(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Export the record table to CSV and return the records read back from those files.

    Writes ``item_records``. Text is preserved exactly, except that null becomes ``''``.
    """
    records = Tables(spark, source).read("item_records")
    return (
        open_output(spark, output, "item_records_csv")
        .publish("item_records", records, "csv")
        .fillna("")
    )
