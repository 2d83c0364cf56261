"""Entry points for the streaming jobs.

Each job processes the available data and returns its output table. Rerunning with the same ``output`` resumes
from the checkpoint. If ``poll_seconds`` is set, the job keeps running and polls for new data.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.model.schemas import VERSION_ID, get_table_columns
from toolcrib.session import run_concurrently, get_shuffle_partitions
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.constants import create_local_dataframe
from toolcrib.sources.publication import Draft, Location, open_output
from toolcrib.sources.scratch import materialize
from toolcrib.sources.tables import Source, Tables
from toolcrib.streaming import records, service, sessions
from toolcrib.streaming.runner import StreamSource
from toolcrib.streaming.upserts import KeyedTable, to_day_number

VERSIONS_PER_PARTITION = 1024


def stream_part_lookups(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Resolve incoming part number lookups, once per line, against a catalog snapshot taken at startup.

    Appends to ``part_lookups``.
    """
    tables = Tables(spark, source)
    target = open_output(spark, output, "stream_part_lookups")
    stream, lookup_table = run_concurrently(
        spark,
        lambda: StreamSource(
            source,
            "request_lines",
            service.LOOKUP_INPUT_COLUMNS,
            target,
            files_per_batch,
        ),
        lambda: materialize(
            service.build_lookup_table(Catalog(tables.read).candidates), "answer-book"
        ),
    )
    lookups = service.part_lookups(stream.rows)

    def resolve_batch(draft: Draft, batch: DataFrame) -> None:
        draft.write(
            "part_lookups", service.resolve_lookups(batch, lookup_table), append=True
        )

    stream.run(lookups, "part_lookups", resolve_batch, poll_seconds)
    if "part_lookups" not in target:
        target.publish(
            "part_lookups",
            service.resolve_lookups(
                create_local_dataframe(spark, [], lookups.schema), lookup_table
            ),
        )
    return target.read("part_lookups")


def stream_record_quality(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Validate incoming item records and maintain running counts per version in ``record_quality``.

    Appends fault-free records to ``staged_records`` and the rest, with reasons, to ``quarantined_records``.
    """
    target = open_output(spark, output, "stream_record_quality")
    stream = StreamSource(
        source,
        "item_records",
        get_table_columns("item_records"),
        target,
        files_per_batch,
    )
    range_partition = F.floor(F.col(VERSION_ID) / VERSIONS_PER_PARTITION)
    quality_table = KeyedTable(
        target, "record_quality", [VERSION_ID], records.QUALITY_SCHEMA, range_partition
    )
    stream.run(
        stream.rows,
        quality_table.name,
        partial(records.route_and_count, quality_table),
        poll_seconds,
    )
    return quality_table.published()


def stream_parts_upsert(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert into ``part_numbers``, keeping the spelling with the lowest record ID even if it arrives late."""
    target = open_output(spark, output, "stream_parts_upsert")
    stream = StreamSource(
        source, "item_records", records.PART_INPUT_COLUMNS, target, files_per_batch
    )
    totals = records.aggregate_part_totals(stream.rows)
    num_buckets = target.manifest.progress.get(
        "part_number_buckets", get_shuffle_partitions(spark)
    )
    hash_partition = F.pmod(F.xxhash64("part_number_normalized"), F.lit(num_buckets))
    parts_table = KeyedTable(
        target,
        "part_numbers",
        ["part_number_normalized"],
        totals.schema,
        hash_partition,
    )

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        draft.progress["part_number_buckets"] = num_buckets
        parts_table.upsert(draft, batch)

    stream.run(totals, parts_table.name, upsert_batch, poll_seconds)
    return parts_table.published()


def stream_service_metrics(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain hourly matching service metrics in ``service_metrics``. Late lines update their event-time window."""
    target = open_output(spark, output, "stream_service_metrics")
    stream = StreamSource(
        source, "request_lines", service.METRIC_INPUT_COLUMNS, target, files_per_batch
    )
    hourly_metrics = service.aggregate_hourly_metrics(stream.rows)
    key_columns = ["retrieval_version", "hour_start"]
    metrics_table = KeyedTable(
        target,
        "service_metrics",
        key_columns,
        hourly_metrics.schema,
        to_day_number("hour_start"),
    )
    stream.run(hourly_metrics, metrics_table.name, metrics_table.upsert, poll_seconds)
    return metrics_table.published()


def stream_search_sessions(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Sessionize each customer's lines into ``search_sessions``. A late line may extend a session or merge two."""
    target = open_output(spark, output, "stream_search_sessions")
    stream = StreamSource(
        source, "request_lines", sessions.INPUT_COLUMNS, target, files_per_batch
    )
    lines = service.deduplicate_lines(stream.rows.filter("customer_id IS NOT NULL"))
    sessions_table = KeyedTable(
        target,
        "search_sessions",
        sessions.SESSION_KEY,
        sessions.SESSION_SCHEMA,
        to_day_number("session_end"),
    )
    stream.run(
        lines,
        sessions_table.name,
        partial(sessions.merge_batch, sessions_table),
        poll_seconds,
    )
    return sessions_table.published()
