"""Tests for streaming failure recovery and the handling of late and duplicate rows."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import builders as make
from tests.builders import values
from tests.comparison import assert_matches_sql
from tests.hostile import generate_edge_case_tables
from toolcrib.sources.constants import create_local_dataframe
from toolcrib.sources.publication import Publication
from toolcrib.sources.tables import Tables
from toolcrib.streaming import jobs, sql
from toolcrib.streaming.upserts import KeyedTable

# (job name, source table, sink table)
STREAMS = [
    ("stream_part_lookups", "request_lines", "part_lookups"),
    ("stream_record_quality", "item_records", "record_quality"),
    ("stream_parts_upsert", "item_records", "part_numbers"),
    ("stream_service_metrics", "request_lines", "service_metrics"),
    ("stream_search_sessions", "request_lines", "search_sessions"),
]


@pytest.mark.parametrize("name, table, stored", STREAMS)
def test_restart_after_post_commit_failure_is_exactly_once(
    spark, tmp_path, monkeypatch, name, table, stored
):
    job = getattr(jobs, name)
    source = tmp_path / "source"
    tables = generate_edge_case_tables()
    for static_table in ("pricebook_versions", "catalog_parts", "pricebook_items"):
        make.write_rows(
            source / f"{static_table}.parquet", static_table, tables[static_table]
        )
    make.write_rows(
        source / f"{table}.parquet/first.parquet", table, tables[table][1::2]
    )
    original_commit = Publication._commit

    def commit_and_fail(publication, manifest):
        original_commit(publication, manifest)
        raise ConnectionError("stopped before the stream could record the batch")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Publication, "_commit", commit_and_fail)
        job(spark, source, tmp_path / "out")
    assert_matches_sql(
        Publication(spark, tmp_path / "out").read(stored),
        source,
        getattr(sql, name.upper()),
    )

    make.write_rows(
        source / f"{table}.parquet/second.parquet", table, tables[table][::2]
    )
    assert_matches_sql(
        job(spark, source, tmp_path / "out"), source, getattr(sql, name.upper())
    )


def test_late_event_merges_two_sessions(spark, tmp_path):
    def process_batch(batch_name: str, *minute_offsets: int) -> list:
        lines = [
            make.request_line(
                offset,
                request_id=1,
                received_at=make.DEFAULT_TIMESTAMP + timedelta(minutes=offset),
            )
            for offset in minute_offsets
        ]
        make.write_rows(
            tmp_path / f"request_lines.parquet/{batch_name}.parquet",
            "request_lines",
            lines,
        )
        jobs.stream_search_sessions(spark, tmp_path, tmp_path / "out")
        sessions_df = Publication(spark, tmp_path / "out").read("search_sessions")
        return [
            row[1:]
            for row in values(
                sessions_df, "session_start", "line_count", "request_count"
            )
        ]

    assert process_batch("first", 0, 60, 85, 500) == [(1, 1), (2, 1), (1, 1)]
    assert process_batch("late", 30, 60) == [(4, 1), (1, 1)]


def test_metrics_stream_does_not_store_request_text(spark, make_source, tmp_path):
    jobs.stream_service_metrics(
        spark,
        make_source(request_lines=[make.request_line(1, line_text="top sub")]),
        tmp_path / "out",
    )
    target = Publication(spark, tmp_path / "out")
    assert not any(
        "top sub" in str(target.read(table).collect())
        for table in target.manifest.tables
    )


def test_multi_day_session_update_prunes_unaffected_partitions(spark, tmp_path):
    def process_batch(batch_name: str, *minute_offsets: int) -> Publication:
        lines = [
            make.request_line(
                offset, received_at=make.DEFAULT_TIMESTAMP + timedelta(minutes=offset)
            )
            for offset in minute_offsets
        ]
        make.write_rows(
            tmp_path / f"request_lines.parquet/{batch_name}.parquet",
            "request_lines",
            lines,
        )
        jobs.stream_search_sessions(spark, tmp_path, tmp_path / "out")
        return Publication(spark, tmp_path / "out")

    target = process_batch("first", *range(60, 6000, 30), 60_000)
    unaffected_partitions = [
        Path(target.paths(table)[-1])
        for table in ("search_sessions", "search_activity")
    ]
    original_contents = {
        file: file.read_bytes()
        for partition in unaffected_partitions
        for file in partition.glob("*.parquet")
    }
    # Corrupt these files so that the second run fails if it reads them.
    for file in original_contents:
        file.write_bytes(b"unreadable")
    target = process_batch("late", 45)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert values(target.read("search_sessions"), "line_count") == [1, 199]


def test_stream_reads_appends_to_published_source(spark, make_source, tmp_path):
    upstream = Publication(spark, tmp_path / "inbox")
    catalog = make_source()
    for count in (1, 2):
        batch_source = make_source(
            request_lines=[make.request_line(count, part_query="4711")]
        )
        with upstream.draft() as draft:
            draft.write(
                "request_lines",
                Tables(spark, batch_source).read("request_lines"),
                append=True,
            )
        lookups_df = jobs.stream_part_lookups(
            spark, [upstream.location, catalog], tmp_path / "out"
        )
        assert values(lookups_df, "line_id") == list(range(1, count + 1))


def test_polling_stream_publishes_new_rows_while_running(spark, make_source, tmp_path):
    upstream = Publication(spark, tmp_path / "inbox")

    def append_record(record_id: int) -> None:
        with upstream.draft() as draft:
            batch_df = Tables(
                spark, make_source(item_records=[make.record(record_id, "A")])
            ).read("item_records")
            draft.write("item_records", batch_df, append=True)

    def await_count(count: int) -> None:
        deadline = time.monotonic() + 120
        while not stream_future.done() and time.monotonic() < deadline:
            target = Publication(spark, tmp_path / "out")
            if "part_numbers" in target and values(
                target.read("part_numbers"), "context_count"
            ) == [count]:
                return
            time.sleep(0.5)
        pytest.fail(f"the stored count never became {count}")

    append_record(1)
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            jobs.stream_parts_upsert,
            spark,
            upstream.location,
            tmp_path / "out",
            poll_seconds=1,
        )
        try:
            await_count(1)
            append_record(2)
            await_count(2)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_ingests_only_new_rows_from_overwritten_file(spark, tmp_path):
    for count in (2, 3, 3):
        make.write_rows(
            tmp_path / "item_records.parquet",
            "item_records",
            [make.record(n, "A") for n in range(count)],
        )
        assert values(
            jobs.stream_parts_upsert(spark, tmp_path, tmp_path / "out"), "context_count"
        ) == [count]


def test_upsert_applies_each_batch_without_rewriting_unaffected_partitions(
    spark, tmp_path
):
    target = Publication(spark, tmp_path)
    schema = "key int, value string"
    table, expected, unaffected_paths = (
        KeyedTable(target, "letters", ["key"], schema, F.col("key")),
        {},
        set(),
    )
    for upserts, deleted_keys in [
        ({1: "a", 2: "b", 9: "z"}, []),
        ({1: "c"}, [1, 2]),
        ({3: "d"}, []),
        ({2: "e"}, [3]),
    ]:
        deleted_df = create_local_dataframe(
            spark, [(key, expected.pop(key)) for key in deleted_keys], schema
        )
        with target.draft() as draft:
            table.upsert(
                draft,
                create_local_dataframe(spark, upserts.items(), schema),
                deleted_df,
            )
        expected |= upserts
        unaffected_paths |= set(target.paths("letters", [9]))
        assert values(
            Publication(spark, tmp_path).read("letters"), "key", "value"
        ) == sorted(expected.items())
    assert len(unaffected_paths) == 1
