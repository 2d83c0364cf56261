"""Tests for table resolution, publishing and record file I/O."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests import builders as make
from tests.builders import values
from toolcrib.errors import (
    ConcurrentPublishError,
    InvalidOptionError,
    MissingColumnsError,
    MissingInputError,
)
from toolcrib.model.fields import RECORD_COLUMNS
from toolcrib.plans.quality.jobs import item_quality_report, item_records_csv_roundtrip
from toolcrib.sources import scratch
from toolcrib.sources.files import HadoopFileSystem
from toolcrib.sources.publication import Publication
from toolcrib.sources.records import UNREGISTERED_VERSION, read_records
from toolcrib.sources.tables import Tables


def test_multi_table_publish_is_atomic(spark, tmp_path):
    Publication(spark, tmp_path).publish("kept", spark.range(1))
    with pytest.raises(ZeroDivisionError), Publication(
        spark, tmp_path
    ).draft() as draft:
        draft.write_all({"kept": spark.range(2), "added": spark.range(3)})
        assert "added" not in Publication(spark, tmp_path)
        raise ZeroDivisionError
    reloaded = Publication(spark, tmp_path)
    assert "added" not in reloaded and values(reloaded.read("kept"), "id") == [0]


def test_rerun_overwrites_table_and_preserves_reader_snapshot(spark, tmp_path):
    snapshot_df = Publication(spark, tmp_path).publish("numbers", spark.range(1))
    for size in range(2, 7):
        Publication(spark, tmp_path).publish("numbers", spark.range(size))
        assert Publication(spark, tmp_path).manifest.number == size
    assert Publication(spark, tmp_path).read("numbers").count() == 6
    assert snapshot_df.count() == 1


def test_compaction_preserves_rows_progress_and_partitions(spark, tmp_path):
    target = Publication(spark, tmp_path)
    for batch_id in range(3):
        with target.draft(stream=batch_id) as draft:
            draft.write("appended", spark.range(batch_id + 1), append=True)
            draft.replace_partitions(
                "daily", spark.range(batch_id, batch_id + 1), F.col("id"), [batch_id]
            )
    snapshot_df = target.read("appended")
    partition_paths = target.paths("daily")
    for table in ("appended", "daily", "appended"):
        target.compact(table)
    reloaded = Publication(spark, tmp_path)
    assert (reloaded.manifest.number, reloaded.manifest.progress) == (4, {"stream": 2})
    assert (
        len(reloaded.paths("appended")) == 1
        and reloaded.paths("daily") == partition_paths
    )
    assert (
        values(reloaded.read("appended"), "id")
        == values(snapshot_df, "id")
        == [0, 0, 0, 1, 1, 2]
    )


def test_concurrent_publish_rejects_stale_writer(spark, tmp_path):
    stale_writer = Publication(spark, tmp_path)
    Publication(spark, tmp_path).publish("numbers", spark.range(1))
    with pytest.raises(ConcurrentPublishError):
        stale_writer.publish("numbers", spark.range(2))
    assert Publication(spark, tmp_path).read("numbers").count() == 1


def test_table_resolves_to_first_matching_location(spark, make_source, tmp_path):
    source = make_source(
        catalog_parts=[make.part(1, "A"), make.part(2, "B")],
        pricebook_versions=[make.version(1)],
    )
    Publication(spark, tmp_path / "newer").publish(
        "catalog_parts", Tables(spark, source).read("catalog_parts").limit(1)
    )
    tables = Tables(spark, [tmp_path / "newer", source])
    assert (
        tables.read("catalog_parts").count(),
        tables.read("pricebook_versions").count(),
    ) == (1, 1)
    with pytest.raises(MissingInputError, match="sheet_rows"):
        Tables(spark, tmp_path / "newer").read("sheet_rows")
    with pytest.raises(MissingInputError):
        Tables(spark, source, item_records=tmp_path / "absent.csv").read("item_records")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)


def test_checkpointer_deletes_only_its_own_previous_iteration(spark):
    input_df = scratch.materialize(spark.range(3), "numbers")
    checkpointer = scratch.IterationCheckpointer("numbers")
    first_df = checkpointer.save(input_df)
    second_df = checkpointer.save(first_df.selectExpr("id + 1 AS id"))
    assert (values(input_df, "id"), values(second_df, "id")) == ([0, 1, 2], [1, 2, 3])
    assert not any(map(HadoopFileSystem(spark).exists, first_df.inputFiles()))


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InvalidOptionError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)


def test_csv_roundtrip_preserves_text_for_spark_and_python_readers(
    spark, make_source, tmp_path
):
    # Fuzz with random strings of characters that CSV dialects often mishandle.
    rng = random.Random(0)
    fragments = [
        *',"\\\t\r\n #\x00\x85',
        "\r\n",
        '""',
        "nan",
        "007",
        "\N{WRENCH}",
        "\N{BYTE ORDER MARK}",
        "\N{LINE SEPARATOR}",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(2000)
    ] + ['5 7/8" ' * 50_000]
    rows = [
        make.record(i, text, pricebook_version=text, search_text=text, title=None)
        for i, text in enumerate(texts)
    ]
    roundtrip_df = item_records_csv_roundtrip(
        spark, make_source(item_records=rows), tmp_path / "out"
    )
    expected = [(i, text, text, text, "") for i, text in enumerate(texts)]
    assert (
        values(
            roundtrip_df,
            "record_id",
            "pricebook_version",
            "part_number",
            "search_text",
            "title",
        )
        == expected
    )

    csv.field_size_limit(10**7)
    parsed = []
    for path in Path(
        Publication(spark, tmp_path / "out").paths("item_records")[0]
    ).glob("*.csv"):
        assert path.read_bytes().startswith(b"\xef\xbb\xbfrecord_id,")
        with path.open(encoding="utf-8-sig", newline="") as file:
            parsed += [
                (int(row["record_id"]), row["search_text"])
                for row in csv.DictReader(file)
            ]
    assert sorted(parsed) == list(enumerate(texts))


def write_spreadsheet_export(
    path: Path, rows: list[dict], columns=RECORD_COLUMNS
) -> Path:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return path


def test_plain_csv_records_are_assigned_ordered_ids_and_version_ids(
    spark, make_source, tmp_path
):
    write_spreadsheet_export(
        tmp_path / "in/b, final.csv", [make.record(1, "C", 2), make.record(2, "D", 3)]
    )
    write_spreadsheet_export(
        tmp_path / "in/a.csv",
        [make.record(9, "B", description='two\r\nlines 4"'), make.record(1, "A")],
    )
    source = make_source(pricebook_versions=[make.version(1), make.version(2)])
    rows = (
        read_records(Tables(spark, source, item_records=tmp_path / "in"))
        .complete()
        .orderBy("record_id")
        .collect()
    )
    assert [(row.part_number, row.pricebook_version_id) for row in rows] == [
        ("B", 1),
        ("A", 1),
        ("C", 2),
        ("D", UNREGISTERED_VERSION),
    ]
    assert len({row.record_id for row in rows} - {None}) == 4
    assert rows[0].description == 'two\nlines 4"'


def test_missing_columns_are_listed_in_quality_report_and_raise_elsewhere(
    spark, make_source, tmp_path
):
    columns = [
        name for name in RECORD_COLUMNS if name not in ("shoe_od", "search_text")
    ]
    rows = [
        make.record(1, "A"),
        make.record(2, "A"),
        make.record(3, "N/A", is_valid_candidate="false"),
    ]
    records_path = write_spreadsheet_export(tmp_path / "records.csv", rows, columns)
    source = make_source(pricebook_versions=[make.version(1)])
    assert item_quality_report(
        spark, source, tmp_path / "out", records=records_path
    ).collect() == [(1, 3, 2, 1, 1, 1, 3)]
    report = Publication(spark, tmp_path / "out").read("item_quality_report").first()
    assert (report.column_count, report.missing_required_columns) == (
        25,
        ["search_text"],
    )
    assert report.top_values == [("title", 1, "Overshots", 3)]
    assert [
        (group.context_count, len(group.examples))
        for group in report.duplicate_part_examples
    ] == [(2, 2)]
    assert [sample.part_number for sample in report.invalid_row_samples] == ["N/A"]
    with pytest.raises(MissingColumnsError, match="shoe_od, search_text"):
        read_records(Tables(spark, source, item_records=records_path)).complete()
