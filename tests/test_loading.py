"""End-to-end tests for load jobs: published output, rejected input and rerun behavior."""

import hashlib
from datetime import datetime

import pytest

from tests import builders as make
from tests.builders import values
from toolcrib.errors import DataQualityError, TargetNotEmptyError
from toolcrib.plans.audit.jobs import catalog_rule_scorecard, validate_post_load
from toolcrib.plans.loading import jobs, loader, rows
from toolcrib.plans.loading.ingest import ingest_workbooks
from toolcrib.plans.matching.jobs import match_requests
from toolcrib.plans.workbooks.records import build_record_table
from toolcrib.sources.publication import Publication
from toolcrib.sources.tables import Tables

VERSIONS = [
    make.version(1),
    make.version(2, is_active=False, created_at=datetime(2024, 6, 1)),
    make.version(3),
]
RECORDS = [
    make.record(1, "4711"),
    make.record(2, "4711", title="OVERSHOTS", hole_size="-"),
    make.record(3, "N/A", is_valid_candidate="false"),
    make.record(4, "4712", 2),
    make.record(5, "", 3),
]


def test_dry_run_does_not_write_to_target(spark, make_source, tmp_path):
    source = make_source(item_records=RECORDS, pricebook_versions=VERSIONS)
    dry_run_report = jobs.load_pricebooks(
        spark, source, tmp_path / "catalog", report=tmp_path / "report", dry_run=True
    )
    assert values(dry_run_report, "status") == [
        "dry_run_completed",
        "dry_run_completed",
        "refused",
    ]
    assert not (tmp_path / "catalog").exists()
    assert list(Publication(spark, tmp_path / "report").manifest.tables) == [
        "load_report"
    ]


def test_missing_attribute_definition_raises(spark):
    with pytest.raises(DataQualityError, match="overshot_od, total_length"):
        rows.attributes(spark.range(1), {"size": 2})


def test_incremental_load_copies_once_then_appends_idempotently(
    spark, make_source, tmp_path
):
    existing_tables = {
        "catalog_parts": [make.part(7, "4712")],
        "pricebook_sections": [make.section(30)],
        "pricebook_items": [make.item(100, 7, section_id=30)],
    }
    source = make_source(
        item_records=RECORDS, pricebook_versions=VERSIONS, **existing_tables
    )
    target = tmp_path / "catalog"
    assert jobs.load_increment(spark, source, target).collect() == [
        (101, 2, 31, 7, False)
    ]
    initial_paths = Publication(spark, target).paths("pricebook_items")

    updated_source = make_source(
        item_records=[*RECORDS, make.record(9, "9", 4)],
        pricebook_versions=[*VERSIONS, make.version(4)],
    )
    assert jobs.load_increment(spark, updated_source, target).collect() == [
        (102, 4, 32, 8, True)
    ]
    catalog = Publication(spark, target)
    assert catalog.paths("pricebook_items")[:-1] == initial_paths
    assert list(loader.count_table_rows(catalog).values()) == [4, 3, 2, 3, 2, 2, 2]
    assert values(
        catalog.read("pricebook_versions").filter("NOT is_active"),
        "pricebook_version_id",
    ) == [2]
    assert values(catalog.read("load_report"), "status") == [
        "already_loaded",
        "already_loaded",
        "refused",
        "success",
    ]

    assert jobs.load_increment(spark, updated_source, target).isEmpty()
    assert loader.count_table_rows(
        Publication(spark, target)
    ) == loader.count_table_rows(catalog)


def test_merge_parts_is_idempotent(spark, make_source, tmp_path):
    source = make_source(
        item_records=RECORDS,
        pricebook_versions=VERSIONS,
        catalog_parts=[make.part(7, "47 12")],
    )
    assert values(
        jobs.merge_parts(spark, source, tmp_path), "part_id", "part_number", "action"
    ) == [
        (7, "47 12", "matched"),
        (8, "4711", "inserted"),
        (9, "N/A", "inserted"),
    ]
    assert (
        values(jobs.merge_parts(spark, [tmp_path, source]), "action") == ["matched"] * 3
    )


def test_ingestion_quarantines_invalid_workbooks_and_resumes_after_failure(
    spark, make_source, tmp_path, monkeypatch
):
    header = ["Part #", "Description", "Size"]
    sheets = make.sheet(1, [header, ["4711", "Bowl", "4"], ["-", "Bowl"]]) + make.sheet(
        2, [header, ["", "Bowl"], ["1", "x"]]
    )
    source = make_source(sheet_rows=sheets, pricebook_versions=VERSIONS)
    target = tmp_path / "catalog"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("toolcrib.plans.audit.post_load.validate", lambda *_: 1 / 0)
        ingest_workbooks(spark, source, target)
    initial_paths = Publication(spark, target).paths("pricebook_items")

    report = ingest_workbooks(spark, source, target)
    assert values(report, "status", "record_count", "search_row_count") == [
        ("refused", 2, None),
        ("success", 2, 1),
    ]
    catalog = Publication(spark, target)
    assert catalog.paths("pricebook_items") == initial_paths
    assert values(catalog.read("item_records"), "record_id", "part_number") == [
        (1, "4711"),
        (2, "-"),
        (3, ""),
        (4, "1"),
    ]
    assert values(catalog.read("refused_records"), "record_id") == [3, 4]
    assert values(catalog.read("load_guard_findings"), "finding") == [
        "blank_normalized_number",
        "blank_part_number",
    ]
    assert values(catalog.read("item_quality_report"), "row_count") == [2, 2]
    assert values(catalog.read("post_load_report"), "passed") == [True]


def test_record_ids_are_contiguous_despite_titles_blank_rows_and_duplicates(
    spark, make_source
):
    header = ["Part #", "Description"]
    titled_sheet = make.sheet(
        1, [["Price book"], header, ["A", "Bowl"], [" ", "nan"], ["B", "Bowl"]]
    )
    other_sheets = make.sheet(2, [header]) + make.sheet(
        9000, [header, [""], ["C", "Bowl"]]
    )
    tables = Tables(
        spark,
        make_source(
            sheet_rows=other_sheets + titled_sheet * 2, pricebook_versions=VERSIONS
        ),
    )
    sheet_rows = tables.read("sheet_rows")
    versions = tables.read("pricebook_versions")
    records = build_record_table(
        sheet_rows, tables.read_distinct("sheet_rows"), versions
    )
    assert values(records, "record_id", "source_row_number", "part_number") == [
        (1, "3", "A"),
        (2, "4", "B"),
        (3, "2", "C"),
    ]


def test_ingestion_rejects_changed_content_of_same_size(spark, make_source, tmp_path):
    def make_workbook_source(part_number: str):
        cells = [["Part #", "Description"], [part_number, "Bowl"]]
        return make_source(sheet_rows=make.sheet(1, cells), pricebook_versions=VERSIONS)

    ingest_workbooks(spark, make_workbook_source("4711"), tmp_path / "catalog")
    initial_manifest = Publication(spark, tmp_path / "catalog").manifest
    with pytest.raises(TargetNotEmptyError):
        ingest_workbooks(spark, make_workbook_source("9999"), tmp_path / "catalog")
    assert Publication(spark, tmp_path / "catalog").manifest == initial_manifest
