"""Tests for the record files and reports written by the workbook jobs."""

import csv
import json
from pathlib import Path

import pytest

from tests import builders as make
from tests.builders import values
from tests.comparison import assert_matches_sql
from toolcrib.model.fields import RECORD_COLUMNS
from toolcrib.plans.loading.jobs import load_dry_run, load_items
from toolcrib.plans.workbooks import jobs
from toolcrib.plans.workbooks.sql import WORKBOOK_COPIES
from toolcrib.sources.publication import Publication

GRID = [
    ["Price list 2024"],
    ["Title", " Part  # ", "Description", None, "Size", "Size"],
    ["Overshots", "007", "Top  Sub", "x", '5 7/8"', "ignored"],
    ["nan", None, " "],
    ["Overshots", "n / a", "Bowl"],
    ["Overshots", "007", "None", "", "-"],
]


@pytest.fixture
def source(spark, make_source):
    return make_source(
        sheet_rows=make.sheet(1, GRID) * 2 + make.sheet(1, [["x"]], "Notes"),
        pricebook_versions=[make.version(1)],
    )


def read_json_documents(spark, location, table_name) -> list[dict]:
    files = Path(Publication(spark, location).paths(table_name)[0]).glob("*.json")
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


def test_profile_document(spark, source, tmp_path):
    jobs.profile_workbooks(spark, source, tmp_path)
    (profile,) = read_json_documents(spark, tmp_path, "workbook_profiles")
    assert (profile["workbook_name"], profile["sheet_names"]) == (
        "book1.xlsx",
        ["Data", "Notes"],
    )
    assert profile["sheets"][0] == {
        "sheet_name": "Data",
        "is_visible": True,
        "max_row": 6,
        "max_column": 6,
    }


def test_preview_document(spark, source, tmp_path):
    jobs.preview_data_sheets(spark, source, tmp_path, preview_limit=2)
    (preview,) = read_json_documents(spark, tmp_path, "data_sheet_previews")
    assert preview["column_names"][2:] == [
        "Title",
        "Part #",
        "Description",
        "Unnamed Column 4",
        "Size",
        "Size__1",
    ]
    assert preview["required_missing"] == ["Sheet #", "Section #"]
    assert preview["fill_counts"] == {
        "Title": 3,
        "Description": 2,
        "Part #": 3,
        "Size": 2,
    }
    lineage = {"__source_sheet": "Data", "__source_row_number": "4"}
    assert preview["preview_rows"][1:] == [
        {
            **lineage,
            "Title": "Overshots",
            "Description": "Bowl",
            "Part #": "n / a",
            "Size": "",
        }
    ]


def test_rerun_overwrites_record_files_with_loadable_output(spark, source, tmp_path):
    for _ in range(2):
        jobs.build_item_records(
            spark,
            source,
            tmp_path / "records",
            report=tmp_path / "report",
            sample_limit=2,
        )
    records_dir = Path(
        Publication(spark, tmp_path / "records").paths("item_records")[0]
    )
    (path,) = records_dir.glob("pricebook_version_id=1/*.csv")
    assert path.read_bytes().startswith(b"\xef\xbb\xbf")
    rows = list(csv.DictReader(path.read_text("utf-8-sig").splitlines()))
    assert tuple(rows[0]) == RECORD_COLUMNS
    assert [
        (row["source_row_number"], row["part_number"], row["invalid_reason"])
        for row in rows
    ] == [
        ("3", "007", ""),
        ("4", "n / a", "placeholder_part_number"),
        ("5", "007", "blank_description"),
    ]
    assert (
        rows[0]["search_text"]
        == 'Part Number: 007 | Description: Top Sub | Title: Overshots | Size: 5 7/8"'
    )
    (report,) = read_json_documents(spark, tmp_path / "report", "item_build_report")
    assert (
        report["row_count"],
        report["duplicate_part_number_count"],
        len(report["sample_records"]),
    ) == (3, 1, 2)
    dry_run_df = load_dry_run(spark, source, records=tmp_path / "records")
    assert dry_run_df.collect() == [(1, "dry_run_completed", 3, 1, 2, 1, 2, 0, 2, 1)]


def test_fingerprints_match_iff_content_is_identical(spark, make_source):
    grids = [
        [["a", "b"], None],
        [["a", "b"], None],
        [["a", "b"], []],
        [None, ["a", "b"]],
        [["a,b"], None],
        [["b", "a"], None],
    ]
    grids += [[[None]], [[""]], [["null"]]]
    rows = [
        row
        for workbook_id, grid in enumerate(grids)
        for row in make.sheet(workbook_id, grid)
    ]
    source = make_source(sheet_rows=rows + rows[:1] + make.sheet(20, grids[0], "data"))
    result_df = jobs.workbook_fingerprints(spark, source)
    assert_matches_sql(result_df.drop("fingerprint"), source, WORKBOOK_COPIES)
    assert len(
        set(
            values(
                result_df.filter("fingerprint RLIKE '^[0-9a-f]{64}$'"), "fingerprint"
            )
        )
    ) == len(grids)


def test_record_files_preserve_version_id_with_duplicate_version_names(
    spark, make_source, tmp_path
):
    versions = [make.version(version_id, version_name="2024") for version_id in (2, 10)]
    source = make_source(
        sheet_rows=make.sheet(2, GRID) + make.sheet(10, GRID[:3]),
        pricebook_versions=versions,
    )
    jobs.build_item_records(spark, source, tmp_path / "records")
    items_df = load_items(spark, [tmp_path / "records", source])
    assert values(items_df, "pricebook_item_id", "pricebook_version_id") == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 10),
    ]
