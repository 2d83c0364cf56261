"""Test onboarding workbook files as pricebook versions and rows. The corrupt files are synthetic test data."""

import hashlib
from datetime import datetime

from tests import builders as make
from tests.builders import values
from tests.excel import build_rows_xml, build_workbook
from toolcrib.plans.loading import loader
from toolcrib.plans.onboarding import jobs
from toolcrib.plans.workbooks.jobs import map_sheet_fields
from toolcrib.sources.publication import Publication

HEADER = ["Part #", "Description", "Size"]


def build_price_book(*rows: list[str]) -> bytes:
    return build_workbook({"Data": build_rows_xml(HEADER, *rows)})


def test_excel_files_in_directory_are_loaded_as_sheet_rows(
    spark, make_source, tmp_path
):
    data_sheet_xml = """<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" t="inlineStr"><is><t>Size</t></is></c></row>
        <row r="5"><c r="A5" t="s"><v>1</v></c><c r="B5"/><c r="C5"><f>35/8</f><v>4.375</v></c><c><f>A1</f></c></row>"""
    old_sheet_xml = """<row><c r="AB1" t="b"><v>1</v></c></row><row><c t="e"><v>#N/A</v></c></row>
        <row><c><v>4.711E+03</v></c><c s="3"><v>4.0999999999999996</v></c>
        <c s="1"><v>45293.5</v></c><c s="2"><v>1</v></c></row>"""
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop/issue 2, final.xlsx").write_bytes(
        build_workbook({"Old": old_sheet_xml, "Data": data_sheet_xml}, hidden="Old")
    )
    (tmp_path / "drop/MAC.XLSM").write_bytes(
        build_workbook({"Days": '<row><c s="1"><v>1</v></c></row>'}, from_1904=True)
    )
    names = {7: "issue 2, final.xlsx", 8: "MAC.XLSM"}
    source = make_source(
        pricebook_versions=[
            make.version(version_id, source_workbook_name=name)
            for version_id, name in names.items()
        ]
    )
    sheet_rows = jobs.land_workbooks(
        spark, source, tmp_path / "landed", workbooks=tmp_path / "drop"
    )
    assert values(sheet_rows, "sheet_name", "sheet_state", "row_idx", "cells") == [
        ("Data", "visible", 1, ["Part #", None, "Size"]),
        ("Data", "visible", 4, ["007", None, "4.375"]),
        ("Days", "visible", 0, ["1904-01-02 00:00:00"]),
        ("Old", "hidden", 0, [None] * 27 + ["True"]),
        (
            "Old",
            "hidden",
            2,
            ["4711", "4.1", "2024-01-02 12:00:00", "1900-01-01 00:00:00"],
        ),
    ]
    fields = map_sheet_fields(spark, tmp_path / "landed")
    assert values(fields, "pricebook_version_id", "part_number", "size") == [
        (7, "007", "4.375")
    ]


def test_loads_only_latest_fully_readable_file_and_reports_skipped_files(
    spark, make_source, tmp_path
):
    valid_workbook = build_price_book()
    corrupt_workbook = build_workbook(
        {"Data": build_rows_xml(HEADER), "Notes": "<row>"}
    )
    files = [
        make.workbook_file(
            1, "book1.xlsx", valid_workbook, received_at=datetime(2024, 2, 1)
        ),
        make.workbook_file(2, "book1.xlsx", build_price_book(["old"])),
        make.workbook_file(3, "book2.xlsx", corrupt_workbook),
        make.workbook_file(4, "book3.xlsx", None),
        make.workbook_file(5, "book4.zip", valid_workbook),
        make.workbook_file(6, "BOOK1.xlsx", valid_workbook),
    ]
    versions = [
        *map(make.version, (1, 2, 3)),
        make.version(4, source_workbook_name="book4.zip"),
    ]
    versions.append(make.version(5, source_workbook_name="book1.xlsx"))
    sheet_rows = jobs.land_workbooks(
        spark, make_source(workbook_files=files, pricebook_versions=versions), tmp_path
    )
    assert values(sheet_rows, "pricebook_version_id", "workbook_path", "cells") == [
        (version, "drop/book1.xlsx", HEADER) for version in (1, 5)
    ]
    target = Publication(spark, tmp_path)
    digest = hashlib.sha256(valid_workbook).hexdigest()
    reasons = dict(values(target.read("unlanded_files"), "file_id", "reason"))
    assert reasons == {
        2: "superseded",
        3: "unreadable",
        4: "unreadable",
        5: "unreadable",
        6: "no_version",
    }
    hashes = dict(
        values(
            target.read("pricebook_versions"),
            "pricebook_version_id",
            "source_file_hash",
        )
    )
    assert hashes == {1: digest, 2: None, 3: None, 4: None, 5: digest}


def test_single_file_registration_from_metadata_is_idempotent(
    spark, make_source, tmp_path
):
    (tmp_path / "new.xlsx").write_bytes(b"need not be readable")
    options = {
        "workbook": tmp_path / "new.xlsx",
        "product_family": "Mills",
        "version_code": "M1",
        "version_name": "2025",
    }
    source = make_source(pricebook_versions=[make.version(4)])
    registry_path = tmp_path / "register"
    assert values(
        jobs.register_versions(spark, source, registry_path, **options), "outcome"
    ) == ["registered"]
    assert values(
        jobs.register_versions(spark, registry_path, registry_path, **options),
        "outcome",
    ) == ["code_taken"]
    versions = Publication(spark, registry_path).read("pricebook_versions")
    assert values(
        versions,
        "pricebook_version_id",
        "source_workbook_name",
        "source_file_hash",
        "is_active",
    ) == [
        (4, "book4.xlsx", None, True),
        (5, "new.xlsx", hashlib.sha256(b"need not be readable").hexdigest(), False),
    ]


def test_onboarding_loads_and_activates_valid_submissions_and_rejects_others(
    spark, make_source, tmp_path
):
    def make_submission(file_id: int, content: bytes, **overrides) -> dict:
        metadata = {
            "product_family": "Tools",
            "version_code": f"new{file_id}",
            "version_name": "2025",
            **overrides,
        }
        return make.workbook_file(file_id, f"new{file_id}.xlsx", content, **metadata)

    valid_workbook = build_price_book(["4711", "Bowl", "4"], ["9", "Cap"], ["-", "Cap"])
    source = make_source(
        pricebook_versions=[
            make.version(1, ingestion_runs=[{"status": "success"}] * 2),
            make.version(2, product_family="Mills"),
        ],
        catalog_parts=[make.part(7, "4711")],
        workbook_files=[
            make_submission(1, valid_workbook),
            make_submission(2, valid_workbook[:-30]),
            make_submission(3, build_price_book(["9", "Cap", "2"])),
            make_submission(4, build_workbook({"Notes": build_rows_xml(["hello"])})),
            make_submission(5, build_price_book()),
            make_submission(6, build_price_book(["", "Bowl"])),
            make_submission(7, valid_workbook, version_code="v1"),
            make_submission(8, valid_workbook, version_name=" "),
            make_submission(9, valid_workbook, product_family="x" * 101),
            make_submission(0, valid_workbook, version_code="new1"),
        ],
    )
    dry_run_row = (
        jobs.onboard_pricebooks(spark, source, tmp_path / "dry", dry_run=True)
        .filter("file_id = 1")
        .first()
    )
    assert tuple(dry_run_row) == (
        1,
        "dry_run_completed",
        hashlib.sha256(valid_workbook).hexdigest(),
        *[None] * 8,
    )
    assert list(Publication(spark, tmp_path / "dry").manifest.tables) == [
        "onboarding_report"
    ]

    report = jobs.onboard_pricebooks(spark, source, tmp_path / "catalog").drop(
        "source_file_hash"
    )
    failure_statuses = "superseded - unreadable - no_data_sheet empty refused code_taken incomplete too_long".split()
    expected = [
        (file_id, status, *[None] * 8)
        for file_id, status in enumerate(failure_statuses)
    ]
    expected[1], expected[3] = (1, "success", 3, 3, False, 1, 2, 3, 1, 2), (
        3,
        "success",
        5,
        4,
        True,
        1,
        0,
        1,
        1,
        1,
    )
    assert values(report, *report.columns) == expected
    catalog = Publication(spark, tmp_path / "catalog")
    active_flags = dict(
        values(catalog.read("pricebook_versions"), "pricebook_version_id", "is_active")
    )
    assert active_flags == {1: False, 2: True, 3: False, 5: True}

    assert (
        jobs.onboard_pricebooks(spark, source, catalog.location)
        .filter("status = 'success'")
        .isEmpty()
    )
    assert loader.count_table_rows(
        Publication(spark, catalog.location)
    ) == loader.count_table_rows(catalog)
