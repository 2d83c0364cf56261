"""Tests for the output tables and idempotency of catalog maintenance and audit jobs."""

from datetime import datetime

import pytest

from tests import builders as make
from tests.builders import values
from toolcrib.errors import DataQualityError, InvalidOptionError
from toolcrib.plans.audit.jobs import catalog_rule_scorecard, validate_post_load
from toolcrib.plans.catalog import jobs
from toolcrib.sources.publication import Publication

CURRENT_TEXT = "Part Number: 4711 | Description: Top Sub"


@pytest.fixture
def catalog(spark, make_source):
    default_tables = {
        "pricebook_versions": [make.version(1)],
        "catalog_parts": [make.part(1, "4711"), make.part(2, "4712")],
        "pricebook_items": [
            make.item(item_id, 1, is_valid_candidate=item_id != 5)
            for item_id in range(1, 6)
        ],
    }
    return lambda **overrides: make_source(**{**default_tables, **overrides})


def test_activates_latest_version_idempotently(spark, catalog, tmp_path):
    newer_version = make.version(
        2,
        is_active=False,
        created_at=datetime(2025, 1, 1),
        ingestion_runs=[{"status": "success"}],
    )
    source = catalog(
        pricebook_versions=[make.version(1), newer_version],
        pricebook_items=[make.item(1, 1), make.item(2, 1, 2)],
    )
    assert values(jobs.activate_latest_versions(spark, source, tmp_path), "action") == [
        "activated",
        "deactivated",
    ]
    rerun_df = jobs.activate_latest_versions(spark, [tmp_path, source])
    assert values(rerun_df, "pricebook_version_id", "is_active", "action") == [
        (1, False, "unchanged"),
        (2, True, "unchanged"),
    ]


def test_index_refresh_keeps_ids_and_only_valid_embeddings(spark, catalog, tmp_path):
    existing_rows = [
        make.search_row(1, CURRENT_TEXT, embedding=[1.0]),
        make.search_row(2, CURRENT_TEXT, embedding=[2.0], search_text_version="v0"),
        make.search_row(3, "stale", embedding=[3.0]),
        make.search_row(5, CURRENT_TEXT),
    ]
    source = catalog(item_search_index=existing_rows)
    assert values(jobs.refresh_search_index(spark, source, tmp_path), "action") == [
        "delete",
        "insert",
        "update",
        "update",
    ]
    index_df = Publication(spark, tmp_path).read("item_search_index")
    assert values(
        index_df, "pricebook_item_id", "item_search_index_id", "embedding"
    ) == [
        (1, 1, [1.0]),
        (2, 2, [2.0]),
        (3, 3, None),
        (4, 6, None),
    ]
    assert jobs.refresh_search_index(spark, [tmp_path, source]).isEmpty()


def test_alias_merge_does_not_reactivate_or_duplicate_aliases(spark, catalog, tmp_path):
    items = [
        make.item(item_id, 1, logan_part_number=text)
        for item_id, text in enumerate(["LX-1", "lx-1 ", "LX-2", "n/a"])
    ]
    source = catalog(
        pricebook_items=items,
        item_aliases=[make.alias(8, "LX-2", part_id=1, is_active=False)],
    )
    assert values(
        jobs.merge_workbook_aliases(spark, source, tmp_path), "alias_text", "item_count"
    ) == [("LX-1", 2)]
    aliases_df = Publication(spark, tmp_path).read("item_aliases")
    assert values(aliases_df, "item_alias_id", "alias_text", "is_active") == [
        (8, "LX-2", False),
        (9, "LX-1", True),
    ]
    assert jobs.merge_workbook_aliases(spark, [tmp_path, source]).isEmpty()


def test_relationships_are_published_or_quarantined(spark, catalog, tmp_path):
    relationships = [
        make.relationship(1, 1, 2),
        make.relationship(1, 1, 2),
        make.relationship(2, 1, 2),
        make.relationship(3, 1, 1),
        make.relationship(4, 1, 9),
    ]
    relationships += [
        make.relationship(5, None, 2),
        make.relationship(6, 2, 1),
        make.relationship(6, 2, 1, is_verified=False),
    ]
    jobs.publish_relationships(
        spark, catalog(part_relationships=relationships), tmp_path
    )
    target = Publication(spark, tmp_path)
    assert values(target.read("part_relationships"), "relationship_id") == [1]
    assert values(
        target.read("quarantined_relationships"), "relationship_id", "outcome"
    ) == [
        (2, "duplicate_context"),
        (3, "failed_check"),
        (4, "unknown_reference"),
        (5, "null_value"),
        (6, "id_conflict"),
        (6, "id_conflict"),
    ]


def test_export_samples(spark, catalog, tmp_path):
    item_ids = range(30, 0, -1)
    source = catalog(
        pricebook_items=[make.item(item_id, 1) for item_id in item_ids],
        item_search_index=[make.search_row(item_id, "x" * 600) for item_id in item_ids],
    )
    assert (
        values(jobs.catalog_export(spark, source, tmp_path), "search_text_preview")
        == ["x" * 500] * 30
    )
    target = Publication(spark, tmp_path)
    assert values(target.read("traceability_sample"), "source_row_number") == list(
        range(1, 21)
    )
    assert values(
        target.read("search_sample"), "pricebook_item_id", "search_text_preview"
    ) == [(item_id, "x" * 300) for item_id in range(1, 11)]


def test_search_sample_keeps_orphaned_index_rows(spark, catalog, tmp_path):
    jobs.catalog_export(
        spark,
        catalog(item_search_index=[make.search_row(1, "a"), make.search_row(99, "b")]),
        tmp_path,
    )
    sample_df = Publication(spark, tmp_path).read("search_sample")
    assert values(sample_df, "pricebook_item_id", "part_number") == [
        (1, "4711"),
        (99, None),
    ]


def test_post_load_validation_accepts_custom_expectations(spark, catalog, tmp_path):
    source = catalog(
        pricebook_versions=[make.version(1, ingestion_runs=[{"status": "done"}])]
    )
    options = {
        "expected_counts": {"pricebook_items_count": 5},
        "allowed_statuses": ["done"],
        "expected_workbook": "other",
    }
    with pytest.raises(DataQualityError):
        validate_post_load(spark, source, tmp_path, strict=True, **options)
    report = Publication(spark, tmp_path).read("post_load_report").first()
    checks = {check.check_name: tuple(check)[1:] for check in report.checks}
    assert checks["pricebook_items_count"] == ("= 5", 5, True)
    assert checks["ingestion_statuses_allowed"] == ("= 0", 0, True)
    assert checks["source_workbook_mismatch_count"] == ("= 0", 5, False)
    assert checks["valid_candidate_count"] == (None, 4, False)
    assert (report.passed, report.metrics.ingestion_statuses) == (False, ["done"])
    with pytest.raises(InvalidOptionError):
        validate_post_load(spark, source, expected_counts={"no_such_count": 1})


def test_scorecard_reports_exact_rule_violations(spark, catalog):
    source = catalog(
        pricebook_versions=[
            make.version(1),
            make.version(2, version_code="v1", is_active=False),
        ],
        catalog_parts=[
            make.part(1, "4711", part_number="9" * 101),
            make.part(2, "4712", created_at=None),
        ],
        item_attributes=[make.attribute(1, 1, "colour", "red")],
        part_relationships=[make.relationship(1, 2, 2)],
    )
    assert values(
        catalog_rule_scorecard(spark, source).filter("NOT passed"),
        "table_name",
        "kind",
        "rule",
        "violation_count",
    ) == [
        ("catalog_parts", "length", "part_number", 1),
        ("catalog_parts", "not_null", "created_at", 1),
        ("item_attributes", "foreign_key", "attribute_name", 1),
        ("part_relationships", "check", "self_reference", 1),
        ("pricebook_versions", "unique", "version_code", 2),
    ]
