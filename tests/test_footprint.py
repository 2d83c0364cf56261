"""Test what jobs broadcast, shuffle and materialize.

Small tables produce the same query plans that would be too expensive on a large catalog.
"""

import numpy as np
import pytest

from tests import builders as make
from tests.builders import values
from tests.plans import (
    get_operator_input_columns,
    get_query_plan,
    get_shuffle_row_counts,
)
from toolcrib.plans.audit import constraints
from toolcrib.plans.audit import jobs as audit
from toolcrib.plans.catalog.jobs import publish_relationships
from toolcrib.plans.learning import ranker, vector_index
from toolcrib.plans.matching import recommendations, tracing, validation
from toolcrib.plans.matching.evidence import RetrievalResult
from toolcrib.sources import scratch
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.constants import create_local_dataframe
from toolcrib.sources.publication import Publication
from toolcrib.sources.tables import Tables


@pytest.fixture
def catalog(spark, make_source):
    base_tables = {
        "pricebook_versions": [make.version(1)],
        "catalog_parts": [make.part(1, "4711"), make.part(2, "4712")],
        "pricebook_items": [make.item(1, 1), make.item(2, 2)],
    }
    return lambda **tables: make_source(**{**base_tables, **tables})


def test_scorecard_does_not_broadcast_keys(spark, catalog, plans):
    source = catalog(
        item_attributes=[
            make.attribute(i, item_id, "size", "4")
            for i, item_id in enumerate([1, 9, 9])
        ]
    )
    failed_rules_df = audit.catalog_rule_scorecard(spark, source).filter(
        "kind = 'foreign_key' AND NOT passed"
    )
    assert values(failed_rules_df, "table_name", "rule", "violation_count") == [
        ("item_attributes", "pricebook_item_id", 2)
    ]
    assert all(
        "_block" in columns
        for columns in get_operator_input_columns("BroadcastExchange", *plans)
    )


def test_vector_search_does_not_materialize_queries_per_cell(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    item_vectors, query_vectors = (
        rng.integers(-9, 10, (count, 32)).astype(float) for count in (900, 40)
    )
    item_vectors[::3] = query_vectors[0]
    vectors_df = create_local_dataframe(
        spark, enumerate(item_vectors.tolist()), "item_id bigint, features array<float>"
    )
    queries_df = create_local_dataframe(
        spark,
        enumerate(query_vectors.tolist()),
        "query_id bigint, features array<float>",
    )
    index = vector_index.VectorIndex.build(
        vectors_df, Publication(spark, tmp_path), max_passes=3, cell_vectors=8
    )
    written_row_counts = []
    original_write = scratch._written

    def write_spy(df, *args):
        written_row_counts.append(df.count())
        return original_write(df, *args)

    def get_nearest_neighbors(**options):
        return values(
            index.search(queries_df, 5, **options),
            "query_id",
            "result_rank",
            "item_id",
            "score",
        )

    monkeypatch.setattr(scratch, "_written", write_spy)
    single_shard_results = get_nearest_neighbors()
    assert max(written_row_counts, default=0) <= len(query_vectors)

    monkeypatch.setattr(vector_index, "SHARD_VECTORS", 200)
    assert get_nearest_neighbors() == single_shard_results

    monkeypatch.setattr(vector_index, "DIRECTORY_CELLS", 30)
    cosines = (
        query_vectors
        @ item_vectors.T
        / np.outer(
            np.linalg.norm(query_vectors, axis=1), np.linalg.norm(item_vectors, axis=1)
        )
    )
    top_item_ids = np.argsort(-cosines, axis=1, kind="stable")[:, :5]
    expected = [
        (query_id, i + 1, item_id, cosines[query_id, item_id])
        for (query_id, i), item_id in np.ndenumerate(top_item_ids)
    ]
    assert get_nearest_neighbors(breadth=100) == expected


def test_foreign_key_violations_are_counted_per_column_without_broadcast(
    spark, catalog
):
    relationships = [
        make.relationship(1, 9, 9),
        make.relationship(1, 9, 9),
        make.relationship(2, 1, 9),
        make.relationship(3, None, 8),
    ]
    source = catalog(
        part_relationships=relationships, item_aliases=[make.alias(1, "sub", part_id=8)]
    )
    violations_df = audit.violations_foreign_key(spark, source)
    assert not get_operator_input_columns(
        "BroadcastExchange", get_query_plan(violations_df)
    )
    assert values(violations_df, *violations_df.columns) == [
        ("item_aliases", "part_id", "8", 1),
        ("part_relationships", "child_part_id", "8", 1),
        ("part_relationships", "child_part_id", "9", 3),
        ("part_relationships", "parent_part_id", "9", 2),
    ]


def test_foreign_key_check_does_not_shuffle_a_row_per_valid_id(spark, catalog, plans):
    items = [make.item(i, 1) for i in range(5000)]
    attributes = [make.attribute(i, i, "size", "4") for i in range(5001)]
    violations_df = audit.violations_foreign_key(
        spark, catalog(pricebook_items=items, item_attributes=attributes)
    )
    assert violations_df.collect() == [
        ("item_attributes", "pricebook_item_id", "5000", 1)
    ]
    assert 0 < sum(get_shuffle_row_counts(violations_df)) < 50
    assert not get_operator_input_columns("BroadcastExchange", *plans)


@pytest.mark.parametrize("crowded", [False, True])
def test_foreign_key_violations_are_exact_across_bigint_range(
    spark, catalog, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(constraints, "SIEVE_WORDS", 1)
    random_ids = np.random.default_rng(0).integers(-(2**63), 2**63, 100).tolist()
    ids = [-(2**63), 2**63 - 1, *range(-130, 130), *random_ids]
    part_ids, item_ids = ids[::2], ids[::3]
    source = catalog(
        catalog_parts=[make.part(part_id, "4711") for part_id in part_ids],
        pricebook_items=[make.item(item_id, part_ids[0]) for item_id in item_ids],
        item_aliases=[
            make.alias(1, "sub", part_id=key, pricebook_item_id=key)
            for key in [*ids, *ids, None]
        ],
    )
    violations_df = audit.violations_foreign_key(spark, source)
    assert values(violations_df, *violations_df.columns) == sorted(
        ("item_aliases", column, str(key), 2)
        for column, valid_ids in [
            ("part_id", part_ids),
            ("pricebook_item_id", item_ids),
        ]
        for key in set(ids) - set(valid_ids)
    )


def test_publish_relationships_does_not_broadcast_keys(spark, catalog, plans):
    relationships = [
        make.relationship(1, 1, 2),
        make.relationship(2, 1, 2),
        *[make.relationship(3, 8, 9, child_pricebook_item_id=9)] * 2,
        make.relationship(4, 2, 1),
        make.relationship(4, 2, 9),
        make.relationship(5, 2, 1, relationship_type_code="resembles"),
    ]
    outcomes_df = publish_relationships(
        spark, catalog(part_relationships=relationships)
    )
    assert values(outcomes_df, *outcomes_df.columns) == [
        (1, "published", 1),
        (2, "duplicate_context", 1),
        (3, "unknown_reference", 2),
        (4, "id_conflict", 2),
        (5, "unknown_reference", 1),
    ]
    assert not get_operator_input_columns("BroadcastExchange", *plans)


def test_request_line_is_not_shuffled_once_per_option(spark, catalog, plans):
    line = make.request_line(
        1, line_text="top", retrieved_numbers=["4712", "4711"], embedding=[1.0] * 32
    )
    search_rows = [make.search_row(1, "Top Sub", embedding=[2.0] * 32)]
    read = Tables(
        spark, catalog(request_lines=[line], item_search_index=search_rows)
    ).read
    options_df = ranker.options(read("request_lines"), Catalog(read))
    assert values(
        options_df, "part_id", "logged_order", "shared_words", "similarity"
    ) == [
        (1, 0.5, 0.5, 1.0),
        (2, 1.0, 0.5, 0.0),
    ]
    option_shuffles = [
        columns
        for columns in get_operator_input_columns("Exchange", *plans)
        if "logged_position" in columns
    ]
    assert option_shuffles and not any(
        columns & {"clues", "embedding"} for columns in option_shuffles
    )


def test_candidate_validation_does_not_shuffle_description_twice(spark, catalog):
    item_features_df = validation.build_item_features(
        Catalog(Tables(spark, catalog()).read)
    )
    ranking_schema = (
        "line_id bigint, pricebook_item_id bigint, result_rank int, part_number string"
    )
    requirements_schema = """line_id bigint, entry_no int, component string, typed string, part_ref string, typed_is_real boolean,
        ref_is_real boolean, tool_family string, qualities array<string>,
        wanted_sizes array<struct<inches: double, names: array<string>>>"""
    entries = [
        (1, entry_no, component, *[None] * 7)
        for entry_no, component in enumerate([None, "nut", "sub", "sub"], 1)
    ]
    ranking_df = create_local_dataframe(spark, [(1, 1, 1, "4711")] * 2, ranking_schema)
    requirements_df = create_local_dataframe(spark, entries, requirements_schema)
    verdicts_df = validation.verdicts(ranking_df, requirements_df, item_features_df)
    exchange_inputs = get_operator_input_columns(
        "(?:Broadcast)?Exchange", get_query_plan(verdicts_df)
    )
    assert any("description" in columns for columns in exchange_inputs) and not any(
        "described" in columns for columns in exchange_inputs
    )
    assert values(verdicts_df, "entry_no", "verdict", "agreements") == [
        (3, "fits", ["component"])
    ]


def test_trace_evidence_does_not_shuffle_search_text_per_line(spark, catalog, settings):
    source = catalog(
        request_lines=[make.request_line(1, line_text="ts; a=b|pls nut")],
        item_search_index=[make.search_row(1, "Sub | a=b pls")],
        domain_synonyms=[make.synonym(1, "ts", "top sub"), make.synonym(2, "pls", "")],
    )
    parts_catalog = Catalog(Tables(spark, source).read)
    evidence_schema = "line_id bigint, pricebook_item_id bigint, retrieval_method string, score double"
    retrieval = RetrievalResult(
        create_local_dataframe(spark, [(1, 1, "keyword", 2.0)], evidence_schema),
        parts_catalog.candidates,
        parts_catalog.search_rows,
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        traces_df = tracing.trace_evidence(
            retrieval, parts_catalog.read("request_lines"), parts_catalog
        )
        assert not any(
            {"line_id", "held"} <= columns
            for columns in get_operator_input_columns(
                "Exchange", get_query_plan(traces_df)
            )
        )
    assert values(traces_df, "query_term", "matched_value", "via_synonym") == [
        ("a=b", "a=b", False),
        ("ts", "sub", True),
    ]


def test_recommendations_are_selected_before_joining_descriptions(spark, catalog):
    items = [
        make.item(1, 1, source_sheet=" "),
        make.item(2, 1, description="Nut"),
        make.item(3, 1),
    ]
    parts_catalog = Catalog(
        Tables(
            spark,
            catalog(
                pricebook_items=items,
                request_lines=[make.request_line(1), make.request_line(2)],
            ),
        ).read
    )
    ranking_schema = "line_id bigint, pricebook_item_id bigint, result_rank int, part_id bigint, part_number string"
    ranking_df = create_local_dataframe(
        spark,
        [(1, i, i, 1, "4711", 1.0) for i in (1, 2, 3)],
        f"{ranking_schema}, total_score double",
    )
    review_df = recommendations.review_table(
        parts_catalog.read("request_lines"), ranking_df, parts_catalog.candidates
    )
    assert not any(
        {"line_id", "description"} <= columns
        for columns in get_operator_input_columns("Exchange", get_query_plan(review_df))
    )
    assert values(review_df, "line_id", "recommendation_rank", "description") == [
        (1, 1, "Nut"),
        (2, 0, None),
    ]
