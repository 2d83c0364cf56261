"""Tests for shuffle volume and edge-case row handling in retrieval and ranking."""

import pytest

from tests import builders as make
from tests.builders import values
from tests.plans import get_operator_input_columns, get_shuffle_row_counts
from toolcrib.plans.matching import evaluation, jobs
from toolcrib.plans.matching.evidence import RetrievalResult
from toolcrib.sources.constants import create_local_dataframe

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
VECTOR = [1.0] * 32


@pytest.fixture
def shop(make_source):
    default_tables = {
        "pricebook_versions": [make.version(1)],
        "catalog_parts": [make.part(1, "4711"), make.part(2, "4712")],
        "pricebook_items": [
            make.item(1, 1, complete_assembly_number="CA-9000"),
            make.item(2, 2),
        ],
        "item_search_index": [
            make.search_row(1, "Top Sub", embedding=VECTOR),
            make.search_row(2, "Top Nut"),
        ],
        "request_lines": [
            make.request_line(
                1, line_text="top sub", assembly_query="9000", embedding=VECTOR
            )
        ],
    }
    return lambda **overrides: make_source(**{**default_tables, **overrides})


@pytest.fixture
def sides(spark):
    """Return queries and items with identical features, covering small, large, matched, unmatched and null groups."""

    def make_features_df(side, group_sizes):
        groups = [group for group, size in group_sizes.items() for _ in range(size)]
        rows = [(group, i, [1.0]) for i, group in enumerate(groups)]
        return create_local_dataframe(
            spark, rows, f"family int, {side}_id bigint, features array<float>"
        )

    return make_features_df(
        "query", {0: 1, 1: 3, 2: 1, 3: 1, 4: 3, None: 1}
    ), make_features_df("item", {0: 1, 1: 1, 2: 5, 5: 1, 6: 3, None: 3})


NEAREST = [(0, 0), (1, 1), (2, 1), (3, 1), (4, 2)]


def test_search_rows_are_shuffled_once_for_item_join(spark, shop, settings, plans):
    with settings(NO_BROADCAST):
        review_df = jobs.match_requests(spark, shop())
    assert values(review_df, "recommendation_rank", "part_number", "total_score") == [
        (1, "4711", 3),
        (2, "4712", 0.5),
    ]
    shuffled_columns = [
        columns
        for columns in get_operator_input_columns("Exchange", *plans)
        if "search_text" in columns
    ]
    assert shuffled_columns == [
        {"item_search_index_id", "pricebook_item_id", "search_text", "embedding"}
    ]


def test_duplicate_ids_and_nulls_do_not_fan_out_trace_rows(spark, shop):
    request_line = make.request_line(1, line_text="sub")
    source = shop(
        pricebook_items=[make.item(1, 1), make.item(1, 1), make.item(2, 2)],
        item_search_index=[
            *[make.search_row(1, "Top Sub")] * 2,
            make.search_row(2, None),
            make.search_row(2, "Sub", item_search_index_id=3),
            make.search_row(None, "Sub"),
        ],
        request_lines=[
            request_line,
            request_line,
            make.request_line(2),
            make.request_line(3, line_text="sub", product_family=None),
        ],
    )
    traces_df = jobs.trace_matched_values(spark, source)
    assert (
        values(traces_df, "line_id", "pricebook_item_id", "source_record_id")
        == [(1, 1, 1)] * 2
    )


def test_ranking_does_not_shuffle_item_details_or_token_id_lists(spark, shop, plans):
    ranking_df = jobs.candidate_ranking(spark, shop())
    assert values(ranking_df, "part_number", "methods") == [
        ("4711", ["assembly", "keyword", "semantic"]),
        ("4712", ["keyword"]),
    ]
    exchange_columns = get_operator_input_columns("(?:Broadcast)?Exchange", *plans)
    assert not any(
        columns & {"description", "logan_description", "source_workbook"}
        for columns in exchange_columns
    )
    # "buf" is Spark's name for the partial aggregation buffer of a collected list.
    assert not any({"line_id", "buf"} <= columns for columns in exchange_columns)


def compute_keyword_metrics(spark, expected, part_numbers, retrieved):
    """Compute metrics from each line's ``expected`` part number and ``retrieved`` items, given item ``part_numbers``."""
    rows = [
        (line_id, item_id, "keyword", rank, 1 / rank)
        for line_id, item_ids in retrieved.items()
        for rank, item_id in enumerate(item_ids, 1)
    ]
    result_schema = "line_id bigint, pricebook_item_id bigint, retrieval_method string, method_rank int"
    evidence_df = create_local_dataframe(
        spark, rows, f"{result_schema}, rank_contribution double"
    )
    items_df = create_local_dataframe(
        spark, part_numbers, "pricebook_item_id bigint, part_number_normalized string"
    )
    items_df = items_df.selectExpr(
        "*", "pricebook_item_id AS part_id", "part_number_normalized AS part_number"
    )
    golden_df = create_local_dataframe(
        spark, expected.items(), "line_id bigint, expected string"
    )
    return evaluation.compute_method_metrics(
        golden_df, RetrievalResult(evidence_df, items_df, None)
    )


def collect_answered_metrics(metrics_df):
    return {
        row.retrieval_method: row[1:]
        for row in metrics_df.collect()
        if row.answered_count
    }


def test_irrelevant_results_are_not_shuffled_for_item_join(spark, settings):
    line_ids, item_ids = range(20), range(50)
    with settings(NO_BROADCAST):
        part_numbers = [(item_id, f"K{item_id}") for item_id in item_ids]
        metrics_df = compute_keyword_metrics(
            spark,
            dict.fromkeys(line_ids, "K3"),
            part_numbers,
            dict.fromkeys(line_ids, item_ids),
        )
        assert collect_answered_metrics(metrics_df) == dict.fromkeys(
            ["keyword", "combined"], (20, 20, 0, 0, 1, 0.25)
        )
    # One shuffle for the combined ranking and one for the join with the expected part numbers.
    assert (
        sum(
            row_count >= len(line_ids) * len(item_ids)
            for row_count in get_shuffle_row_counts(metrics_df)
        )
        == 2
    )


def test_metrics_with_noncontiguous_duplicate_unknown_and_null_part_numbers(spark):
    part_numbers = [
        (1, "A"),
        (2, "B"),
        (3, None),
        (4, "A"),
        (4, "A"),
        (5, "B"),
        (5, "C"),
        (6, "A"),
    ]
    expected = {
        1: "A",
        2: "C",
        3: "UNKNOWN",
        4: "A",
        5: "A",
        6: "B",
        7: None,
        None: "A",
    }
    retrieved = {
        1: [2, 3, 5, 4, 1],
        2: [1, 5],
        3: [1, 2],
        5: [5, 2, 3],
        6: [5],
        7: [3],
        None: [1],
    }
    metrics = collect_answered_metrics(
        compute_keyword_metrics(spark, expected, part_numbers, retrieved)
    )
    assert metrics == dict.fromkeys(
        ["keyword", "combined"], (8, 6, 1 / 8, 2 / 8, 3 / 8, 1.75 / 8)
    )
