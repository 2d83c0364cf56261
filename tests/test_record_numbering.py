"""Tests for assigning IDs to loaded records without shuffling them."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests import builders as make
from tests.builders import values
from tests.plans import get_operator_input_columns, get_query_plan
from toolcrib.operators import numbering
from toolcrib.plans.loading import jobs
from toolcrib.sources.constants import create_local_dataframe


def test_assigns_ids_without_shuffling_search_text(spark, make_source):
    records = [
        make.record(i, "4711", search_text="Sub", is_valid_candidate=str(i != 63))
        for i in (2, 63, 64, 900)
    ]
    result_df = jobs.load_search_rows(
        spark, make_source(item_records=records, pricebook_versions=[make.version(1)])
    )
    assert not any(
        "search_text" in columns
        for columns in get_operator_input_columns("Exchange", get_query_plan(result_df))
    )
    assert values(result_df, "pricebook_item_id", "item_search_index_id") == [
        (1, 1),
        (3, 2),
        (4, 3),
    ]


@pytest.mark.parametrize("max_spans", [2, 1000])
def test_running_counts_match_cumulative_sums_in_key_order(
    spark, monkeypatch, max_spans
):
    monkeypatch.setattr(numbering, "MAX_BROADCAST_SPANS", max_spans)
    keys = [-(2**63), *range(-70, 130), *range(4000, 9000, 37), 2**33, 2**63 - 1]
    sizes = [key % 12 for key in keys]
    df = create_local_dataframe(
        spark, list(zip(keys, sizes))[::-1], "id bigint, size int"
    ).repartition(3)
    numbered_df = numbering.add_running_counts(
        df, "id", {"place": (F.lit(1), 1), "total": (F.col("size"), 11)}
    )
    actual = sorted(numbered_df.select("id", "place", "total").collect())
    assert actual == list(zip(keys, range(1, len(keys) + 1), accumulate(sizes)))


def test_duplicate_keys_get_unique_row_numbers(spark):
    df = create_local_dataframe(spark, [(5,), (5,), (6,)], "id bigint")
    numbered_df = numbering.add_running_counts(df, "id", {"place": (F.lit(1), 1)})
    assert values(numbered_df, "id", "place") == [(5, 1), (5, 2), (6, 3)]


def test_rejects_only_versions_with_duplicate_source_row_numbers(spark, make_source):
    source_rows = [(1, "0"), (1, "63"), (1, "64"), (1, "127"), (2, "63"), (2, " 063")]
    records = [
        make.record(i, "4711", version, source_row_number=row)
        for i, (version, row) in enumerate(source_rows)
    ]
    source = make_source(
        item_records=records, pricebook_versions=[make.version(1), make.version(2)]
    )
    report_df = jobs.load_dry_run(spark, source)
    assert values(report_df, "status", "csv_row_count") == [
        ("dry_run_completed", 4),
        ("refused", 2),
    ]
