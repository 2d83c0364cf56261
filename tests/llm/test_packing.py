"""Tests for sequence packing: exact knapsack pricing, plan coverage, packing efficiency and token placement."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    reference_token_ids,
    generate_text,
    make_dirty_rows,
)
from toolcrib.errors import InvalidOptionError
from toolcrib.llm import jobs
from toolcrib.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_pieces_to_sequences,
)
from toolcrib.llm.packing_plan import Knapsack, solve_fractional_cover, plan_sequences
from toolcrib.llm.tokenizing import vocabulary_path


def planned_length_histogram(plan: dict, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1)
    for pattern, count in plan.items():
        assert 0 < sum(pattern) <= capacity and count > 0
        np.add.at(histogram, list(pattern), count)
    return histogram


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=10), st.data())
def test_knapsack_stays_optimal_as_prices_decrease(values, data):
    prices = np.array([-np.inf, *values])

    def compute_optimal_value(capacity: int) -> float:
        return max(
            [
                0,
                *(
                    prices[length] + compute_optimal_value(capacity - length)
                    for length in range(1, capacity + 1)
                ),
            ]
        )

    knapsack = Knapsack(prices)
    for length in data.draw(st.permutations(range(1, len(prices)))):
        pattern = knapsack.fill(len(values), tolerance=0)
        assert sum(pattern) <= len(values) and prices[
            pattern
        ].sum() == compute_optimal_value(len(values))
        prices[length] = data.draw(st.sampled_from([prices[length] / 2, -np.inf]))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=16)
)
def test_plan_has_exactly_one_slot_per_piece(counts):
    histogram = np.array([0, *counts])
    assert np.allclose(
        planned_length_histogram(solve_fractional_cover(histogram), len(counts)),
        histogram,
    )
    assert np.array_equal(
        planned_length_histogram(plan_sequences(histogram), len(counts)), histogram
    )


def test_plan_is_near_optimal_on_best_fit_decreasing_worst_case():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = [6000, 6000, 6000, 12_000]
    assert sum(plan_sequences(histogram).values()) <= 9010


def test_lognormal_lengths_pack_with_minimal_padding():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 1, 200_000).astype(np.int64) % 2048 + 1
    )
    assert (
        sum(plan_sequences(np.bincount(lengths, minlength=2049)).values())
        < 1.0003 * lengths.sum() / 2048
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rows, texts = make_dirty_rows(
        [generate_text(3 + seed % 40, seed) for seed in range(300)]
        + [generate_text(5000, 999), " a" * 127]
    )
    docs = create_documents_df(spark, rows).withColumns(
        {"length": F.lit("x"), "offset": F.lit(None)}
    )
    assignments_df = assign_pieces_to_sequences(
        tokenize_into_pieces(docs, vocabulary_path(jobs.TOKENIZER_FILE), 0, 128), 128
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(assignments_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    piece_counts = Counter()
    for row in assignments_df.orderBy("doc_id", "piece").collect():
        assert (row.piece, row.start) == (
            piece_counts[row.doc_id],
            len(tokens_by_doc[row.doc_id]),
        )
        assert row.length == 128 or row.piece == 0
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
        piece_counts[row.doc_id] += 1
    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(text), 0] for doc_id, text in texts.items()
    }
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 128
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= 1.01 * total_tokens / 128 + 1
    )


def test_assignments_are_independent_of_input_partitioning(spark):
    docs = create_documents_df(
        spark, [(doc_id, "the same words") for doc_id in range(500)]
    )
    baseline, repartitioned = (
        sorted(
            jobs.build_packing_report(
                docs.repartition(num_partitions), capacity=16
            ).collect()
        )
        for num_partitions in (1, 7)
    )
    assert (
        baseline == repartitioned
        and len({(row.sequence_id, row.offset) for row in baseline}) == 500
    )


def test_empty_input_produces_no_sequences(spark):
    assert jobs.build_packing_report(create_documents_df(spark, [])).collect() == []


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(InvalidOptionError):
        assign_pieces_to_sequences(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 17 AS length"), 16
        )
