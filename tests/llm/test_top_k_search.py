"""Tests for pruned top-k search against a brute-force inner product search."""

import math

import duckdb
import numpy as np
import pytest

from toolcrib.llm import jobs, sql
from toolcrib.llm.block_index import BlockIndex, cast_for_exact_matmul
from toolcrib.llm.top_k_search import quantize_embeddings, top_k_by_inner_product
from toolcrib.sources.constants import create_local_dataframe


def brute_force_top_k(embeddings: dict[int, list], k: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * x) for x in values]
        for vec_id, values in embeddings.items()
    }
    expected = []
    for query_id, query in sorted(vectors.items()):
        scores = {
            vec_id: sum(a * b for a, b in zip(query, candidate))
            for vec_id, candidate in vectors.items()
        }
        ranked_ids = sorted(
            vectors.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return expected


def run_top_k_search(spark, rows: list[tuple], **sizes: int) -> list[tuple]:
    embeddings_df = create_local_dataframe(
        spark,
        [(*row, "x") for row in rows],
        "vec_id bigint, embedding array<double>, score string",
    )
    vectors_df = quantize_embeddings(embeddings_df)
    return sorted(
        map(tuple, top_k_by_inner_product(vectors_df, vectors_df, 5, **sizes).collect())
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"block_size": 1, "range_vectors": 70, "group_queries": 90}]
)
def test_search_is_exact_with_ties_and_edge_case_vectors(spark, sizes):
    random_vectors = (np.random.default_rng(0).integers(-2, 3, (300, 4)) / 100).tolist()
    valid_embeddings = dict(
        enumerate(
            [
                *random_vectors,
                *[[0.5, 0, 0, 0]] * 30,
                [],
                [0.3],
                [0.1] * 9,
                [4e6 + 1, 1],
                [4e6 + 1, 1.01],
            ],
            -9,
        )
    )
    invalid_rows = [
        (900, None),
        (901, [None, 1.0]),
        (902, [math.nan]),
        (903, [-math.inf]),
        (None, [9.0]),
        (-9, [-7.0]),
    ]
    assert run_top_k_search(
        spark,
        [*valid_embeddings.items(), (5, valid_embeddings[5]), *invalid_rows],
        **sizes
    ) == brute_force_top_k(valid_embeddings, 5)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_handles_fewer_than_k_vectors(spark, count):
    embeddings = {vec_id: [-0.1 * vec_id, 0.2] for vec_id in range(count)}
    assert run_top_k_search(spark, list(embeddings.items())) == brute_force_top_k(
        embeddings, 5
    )


def test_overflowing_scores_are_clamped_to_int64_range(spark):
    assert run_top_k_search(spark, [(1, [1e30]), (2, [-1e30])]) == [
        (1, 1, 2, -(2**63)),
        (2, 1, 1, -(2**63)),
    ]


def test_index_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-100, 100, (100, 32)), 80, axis=0) + rng.integers(
        -5, 5, (8000, 32)
    )
    queries, vectors = cast_for_exact_matmul(vectors[::400], vectors)
    index = BlockIndex(np.arange(8000), vectors, 8)
    hits = index.search(np.arange(0, 8000, 400), queries, 5, skip_own=False)
    assert (
        hits.vec_id.tolist()
        == np.argsort(-queries @ vectors.T, kind="stable")[:, :5].ravel().tolist()
    )
    assert index.blocks_scored < 0.05 * 20 * 1000


def test_job_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "embeddings.parquet")).create_view(
            "embeddings"
        )
        expected = sorted(connection.sql(sql.NEAREST_VECTORS).fetchall())
    assert (
        expected
        and sorted(
            map(tuple, jobs.search_nearest_vectors(spark, str(data_dir)).collect())
        )
        == expected
    )
