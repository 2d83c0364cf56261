"""Evaluate trained models on held-out request lines and against exact reference results."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests import builders as make
from tests.builders import values
from tests.comparison import run_sql
from toolcrib.functions.sql import (
    CANDIDATES,
    DISTINCT_LINES,
    clean,
    number,
    normalize_numbers,
)
from toolcrib.plans.learning import jobs, ranker
from toolcrib.plans.search.sql import NEAREST_IN_ANY_FAMILY
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.publication import Publication
from toolcrib.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(sample_data):
    return sample_data / "sf0.01"


def test_tool_family_model_beats_majority_baseline_and_can_be_reused(
    spark, tables, tmp_path
):
    predictions = dict(
        values(
            jobs.learn_tool_family(spark, tables, tmp_path),
            "line_id",
            "predicted_tool_family",
        )
    )
    lines = run_sql(
        tables,
        f"SELECT line_id, golden_set, expected_tool_family AS label FROM {DISTINCT_LINES}",
    )
    majority_label = Counter(
        line["label"] for line in lines if line["golden_set"] == "train"
    ).most_common(1)[0][0]
    held_out = [
        line
        for line in lines
        if line["golden_set"] == "test" and line["label"] is not None
    ]
    accuracy = np.mean(
        [predictions[line["line_id"]] == line["label"] for line in held_out]
    )
    assert len(predictions) == len(lines)
    assert (
        accuracy > np.mean([line["label"] == majority_label for line in held_out]) + 0.3
    )
    assert Publication(spark, tmp_path).read(
        "tool_family_accuracy"
    ).first().accuracy == pytest.approx(accuracy)
    assert (
        dict(
            values(
                jobs.learn_tool_family(spark, tables, model=tmp_path),
                "line_id",
                "predicted_tool_family",
            )
        )
        == predictions
    )


def test_tool_family_training_excludes_test_set(spark, make_source):
    held_out = [
        make.request_line(
            1, line_text="knife", expected_tool_family="cutter", golden_set="test"
        ),
        make.request_line(2),
    ]
    assert values(
        jobs.learn_tool_family(spark, make_source(request_lines=held_out)),
        "predicted_tool_family",
    ) == [None, None]
    training_line = make.request_line(
        3, line_text="grapple", expected_tool_family="overshot", golden_set="train"
    )
    predictions = jobs.learn_tool_family(
        spark, make_source(request_lines=[*held_out, training_line, training_line])
    )
    assert (
        values(predictions, "predicted_tool_family", "confidence")
        == [("overshot", 1.0)] * 3
    )


def test_ranker_keeps_all_candidates_and_improves_top1_accuracy(
    spark, tables, tmp_path
):
    candidates = run_sql(
        tables,
        f"""SELECT line_id, part_id, golden_set, part_number_normalized = {number("expected_part_number")} AS is_right,
                   list_position({normalize_numbers("retrieved_numbers")}, part_number_normalized) AS position
            FROM (SELECT *, unnest(list_distinct({normalize_numbers("retrieved_numbers")})) AS part_number_normalized
                FROM {DISTINCT_LINES})
            JOIN (SELECT DISTINCT part_id, part_number_normalized FROM {CANDIDATES}) USING (part_number_normalized)
            ORDER BY position DESC""",
    )
    ranked = values(
        jobs.learn_candidate_ranker(spark, tables, tmp_path),
        "line_id",
        "part_id",
        "result_rank",
    )
    assert [row[:2] for row in ranked] == sorted(
        (candidate["line_id"], candidate["part_id"]) for candidate in candidates
    )
    expected_parts = {
        candidate["line_id"]: candidate["part_id"]
        for candidate in candidates
        if candidate["is_right"] and candidate["golden_set"] == "test"
    }
    top_logged_parts = {
        candidate["line_id"]: candidate["part_id"] for candidate in candidates
    }
    accuracy_before = np.mean(
        [top_logged_parts[line] == part for line, part in expected_parts.items()]
    )
    accuracy_after = np.mean(
        [
            expected_parts[line] == part
            for line, part, rank in ranked
            if rank == 1 and line in expected_parts
        ]
    )
    assert accuracy_after > accuracy_before + 0.1
    report = Publication(spark, tmp_path).read("ranker_accuracy").first()
    assert (report.accuracy_before, report.accuracy_after) == pytest.approx(
        (accuracy_before, accuracy_after)
    )


def test_learned_embeddings_retrieve_expected_part_and_can_be_reused(
    spark, tables, tmp_path
):
    results = values(
        jobs.embed_search_text(spark, tables, tmp_path), "line_id", "pricebook_item_id"
    )
    lines = run_sql(
        tables,
        f"""SELECT line_id, least(count(*), 5) AS due,
                   list(pricebook_item_id) FILTER (part_number_normalized = {number("expected_part_number")})
                       AS right_items
            FROM {DISTINCT_LINES} JOIN {CANDIDATES} USING (product_family)
            JOIN item_search_index USING (pricebook_item_id)
            WHERE {clean("line_text")} <> '' GROUP BY line_id""",
    )
    assert Counter(line for line, _ in results) == {
        line["line_id"]: line["due"] for line in lines
    }
    pairs = set(results)
    answerable = [line for line in lines if line["right_items"]]
    assert (
        np.mean(
            [
                any((line["line_id"], item) in pairs for item in line["right_items"])
                for line in answerable
            ]
        )
        > 0.7
    )
    stored_vectors = Publication(spark, tmp_path).read("item_vectors")
    assert (
        stored_vectors.count()
        == run_sql(tables, "SELECT count(*) AS n FROM item_search_index")[0]["n"]
    )
    assert (
        values(
            jobs.embed_search_text(spark, tables, model=tmp_path),
            "line_id",
            "pricebook_item_id",
        )
        == results
    )


def test_rare_term_determines_top_match_in_large_vocabulary(spark, make_source):
    # These terms share a prefix, so their consonant skeletons cannot distinguish them.
    rare_terms = [
        "locknut" + "".join(letters)
        for letters in product("abcdefghijklmnopqr", repeat=3)
    ]
    source = make_source(
        pricebook_versions=[make.version(1)],
        catalog_parts=[make.part(1, "4711")],
        pricebook_items=[make.item(i, 1) for i in range(len(rare_terms))],
        item_search_index=[
            make.search_row(i, f"Description: Top Sub {term}")
            for i, term in enumerate(rare_terms)
        ],
        request_lines=[
            make.request_line(i, line_text=f"{term} sub")
            for i, term in enumerate(rare_terms)
        ],
    )
    top_matches = jobs.embed_search_text(spark, source, limit=1)
    assert len(rare_terms) > 5000 and top_matches.where(
        "line_id = pricebook_item_id"
    ).count() == len(rare_terms)


def test_ranker_features_use_all_items_of_a_part(spark, make_source):
    second_item = make.item(
        2,
        1,
        description="Locknut",
        logan_part_number="LX-9",
        complete_assembly_number="CA# 77",
    )
    query_fields = {"part_query": "lx-9", "assembly_query": "77"}
    line = make.request_line(
        1, line_text="locknut", retrieved_numbers=["4711", "4712"], **query_fields
    )
    source = make_source(
        pricebook_versions=[make.version(1)],
        catalog_parts=[make.part(1, "4711"), make.part(2, "4712")],
        pricebook_items=[
            make.item(1, 1, description="Nut"),
            second_item,
            make.item(3, 2, description="Locking Nut"),
        ],
        request_lines=[line],
    )
    read = Tables(spark, source).read
    candidates = ranker.options(read("request_lines"), Catalog(read))
    assert values(
        candidates, "part_id", "typed_cross_reference", "typed_assembly", "shared_words"
    ) == [
        (1, 1.0, 1.0, 0.5),
        (2, 0.0, 0.0, 0.25),
    ]


def lloyd_cost(points: np.ndarray, num_clusters: int) -> float:
    """Return the sum of squared distances for converged k-means with k-means++ initialization."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids):
        return np.maximum(1 - 2 * points @ centroids.T + (centroids**2).sum(axis=1), 0)

    centroids = points[:1]
    while len(centroids) < num_clusters:
        min_sq_distances = squared_distances(centroids).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())
                ],
            ]
        )
    for _ in range(100):
        labels = squared_distances(centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    return squared_distances(centroids).min(axis=1).sum()


def test_clustering_has_low_cost_and_correct_distances(spark, tables, tmp_path):
    assignments = jobs.cluster_item_vectors(spark, tables, tmp_path).toPandas()
    assert Publication(spark, tmp_path).read("cluster_fit").first().converged
    vectors = {
        row["pricebook_item_id"]: row["embedding"]
        for row in run_sql(tables, "FROM item_search_index")
    }
    points = np.array([vectors[item] for item in assignments.pricebook_item_id])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    ids, labels, sizes = np.unique(
        assignments.cluster_id, return_inverse=True, return_counts=True
    )
    centroids = np.array([points[labels == i].mean(axis=0) for i in range(len(ids))])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert 0 <= ids.min() and ids.max() < 64
    assert list(assignments.cluster_size) == list(sizes[labels])
    np.testing.assert_allclose(
        assignments.distance, distances[np.arange(len(labels)), labels], atol=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == labels) > 0.95
    assert (assignments.distance**2).sum() < 1.1 * lloyd_cost(points, 64)


def test_ann_search_has_high_recall_and_reuses_index(spark, tables, tmp_path):
    exact_results = run_sql(tables, NEAREST_IN_ANY_FAMILY)
    tenth_best = {
        row["line_id"]: row["similarity"]
        for row in exact_results
        if row["result_rank"] == 10
    }
    true_cosine = {
        (row["line_id"], row["pricebook_item_id"]): row["similarity"]
        for row in exact_results
    }
    columns = ("line_id", "pricebook_item_id", "similarity")
    results = values(jobs.semantic_ann(spark, tables, tmp_path), *columns)
    assert {line for line, *_ in results} == set(tenth_best)
    assert sum(
        similarity >= tenth_best[line] - 1e-6 for line, _, similarity in results
    ) > 0.92 * len(exact_results)
    assert all(
        abs(true_cosine.get((line, item), similarity) - similarity) < 1e-12
        for line, item, similarity in results
    )
    assert Publication(spark, tmp_path).read("vector_index").columns == [
        "item_id",
        "features",
        "cell",
    ]
    assert values(jobs.semantic_ann(spark, tables, model=tmp_path), *columns) == results

    single_line = (
        Tables(spark, tables).read("request_lines").where(f"line_id = {results[0][0]}")
    )
    Publication(spark, tmp_path / "lone").publish("request_lines", single_line)
    assert (
        values(
            jobs.semantic_ann(spark, [tmp_path / "lone", tables], model=tmp_path),
            *columns,
        )
        == results[:10]
    )


def test_jobs_handle_catalog_with_one_valid_vector(spark, make_source):
    vectors = [[1.0] * 32, [0.0] * 32, [1.0] * 31, None]
    source = make_source(
        pricebook_versions=[make.version(1)],
        catalog_parts=[make.part(1, "4711")],
        pricebook_items=[make.item(i, 1) for i in range(4)],
        item_search_index=[
            make.search_row(i, "Top Sub", embedding=vector)
            for i, vector in enumerate(vectors)
        ],
        request_lines=[
            make.request_line(1, embedding=[2.0] * 32, line_text="unheard of"),
            make.request_line(2, line_text=" nan "),
        ],
    )
    assert values(
        jobs.semantic_ann(spark, source), "line_id", "pricebook_item_id", "part_number"
    ) == [(1, 0, "4711")]
    assert values(
        jobs.cluster_item_vectors(spark, source),
        "pricebook_item_id",
        "cluster_size",
        "distance",
    ) == [(0, 1, 0.0)]
    text_results = values(
        jobs.embed_search_text(spark, source),
        "line_id",
        "result_rank",
        "pricebook_item_id",
        "similarity",
    )
    assert text_results == [(1, i + 1, i, 0.0) for i in range(4)]
