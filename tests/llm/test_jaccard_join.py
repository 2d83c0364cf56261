"""Tests for the Jaccard similarity join, checked against a brute-force comparison of all pairs."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    make_near_duplicate,
    generate_text,
    make_dirty_rows,
)
from toolcrib.llm import jobs
from toolcrib.llm.jaccard_join import BLOCK_SHINGLES, cluster_near_duplicates
from toolcrib.llm.minhash import (
    SIGNATURE_DTYPE,
    JaccardSettings,
    fewest_matches,
    prune_candidate_pairs,
    shingle_sets,
    compute_signature,
)


def brute_force_clusters(texts: dict[int, str]) -> dict[int, tuple]:
    def extract_shingles(text: str) -> set:
        words = text.encode().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    link_counts = dict.fromkeys(shingles, 0)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if 5 * overlap >= 4 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (
            min(clusters[doc_id]),
            min(
                other_id
                for other_id in clusters[doc_id]
                if shingles[other_id] == doc_shingles
            ),
            link_counts[doc_id],
        )
        for doc_id, doc_shingles in shingles.items()
    }


def collect_clusters(clusters_df) -> dict[int, tuple]:
    rows = clusters_df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: (row.class_id, row.copy_of, row.n_links) for row in rows}


@pytest.mark.parametrize("block_shingles", [BLOCK_SHINGLES, 12_000])
def test_clusters_and_link_counts_match_brute_force(spark, block_shingles):
    base_text = generate_text(150, 1)
    passage = generate_text(60, 2)
    words = generate_text(400, 3).split()
    dense_cluster = [
        make_near_duplicate(base_text, seed % 5, seed) for seed in range(90)
    ]
    sliding_windows = [
        " ".join(words[start : start + 150]) for start in range(0, 250, 10)
    ]
    threshold_cases = [
        " ".join(generate_text(104, 4).split()[:length]) for length in (104, 84, 83)
    ]
    boilerplate = [
        f"{passage} {generate_text(5 + seed, 100 + seed)}" for seed in range(40)
    ]
    long_pair = [
        generate_text(30_000, 5),
        make_near_duplicate(generate_text(30_000, 5), 500, 6),
    ]
    whitespace_cases = [
        base_text.replace(" ", "\t "),
        "two words",
        "two  words",
        "two words more",
    ]
    rows, texts = make_dirty_rows(
        [
            *dense_cluster,
            *sliding_windows,
            *threshold_cases,
            *boilerplate,
            *long_pair,
            *whitespace_cases,
        ]
    )
    docs = create_documents_df(spark, rows).withColumns(
        {"size": F.lit("x"), "class_id": F.lit(None)}
    )
    expected = brute_force_clusters(texts)
    assert max(link_count for _, _, link_count in expected.values()) > 50
    assert (
        collect_clusters(cluster_near_duplicates(docs, block_shingles=block_shingles))
        == expected
    )


@pytest.mark.parametrize("count", [0, 3])
def test_dissimilar_documents_form_singleton_clusters(spark, count):
    docs = create_documents_df(
        spark, [(seed, generate_text(30, seed)) for seed in range(count)]
    )
    assert collect_clusters(cluster_near_duplicates(docs)) == {
        doc_id: (doc_id, doc_id, 0) for doc_id in range(count)
    }


@pytest.mark.parametrize("compared", [32, 96, 160])
def test_match_cutoff_is_where_posterior_crosses_tolerance(compared):
    similarity = (np.arange(200_000) + 0.5) / 200_000

    def compute_posterior(matches: int) -> float:
        density = similarity**matches * (1 - similarity) ** (compared - matches)
        return density[similarity >= 0.8].sum() / density.sum()

    min_matches = fewest_matches(compared, 0.8, 1e-6)
    assert compute_posterior(min_matches - 1) < 1e-6 <= compute_posterior(min_matches)


@pytest.mark.parametrize(
    ("kept_words", "survivors"), [(84, range(300, 301)), (49, range(3))]
)
def test_pruning_keeps_threshold_pairs_once_and_drops_dissimilar_pairs(
    kept_words, survivors
):
    settings = JaccardSettings()
    texts = [
        " ".join(generate_text(104, seed).split()[:length])
        for seed in range(300)
        for length in (104, kept_words)
    ]
    signature_bytes = b"".join(
        compute_signature(shingles, settings.signature_values)
        for shingles in shingle_sets(pa.array(texts), 5)
    )
    signatures = np.frombuffer(signature_bytes, SIGNATURE_DTYPE).reshape(600, -1)
    left = np.arange(0, 600, 2)
    bands = (np.full(600, band) for band in range(settings.bands))
    pairs_by_band = [
        prune_candidate_pairs(signatures, band, left, left + 1, settings)
        for band in bands
    ]
    assert sum(len(pairs[0]) for pairs in pairs_by_band) in survivors


def test_job_matches_brute_force_on_sample_data(spark, sample_data):
    folder = sample_data / "sf0.001"
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(folder / "documents.parquet").to_pylist()
    }
    assert collect_clusters(
        jobs.link_similar_documents(spark, str(folder))
    ) == brute_force_clusters(texts)
