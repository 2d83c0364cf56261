"""Tests for the quality rules against brute-force references and for the classifier on held-out labels."""

import os

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    make_dirty_rows,
)
from toolcrib.llm import jobs, sql
from toolcrib.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from toolcrib.llm.quality_classifier import (
    fit_quality_model,
    with_features,
    with_scores,
)
from toolcrib.llm.repetition import (
    drop_repetitive,
    evaluate_repetition,
    maximal_repeats,
)
from toolcrib.llm.text_features import FEATURES, extract_text_features
from toolcrib.llm.words import split_words
from toolcrib.sources.constants import create_local_dataframe


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(st.sampled_from("abc"), max_size=25), min_size=1, max_size=4))
def test_maximal_repeats_match_brute_force(texts):
    expected, offset = [], 0
    for words in texts:
        positions = range(len(words))
        spans = {
            (a, a + len(os.path.commonprefix([words[a:], words[b:]])))
            for a in positions
            for b in positions
            if a != b
        }
        maximal_spans = [
            (a, b)
            for a, b in spans
            if a < b and sum(c <= a and b <= d for c, d in spans) == 1
        ]
        expected += [
            (offset + start, end - start) for start, end in sorted(maximal_spans)
        ]
        offset += len(words)
    assert (
        list(
            zip(
                *maximal_repeats(
                    split_words(pa.array([" ".join(words) for words in texts]))
                )
            )
        )
        == expected
    )


def test_base_quality_measures_match_reference_sql(spark, sample_data, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d\n \n \nline\nline\nline \n",
        "la " * 60,
        generate_text(50_000, 1) * 2,
    ]
    sample_df = spark.read.parquet(
        str(sample_data / "sf0.01" / "documents.parquet")
    ).select("doc_id", "text")
    sample_df.union(create_documents_df(spark, enumerate(texts, -100))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(tmp_path / "documents.parquet" / "*.parquet")
        ).create_view("documents")
        expected = connection.sql(sql.BASE_QUALITY_MEASURES)
        actual_df = jobs.apply_quality_rules(spark, str(tmp_path))
        assert sorted(
            map(tuple, actual_df.select(expected.columns).collect())
        ) == sorted(expected.fetchall())
    assert actual_df.filter("kept AND base_failed").isEmpty()


def test_rejects_documents_exceeding_repeat_coverage_or_length_limits(spark):
    def interleave_phrase(phrase: str, num_repeats: int) -> str:
        return " ".join(
            f"{phrase} {generate_text(300 // num_repeats, seed)}"
            for seed in range(num_repeats)
        )

    texts = [
        generate_text(200, 1),
        *(
            interleave_phrase(generate_text(num_words, 50), num_repeats)
            for num_words, num_repeats in ((10, 3), (12, 20), (72, 2))
        ),
    ]
    actual_rows = (
        evaluate_repetition(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.base_failed, row.kept) for row in actual_rows] == [
        (False, True)
    ] * 2 + [(False, False)] * 2
    assert (
        actual_rows[2].covered_fraction > 0.35
        and actual_rows[2].longest_fraction < 0.05
    )
    assert (
        actual_rows[3].covered_fraction < 0.35
        and actual_rows[3].longest_fraction > 0.15
    )


def test_filter_preserves_passing_rows_and_conflicting_columns(spark):
    rows = [
        (1, generate_text(80, 1)),
        (1, generate_text(80, 1)),
        (None, generate_text(80, 2)),
        (3, None),
        (4, generate_text(49, 3)),
    ]
    docs = create_documents_df(spark, rows).withColumns(
        {"kept": F.lit("mine"), "n_words": F.lit(None).cast("int")}
    )
    assert list(map(tuple, drop_repetitive(docs).collect())) == [
        (*row, "mine", None) for row in rows[:3]
    ]
    assert [row.kept for row in evaluate_repetition(docs).collect()] == [True] * 3 + [
        False
    ] * 2
    assert drop_repetitive(docs.limit(0)).collect() == []


def test_features_are_computed_independently_per_text():
    texts = ["Go go go 42!\nGo go go 42!", *EDGE_CASE_TEXTS, "x x", "x y"]
    batch_features = extract_text_features(pa.array(texts))
    assert np.array_equal(
        batch_features,
        np.vstack(
            [extract_text_features(pa.array([text], pa.string())) for text in texts]
        ),
    )
    char_fractions = [2 / 25, 10 / 25, 4 / 25, 2 / 25, 0, 7 / 25]
    assert batch_features[0] == pytest.approx(
        [*char_fractions, 8, 18 / 8, 3, 1, 3 / 8, 4 / 8, 2 / 8, 5 / 8, 4, 1 / 2]
    )
    assert batch_features[1].tolist() == [0] * len(FEATURES)


def test_pairwise_terms_learn_xor_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)
    baseline_model, pairwise_model = (
        fit_additive_model(
            features[:4000], labels[:4000], BoostingConfig(pairs=num_pairs)
        )
        for num_pairs in (0, 1)
    )
    assert np.mean((baseline_model.score(features[4000:]) > 0.5) == labels[4000:]) < 0.6
    assert (
        np.mean((pairwise_model.score(features[4000:]) > 0.5) == labels[4000:]) > 0.95
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert np.array_equal(
        AdditiveModel.from_json(pairwise_model.to_json()).score(features),
        pairwise_model.score(features),
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_data, tmp_path):
    folder = str(sample_data / "sf0.1")
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    scored_df = jobs.classify_quality(spark, folder)
    accuracy = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    accuracy_by_label = dict(
        scored_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(accuracy)
        .collect()
    )
    assert accuracy_by_label[1] > 0.97 and accuracy_by_label[0] > 0.75

    flipped_label = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert sorted(
        jobs.classify_quality(spark, [str(tmp_path), folder]).collect()
    ) == sorted(scored_df.collect())


@pytest.mark.parametrize(
    "labels",
    [[], [(-20, 1)], [(-20, 1), (-20, 0), (-13, 1), (None, 1), (-6, None), (999, 0)]],
)
def test_scores_all_dirty_rows(spark, labels):
    rows, _ = make_dirty_rows([generate_text(50, 1), generate_text(30_000, 2)])
    features_df = with_features(
        create_documents_df(spark, rows).withColumns(
            {"features": F.lit(1), "score": F.lit("x")}
        )
    )
    model = fit_quality_model(
        features_df, create_local_dataframe(spark, labels, "doc_id bigint, quality int")
    )
    scores = [row.score for row in with_scores(features_df, model).collect()]
    assert len(scores) == len(rows) and all(0 < score < 1 for score in scores)
    assert labels or set(scores) == {0.5}
    assert with_scores(features_df.limit(0), model).collect() == []
