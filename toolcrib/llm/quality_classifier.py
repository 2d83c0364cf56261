"""Train a text quality classifier on labelled documents and use it to score a corpus.

A score depends only on the text. Scoring takes one lookup and one addition per term for each row, with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from toolcrib.llm.corpus import deterministic_sample
from toolcrib.llm.ragged import list_array
from toolcrib.llm.tasks import with_computed_columns
from toolcrib.llm.text_features import FEATURES, extract_text_features

MAX_TRAINING_ROWS = 200_000


def _featurize_texts(texts: pa.Array) -> list[pa.Array]:
    return [
        list_array(
            extract_text_features(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURES),
        )
    ]


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def with_features(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with ``features`` extracted from the full text, overwriting any existing ``features`` column.

    Null text is treated as empty. Other columns pass through, including nulls, and rows are not deduplicated.
    """
    return with_computed_columns(
        docs, "text", _featurize_texts, "features array<double>"
    )


def fit_quality_model(
    featurized: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality``, using at most ``max_rows`` rows of ``with_features`` output.

    Labels other than 0 and 1, or with no matching document, are ignored. Conflicting labels resolve to 0, and
    documents are deduplicated by ``doc_id``. With no labels, the model scores everything 0.5.
    """
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    labelled = (
        featurized.groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .join(doc_labels, "doc_id")
    )
    sample = deterministic_sample(labelled, max_rows).toArrow()
    return fit_additive_model(
        _to_feature_matrix(sample["features"].combine_chunks()),
        sample["quality"].to_numpy(),
        boosting,
    )


def with_scores(featurized: DataFrame, model: AdditiveModel) -> DataFrame:
    """Replace the ``features`` from ``with_features`` with a ``score`` in [0, 1], overwriting any existing one."""

    def score_batch(features: pa.Array) -> list[np.ndarray]:
        return [model.score(_to_feature_matrix(features))]

    return with_computed_columns(featurized, "features", score_batch, "score double")
