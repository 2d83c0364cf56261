"""Text embeddings trained on catalog and customer request text using latent semantic analysis (LSA).

Each catalog term has a weight, stored in a table, and is feature-hashed to a few coordinates of a fixed-width space.
Spark computes the Gram matrix of those coordinates over all texts, and its leading eigenvectors form the projection.
Common terms dominate the eigenvectors, but each rare term still has its own projection.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from toolcrib.functions.text import CONSONANT_SKELETON_PATTERN, WORD_SEPARATORS
from toolcrib.operators.joins import skew_join
from toolcrib.operators.kernels import list_column
from toolcrib.plans.learning import kernels
from toolcrib.sources.constants import create_local_dataframe
from toolcrib.sources.publication import Draft, Publication

cloudpickle.register_pickle_by_value(kernels)

DIMENSIONS = 128

# Additive smoothing for request counts, so terms not yet seen in any request still get a nonzero weight.
QUERY_TERM_PSEUDOCOUNT = 0.3

# Number of most frequent terms whose weights each task holds in memory. All other weights are looked up with a join.
MAX_COMMON_TERMS = 8192

_WEIGHTED_TERM_TYPE = pa.struct({"hash": pa.int64(), "weight": pa.float64()})
_ENCODED_TERMS_SCHEMA = (
    StructType()
    .add("common_terms", BinaryType())
    .add("rare_terms", ArrayType(StringType()))
)


def with_terms(df: DataFrame, text_col: str) -> DataFrame:
    """Replace a text column with space-delimited ``terms``. A string is far cheaper to serialize than an array."""
    passthrough_schema = df.drop(text_col).schema
    lowercased = df.select(
        *passthrough_schema.names,
        F.lower(F.coalesce(text_col, F.lit(""))).alias("text"),
    )
    tokenize = partial(
        kernels.find_terms,
        separators=WORD_SEPARATORS,
        skeleton=CONSONANT_SKELETON_PATTERN,
    )
    return lowercased.mapInArrow(
        tokenize, StructType([*passthrough_schema, StructField("terms", StringType())])
    )


def compute_document_frequencies(
    item_terms: DataFrame, line_terms: DataFrame
) -> DataFrame:
    """Count the items (``item_count``) and lines (``line_count``) that contain each ``term``."""
    items, lines = (
        df.select("terms").mapInArrow(kernels.count_terms, "term string, texts bigint")
        for df in (item_terms, line_terms)
    )
    counts = items.selectExpr("term", "texts AS items", "0L AS lines").union(
        lines.selectExpr("term", "0L", "texts")
    )
    return counts.groupBy("term").agg(
        F.sum("items").alias("item_count"), F.sum("lines").alias("line_count")
    )


def compute_term_weights(doc_freqs: DataFrame, num_items: int) -> DataFrame:
    """Compute each catalog term's ``weight``: its inverse document frequency, discounted if rare in requests."""
    query_freq = F.col("line_count") + QUERY_TERM_PSEUDOCOUNT
    idf = F.log(F.try_divide(F.lit(num_items + 1), "item_count"))
    return doc_freqs.select(
        "term", (idf * query_freq / (query_freq + 1)).alias("weight")
    ).filter("weight IS NOT NULL")


class Vocabulary(NamedTuple):
    """All term ``weights``, plus the most frequent terms (``names``) and their hashes and weights (``common``).

    A few terms make up most of every text. Tasks look them up in memory, so only rare terms are exploded into rows.
    """

    weights: DataFrame
    names: pa.Array
    common: pa.StructArray

    @classmethod
    def of(cls, weights: DataFrame, doc_freqs: DataFrame) -> "Vocabulary":
        sort_keys = F.expr("item_count + line_count").desc(), "term"
        top_terms = weights.join(
            F.broadcast(doc_freqs.orderBy(*sort_keys).limit(MAX_COMMON_TERMS)), "term"
        )
        rows = (
            top_terms.orderBy(*sort_keys)
            .limit(MAX_COMMON_TERMS)
            .select("term", F.xxhash64("term"), "weight")
            .collect()
        )
        names = pa.array([row.term for row in rows], pa.string())
        return cls(
            weights, names, pa.array([row[1:] for row in rows], _WEIGHTED_TERM_TYPE)
        )

    def weighted(self, df: DataFrame) -> DataFrame:
        """Encode ``terms`` as ``common_terms`` (packed indices) and ``rare_terms`` (hash and weight structs).

        Returns one row per distinct combination of the other columns.
        """
        key_schema = df.drop("terms").schema
        encoded = df.mapInArrow(
            partial(kernels.code_terms, common=self.names),
            StructType([*key_schema, *_ENCODED_TERMS_SCHEMA]),
        )
        # Salt the join key of texts without rare terms to avoid skew. No term contains a space, so it never matches.
        salted_key = F.concat(F.lit(" "), F.hash(*key_schema.names).cast("string"))
        occurrences = encoded.select(
            "*", F.posexplode_outer("rare_terms").alias("position", "term")
        ).select(
            *key_schema.names,
            F.expr("IF(position > 0, NULL, common_terms) AS common_terms"),
            F.coalesce("term", salted_key).alias("term"),
        )
        grouped = skew_join(occurrences, self.weights, "term", "left").groupBy(
            key_schema.names
        )
        weighted_term = F.when(
            F.col("weight").isNotNull(),
            F.struct(F.xxhash64("term").alias("hash"), "weight"),
        )
        return grouped.agg(
            F.first("common_terms", ignorenulls=True).alias("common_terms"),
            F.sort_array(F.collect_list(weighted_term)).alias("rare_terms"),
        )


class Projection(NamedTuple):
    """The LSA projection matrix, ``directions``, with one row per coordinate of the hashed space."""

    directions: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, vocabulary: Vocabulary) -> "Projection":
        """Fit the projection on search texts and requests encoded by ``Vocabulary.weighted``."""
        compute_gram = partial(kernels.coordinate_products, common=vocabulary.common)
        partial_sums = texts.mapInArrow(compute_gram, "cell bigint, product double")
        sums = (
            partial_sums.groupBy("cell")
            .agg(F.sum("product").alias("product"))
            .toArrow()
        )
        gram_matrix = np.zeros((kernels.HASHED_WIDTH, kernels.HASHED_WIDTH))
        gram_matrix.put(np.asarray(sums["cell"]), np.asarray(sums["product"]))
        return cls(np.linalg.eigh(gram_matrix).eigenvectors[:, -DIMENSIONS:])

    @classmethod
    def load(cls, publication: Publication) -> "Projection":
        return cls(
            np.array(
                [
                    row.vector
                    for row in publication.read("text_projection")
                    .orderBy("coordinate")
                    .collect()
                ]
            )
        )

    def save(self, draft: Draft) -> None:
        rows = enumerate(self.directions.tolist())
        draft.write(
            "text_projection",
            create_local_dataframe(
                draft.target.spark, rows, "coordinate int, vector array<double>"
            ),
        )

    def embed(
        self, df: DataFrame, vocabulary: Vocabulary, packed: bool = False
    ) -> DataFrame:
        """Replace the weighted terms with ``vector``: an array, or binary if ``packed`` (cheaper to serialize)."""
        passthrough_schema = df.drop(*kernels.WEIGHTED_COLUMNS).schema
        vector_type, to_column = (
            (BinaryType(), kernels.packed_column)
            if packed
            else (ArrayType(FloatType()), list_column)
        )
        schema = StructType([*passthrough_schema, StructField("vector", vector_type)])
        return df.mapInArrow(
            kernels.make_text_embedder(self.directions, vocabulary.common, to_column),
            schema,
        )
