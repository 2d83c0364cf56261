"""Shared helpers for corpus operators: null and duplicate handling, and scratch tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcrib.operators.ranking import first_row_per_group
from toolcrib.sources.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def deduplicate_by_key(
    df: DataFrame, *key_columns: str, prefer: str = "text"
) -> DataFrame:
    """Return one row per key.

    Rows with a null in any key column cannot be referenced and are dropped. Rows that share a key are treated as
    versions of one record, and the one with the greatest ``prefer`` value is kept. Key uniqueness is checked first
    to avoid shuffling full rows when there are no duplicates.
    """
    valid_df = df.dropna(subset=list(key_columns))
    if (
        valid_df.groupBy(*key_columns)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .isEmpty()
    ):
        return valid_df
    tiebreaker = F.struct(*[name for name in df.columns if name != prefer]).cast(
        "string"
    )
    return first_row_per_group(
        valid_df, key_columns, [F.desc(prefer), tiebreaker.desc()]
    )


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` once per document (see ``deduplicate_by_key``). Null text becomes ``''``."""
    return deduplicate_by_key(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
        ),
        "doc_id",
    )


def transform_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], *required_columns: str
) -> DataFrame:
    """Apply ``transform`` to the documents and return the result with exactly the input columns.

    All columns except ``doc_id``, ``text`` and ``required_columns`` are temporarily renamed so they cannot
    collide with columns that ``transform`` adds.
    """
    visible_columns = {"doc_id", "text", *required_columns}
    aliases = [
        name if name in visible_columns else f"_column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


def update_text(docs: DataFrame, condition: Column, text: Column) -> DataFrame:
    """Update ``text`` in rows matching ``condition``, and recompute their ``n_chars`` if that column exists."""
    docs = docs.withColumn("text", F.when(condition, text).otherwise(F.col("text")))
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn(
        "n_chars", F.when(condition, length).otherwise(F.col("n_chars"))
    )


def deterministic_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` rows by ``doc_id`` hash, so the result is stable across runs and partitionings."""
    id_hash = F.xxhash64("doc_id")
    sampled_df = df.filter(
        F.pmod(id_hash, F.lit(max(1, df.count() // (2 * size)))) == 0
    )
    return sampled_df.orderBy(id_hash).limit(size)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, clean up each action's shuffle files as soon as it completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def save(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a scratch table in the shared folder and immediately clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, label)
