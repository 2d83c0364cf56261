"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from toolcrib.llm.jaccard_join import drop_near_duplicates
from toolcrib.llm.jobs import build_packing_report, read_documents
from toolcrib.llm.repetition import drop_repetitive
from toolcrib.llm.secret_scan import redact_secrets
from toolcrib.llm.substring_dedup import deduplicate_substrings
from toolcrib.sources.scratch import IterationCheckpointer


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty text) or too repetitive."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each cluster of exact and near duplicates. Drop null IDs and deduplicate repeated IDs."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of 100 bytes or more that occurred earlier, and drop documents left empty."""
    return deduplicate_substrings(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker. Other documents, including those with null text, are unchanged."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each piece a position in a 2048-token sequence. Null text is treated as empty."""
    return build_packing_report(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to the shared directory."""
    docs = read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer("corpus")
    for _, stage in STAGES:
        docs = checkpointer.save(stage(spark, docs, sf_dir))
    return docs
