"""Normalize customer abbreviations and local terms to the catalog's canonical terms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.text import words
from toolcrib.operators.joins import skew_join

GLOBAL_SCOPE = "global"


def resolve_rule_conflicts(synonyms: DataFrame) -> DataFrame:
    """Return one ``replacement`` per ``scope_key`` and ``word``, keeping the oldest active rule on conflict."""
    return (
        synonyms.filter("is_active AND canonical_term_normalized IS NOT NULL")
        .groupBy("scope_key", F.col("term_normalized").alias("word"))
        .agg(
            F.expr(
                "min(struct(synonym_id, canonical_term_normalized)).canonical_term_normalized AS replacement"
            )
        )
    )


def with_replacement(word_rows: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Add a ``replacement`` column, looked up by ``scope_key`` and ``word``.

    Sales desk rules take precedence over global rules. The value is null if no rule matches.
    """
    rules = resolve_rule_conflicts(synonyms)
    global_rules = rules.filter(F.col("scope_key") == GLOBAL_SCOPE).selectExpr(
        "word", "replacement AS fallback"
    )
    joined = skew_join(
        skew_join(word_rows, rules, ["scope_key", "word"], "left"),
        global_rules,
        "word",
        "left",
    )
    return joined.withColumn("replacement", F.coalesce("replacement", "fallback")).drop(
        "fallback"
    )


def with_normalized_text(
    distinct_lines: DataFrame, synonyms: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Apply synonyms in a single pass and return each line's ``normalized_text`` and ``replaced_count``."""
    word_rows = distinct_lines.select(
        "line_id",
        *keep_columns,
        "scope_key",
        F.posexplode_outer(words("line_text")).alias("at", "word"),
    )
    ordered_words = (
        "sort_array(collect_list(struct(at, coalesce(replacement, word) AS word))).word"
    )
    return (
        with_replacement(word_rows, synonyms)
        .groupBy("line_id", *keep_columns)
        .agg(
            F.expr(f"array_join({ordered_words}, ' ') AS normalized_text"),
            F.expr("CAST(count(replacement) AS INT) AS replaced_count"),
        )
    )
