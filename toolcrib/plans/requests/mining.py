"""Mine synonym and alias proposals for expert review from request lines with a confirmed part."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.numbers import is_placeholder, normalize_number
from toolcrib.functions.text import is_blank, text_key, words
from toolcrib.operators.joins import skew_join
from toolcrib.operators.ranking import first_row_per_group
from toolcrib.operators.string_joins import is_one_edit
from toolcrib.plans.catalog.exports import select_standard_descriptions
from toolcrib.plans.requests.synonyms import GLOBAL_SCOPE, with_replacement
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.scratch import materialize

MIN_SYNONYM_SUPPORT = 3
MIN_ALIAS_SUPPORT = 2
MIN_CONFIDENCE = 0.5

_PLAIN_WORD_PATTERN = r"^\p{L}[\p{L}-]+\z"


def get_confirmed_lines(distinct_lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Join each line to its expert-labeled part, falling back to the first proposal if the user accepted it."""
    accepted_number = F.expr(
        "IF(feedback = 'accepted', get(proposed_numbers, 0), NULL)"
    )
    confirmed_number = F.when(
        is_blank("expected_part_number"), accepted_number
    ).otherwise(F.col("expected_part_number"))
    lines = distinct_lines.select(
        "line_id",
        "scope_key",
        "line_text",
        "part_query",
        confirmed_number.alias("answer"),
    )
    parts = catalog.parts_by_number.filter("NOT is_placeholder").select(
        "part_number_normalized", "part_id", "part_number"
    )
    return skew_join(
        lines.withColumn("part_number_normalized", normalize_number("answer")),
        parts,
        "part_number_normalized",
    )


def _select_best_mappings(
    pairs: DataFrame,
    usage: DataFrame,
    kind: str,
    min_support: int,
    min_confidence: float,
) -> DataFrame:
    """Return each term's most frequent mapping if it meets the support and confidence thresholds."""
    best_mappings = first_row_per_group(
        pairs, ["term"], [F.desc("support_count"), "canonical_term"]
    ).join(usage, "term")
    return best_mappings.selectExpr(
        f"'{kind}' AS kind",
        "term",
        "canonical_term",
        "part_id",
        "scope_key",
        "support_count",
        "support_count / use_count AS confidence",
        "example_line_id",
    ).filter(
        (F.col("support_count") >= min_support)
        & (F.col("confidence") >= min_confidence)
    )


def _count_support(df: DataFrame, *target_columns: str) -> DataFrame:
    return df.groupBy("term", *target_columns).agg(
        F.count("*").alias("support_count"), F.min("line_id").alias("example_line_id")
    )


def _count_term_usage(df: DataFrame) -> DataFrame:
    """Count each term's occurrences. Its scope is the sales desk if only one desk uses it, otherwise global."""
    scope_expr = f"IF(min(scope_key) = max(scope_key), min(scope_key), '{GLOBAL_SCOPE}') AS scope_key"
    return df.groupBy("term").agg(F.count("*").alias("use_count"), F.expr(scope_expr))


def mine_synonym_proposals(
    confirmed_lines: DataFrame,
    catalog: Catalog,
    synonyms: DataFrame,
    min_support: int,
    min_confidence: float,
) -> DataFrame:
    """Propose synonyms for words found in neither the catalog vocabulary nor the synonym rules.

    Each word is mapped to the part description word most often missing from the lines that use it.
    """
    items = skew_join(
        catalog.items.filter("is_valid_candidate"),
        catalog.parts.select("part_id", "part_number"),
        "part_id",
    )
    tokens = F.array_distinct(
        F.filter(
            words("standard_description"), lambda word: word.rlike(_PLAIN_WORD_PATTERN)
        )
    )
    descriptions = materialize(
        select_standard_descriptions(items).select(
            "part_id", tokens.alias("described")
        ),
        "descriptions",
    )
    vocabulary = descriptions.selectExpr(
        "explode(described) AS word", "true AS is_known"
    ).distinct()

    word_rows = confirmed_lines.select(
        "line_id",
        "scope_key",
        "part_id",
        F.explode(F.array_distinct(words("line_text"))).alias("word"),
    )
    is_unknown_word = F.expr("replacement IS NULL AND is_known IS NULL") & F.col(
        "word"
    ).rlike(_PLAIN_WORD_PATTERN)
    lines = (
        skew_join(with_replacement(word_rows, synonyms), vocabulary, "word", "left")
        .groupBy("line_id", "scope_key", "part_id")
        .agg(
            F.collect_list(F.when(is_unknown_word, F.col("word"))).alias("new"),
            F.expr("collect_list(coalesce(replacement, word)) AS said"),
        )
    )
    terms = skew_join(lines, descriptions, "part_id").selectExpr(
        "line_id",
        "scope_key",
        "explode(new) AS term",
        "array_except(described, said) AS unsaid",
    )
    terms = materialize(terms, "new-terms")
    pairs = _count_support(
        terms.withColumn("canonical_term", F.explode("unsaid")), "canonical_term"
    )
    pairs = pairs.withColumn("part_id", F.lit(None).cast("bigint"))
    return _select_best_mappings(
        pairs, _count_term_usage(terms), "synonym", min_support, min_confidence
    )


def mine_alias_proposals(
    confirmed_lines: DataFrame,
    catalog: Catalog,
    aliases: DataFrame,
    min_support: int,
    min_confidence: float,
) -> DataFrame:
    """Propose aliases from customers' part queries.

    Excludes catalog part numbers, single-edit typos of the confirmed part's number, and that part's existing aliases.
    """
    queries = confirmed_lines.withColumns(
        {"term": text_key("part_query"), "typed": normalize_number("part_query")}
    )
    is_valid_term = F.col("typed").rlike(r"[\p{L}\p{N}]") & ~is_placeholder("typed")
    queries = queries.filter(
        is_valid_term & ~is_one_edit("part_number_normalized", "typed")
    )
    queries = skew_join(
        queries,
        catalog.parts.selectExpr("part_number_normalized AS typed"),
        "typed",
        "left_anti",
    )
    pairs = _count_support(
        queries.withColumnRenamed("part_number", "canonical_term"),
        "canonical_term",
        "part_id",
    )
    item_parts = catalog.items.selectExpr(
        "pricebook_item_id", "part_id AS item_part_id"
    )
    existing_aliases = skew_join(
        aliases, item_parts, "pricebook_item_id", "left"
    ).selectExpr(
        "alias_text_normalized AS term", "coalesce(part_id, item_part_id) AS part_id"
    )
    proposals = _select_best_mappings(
        pairs, _count_term_usage(queries), "alias", min_support, min_confidence
    )
    return proposals.join(existing_aliases.distinct(), ["term", "part_id"], "left_anti")
