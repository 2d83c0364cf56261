"""Search for items by exact part number, assembly number, alias, cross reference, or fuzzy part number.

``items`` arguments are enriched items, as returned by ``Catalog.described_items``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.numbers import (
    ASSEMBLY_PREFIX,
    is_placeholder,
    normalize_number,
    normalize_stored_assembly,
)
from toolcrib.functions.text import text_key
from toolcrib.model.schemas import ITEM_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.ranking import top_k
from toolcrib.operators.string_joins import contains_join, one_edit_join
from toolcrib.plans.search.answers import (
    DEFAULT_LIMIT,
    SearchResults,
    filter_by_queries,
    tiebreak_order,
)
from toolcrib.plans.search.lookups import (
    extract_assembly_queries,
    extract_part_queries,
    extract_queries,
)
from toolcrib.sources.scratch import materialize

# Shorter queries would match almost anything by substring or edit distance.
MIN_FUZZY_QUERY_LENGTH = 4
MAX_SUGGESTIONS = 5


def search_by_part_number(
    lines: DataFrame, items: DataFrame, limit: int = DEFAULT_LIMIT
) -> SearchResults:
    """Find items by exact part number. ``match_count`` is the number of matches before the limit is applied."""
    line_queries = extract_part_queries(lines)
    matches = filter_by_queries(items, F.col("part_number_normalized"), line_queries)
    counts = matches.groupBy("query").agg(F.count("*").alias("match_count"))
    return SearchResults(
        line_queries,
        top_k(matches, ["query"], tiebreak_order(), limit).join(
            counts, "query", "left"
        ),
    )


def search_by_assembly_number(
    lines: DataFrame, items: DataFrame, limit: int = DEFAULT_LIMIT
) -> SearchResults:
    """Find items by assembly number. ``match_rank`` is 0 (exact), 1 (exact after the ``CA`` prefix) or 2 (substring).

    Items that share a stored number have the same relative order for every query, so only the top ``limit``
    can ever be returned, and matching runs on distinct numbers.
    """
    line_queries = extract_assembly_queries(lines)
    queries = line_queries.select("query").distinct()
    assembly_items = items.withColumn(
        "stored", normalize_stored_assembly("complete_assembly_number")
    ).filter("stored <> ''")
    top_items = materialize(
        top_k(assembly_items, ["stored"], tiebreak_order(), limit, "stored_rank"),
        "leading-items",
    )
    assembly_numbers = top_items.filter("stored_rank = 1").select("stored")

    variants = F.array_distinct(
        F.array("stored", F.regexp_replace("stored", f"^{ASSEMBLY_PREFIX}", ""))
    )
    short_queries = queries.filter(F.length("query") < MIN_FUZZY_QUERY_LENGTH)
    pairs = assembly_numbers.withColumn("query", F.explode(variants)).join(
        short_queries, "query"
    )
    pairs = pairs.unionByName(
        contains_join(
            queries, "query", assembly_numbers, "stored", MIN_FUZZY_QUERY_LENGTH
        )
    )

    match_rank = F.expr(
        f"CASE stored WHEN query THEN 0 WHEN '{ASSEMBLY_PREFIX}' || query THEN 1 ELSE 2 END"
    )
    matches = skew_join(top_items, pairs.withColumn("match_rank", match_rank), "stored")
    return SearchResults(
        line_queries,
        top_k(matches, ["query"], ["match_rank", *tiebreak_order()], limit),
    )


def search_by_alias(
    lines: DataFrame, items: DataFrame, aliases: DataFrame, limit: int = DEFAULT_LIMIT
) -> SearchResults:
    """Find items by active alias. ``matched_by`` indicates whether the alias references the item or its part."""
    line_queries = extract_queries(lines, "part_query", text_key("part_query"))
    alias_hits = filter_by_queries(
        aliases.filter("is_active"), F.col("alias_text_normalized"), line_queries
    )
    item_columns = [
        ITEM_ID,
        "part_id",
        "part_number",
        "is_valid_candidate",
        "version_created_at",
    ]
    item_matches = skew_join(
        alias_hits.select("query", ITEM_ID).distinct(),
        items.select(item_columns),
        ITEM_ID,
    )
    top_items = top_k(
        items.select(item_columns), ["part_id"], tiebreak_order(), limit
    ).drop("result_rank")
    part_matches = skew_join(
        alias_hits.filter(f"{ITEM_ID} IS NULL").select("query", "part_id").distinct(),
        top_items,
        "part_id",
    )
    matches = (
        item_matches.withColumn("matched_by", F.lit("item"))
        .unionByName(part_matches.withColumn("matched_by", F.lit("part")))
        .groupBy("query", *item_columns)
        .agg(F.min("matched_by").alias("matched_by"))
    )
    return SearchResults(
        line_queries,
        top_k(matches, ["query"], ["matched_by", *tiebreak_order()], limit),
    )


def search_by_cross_reference(
    lines: DataFrame, items: DataFrame, limit: int = DEFAULT_LIMIT
) -> SearchResults:
    """Find items by cross-reference number. ``is_ambiguous`` is true if the number maps to multiple parts."""
    line_queries = extract_part_queries(lines).filter(~is_placeholder("query"))
    matches = filter_by_queries(
        items.filter("logan_part_number IS NOT NULL"),
        normalize_number("logan_part_number"),
        line_queries,
    )
    ambiguity = matches.groupBy("query").agg(
        F.expr("min(part_id) <> max(part_id) AS is_ambiguous")
    )
    return SearchResults(
        line_queries,
        top_k(matches, ["query"], tiebreak_order(), limit).join(ambiguity, "query"),
    )


def search_by_fuzzy_part_number(
    lines: DataFrame, items: DataFrame, parts: DataFrame, limit: int = MAX_SUGGESTIONS
) -> SearchResults:
    """Suggest available parts one edit away from each queried number not in ``parts``, highest item count first."""
    line_queries = extract_part_queries(lines).filter(
        F.length("query") >= MIN_FUZZY_QUERY_LENGTH
    )
    known_numbers = parts.selectExpr("part_number_normalized AS query").hint("merge")
    unmatched = skew_join(
        line_queries.select("query").distinct(), known_numbers, "query", "left_anti"
    )
    candidates = items.groupBy("part_id", "part_number", "part_number_normalized").agg(
        F.count("*").alias("item_count")
    )
    matches = one_edit_join(
        unmatched,
        "query",
        candidates.filter("part_number_normalized <> ''"),
        "part_number_normalized",
    )
    return SearchResults(
        line_queries,
        top_k(matches, ["query"], [F.desc("item_count"), "part_id"], limit),
    )
