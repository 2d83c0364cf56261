"""Trace each evidence row to the query terms, stored values and source records that produced the match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.numbers import normalize_assembly_query
from toolcrib.functions.text import text_key, words
from toolcrib.model.schemas import ITEM_ID, get_primary_key
from toolcrib.operators.joins import skew_join
from toolcrib.operators.ranking import first_row_per_group
from toolcrib.operators.reshape import union_all
from toolcrib.plans.matching.evidence import RetrievalResult
from toolcrib.plans.requests.synonyms import with_replacement
from toolcrib.plans.search.attributes import parse_text_conditions
from toolcrib.sources.catalog import Catalog

_TRACE_KEY = ["line_id", ITEM_ID, "retrieval_method", "query_term"]


def _to_trace_rows(
    matches: DataFrame, term: str, value: str, table: str, via_synonym: str = "false"
) -> DataFrame:
    return matches.selectExpr(
        *_TRACE_KEY[:-1],
        f"{term} AS query_term",
        f"STRING({value}) AS matched_value",
        f"'{table}' AS source_table",
        f"{get_primary_key(table)} AS source_record_id",
        f"{via_synonym} AS via_synonym",
        "score",
    )


def _deduplicate_traces(traces: DataFrame) -> DataFrame:
    return first_row_per_group(
        traces, _TRACE_KEY, ["source_record_id", F.asc_nulls_last("matched_value")]
    )


def _trace_alias_matches(
    hits: DataFrame, lines: DataFrame, aliases: DataFrame
) -> DataFrame:
    query_hits = hits.join(
        lines.select("line_id", text_key("part_query").alias("alias_text_normalized")),
        "line_id",
    )

    def trace_by(id_column: str, alias_rows: DataFrame) -> DataFrame:
        join_keys = ["alias_text_normalized", id_column]
        unique_aliases = first_row_per_group(
            alias_rows.filter("is_active"),
            join_keys,
            ["item_alias_id", F.asc_nulls_last("alias_text")],
        )
        matches = skew_join(
            query_hits,
            unique_aliases.select(*join_keys, "item_alias_id", "alias_text"),
            join_keys,
        )
        return _to_trace_rows(
            matches, "alias_text_normalized", "alias_text", "item_aliases"
        )

    return _deduplicate_traces(
        trace_by(ITEM_ID, aliases).union(
            trace_by("part_id", aliases.filter(f"{ITEM_ID} IS NULL"))
        )
    )


def _trace_attribute_matches(
    hits: DataFrame, lines: DataFrame, attributes: DataFrame
) -> DataFrame:
    join_keys = ["attribute_name", "attribute_value_normalized"]
    conditions = parse_text_conditions(lines).select(
        "line_id", F.inline("query.conditions").alias(*join_keys)
    )
    matches = skew_join(
        hits.join(conditions, "line_id"), attributes, [ITEM_ID, *join_keys]
    )
    return _deduplicate_traces(
        _to_trace_rows(
            matches,
            " || '=' || ".join(join_keys),
            "attribute_value_text",
            "item_attributes",
        )
    )


def _trace_keyword_matches(
    hits: DataFrame, lines: DataFrame, search_rows: DataFrame, synonyms: DataFrame
) -> DataFrame:
    """Trace keyword hits by joining each line's terms to its items as a single delimited string.

    A term is ``word`` or ``word|replacement words``, and the delimiters cannot occur in a word. This avoids
    duplicating the much longer search texts in a shuffle.
    """

    def find_first_match(encoded_term: Column) -> Column:
        search_words = F.split(F.substring_index(encoded_term, "|", -1), " ")
        return F.struct(
            F.substring_index(encoded_term, "|", 1).alias("word"),
            encoded_term.contains("|").alias("replaced"),
            F.get(
                F.filter(search_words, lambda word: F.array_contains("held", word)), 0
            ).alias("shared"),
        )

    word_rows = lines.select(
        "line_id",
        "scope_key",
        F.explode(F.array_distinct(words("line_text"))).alias("word"),
    )
    encoded_term = F.concat_ws(
        "|",
        "word",
        F.when(F.isnotnull("replacement"), F.array_join(words("replacement"), " ")),
    )
    delimited_terms = F.array_join(F.collect_list(encoded_term), ";").alias("terms")
    line_terms = (
        with_replacement(word_rows, synonyms).groupBy("line_id").agg(delimited_terms)
    )
    item_words = search_rows.select(
        ITEM_ID, "item_search_index_id", words("search_text").alias("held")
    )
    joined = skew_join(
        hits.join(line_terms.hint("merge"), "line_id"),
        item_words.hint("merge"),
        ITEM_ID,
    )
    matches = joined.select(
        "*", F.inline(F.transform(F.split("terms", ";"), find_first_match))
    )
    return _to_trace_rows(
        matches.filter("shared IS NOT NULL"),
        "word",
        "shared",
        "item_search_index",
        "replaced",
    )


def trace_evidence(
    retrieval: RetrievalResult, distinct_lines: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return one trace row per evidence row and matched query term."""

    def get_hits(method: str, *details: str) -> DataFrame:
        hits = retrieval.evidence.filter(F.col("retrieval_method") == method)
        return (
            skew_join(hits, retrieval.candidates.select(ITEM_ID, *details), ITEM_ID)
            if details
            else hits
        )

    exact_hits = get_hits("exact", "part_id", "part_number", "part_number_normalized")
    assembly_queries = distinct_lines.select(
        "line_id", normalize_assembly_query("assembly_query").alias("typed")
    )
    assembly_hits = get_hits("assembly", "complete_assembly_number").join(
        assembly_queries, "line_id"
    )
    semantic_hits = skew_join(
        get_hits("semantic"),
        retrieval.search_rows.select(ITEM_ID, "item_search_index_id"),
        ITEM_ID,
    )
    return union_all(
        [
            _to_trace_rows(
                exact_hits, "part_number_normalized", "part_number", "catalog_parts"
            ),
            _to_trace_rows(
                assembly_hits, "typed", "complete_assembly_number", "pricebook_items"
            ),
            _trace_alias_matches(
                get_hits("alias", "part_id"),
                distinct_lines,
                catalog.read("item_aliases"),
            ),
            _trace_attribute_matches(
                get_hits("attribute"), distinct_lines, catalog.attributes
            ),
            _trace_keyword_matches(
                get_hits("keyword"),
                distinct_lines,
                retrieval.search_rows,
                catalog.read("domain_synonyms"),
            ),
            _to_trace_rows(semantic_hits, "''", "NULL", "item_search_index"),
        ]
    )
