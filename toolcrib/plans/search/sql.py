"""DuckDB reference queries for the search jobs, using a brute-force comparison of every line with every item."""

from toolcrib.functions.sql import (
    CANDIDATES,
    ENRICHED_ITEMS,
    DISTINCT_LINES,
    PLACEHOLDERS,
    assembly_query,
    clean,
    parse_dimension,
    format_string_literals,
    lower,
    number,
    upper,
    split_words,
)
from toolcrib.model.fields import ATTRIBUTES
from toolcrib.plans.requests.sql import APPLY_SYNONYMS

PART_QUERIES = (
    f"(SELECT *, {number('part_query')} AS q FROM {DISTINCT_LINES} WHERE q <> '')"
)
ASSEMBLY_QUERIES = f"(SELECT line_id, {assembly_query('assembly_query')} AS q FROM {DISTINCT_LINES} WHERE q <> '')"

_TIEBREAK_ORDER = "is_valid_candidate DESC, version_created_at DESC, pricebook_item_id"

_TRACEABILITY_COLUMNS = """part_id, part_number, part_number_normalized, description, logan_part_number, logan_description,
    complete_assembly_number, is_valid_candidate, product_family, version_name, section_number, sheet_number,
    title AS section_title, source_workbook, m.source_sheet, source_row_number,
    left(search_text, 500) AS search_text_preview"""
_DETAIL_JOINS = "LEFT JOIN pricebook_sections USING (section_id) LEFT JOIN item_search_index USING (pricebook_item_id)"


def _rank(order_by: str) -> str:
    return f"row_number() OVER (PARTITION BY line_id ORDER BY {order_by})::INT AS result_rank"


def _exact_match_sql(items: str) -> str:
    return f"""(
        SELECT line_id, i.*, {_rank(_TIEBREAK_ORDER)}, count(*) OVER (PARTITION BY line_id) AS match_count
        FROM {PART_QUERIES} JOIN {items} i ON part_number_normalized = q QUALIFY result_rank <= 50)"""


def _assembly_match_sql(items: str, limit: int) -> str:
    normalized_number = (
        rf"regexp_replace({upper('complete_assembly_number')}, '[ \t#/.-]', '', 'g')"
    )
    return f"""(
        WITH stored AS (SELECT *, {normalized_number} AS s FROM {items}), pairs AS MATERIALIZED (
            SELECT line_id, q, s FROM {ASSEMBLY_QUERIES} JOIN (SELECT DISTINCT s FROM stored)
                ON s = q OR s = 'CA' || q OR length(q) >= 4 AND contains(s, q))
        SELECT *, CASE s WHEN q THEN 0 WHEN 'CA' || q THEN 1 ELSE 2 END AS match_rank,
               {_rank(f"match_rank, {_TIEBREAK_ORDER}")}
        FROM pairs JOIN stored USING (s)
        QUALIFY result_rank <= {limit})"""


def _is_valid_vector(vector: str) -> str:
    return f"""len({vector}) = 32 AND len(list_filter({vector}, lambda x: isfinite(x))) = 32
               AND len(list_filter({vector}, lambda x: x <> 0)) > 0"""


def _to_ticks(text: str) -> str:
    return f"(SELECT ((top * 20000 + bottom) // (2 * bottom))::BIGINT FROM {parse_dimension(text)})"


SEARCH_EXACT_PART = f"""
SELECT line_id, pricebook_item_id, result_rank, {_TRACEABILITY_COLUMNS} FROM {_exact_match_sql(CANDIDATES)} m {_DETAIL_JOINS}"""

SEARCH_EXACT_PART_HISTORY = f"""
SELECT line_id, pricebook_item_id, result_rank, part_number, is_valid_candidate, invalid_reason, version_name,
       is_active, match_count
FROM {_exact_match_sql(ENRICHED_ITEMS)}"""

SEARCH_ASSEMBLY_NUMBER = f"""
SELECT line_id, pricebook_item_id, result_rank, match_rank, q AS matched_assembly_number_normalized, {_TRACEABILITY_COLUMNS}
FROM {_assembly_match_sql(CANDIDATES, 50)} m {_DETAIL_JOINS}"""

SEARCH_ASSEMBLY_HISTORY = f"""
SELECT line_id, pricebook_item_id, result_rank, match_rank, part_number, complete_assembly_number, is_valid_candidate,
       version_name, is_active
FROM {_assembly_match_sql(ENRICHED_ITEMS, 500)}"""

NORMALIZE_LOOKUPS = f"""
SELECT line_id, kind, nullif(q, '') AS normalized_query,
       CASE WHEN {clean("typed")} = '' THEN 'blank' WHEN q = '' THEN 'blank_after_normalization' END AS query_error
FROM (SELECT line_id, 'part' AS kind, part_query AS typed, {number("part_query")} AS q FROM request_lines
      UNION SELECT line_id, 'assembly', assembly_query, {assembly_query("assembly_query")} FROM request_lines)
WHERE typed IS NOT NULL"""

UNMATCHED_LOOKUPS = f"""
SELECT q AS normalized_query,
       CASE WHEN q NOT IN (SELECT part_number_normalized FROM catalog_parts) THEN 'unknown_number'
            WHEN q NOT IN (SELECT part_number_normalized FROM catalog_parts JOIN pricebook_items USING (part_id)
                           WHERE is_valid_candidate) THEN 'no_valid_item' ELSE 'not_active' END AS reason,
       count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
       min(received_at) AS first_asked, max(received_at) AS last_asked
FROM {PART_QUERIES} WHERE q NOT IN (SELECT part_number_normalized FROM {CANDIDATES}) GROUP BY q"""

ALIAS_LOOKUP = f"""
WITH hits AS (
    SELECT line_id, a.* FROM {DISTINCT_LINES}
    JOIN item_aliases a ON alias_text_normalized = nullif({lower(clean("part_query"))}, '')
    WHERE a.is_active
), found AS (
    SELECT line_id, pricebook_item_id, min(way) AS matched_by FROM (
        SELECT line_id, pricebook_item_id, 'item' AS way FROM hits
        UNION ALL SELECT line_id, c.pricebook_item_id, 'part' FROM hits JOIN {CANDIDATES} c USING (part_id)
        WHERE hits.pricebook_item_id IS NULL)
    GROUP BY ALL
)
SELECT line_id, pricebook_item_id, {_rank(f"matched_by, {_TIEBREAK_ORDER}")}, matched_by, part_number
FROM found JOIN {CANDIDATES} USING (pricebook_item_id) QUALIFY result_rank <= 50"""

CROSS_REFERENCE_SEARCH = f"""
SELECT line_id, pricebook_item_id, {_rank(_TIEBREAK_ORDER)}, part_number, logan_part_number, logan_description,
       count(DISTINCT part_id) OVER (PARTITION BY line_id) > 1 AS is_ambiguous
FROM {PART_QUERIES} JOIN {CANDIDATES} ON q = {number("logan_part_number")}
WHERE q NOT IN {PLACEHOLDERS} QUALIFY result_rank <= 50"""

FUZZY_PART_SEARCH = f"""
SELECT line_id, part_id, {_rank("item_count DESC, part_id")}, part_number, item_count
FROM (SELECT line_id, q FROM {PART_QUERIES}
    WHERE length(q) >= 4 AND q NOT IN (SELECT part_number_normalized FROM catalog_parts))
JOIN (SELECT part_id, part_number, part_number_normalized AS p, count(*) AS item_count FROM {CANDIDATES} GROUP BY ALL)
    ON abs(length(q) - length(p)) <= 1 AND (q[1] = p[1] OR q[-1] = p[-1])
WHERE list_bool_or(list_transform(range(1, length(q) + 2), lambda i:
          q[:i - 1] || q[i + 1:] = p OR p[:i - 1] || p[i + 1:] = q OR q[:i - 1] || p[i] || q[i + 1:] = p
          OR q[:i - 1] || q[i + 1] || q[i] || q[i + 2:] = p))
QUALIFY result_rank <= 5"""

_REQUESTED_ATTRIBUTES = f"(SELECT line_id, product_family, unnest(wanted_attributes) AS wanted FROM {DISTINCT_LINES})"

ATTRIBUTE_FILTER = f"""
WITH conditions AS (
    SELECT *, count(*) OVER (PARTITION BY line_id) AS needed FROM (
        SELECT DISTINCT line_id, product_family, {lower(clean("wanted.name"))} AS attribute_name,
               {lower(clean("wanted.value"))} AS attribute_value_normalized
        FROM {_REQUESTED_ATTRIBUTES} WHERE attribute_name <> '' AND attribute_value_normalized <> '')
)
SELECT line_id, pricebook_item_id, {_rank("version_created_at DESC, pricebook_item_id")}, part_number
FROM {CANDIDATES} JOIN item_attributes USING (pricebook_item_id)
JOIN conditions USING (product_family, attribute_name, attribute_value_normalized)
WHERE attribute_name IN ({format_string_literals(ATTRIBUTES)})
GROUP BY line_id, pricebook_item_id, version_created_at, part_number, needed
HAVING count(DISTINCT attribute_name) = needed
QUALIFY result_rank <= 50"""

DIMENSION_RANGE_SEARCH = f"""
WITH conditions AS (
    SELECT *, count(*) OVER (PARTITION BY line_id) AS needed FROM (
        SELECT DISTINCT line_id, product_family, {lower(clean("wanted.name"))} AS attribute_name,
               {_to_ticks("wanted.value")} AS asked
        FROM {_REQUESTED_ATTRIBUTES})
    WHERE attribute_name <> '' AND asked IS NOT NULL
), met AS (
    SELECT line_id, pricebook_item_id, part_number, needed, attribute_name, asked, min(abs(held - asked)) AS gap
    FROM {CANDIDATES} JOIN (SELECT *, {_to_ticks("attribute_value_text")} AS held
        FROM item_attributes) USING (pricebook_item_id)
    JOIN conditions USING (product_family, attribute_name) WHERE abs(held - asked) <= 625 GROUP BY ALL
)
SELECT line_id, pricebook_item_id, {_rank("sum(gap), pricebook_item_id")}, sum(gap)::BIGINT AS deviation, part_number
FROM met GROUP BY line_id, pricebook_item_id, part_number, needed HAVING count(*) = needed QUALIFY result_rank <= 50"""

KEYWORD_SEARCH = f"""
SELECT line_id, pricebook_item_id, {_rank("count(*) DESC, pricebook_item_id")}, count(*)::INT AS score, part_number
FROM (SELECT DISTINCT line_id, product_family, unnest({split_words("normalized_text")}) AS word
      FROM ({APPLY_SYNONYMS}) JOIN {DISTINCT_LINES} USING (line_id))
JOIN (SELECT DISTINCT pricebook_item_id, part_number, product_family, unnest({split_words("search_text")}) AS word
      FROM {CANDIDATES} JOIN item_search_index USING (pricebook_item_id)) USING (product_family, word)
GROUP BY line_id, pricebook_item_id, part_number QUALIFY result_rank <= 10"""


def _nearest_neighbors_sql(join_condition: str) -> str:
    return f"""
SELECT line_id, pricebook_item_id, {_rank("similarity DESC, pricebook_item_id")}, similarity, part_number, description
FROM (
    SELECT line_id, pricebook_item_id, part_number, description,
           list_cosine_similarity(l.embedding::DOUBLE[], c.embedding::DOUBLE[]) AS similarity
    FROM (SELECT * FROM {DISTINCT_LINES} WHERE {_is_valid_vector("embedding")}) l
    JOIN (SELECT * FROM {CANDIDATES} JOIN item_search_index USING (pricebook_item_id) WHERE {_is_valid_vector("embedding")}) c
        ON {join_condition})
QUALIFY result_rank <= 10"""


SEMANTIC_TOPK = _nearest_neighbors_sql("l.product_family = c.product_family")

# Exact nearest neighbors, used as ground truth for evaluating the approximate search across all families.
NEAREST_IN_ANY_FAMILY = _nearest_neighbors_sql("true")
