"""DuckDB reference SQL for the expected output of the matching jobs."""

from toolcrib.functions.sql import (
    CANDIDATES,
    DISTINCT_LINES,
    clean,
    all_numbers_grounded,
    lower,
    number,
    normalize_numbers,
    split_words,
)
from toolcrib.plans.requests.sql import REPLACED_WORDS_CTE
from toolcrib.plans.search import sql as search

_SEARCHES = (
    ("exact", "part_number", 10, search.SEARCH_EXACT_PART),
    ("assembly", "assembly_number", 1, search.SEARCH_ASSEMBLY_NUMBER),
    ("alias", "alias_text", 1, search.ALIAS_LOOKUP),
    ("attribute", "attribute_value", 1, search.ATTRIBUTE_FILTER),
    ("keyword", "search_text", 1, search.KEYWORD_SEARCH),
    ("semantic", "embedding", 1, search.SEMANTIC_TOPK),
)
_FINDINGS = {
    "exact": "'has the requested part number, ' || part_number",
    "assembly": "'belongs to the assembly ' || complete_assembly_number",
    "alias": "'is part ' || part_number || ', which is known under the requested name'",
    "attribute": "'is part ' || part_number || ' with every requested attribute value'",
    "keyword": "'shares ' || score || ' of the words in the request'",
    "semantic": "'is close to the request in meaning'",
}

_GOLDEN = f"(SELECT *, {number('expected_part_number')} AS expected FROM {DISTINCT_LINES} WHERE expected <> '')"

_RANK_METRICS = """count(*) FILTER (hit <= 1) / nullif(count(line_id), 0) AS accuracy_at_1,
    count(*) FILTER (hit <= 3) / nullif(count(line_id), 0) AS recall_at_3,
    count(*) FILTER (hit <= 5) / nullif(count(line_id), 0) AS recall_at_5,
    coalesce(sum(1 / hit), 0) / nullif(count(line_id), 0) AS mean_reciprocal_rank"""

CANDIDATE_EVIDENCE = "\nUNION ALL ".join(
    f"""SELECT line_id, pricebook_item_id, '{method}' AS retrieval_method, '{field}' AS matched_field,
               result_rank AS method_rank,
               ((({weight} * 20000 + result_rank) // (2 * result_rank)) * 0.0001)::DECIMAL(10, 4) AS rank_contribution,
               'The item ' || {_FINDINGS[method]} || ', and is result ' || result_rank || ' of the {method} search.'
                   AS explanation
        FROM ({statement})"""
    for method, field, weight, statement in _SEARCHES
)

CANDIDATE_RANKING = f"""
SELECT line_id, pricebook_item_id,
       row_number() OVER (PARTITION BY line_id ORDER BY sum(rank_contribution) DESC, pricebook_item_id)::INT
           AS result_rank,
       sum(rank_contribution)::DECIMAL(10, 4) AS total_score,
       list(retrieval_method ORDER BY retrieval_method) AS methods,
       part_id, part_number
FROM ({CANDIDATE_EVIDENCE}) JOIN {CANDIDATES} USING (pricebook_item_id)
GROUP BY line_id, pricebook_item_id, part_id, part_number QUALIFY result_rank <= 10"""

MATCH_REQUESTS = f"""
WITH per_part AS (
    SELECT line_id, result_rank, total_score, c.* FROM ({CANDIDATE_RANKING})
    JOIN {CANDIDATES} c USING (pricebook_item_id)
    WHERE trim(source_workbook, ' ') <> '' AND trim(source_sheet, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY line_id, c.part_id ORDER BY result_rank) = 1
), chosen AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY result_rank)::INT AS place FROM per_part
    QUALIFY place <= 5
)
SELECT line_id, coalesce(place, 0) AS recommendation_rank, request_id,
       CASE WHEN place IS NULL THEN 'no_match' ELSE 'for_review' END AS status, pricebook_item_id, part_number,
       total_score,
       description, version_name, source_workbook, source_sheet, source_row_number, created_at AS loaded_at
FROM {DISTINCT_LINES} LEFT JOIN chosen USING (line_id)"""

OUTPUT_GUARDRAIL = f"""
SELECT line_id, position, proposed_number,
       CASE WHEN {number("proposed_number")} = '' THEN 'blank'
            WHEN NOT list_contains({normalize_numbers("retrieved_numbers")}, {number("proposed_number")}) THEN 'not_retrieved'
            WHEN {number("proposed_number")} NOT IN (SELECT part_number_normalized FROM {CANDIDATES})
                THEN 'not_approved'
            ELSE 'accepted' END AS verdict
FROM (SELECT *, generate_subscripts(proposed_numbers, 1)::INT AS position, unnest(proposed_numbers) AS proposed_number
      FROM {DISTINCT_LINES})"""

RETRIEVAL_METRICS = f"""
SELECT retrieval_version, coalesce(level, 'all') AS difficulty, level IS NULL AS is_total, count(*) AS line_count,
       {_RANK_METRICS}, avg(invents_nothing::INT) AS no_invention_rate
FROM (SELECT line_id, retrieval_version, coalesce(difficulty, 'unrated') AS level,
    {all_numbers_grounded()} AS invents_nothing,
             list_position({normalize_numbers("proposed_numbers")}, expected) AS hit FROM {_GOLDEN})
GROUP BY retrieval_version, ROLLUP (level)"""

EVALUATE_RETRIEVAL_METHODS = f"""
WITH results AS (
    SELECT line_id, pricebook_item_id, retrieval_method, method_rank FROM ({CANDIDATE_EVIDENCE})
    UNION ALL SELECT line_id, pricebook_item_id, 'combined', result_rank FROM ({CANDIDATE_RANKING})
), tried AS (
    SELECT retrieval_method, line_id, count(method_rank) > 0 AS is_answered,
           min(method_rank) FILTER (part_number_normalized = expected) AS hit
    FROM (SELECT unnest(['exact', 'assembly', 'alias', 'attribute', 'keyword', 'semantic', 'combined'])
        AS retrieval_method)
    LEFT JOIN {_GOLDEN} ON true
    LEFT JOIN (results JOIN {CANDIDATES} USING (pricebook_item_id)) USING (line_id, retrieval_method)
    GROUP BY retrieval_method, line_id
)
SELECT retrieval_method, count(line_id) AS line_count, count(*) FILTER (is_answered) AS answered_count, {_RANK_METRICS}
FROM tried GROUP BY retrieval_method"""

TRACE_MATCHED_VALUES = f"""{REPLACED_WORDS_CTE}, traces (
    line_id, pricebook_item_id, retrieval_method, query_term, matched_value, source_table, source_record_id,
    via_synonym, score
) AS (
    SELECT line_id, pricebook_item_id, 'exact', part_number_normalized, part_number, 'catalog_parts', part_id, false,
           NULL::DOUBLE
    FROM ({search.SEARCH_EXACT_PART})
    UNION ALL
    SELECT line_id, pricebook_item_id, 'assembly', matched_assembly_number_normalized, complete_assembly_number,
           'pricebook_items', pricebook_item_id, false, NULL
    FROM ({search.SEARCH_ASSEMBLY_NUMBER})
    UNION ALL
    SELECT line_id, i.pricebook_item_id, 'alias', alias_text_normalized, alias_text, 'item_aliases', item_alias_id,
           false, NULL
    FROM ({search.ALIAS_LOOKUP}) JOIN {DISTINCT_LINES} USING (line_id) JOIN pricebook_items i USING (pricebook_item_id)
    JOIN item_aliases a ON a.is_active AND alias_text_normalized = {lower(clean("part_query"))}
    WHERE coalesce(a.pricebook_item_id = i.pricebook_item_id, a.part_id = i.part_id)
    UNION ALL
    SELECT line_id, pricebook_item_id, 'attribute', attribute_name || '=' || attribute_value_normalized,
           attribute_value_text, 'item_attributes', item_attribute_id, false, NULL
    FROM ({search.ATTRIBUTE_FILTER}) JOIN item_attributes USING (pricebook_item_id)
    JOIN (SELECT line_id, unnest(wanted_attributes) AS wanted FROM {DISTINCT_LINES}) USING (line_id)
    WHERE attribute_name = {lower(clean("wanted.name"))}
      AND attribute_value_normalized = nullif({lower(clean("wanted.value"))}, '')
    UNION ALL
    SELECT line_id, pricebook_item_id, 'keyword', spoken,
           list_filter(yields, lambda piece: list_contains(held, piece))[1] AS shared,
           'item_search_index', item_search_index_id, replacement IS NOT NULL, score
    FROM ({search.KEYWORD_SEARCH})
    JOIN (SELECT *, {split_words("search_text")} AS held FROM item_search_index) USING (pricebook_item_id)
    JOIN (SELECT *, word AS spoken, {split_words("coalesce(replacement, word)")} AS yields FROM replaced) USING (line_id)
    WHERE shared IS NOT NULL
    UNION ALL
    SELECT line_id, pricebook_item_id, 'semantic', '', NULL, 'item_search_index', item_search_index_id, false,
           similarity
    FROM ({search.SEMANTIC_TOPK}) JOIN item_search_index USING (pricebook_item_id)
)
SELECT * FROM traces QUALIFY 1 = row_number() OVER (
    PARTITION BY line_id, pricebook_item_id, retrieval_method, query_term ORDER BY source_record_id, matched_value)"""

ANSWER_RELATIONSHIP_QUESTIONS = f"""
WITH subjects AS (
    SELECT line_id, pricebook_item_id FROM ({CANDIDATE_EVIDENCE}) WHERE retrieval_method IN ('keyword', 'semantic')
    GROUP BY line_id, pricebook_item_id
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY sum(rank_contribution) DESC, pricebook_item_id) = 1
), links AS (
    SELECT pricebook_version_id, is_verified, unnest(['component', 'assembly']) AS relation,
           unnest([parent_part_id, child_part_id]) AS part_id,
           unnest([child_part_id, parent_part_id]) AS related_part_id
    FROM part_relationships
    WHERE relationship_type_code = 'assembly_contains_component' AND parent_part_id <> child_part_id
)
SELECT line_id, relation, related_part_id, p.part_number AS related_part_number,
       coalesce(bool_or(is_verified), false) AS is_verified, pricebook_item_id, links.part_id
FROM subjects JOIN pricebook_items USING (pricebook_item_id) JOIN links USING (pricebook_version_id, part_id)
JOIN catalog_parts p ON p.part_id = related_part_id GROUP BY ALL"""
