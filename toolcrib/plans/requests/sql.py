"""DuckDB reference queries for the request-text jobs."""

from toolcrib.functions.sql import DISTINCT_LINES, clean, upper, split_words

PARSE_REQUEST_TEXT = rf"""
WITH split AS (
    SELECT line_id, list_filter(list_transform(regexp_split_to_array(line_text, '[\n\r;]'),
               lambda piece: {upper(clean("piece"))}),
                                lambda piece: piece <> '') AS pieces
    FROM {DISTINCT_LINES}
)
SELECT *, nullif(regexp_extract(entry_text, '(^|[^A-Z0-9])QTY:? ?([0-9]+)', 2), '') AS quantity,
       nullif(regexp_extract(entry_text, '(^|[^A-Z0-9])P/?N:? ?([A-Z0-9/.-]+)', 2), '') AS part_ref,
       nullif(regexp_extract(entry_text, '(^|[^A-Z0-9])CA ?#:? ?([A-Z0-9/.-]+)', 2), '') AS assembly_ref,
       nullif(regexp_extract(entry_text, '(\d+|\d+\.\d+|\d+/\d+|\d+[ -]\d+/\d+)"', 1), '') AS size_text
FROM (SELECT line_id, generate_subscripts(pieces, 1)::INT AS entry_no, unnest(pieces) AS entry_text FROM split)"""

# Defines the "replaced" CTE: one row per word of each line, with its replacement.
REPLACED_WORDS_CTE = f"""
WITH spoken AS (
    SELECT line_id, scope_key, generate_subscripts(all_words, 1) AS place, unnest(all_words) AS word
    FROM (SELECT *, {split_words("line_text")} AS all_words FROM {DISTINCT_LINES})
), replaced AS (
    SELECT line_id, place, word, canonical_term_normalized AS replacement
    FROM spoken w LEFT JOIN (SELECT * FROM domain_synonyms WHERE is_active AND canonical_term_normalized IS NOT NULL) s
        ON term_normalized = word AND (s.scope_key = 'global' OR s.scope_key = w.scope_key)
    QUALIFY row_number() OVER (PARTITION BY line_id, place ORDER BY s.scope_key = 'global', synonym_id, replacement) = 1
)"""

APPLY_SYNONYMS = f"""{REPLACED_WORDS_CTE}
SELECT line_id, coalesce(string_agg(coalesce(replacement, word), ' ' ORDER BY place), '') AS normalized_text,
       count(replacement)::INT AS replaced_count
FROM {DISTINCT_LINES} LEFT JOIN replaced USING (line_id) GROUP BY line_id"""
