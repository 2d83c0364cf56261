"""DuckDB SQL equivalents of the audit jobs."""

from toolcrib.functions.sql import format_string_literals
from toolcrib.model.fields import ATTRIBUTES
from toolcrib.model.rules import (
    FOREIGN_KEYS,
    CURATED_UNIQUE_RULES,
    MAX_LENGTHS,
    get_required_columns,
)
from toolcrib.model.schemas import CURATED_TABLES, get_primary_key

VALIDATE_POST_LOAD = """
WITH items AS (
    SELECT *, (SELECT count(*) FROM item_attributes a WHERE a.pricebook_item_id = i.pricebook_item_id)
               AS attribute_rows,
           (SELECT count(*) FROM item_search_index x WHERE x.pricebook_item_id = i.pricebook_item_id) AS index_rows
    FROM pricebook_items i
), measured AS (
    SELECT pricebook_version_id, count(*) AS n, count(DISTINCT part_id) AS parts,
           count(*) FILTER (is_valid_candidate) AS valid, count(*) FILTER (NOT is_valid_candidate) AS invalid,
           sum(attribute_rows) AS attributes, sum(index_rows) AS indexed,
           sum(CASE WHEN is_valid_candidate THEN 0 ELSE index_rows END) AS indexed_invalid,
           count(*) FILTER (trim(source_workbook, ' ') = '' OR trim(source_sheet, ' ') = '') AS untraceable,
           count(*) FILTER (source_workbook <> source_workbook_name) AS mismatched
    FROM items JOIN pricebook_versions USING (pricebook_version_id) GROUP BY ALL
), facts AS (
    SELECT m.*, coalesce(ingestion_runs, []) AS runs,
           list_filter(ingestion_runs, lambda r: r.status = 'success')[1] AS run,
           (SELECT count(*) FROM pricebook_sections s WHERE s.pricebook_version_id = m.pricebook_version_id)
               AS sections,
           (SELECT count(*) FROM pricebook_versions o WHERE o.is_active AND o.product_family = v.product_family)
               AS active,
           len(list_filter(runs, lambda r: r.input_row_count = n AND r.output_row_count = n
               AND r.valid_candidate_count = valid AND r.invalid_candidate_count = invalid)) AS matching,
           len(list_filter(runs, lambda r: coalesce(r.status, '') NOT IN ('success', 'succeeded'))) AS disallowed
    FROM measured m JOIN pricebook_versions v USING (pricebook_version_id)
)
SELECT pricebook_version_id, c[1] AS check_name, c[2]::BIGINT AS actual, coalesce(c[3], false) AS passed
FROM (SELECT pricebook_version_id, unnest([
    ('pricebook_sections_count', sections, sections > 0),
    ('parts_count', parts, parts > 0),
    ('item_attributes_count', attributes, attributes > 0),
    ('pricebook_items_count', n, n = run.output_row_count),
    ('valid_candidate_count', valid, valid = run.valid_candidate_count),
    ('item_search_index_count', indexed, indexed = run.valid_candidate_count),
    ('invalid_candidate_count', invalid, invalid = run.invalid_candidate_count),
    ('invalid_rows_in_search_index_count', indexed_invalid, indexed_invalid = 0),
    ('missing_traceability_count', untraceable, untraceable = 0),
    ('source_workbook_mismatch_count', mismatched, mismatched = 0),
    ('ingestion_runs_count', len(runs), len(runs) = 1),
    ('active_pricebook_version_count', active, active = 1),
    ('ingestion_run_summary_match_count', matching, matching = 1),
    ('ingestion_statuses_allowed', disallowed, disallowed = 0 AND len(runs) > 0)]) AS c FROM facts)"""

TRACEABILITY_AUDIT = """
SELECT * FROM (
    SELECT pricebook_item_id, unnest([
               CASE WHEN trim(source_workbook, ' ') = ''
                   OR trim(source_sheet, ' ') = '' THEN 'missing_traceability' END,
               CASE WHEN source_workbook <> source_workbook_name THEN 'workbook_mismatch' END,
               CASE WHEN version_code IS NULL THEN 'unknown_version' END,
               CASE WHEN NOT is_valid_candidate AND is_indexed THEN 'invalid_but_searchable' END,
               CASE WHEN is_valid_candidate AND NOT is_indexed THEN 'valid_but_unsearchable' END]) AS finding,
           pricebook_version_id, source_workbook, source_sheet, source_row_number
    FROM (SELECT *, pricebook_item_id IN (SELECT pricebook_item_id FROM item_search_index) AS is_indexed
        FROM pricebook_items)
    LEFT JOIN pricebook_versions USING (pricebook_version_id))
WHERE finding IS NOT NULL"""

VIOLATIONS_NOT_NULL = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS violation_count,
               min({get_primary_key(table)}) AS first_id
        FROM {table} WHERE {column} IS NULL"""
    for table in CURATED_TABLES
    for column in get_required_columns(table)
)

VIOLATIONS_LENGTH = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS max_allowed,
               count(*) FILTER (length({column}) > {limit}) AS violation_count, max(length({column}))::INT AS longest
        FROM {table}"""
    for table in CURATED_TABLES
    for column, limit in MAX_LENGTHS[table].items()
)

VIOLATIONS_UNIQUE = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS rule, min({get_primary_key(table)}) AS first_id, max({get_primary_key(table)}) AS last_id,
               count(*) AS row_count
        FROM {table} WHERE {predicate} GROUP BY {", ".join(columns)} HAVING count(*) > 1"""
    for name, table, columns, predicate in CURATED_UNIQUE_RULES
)

SEEDS = f"""
WITH attribute_definitions AS (SELECT unnest([{format_string_literals(ATTRIBUTES)}]) AS attribute_name),
relationship_type_definitions AS (
    SELECT unnest(['assembly_contains_component', 'cross_reference', 'alternate_part']) AS relationship_type_code)
"""

VIOLATIONS_FOREIGN_KEY = SEEDS + "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS missing_value,
               count(*) AS row_count
        FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {target_column} FROM {target})
        GROUP BY ALL"""
    for table, column, target, target_column in FOREIGN_KEYS
    if table != "ingestion_runs"
)

VIOLATIONS_CHECK = """
SELECT rule, row_id, count(*) AS row_count FROM (
    SELECT 'confidence_level' AS rule, relationship_id AS row_id FROM part_relationships
    WHERE confidence_level NOT IN ('derived', 'verified', 'manual')
    UNION ALL SELECT 'self_reference', relationship_id FROM part_relationships WHERE parent_part_id = child_part_id
    UNION ALL SELECT 'same_item', relationship_id FROM part_relationships
    WHERE parent_pricebook_item_id = child_pricebook_item_id
    UNION ALL SELECT 'run_status', pricebook_version_id
    FROM (SELECT *, unnest(ingestion_runs) AS run FROM pricebook_versions)
    WHERE run.status NOT IN ('started', 'success', 'failed')
    UNION ALL SELECT 'alias_target', item_alias_id FROM item_aliases
    WHERE part_id IS NULL AND pricebook_item_id IS NULL)
GROUP BY ALL"""
