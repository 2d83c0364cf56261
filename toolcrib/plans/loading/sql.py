"""DuckDB reference SQL for the expected output of the load jobs."""

from toolcrib.functions.sql import (
    PLACEHOLDERS,
    clean,
    format_string_literals,
    lower,
    upper,
)
from toolcrib.model.fields import ATTRIBUTES, RECORD_COLUMNS
from toolcrib.plans.workbooks.sql import BUILD_ITEM_RECORDS

_CLEANED = ", ".join(f"{clean(column)} AS {column}" for column in RECORD_COLUMNS)


def build_checked_records_sql(records_table: str = "item_records") -> str:
    """Build a subquery that cleans the records and parses their validity flag and source row number."""
    return f"""(
        SELECT *, lower(is_valid_candidate) IN ('true', '1', 'yes', 'y') AS is_valid,
               CASE WHEN regexp_full_match(source_row_number, '[0-9]+') THEN TRY_CAST(source_row_number AS INT) END
                   AS row_no,
               left(coalesce(nullif(source_sheet, ''), 'Data'), 255) AS sheet
        FROM (SELECT record_id, pricebook_version_id, {_CLEANED} FROM {records_table}))"""


def _build_load_sql(records_table: str = "item_records", among: str = "true") -> str:
    return f"""
WITH checked AS MATERIALIZED {build_checked_records_sql(records_table)}, faults AS (
    SELECT pricebook_version_id, record_id, unnest([
        CASE WHEN pricebook_version_id NOT IN (SELECT pricebook_version_id FROM pricebook_versions)
            THEN 'unknown_version' END,
        CASE WHEN part_number = '' THEN 'blank_part_number' END,
        CASE WHEN part_number_normalized = '' THEN 'blank_normalized_number' END,
        CASE WHEN source_workbook = '' THEN 'blank_source_workbook' END,
        CASE WHEN row_no IS NULL THEN 'bad_row_number' END,
        CASE WHEN source_workbook <> '' AND row_no IS NOT NULL AND claim > 1 THEN 'duplicate_source_row' END])
            AS finding
    FROM (SELECT *, row_number() OVER (PARTITION BY pricebook_version_id, left(source_workbook, 255), sheet, row_no
                                       ORDER BY record_id) AS claim FROM checked)
), findings AS (
    SELECT pricebook_version_id, finding, count(*) AS record_count, min(record_id) AS first_record_id
    FROM faults WHERE finding IS NOT NULL GROUP BY ALL
), accepted AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY record_id) AS pricebook_item_id,
           left(part_number_normalized, 100) AS part_key,
           left(coalesce(nullif(section_number, ''), 'UNKNOWN'), 50) AS stored_section,
           left(coalesce(nullif(sheet_number, ''), 'UNKNOWN'), 50) AS stored_sheet,
           left(coalesce(nullif(title, ''), 'UNKNOWN SECTION TITLE'), 255) AS stored_title,
           [pricebook_version_id::VARCHAR, left({lower("trim(stored_section, ' ')")}, 50),
            left({lower("trim(stored_sheet, ' ')")}, 50), left({lower("trim(stored_title, ' ')")}, 255), sheet]
                AS section_key
    FROM checked WHERE pricebook_version_id NOT IN (SELECT pricebook_version_id FROM findings) AND {among}
), sections AS (
    SELECT row_number() OVER (ORDER BY record_id) AS section_id, pricebook_version_id,
           stored_section AS section_number, section_key[2] AS section_number_normalized,
           stored_sheet AS sheet_number, section_key[3] AS sheet_number_normalized,
           stored_title AS title, section_key[4] AS title_normalized, sheet AS source_sheet,
           record_id AS first_record_id, section_key
    FROM (SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY section_key ORDER BY record_id) = 1)
), parts AS (
    SELECT row_number() OVER (ORDER BY record_id) AS part_id, left(part_number, 100) AS part_number, part_key,
           invalid_reason = 'placeholder_part_number'
               OR replace({upper("left(part_number, 100)")}, ' ', '') IN {PLACEHOLDERS} AS is_placeholder,
           record_id AS first_record_id, incoming_count
    FROM (SELECT *, count(*) OVER (PARTITION BY part_key) AS incoming_count FROM accepted
          QUALIFY row_number() OVER (PARTITION BY part_key ORDER BY record_id) = 1)
), items AS (
    SELECT accepted.*, section_id, part_id, is_valid AND search_text <> '' AS is_searchable,
           len(list_filter([{", ".join(ATTRIBUTES)}], lambda value: value <> '')) AS attribute_count
    FROM accepted JOIN sections USING (section_key) JOIN parts USING (part_key)
), counts AS (
    SELECT pricebook_version_id, count(DISTINCT section_id) AS unique_section_count,
           count(DISTINCT part_id) AS unique_part_count,
           count(*) FILTER (is_valid) AS valid_candidate_count,
           count(*) FILTER (NOT is_valid) AS invalid_candidate_count,
           valid_candidate_count - count(DISTINCT part_number_normalized) FILTER (is_valid)
               AS duplicate_valid_part_context_count,
           sum(attribute_count)::BIGINT AS attribute_row_count, count(*) FILTER (is_searchable) AS search_row_count
    FROM items GROUP BY pricebook_version_id
)"""


_LOAD = _build_load_sql()

_INCREMENT = f"""{_build_load_sql(among="pricebook_version_id NOT IN (SELECT pricebook_version_id FROM pricebook_items)")},
merged AS (
    SELECT part_number_normalized, known.part_id, known.part_number, known.is_placeholder,
           CASE WHEN part_key IS NULL THEN 'kept' ELSE 'matched' END AS action,
           coalesce(incoming_count, 0) AS incoming_count
    FROM catalog_parts known LEFT JOIN parts ON part_key = part_number_normalized
    UNION ALL
    SELECT part_key,
           (SELECT coalesce(max(part_id), 0) FROM catalog_parts) + row_number() OVER (ORDER BY first_record_id),
           part_number, is_placeholder, 'inserted', incoming_count
    FROM parts WHERE part_key NOT IN (SELECT part_number_normalized FROM catalog_parts)
)"""

LOAD_GUARD_FINDINGS = f"{_LOAD} SELECT * FROM findings"

LOAD_SECTIONS = f"{_LOAD} SELECT * EXCLUDE (section_key) FROM sections"

LOAD_PARTS = f"""{_LOAD}
SELECT part_id, part_number, part_key AS part_number_normalized, is_placeholder, first_record_id FROM parts"""

LOAD_ITEMS = f"""{_LOAD}
SELECT pricebook_item_id, record_id, pricebook_version_id, section_id, part_id,
       nullif(left(description, 1000), '') AS description,
       nullif(left(logan_part_number, 100), '') AS logan_part_number,
       nullif(left(logan_description, 1000), '') AS logan_description,
       nullif(left(complete_assembly_number, 100), '') AS complete_assembly_number, is_valid AS is_valid_candidate,
       nullif(left(invalid_reason, 100), '') AS invalid_reason, left(source_workbook, 255) AS source_workbook,
       sheet AS source_sheet, row_no AS source_row_number
FROM items"""

LOAD_ITEM_ATTRIBUTES = f"""{_LOAD}
SELECT pricebook_item_id, attribute_definition_id,
       row_number() OVER (ORDER BY pricebook_item_id, attribute_definition_id) AS item_attribute_id, attribute_name,
       left(value, 500) AS attribute_value_text, left({lower("value")}, 500) AS attribute_value_normalized
FROM (SELECT pricebook_item_id, unnest(range(1, 12)) AS attribute_definition_id,
             unnest([{format_string_literals(ATTRIBUTES)}]) AS attribute_name, unnest([{", ".join(ATTRIBUTES)}]) AS value
             FROM accepted)
WHERE value <> ''"""

LOAD_SEARCH_ROWS = f"""{_LOAD}
SELECT pricebook_item_id, row_number() OVER (ORDER BY record_id) AS item_search_index_id, search_text,
       'v1' AS search_text_version
FROM items WHERE is_searchable"""

LOAD_DRY_RUN = f"""{_LOAD}
SELECT pricebook_version_id, CASE WHEN unique_part_count IS NULL THEN 'refused' ELSE 'dry_run_completed' END AS status,
       csv_row_count, counts.* EXCLUDE (pricebook_version_id)
FROM (SELECT pricebook_version_id, count(*) AS csv_row_count FROM checked GROUP BY ALL)
LEFT JOIN counts USING (pricebook_version_id)"""

LOAD_PRICEBOOKS = f"""{_LOAD}, versions AS (
    SELECT pricebook_version_id, version_code,
           row_number() OVER (PARTITION BY product_family ORDER BY created_at DESC, pricebook_version_id DESC) = 1
               AS is_active
    FROM pricebook_versions SEMI JOIN counts USING (pricebook_version_id)
)
SELECT pricebook_item_id, version_code, is_active, section_id, sections.title, part_id, parts.part_number,
       is_valid AS is_valid_candidate, attribute_count, is_searchable,
       count(*) OVER (PARTITION BY items.pricebook_version_id) AS run_row_count
FROM items JOIN versions USING (pricebook_version_id) JOIN sections USING (section_id) JOIN parts USING (part_id)"""

RESUME_FAILED_LOAD = f"""{_LOAD}, loaded (table_name, row_count) AS (
    SELECT 'pricebook_versions', count(*) FROM counts
    UNION ALL SELECT 'pricebook_sections', count(*) FROM sections
    UNION ALL SELECT 'catalog_parts', count(*) FROM parts
    UNION ALL SELECT 'pricebook_items', count(*) FROM items
    UNION ALL SELECT 'item_attributes', coalesce(sum(attribute_count), 0)::BIGINT FROM items
    UNION ALL SELECT 'item_search_index', count(*) FROM items WHERE is_searchable
    UNION ALL SELECT 'ingestion_runs', count(*) FROM counts
)
SELECT 1 AS attempt, table_name, 'failed' AS status, 0::BIGINT AS row_count FROM loaded
UNION ALL SELECT 2, table_name, 'success', row_count FROM loaded
UNION ALL SELECT 3, table_name, CASE WHEN EXISTS (FROM counts) THEN 'refused' ELSE 'success' END, row_count
FROM loaded"""

MERGE_PARTS = f"{_INCREMENT} SELECT * FROM merged"

LOAD_INCREMENT = f"""{_INCREMENT}
SELECT (SELECT coalesce(max(pricebook_item_id), 0) FROM pricebook_items) + pricebook_item_id AS pricebook_item_id,
       pricebook_version_id, (SELECT coalesce(max(section_id), 0) FROM pricebook_sections) + section_id AS section_id,
       merged.part_id, action = 'inserted' AS is_new_part
FROM items JOIN merged ON merged.part_number_normalized = part_key"""

_BUILT_RECORDS = f"""(
    SELECT *, row_number() OVER (ORDER BY pricebook_version_id, row_idx) AS record_id FROM ({BUILD_ITEM_RECORDS}))"""

INGEST_WORKBOOKS = f"""{_build_load_sql(_BUILT_RECORDS)}
SELECT pricebook_version_id,
       CASE WHEN NOT has_data THEN 'no_data_sheet' WHEN built IS NULL THEN 'empty'
            WHEN unique_part_count IS NULL THEN 'refused' ELSE 'success' END AS status,
       coalesce(built, 0) AS record_count, unique_section_count AS section_count, unique_part_count AS part_count,
       valid_candidate_count, attribute_row_count, search_row_count
FROM (SELECT pricebook_version_id, bool_or(sheet_name = 'Data') AS has_data FROM sheet_rows GROUP BY ALL)
LEFT JOIN (SELECT pricebook_version_id, count(*) AS built FROM checked GROUP BY ALL) USING (pricebook_version_id)
LEFT JOIN counts USING (pricebook_version_id)"""
