"""DuckDB reference queries for the data quality jobs."""

from toolcrib.functions.sql import PLACEHOLDERS, collapse_whitespace, number
from toolcrib.model.fields import RECORD_COLUMNS
from toolcrib.plans.loading.sql import build_checked_records_sql
from toolcrib.plans.workbooks.sql import SEARCH_TEXT


def _coalesce_to_empty(*columns: str) -> str:
    return ", ".join(f"coalesce({column}, '') AS {column}" for column in columns)


_CONTEXT_COLUMNS = _coalesce_to_empty(
    "source_row_number", "section_number", "title", "description", "part_number"
)

ITEM_QUALITY_REPORT = f"""
SELECT pricebook_version_id, count(*) AS row_count,
       count(*) FILTER (is_valid_candidate = 'true') AS valid_candidate_count,
       count(*) FILTER (is_valid_candidate = 'false') AS invalid_candidate_count,
       count(DISTINCT part_number_normalized) FILTER (counts) AS unique_valid_part_number_count,
       count(*) FILTER (counts) - unique_valid_part_number_count AS duplicate_valid_part_context_count,
       count(*) FILTER ({collapse_whitespace("search_text")} = '') AS empty_search_text_count
FROM (SELECT *, is_valid_candidate = 'true' AND {collapse_whitespace("part_number_normalized")} <> '' AS counts FROM item_records)
GROUP BY pricebook_version_id"""

QUALITY_TOP_VALUES = f"""
SELECT pricebook_version_id, field_name,
       row_number() OVER (PARTITION BY pricebook_version_id, field_name ORDER BY count(*) DESC, min(record_id))::INT
           AS value_rank,
       value, count(*) AS row_count
FROM (UNPIVOT item_records ON invalid_reason, section_number, title INTO NAME field_name VALUE value)
WHERE {collapse_whitespace("value")} <> ''
GROUP BY pricebook_version_id, field_name, value
QUALIFY value_rank <= 20"""

DUPLICATE_PART_EXAMPLES = f"""
WITH repeated AS (
    SELECT pricebook_version_id, part_number_normalized, count(*) AS context_count,
           row_number() OVER (PARTITION BY pricebook_version_id ORDER BY count(*) DESC, min(record_id))::INT
               AS group_rank
    FROM item_records WHERE {collapse_whitespace("part_number_normalized")} <> ''
    GROUP BY pricebook_version_id, part_number_normalized HAVING count(*) > 1
    QUALIFY group_rank <= 25
)
SELECT record_id, pricebook_version_id, group_rank, part_number_normalized, context_count,
       row_number() OVER (PARTITION BY pricebook_version_id, group_rank ORDER BY record_id)::INT AS example_rank,
       {_CONTEXT_COLUMNS}, {_coalesce_to_empty("complete_assembly_number")}
FROM item_records JOIN repeated USING (pricebook_version_id, part_number_normalized)
QUALIFY example_rank <= 5"""

INVALID_ROW_SAMPLES = f"""
SELECT record_id, pricebook_version_id,
       row_number() OVER (PARTITION BY pricebook_version_id ORDER BY record_id)::INT AS sample_rank,
       {_CONTEXT_COLUMNS}, {_coalesce_to_empty("invalid_reason", "search_text")}
FROM item_records WHERE is_valid_candidate = 'false'
QUALIFY sample_rank <= 25"""

STALE_RECORD_VALUES = f"""
WITH derived AS (
    SELECT *, {number("part_number")} AS normalized,
           CASE WHEN normalized = '' THEN 'blank_part_number'
                WHEN normalized IN {PLACEHOLDERS} THEN 'placeholder_part_number'
                WHEN description = '' THEN 'blank_description' ELSE '' END AS reason
    FROM {build_checked_records_sql()}
)
SELECT record_id, pricebook_version_id, pair[1] AS column_name, pair[2] AS stated_value, pair[3] AS derived_value
FROM (SELECT record_id, pricebook_version_id, unnest([
          ['part_number_normalized', part_number_normalized, normalized],
          ['is_valid_candidate', is_valid::VARCHAR, (reason = '')::VARCHAR],
          ['invalid_reason', invalid_reason, reason],
          ['search_text', search_text, {SEARCH_TEXT}]]) AS pair FROM derived)
WHERE pair[2] <> pair[3]"""

ITEM_RECORDS_CSV_ROUNDTRIP = f"SELECT record_id, pricebook_version_id, {_coalesce_to_empty(*RECORD_COLUMNS)} FROM item_records"
