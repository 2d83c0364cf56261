"""DuckDB reference queries for each streaming job's expected output once all input has been processed."""

from toolcrib.functions.sql import (
    CANDIDATES,
    DISTINCT_LINES,
    all_numbers_grounded,
    number,
)
from toolcrib.plans.loading.sql import build_checked_records_sql

STREAM_PART_LOOKUPS = f"""
SELECT line_id, q AS normalized_query,
       CASE WHEN q = '' THEN 'blank' WHEN count(pricebook_item_id) = 0 THEN 'not_found' ELSE 'found' END AS status,
       count(pricebook_item_id) AS match_count,
       first(pricebook_item_id ORDER BY version_created_at DESC, pricebook_item_id) AS best_item_id,
       first(part_number ORDER BY version_created_at DESC, pricebook_item_id) AS part_number
FROM (SELECT line_id, {number("part_query")} AS q FROM {DISTINCT_LINES} WHERE part_query IS NOT NULL)
LEFT JOIN {CANDIDATES} ON part_number_normalized = nullif(q, '')
GROUP BY line_id, q"""

STREAM_RECORD_QUALITY = f"""
SELECT pricebook_version_id, count(*) AS record_count, count(*) FILTER (is_faulty) AS quarantined_count,
       count(*) FILTER (NOT is_faulty AND is_valid) AS valid_count,
       count(*) FILTER (NOT is_faulty AND NOT is_valid) AS invalid_count,
       max(record_id) AS last_record_id
FROM (SELECT *, '' IN (part_number, part_number_normalized, source_workbook) OR row_no IS NULL AS is_faulty
    FROM {build_checked_records_sql()})
GROUP BY ALL"""

STREAM_PARTS_UPSERT = f"""
SELECT left(part_number_normalized, 100) AS part_number_normalized,
       arg_min(left(part_number, 100), record_id) AS part_number,
       arg_min(pricebook_version_id, record_id) AS first_version_id, min(record_id) AS first_record_id,
       max(record_id) AS last_record_id, count(*) AS context_count
FROM {build_checked_records_sql()} WHERE part_number <> '' AND part_number_normalized <> '' GROUP BY 1"""

STREAM_SERVICE_METRICS = f"""
SELECT retrieval_version, date_trunc('hour', received_at) AS hour_start, count(*) AS line_count,
       avg(latency_ms) AS mean_latency_ms,
       coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros,
       count(*) FILTER (feedback IN ('accepted', 'rejected')) / count(*) AS feedback_rate,
       count(*) FILTER ({all_numbers_grounded()}) / count(*) AS no_invention_rate
FROM {DISTINCT_LINES} GROUP BY 1, 2"""

STREAM_SEARCH_SESSIONS = f"""
WITH gaps AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY customer_id ORDER BY received_at) + INTERVAL 30 MINUTE
               AS opens
    FROM {DISTINCT_LINES} WHERE customer_id IS NOT NULL
)
SELECT customer_id, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS line_count,
       count(DISTINCT request_id) AS request_count, count(*) FILTER (feedback = 'accepted') AS accepted_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY received_at) AS session_no FROM gaps)
GROUP BY customer_id, session_no"""
