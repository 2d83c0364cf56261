"""DuckDB reference query for the version registration job."""

from toolcrib.functions.sql import clean

REGISTER_VERSIONS = f"""
WITH checked AS (
    SELECT *, string_split(workbook_path, '/')[-1] AS source_workbook_name,
        CASE WHEN '' IN ({clean("product_family")}, {clean("version_code")}, {clean("version_name")},
                         {clean("source_workbook_name")}) THEN 'incomplete'
             WHEN greatest(length(product_family), length(version_code)) > 100
                  OR greatest(length(version_name), length(source_workbook_name)) > 255 THEN 'too_long'
             WHEN version_code IN (SELECT version_code FROM pricebook_versions) THEN 'code_taken' END AS fault
    FROM workbook_files WHERE coalesce(product_family, version_code, version_name) IS NOT NULL
), judged AS (
    SELECT *, CASE WHEN fault IS NOT NULL THEN fault
        WHEN row_number() OVER (PARTITION BY fault, version_code ORDER BY received_at DESC, file_id DESC) > 1
        THEN 'superseded' ELSE 'registered' END AS outcome
    FROM checked
)
SELECT file_id, outcome,
    CASE WHEN outcome = 'registered' THEN (SELECT coalesce(max(pricebook_version_id), 0) FROM pricebook_versions)
        + row_number() OVER (PARTITION BY outcome ORDER BY received_at, file_id) END AS pricebook_version_id,
    product_family, version_code, version_name, source_workbook_name, sha256(content) AS source_file_hash
FROM judged"""
