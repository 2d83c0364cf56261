"""DuckDB SQL reference queries for the workbook jobs."""

from toolcrib.functions.sql import (
    PLACEHOLDERS,
    clean,
    collapse_whitespace,
    format_string_literals,
    upper,
)
from toolcrib.model.fields import (
    OPTIONAL_IMPORTANT_FIELDS,
    RECORD_COLUMNS,
    REQUIRED_FIELDS,
    SEARCH_TEXT_LABELS,
    SHEET_HEADERS,
)

_REQUIRED_HEADERS = (
    f"[{format_string_literals(SHEET_HEADERS[field] for field in REQUIRED_FIELDS)}]"
)
_OTHER_IMPORTANT_HEADERS = f"[{format_string_literals(SHEET_HEADERS[field] for field in OPTIONAL_IMPORTANT_FIELDS)}]"
_FIELD_COLUMNS = ", ".join(
    f"coalesce(cells[list_position(header, '{name}')], '') AS {field}"
    for field, name in SHEET_HEADERS.items()
)

SEARCH_TEXT = "concat_ws(' | ', {})".format(
    ", ".join(
        f"CASE WHEN replace({upper(field)}, ' ', '') NOT IN {PLACEHOLDERS} THEN '{label}: ' || {field} END"
        for field, label in SEARCH_TEXT_LABELS.items()
    )
)

_SHEET_CTES = f"""
WITH cleaned AS (
    SELECT DISTINCT pricebook_version_id, workbook_path, sheet_name, row_idx,
           list_transform(coalesce(cells, []), lambda cell: {clean("cell")}) AS cells
    FROM sheet_rows
), scored AS (
    SELECT *, CASE WHEN row_idx >= 25 THEN 0
                   ELSE len(list_filter(cells, lambda cell: cell <> ''))
                        + 13 * len(list_intersect(cells, {_REQUIRED_HEADERS})) + 3 * len(list_intersect(cells, {_OTHER_IMPORTANT_HEADERS})) END
                            AS score,
           max(len(cells)) OVER (PARTITION BY pricebook_version_id, sheet_name) AS width
    FROM cleaned
), headers AS (
    SELECT pricebook_version_id, sheet_name, score, width,
           CASE WHEN score > 0 THEN row_idx ELSE 0 END AS header_row_idx,
           CASE WHEN score > 0 THEN cells ELSE [] END AS header
    FROM scored
    QUALIFY row_number() OVER (PARTITION BY pricebook_version_id, sheet_name ORDER BY score DESC, row_idx) = 1
), base_names AS (
    SELECT pricebook_version_id, col_idx, coalesce(nullif(header[col_idx], ''), 'Unnamed Column ' || col_idx) AS base
    FROM (SELECT *, unnest(range(1, width + 1)) AS col_idx FROM headers WHERE sheet_name = 'Data')
), names AS (
    SELECT pricebook_version_id, col_idx::INT AS col_idx, base || coalesce('__' || nullif(
               row_number() OVER (PARTITION BY pricebook_version_id, base ORDER BY col_idx) - 1, 0), '') AS column_name
    FROM base_names
), data_rows AS (
    SELECT *, header_row_idx + 1 + row_number() OVER (PARTITION BY pricebook_version_id ORDER BY row_idx)
               AS source_row_number
    FROM cleaned JOIN headers USING (pricebook_version_id, sheet_name)
    WHERE sheet_name = 'Data' AND row_idx > header_row_idx AND len(list_filter(cells, lambda cell: cell <> '')) > 0
), fields AS (
    SELECT pricebook_version_id, row_idx, workbook_path, source_row_number, {_FIELD_COLUMNS} FROM data_rows
), classified AS (
    SELECT *, replace({upper("part_number")}, ' ', '') AS part_number_normalized,
           part_number_normalized IN {PLACEHOLDERS} AS is_placeholder,
           CASE WHEN part_number = '' THEN 'blank_part_number' WHEN is_placeholder THEN 'placeholder_part_number'
                WHEN description = '' THEN 'blank_description' ELSE '' END AS invalid_reason
    FROM fields
)"""

PROFILE_WORKBOOKS = f"""
WITH filled AS (
    SELECT *, list_filter(list_transform(coalesce(cells, []), lambda cell: {collapse_whitespace("cell")}), lambda cell: cell <> '')
               AS texts
    FROM sheet_rows
), sheets AS (
    SELECT pricebook_version_id, sheet_name, max(row_idx) + 1 AS max_row,
           max(coalesce(len(cells), 0))::INT AS max_column,
           bool_and(sheet_state = 'visible') AS is_visible,
           first(texts ORDER BY len(texts) DESC, row_idx) FILTER (sheet_name = 'Data' AND row_idx < 20) AS fullest
    FROM filled GROUP BY ALL
)
SELECT * EXCLUDE (fullest), count(*) OVER workbook AS sheet_count,
       count(*) FILTER (NOT is_visible) OVER workbook AS hidden_sheet_count,
       bool_or(sheet_name = 'Data') OVER workbook AS data_sheet_exists, coalesce(fullest, []) AS data_sheet_headers
FROM sheets WINDOW workbook AS (PARTITION BY pricebook_version_id)"""

CLEAN_SHEET_CELLS = f"""
SELECT DISTINCT pricebook_version_id, sheet_name, row_idx, col_idx::INT AS col_idx,
       {collapse_whitespace("cell")} AS collapsed, {clean("cell")} AS cleaned
FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS col_idx FROM sheet_rows)
WHERE collapsed <> ''"""

DETECT_HEADER_ROWS = f"""{_SHEET_CTES}
SELECT pricebook_version_id, sheet_name, header_row_idx, score::INT AS score FROM headers"""

NAME_SHEET_COLUMNS = f"{_SHEET_CTES} SELECT * FROM names"

PARSE_DATA_SHEETS = f"""{_SHEET_CTES}
SELECT pricebook_version_id, row_idx, source_row_number, row_idx + 1 AS physical_row_number,
       list_resize(cells, width, '') AS cells
FROM data_rows"""

MAP_SHEET_FIELDS = (
    f"{_SHEET_CTES} SELECT * EXCLUDE (workbook_path, source_row_number) FROM fields"
)

CLASSIFY_ITEM_ROWS = f"""{_SHEET_CTES}
SELECT pricebook_version_id, row_idx, part_number_normalized, is_placeholder, invalid_reason,
       invalid_reason = '' AS is_valid_candidate
FROM classified"""

BUILD_SEARCH_TEXT = f"{_SHEET_CTES} SELECT pricebook_version_id, row_idx, {SEARCH_TEXT} AS search_text FROM fields"

BUILD_ITEM_RECORDS = f"""{_SHEET_CTES}, records AS (
    SELECT c.* REPLACE (source_row_number::VARCHAR AS source_row_number), {clean("version_name")} AS pricebook_version,
           string_split(workbook_path, '/')[-1] AS source_workbook, 'Data' AS source_sheet,
           (invalid_reason = '')::VARCHAR AS is_valid_candidate, {SEARCH_TEXT} AS search_text
    FROM classified c LEFT JOIN pricebook_versions USING (pricebook_version_id)
)
SELECT pricebook_version_id, row_idx, {", ".join(RECORD_COLUMNS)} FROM records"""

COLUMN_FILL_COUNTS = f"""{_SHEET_CTES}
SELECT pricebook_version_id, column_name,
       count(*) FILTER (cells[list_position(data_rows.header, column_name)] <> '') AS non_empty_count,
       count(row_idx) AS row_count
FROM (SELECT pricebook_version_id, unnest(list_intersect(header, {_REQUIRED_HEADERS} || {_OTHER_IMPORTANT_HEADERS})) AS column_name
      FROM headers WHERE sheet_name = 'Data')
LEFT JOIN data_rows USING (pricebook_version_id)
GROUP BY ALL"""

MISNAMED_SHEET_COLUMNS = f"""{_SHEET_CTES}
SELECT pricebook_version_id, col_idx::INT AS col_idx, base AS column_name, expected_name,
       count(*) FILTER (cells[col_idx] <> '') AS lost_value_count
FROM base_names JOIN (SELECT * FROM headers WHERE sheet_name = 'Data') h USING (pricebook_version_id)
JOIN (SELECT unnest([{format_string_literals(SHEET_HEADERS.values())}]) AS expected_name)
    ON regexp_replace(lower(base), '[^a-z]', '', 'g') = regexp_replace(lower(expected_name), '[^a-z]', '', 'g')
LEFT JOIN data_rows USING (pricebook_version_id)
WHERE expected_name NOT IN h.header
GROUP BY ALL"""

PREVIEW_DATA_SHEETS = f"""{_SHEET_CTES}, sheets AS (
    SELECT pricebook_version_id, header_row_idx + 1 AS header_row_number,
           (SELECT count(*) FROM fields f WHERE f.pricebook_version_id = h.pricebook_version_id) AS row_count,
           list_concat(['__source_sheet', '__source_row_number'],
               (SELECT list(column_name ORDER BY col_idx) FROM names n
               WHERE n.pricebook_version_id = h.pricebook_version_id)) AS column_names,
           (SELECT list(part_number ORDER BY row_idx)[:10] FROM fields f
            WHERE f.pricebook_version_id = h.pricebook_version_id) AS first_numbers
    FROM headers h WHERE sheet_name = 'Data'
)
SELECT pricebook_version_id, header_row_number, row_count, len(column_names)::INT AS column_count, column_names,
       list_filter({_REQUIRED_HEADERS}, lambda name: name IN column_names) AS required_present,
       list_filter({_REQUIRED_HEADERS}, lambda name: name NOT IN column_names) AS required_missing,
       CASE WHEN 'Part #' IN column_names THEN coalesce(first_numbers, []) ELSE [] END AS preview_part_numbers
FROM sheets"""

ITEM_BUILD_REPORT = f"""{_SHEET_CTES}
SELECT pricebook_version_id, count(*) AS row_count,
       count(*) FILTER (invalid_reason = '') AS valid_candidate_count,
       count(*) FILTER (invalid_reason <> '') AS invalid_candidate_count,
       count(*) FILTER (invalid_reason = 'blank_part_number') AS blank_part_number_count,
       count(*) FILTER (invalid_reason = 'placeholder_part_number') AS placeholder_reason_count,
       count(*) FILTER (invalid_reason = 'blank_description') AS blank_description_count,
       count(*) FILTER (is_placeholder) AS placeholder_part_number_count,
       count(nullif(part_number_normalized, '')) - count(DISTINCT nullif(part_number_normalized, ''))
           AS duplicate_part_number_count
FROM classified GROUP BY ALL"""

# Fingerprint values are omitted because only equality between them is specified.
WORKBOOK_COPIES = """
SELECT pricebook_version_id, len(content) AS row_count, count(*) OVER copies AS copy_count,
       min(pricebook_version_id) OVER copies AS first_version_id
FROM (SELECT pricebook_version_id, list((sheet_name, row_idx, cells) ORDER BY sheet_name, row_idx) AS content
      FROM (SELECT DISTINCT pricebook_version_id, sheet_name, row_idx, cells FROM sheet_rows) GROUP BY ALL)
WINDOW copies AS (PARTITION BY content)"""
