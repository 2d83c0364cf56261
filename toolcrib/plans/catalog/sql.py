"""DuckDB SQL equivalents of the catalog jobs."""

from toolcrib.functions.sql import (
    CANDIDATES,
    ENRICHED_ITEMS,
    PLACEHOLDERS,
    assembly_query,
    clean,
    parse_dimension,
    lower,
    number,
    upper,
)
from toolcrib.model.fields import ATTRIBUTES, SEARCH_TEXT_LABELS
from toolcrib.model.rules import (
    FOREIGN_KEYS,
    RELATIONSHIP_CONTEXT,
    get_required_columns,
)
from toolcrib.plans.audit.sql import SEEDS
from toolcrib.plans.workbooks.sql import SEARCH_TEXT

_ATTRIBUTE_COLUMNS = (
    "(SELECT pricebook_item_id, {} FROM item_attributes GROUP BY ALL)".format(
        ", ".join(
            f"min(attribute_value_text) FILTER (attribute_name = '{name}') AS {name}"
            for name in ATTRIBUTES
        )
    )
)

_VERSION_SEQUENCE = """
WITH editions AS (
    SELECT pricebook_version_id, product_family, created_at, row_number() OVER in_order AS edition,
           lag(pricebook_version_id) OVER in_order AS previous_version_id,
           lead(created_at) OVER in_order AS next_created_at
    FROM pricebook_versions SEMI JOIN pricebook_items USING (pricebook_version_id)
    WINDOW in_order AS (PARTITION BY product_family ORDER BY created_at, pricebook_version_id)
)"""

ACTIVATE_LATEST_VERSIONS = """
WITH newest AS (
    SELECT product_family, first(pricebook_version_id ORDER BY created_at DESC, pricebook_version_id DESC) AS chosen
    FROM pricebook_versions
    WHERE len(list_filter(ingestion_runs, lambda run: run.status = 'success')) > 0
      AND pricebook_version_id IN (SELECT pricebook_version_id FROM pricebook_items WHERE is_valid_candidate)
    GROUP BY ALL
)
SELECT *, CASE WHEN is_active = was_active THEN 'unchanged' WHEN is_active THEN 'activated'
           ELSE 'deactivated' END AS action
FROM (SELECT pricebook_version_id, product_family, v.is_active AS was_active,
             coalesce(pricebook_version_id = chosen, v.is_active) AS is_active
      FROM pricebook_versions v LEFT JOIN newest USING (product_family))"""

REFRESH_SEARCH_INDEX = f"""
WITH stated AS (
    SELECT i.*, a.* EXCLUDE (pricebook_item_id), part_number, nullif(section_number, 'UNKNOWN') AS section_number,
           nullif(sheet_number, 'UNKNOWN') AS sheet_number, nullif(title, 'UNKNOWN SECTION TITLE') AS title
    FROM pricebook_items i JOIN catalog_parts USING (part_id) LEFT JOIN pricebook_sections USING (section_id)
    LEFT JOIN {_ATTRIBUTE_COLUMNS} a USING (pricebook_item_id)
    WHERE is_valid_candidate
), wanted AS (
    SELECT pricebook_item_id, {SEARCH_TEXT} AS wanted
    FROM (SELECT pricebook_item_id, {", ".join(f"{clean(field)} AS {field}" for field in SEARCH_TEXT_LABELS)}
        FROM stated)
    WHERE wanted <> ''
)
SELECT pricebook_item_id,
       CASE WHEN wanted IS NULL THEN 'delete' WHEN x.search_text IS NULL THEN 'insert' ELSE 'update' END AS action,
       wanted AS search_text
FROM wanted FULL JOIN item_search_index x USING (pricebook_item_id)
WHERE wanted IS DISTINCT FROM x.search_text OR search_text_version <> 'v1'"""

MERGE_WORKBOOK_ALIASES = f"""
SELECT part_id, alias_text_normalized, arg_min(alias_text, pricebook_item_id) AS alias_text,
       'logan_cross_reference' AS alias_type, 'workbook' AS source, count(*) AS item_count
FROM (SELECT *, {clean("logan_part_number")} AS alias_text, {lower("alias_text")} AS alias_text_normalized
      FROM {CANDIDATES} WHERE {number("logan_part_number")} NOT IN {PLACEHOLDERS})
ANTI JOIN item_aliases USING (part_id, alias_text_normalized)
GROUP BY ALL"""

_UNPUNCTUATED_NUMBER = (
    rf"regexp_replace({upper('part_number_normalized')}, '[ \t#/.-]', '', 'g')"
)

DERIVE_RELATIONSHIPS = f"""
SELECT pricebook_item_id AS child_pricebook_item_id, pricebook_version_id, p.part_id AS parent_part_id,
       i.part_id AS child_part_id,
       (SELECT min(pricebook_item_id) FROM pricebook_items o WHERE o.is_valid_candidate AND o.part_id = p.part_id
           AND o.pricebook_version_id = i.pricebook_version_id) AS parent_pricebook_item_id,
       'assembly_contains_component' AS relationship_type_code, 'complete_assembly_number' AS relationship_source,
       source_sheet, source_row_number, 'derived' AS confidence_level, false AS is_verified
FROM pricebook_items i
JOIN catalog_parts p ON {_UNPUNCTUATED_NUMBER} = nullif({assembly_query("complete_assembly_number")}, '')
WHERE is_valid_candidate AND NOT is_placeholder
QUALIFY p.part_id <> i.part_id AND 1 = row_number() OVER (PARTITION BY pricebook_item_id ORDER BY
    part_number_normalized <> {number("complete_assembly_number")},
    part_number_normalized <> {_UNPUNCTUATED_NUMBER}, p.part_id)"""

UNRESOLVED_ASSEMBLY_NUMBERS = f"""
SELECT {assembly_query("complete_assembly_number")} AS assembly_number_normalized,
       arg_min(complete_assembly_number, pricebook_item_id) AS first_spelling, min(pricebook_item_id) AS first_item_id,
       count(*) AS item_count, count(DISTINCT pricebook_version_id) AS version_count
FROM pricebook_items
WHERE is_valid_candidate AND {number("complete_assembly_number")} NOT IN {PLACEHOLDERS}
  AND assembly_number_normalized NOT IN (
      SELECT {_UNPUNCTUATED_NUMBER} AS bare FROM catalog_parts WHERE NOT is_placeholder AND bare <> '')
GROUP BY ALL"""

_ORPHAN_CONDITION = " OR ".join(
    f"{key.column} IS NOT NULL AND {key.column} NOT IN (SELECT {key.target_column} FROM {key.target})"
    for key in FOREIGN_KEYS
    if key.table == "part_relationships"
)

PUBLISH_RELATIONSHIPS = f"""{SEEDS}, judged AS (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY relationship_id) > 1 THEN 'id_conflict'
        WHEN {" OR ".join(f"{column} IS NULL" for column in get_required_columns("part_relationships"))} THEN 'null_value'
        WHEN length(relationship_type_code) > 100 OR length(relationship_source) > 100 OR length(source_sheet) > 255
             OR length(confidence_level) > 50 THEN 'too_long'
        WHEN {_ORPHAN_CONDITION} THEN 'unknown_reference'
        WHEN confidence_level NOT IN ('derived', 'verified', 'manual') OR parent_part_id = child_part_id
             OR parent_pricebook_item_id = child_pricebook_item_id THEN 'failed_check' END AS fault
    FROM (SELECT DISTINCT * FROM part_relationships)
)
SELECT DISTINCT relationship_id,
       coalesce(fault, CASE WHEN rank() OVER (PARTITION BY fault,
           {", ".join(RELATIONSHIP_CONTEXT)} ORDER BY relationship_id) > 1
                            THEN 'duplicate_context' ELSE 'published' END) AS outcome, received_count
FROM judged JOIN (SELECT relationship_id, count(*) AS received_count FROM part_relationships
    GROUP BY ALL) USING (relationship_id)"""

VERSION_DIFF = f"""{_VERSION_SEQUENCE}, listed AS (
    SELECT pricebook_version_id, part_id, list_sort(list(DISTINCT description)) AS descriptions,
           list_sort(list(DISTINCT [attribute_name, attribute_value_text]) FILTER (attribute_name IS NOT NULL))
               AS attributes
    FROM pricebook_items LEFT JOIN item_attributes USING (pricebook_item_id) WHERE is_valid_candidate GROUP BY ALL
), earlier AS (
    SELECT e.pricebook_version_id, part_id, descriptions, attributes
    FROM listed l JOIN editions e ON l.pricebook_version_id = e.previous_version_id
)
SELECT pricebook_version_id, part_id, previous_version_id, product_family,
       CASE WHEN earlier.descriptions IS NULL THEN 'added' WHEN later.descriptions IS NULL THEN 'removed'
           ELSE 'changed' END AS change,
       change = 'changed' AND later.descriptions IS DISTINCT FROM earlier.descriptions AS description_changed,
       change = 'changed' AND later.attributes IS DISTINCT FROM earlier.attributes AS attributes_changed
FROM listed later FULL JOIN earlier USING (pricebook_version_id, part_id) JOIN editions USING (pricebook_version_id)
WHERE edition > 1 AND (change <> 'changed' OR description_changed OR attributes_changed)"""

PART_HISTORY = f"""{_VERSION_SEQUENCE}
SELECT part_id, first(pricebook_version_id ORDER BY edition) AS first_version_id, product_family,
       last(pricebook_version_id ORDER BY edition) AS last_version_id, count(*) AS version_count,
       min(created_at) AS valid_from, last(next_created_at ORDER BY edition) AS valid_to
FROM (SELECT *, edition - row_number() OVER (PARTITION BY product_family, part_id ORDER BY edition) AS run
      FROM (SELECT DISTINCT pricebook_version_id, part_id FROM pricebook_items WHERE is_valid_candidate)
      JOIN editions USING (pricebook_version_id))
GROUP BY product_family, part_id, run"""

CATALOG_TABLE_COUNTS = """
SELECT name, row_count, row_count > 0 AND name NOT LIKE '%valid_items' AS blocks_first_load FROM (
    SELECT 'pricebook_versions' AS name, count(*) AS row_count FROM pricebook_versions
    UNION ALL SELECT 'pricebook_sections', count(*) FROM pricebook_sections
    UNION ALL SELECT 'catalog_parts', count(*) FROM catalog_parts
    UNION ALL SELECT 'pricebook_items', count(*) FROM pricebook_items
    UNION ALL SELECT 'item_attributes', count(*) FROM item_attributes
    UNION ALL SELECT 'item_search_index', count(*) FROM item_search_index
    UNION ALL SELECT 'ingestion_runs', coalesce(sum(len(ingestion_runs)), 0)::BIGINT FROM pricebook_versions
    UNION ALL SELECT 'valid_items', count(*) FROM pricebook_items WHERE is_valid_candidate
    UNION ALL SELECT 'invalid_items', count(*) FROM pricebook_items WHERE NOT is_valid_candidate)"""

CATALOG_EXPORT = f"""
SELECT pricebook_item_id, part_number, description, complete_assembly_number, is_valid_candidate, product_family,
       version_name,
       is_active, section_number, sheet_number, title AS section_title, source_workbook, i.source_sheet,
       source_row_number,
       i.created_at AS loaded_at, {", ".join(ATTRIBUTES)}, left(search_text, 500) AS search_text_preview
FROM {ENRICHED_ITEMS} i LEFT JOIN pricebook_sections USING (section_id)
LEFT JOIN {_ATTRIBUTE_COLUMNS} USING (pricebook_item_id) LEFT JOIN item_search_index USING (pricebook_item_id)"""

STANDARDIZE_DESCRIPTIONS = f"""
SELECT *, count(*) OVER part AS variant_count, (sum(support_count) OVER part)::BIGINT AS context_count
FROM (SELECT part_id, part_number, arg_min(cleaned, pricebook_item_id) AS standard_description,
             min(pricebook_item_id) AS source_item_id, count(*) AS support_count
      FROM (SELECT *, {clean("description")} AS cleaned FROM {CANDIDATES})
      WHERE cleaned <> '' GROUP BY part_id, part_number, {lower("cleaned")})
WINDOW part AS (PARTITION BY part_id)
QUALIFY row_number() OVER (PARTITION BY part_id ORDER BY support_count DESC, source_item_id) = 1"""

NORMALIZE_DIMENSIONS = f"""
SELECT item_attribute_id, pricebook_item_id, attribute_name, top / bottom AS inches
FROM item_attributes, LATERAL {parse_dimension("attribute_value_text")}"""
