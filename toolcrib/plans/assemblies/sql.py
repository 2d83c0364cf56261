"""DuckDB reference queries for the assembly jobs."""

from toolcrib.functions.sql import CANDIDATES
from toolcrib.plans.search.sql import ASSEMBLY_QUERIES, PART_QUERIES

_LINKS = """
WITH RECURSIVE links AS (
    SELECT pricebook_version_id AS v, parent_part_id AS parent, child_part_id AS child,
           coalesce(is_verified, false) AS is_verified
    FROM part_relationships
    WHERE relationship_type_code = 'assembly_contains_component' AND parent_part_id <> child_part_id AND v IS NOT NULL
), active AS (
    SELECT pricebook_version_id AS v FROM pricebook_versions WHERE is_active
), named AS (
    SELECT links.*, p.part_number AS parent_number, p.part_number_normalized AS parent_key,
           c.part_number AS child_number, c.part_number_normalized AS child_key
    FROM links JOIN active USING (v) JOIN catalog_parts p ON p.part_id = parent
    JOIN catalog_parts c ON c.part_id = child
)"""

_PATHS = f"""{_LINKS}, paths (v, top, part, depth) USING KEY (v, top, part) AS (
    SELECT DISTINCT v, parent, child, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.v, top, child, depth + 1 FROM paths p JOIN links l ON l.v = p.v AND parent = part
    WHERE child <> top AND NOT EXISTS (FROM recurring.paths seen
        WHERE (seen.v, seen.top, seen.part) = (p.v, p.top, l.child))
)"""

COMPONENTS_OF_ASSEMBLY = f"""{_LINKS}
SELECT line_id, child AS child_part_id, parent AS assembly_part_id, child_number AS child_part_number,
       bool_or(is_verified) AS is_verified, count(DISTINCT v) AS version_count
FROM {ASSEMBLY_QUERIES} JOIN named ON parent_key = q GROUP BY ALL"""

ASSEMBLIES_OF_PART = f"""{_LINKS}
SELECT line_id, parent AS parent_part_id,
       row_number() OVER (PARTITION BY line_id ORDER BY bool_or(is_verified) DESC, parent)::INT AS result_rank,
       parent_number AS parent_part_number, bool_or(is_verified) AS is_verified,
       count(*) OVER (PARTITION BY line_id) AS assembly_count
FROM {PART_QUERIES} JOIN named ON child_key = q GROUP BY line_id, parent, parent_number QUALIFY result_rank <= 50"""

ASSEMBLY_EXPLOSION = f"""{_PATHS}, verified (v, top, part) AS (
    SELECT v, parent, child FROM links WHERE is_verified
    UNION SELECT p.v, top, child FROM verified p JOIN links l ON l.v = p.v AND parent = part WHERE is_verified
)
SELECT v AS pricebook_version_id, top AS assembly_part_id, part AS component_part_id, depth,
       coalesce(found, false) AS is_verified
FROM paths LEFT JOIN (SELECT *, true AS found FROM verified) USING (v, top, part)"""

WHERE_USED = f"""{_PATHS}
SELECT part AS part_id, count(DISTINCT top) FILTER (depth = 1) AS direct_count, count(DISTINCT top) AS assembly_count,
       count(DISTINCT top) FILTER (NOT has_parent) AS top_level_count, count(DISTINCT v) AS version_count,
       max(depth) AS max_depth
FROM (SELECT *, EXISTS (FROM links l WHERE l.v = paths.v AND child = top) AS has_parent FROM paths
    JOIN active USING (v))
GROUP BY part"""

ASSEMBLY_CYCLES = f"""{_PATHS}, members AS (
    SELECT there.v, there.top AS part, least(there.top, min(there.part)) AS group_id, count(*) + 1 AS group_size
    FROM paths there JOIN paths back ON back.v = there.v AND back.top = there.part AND back.part = there.top
    GROUP BY there.v, there.top
), inner_links AS (
    SELECT l.v, p.group_id, count(DISTINCT (parent, child)) AS link_count
    FROM links l JOIN members p ON p.v = l.v AND p.part = parent JOIN members c ON c.v = l.v AND c.part = child
    WHERE p.group_id = c.group_id GROUP BY ALL
)
SELECT v AS pricebook_version_id, part AS part_id, group_id, group_size, link_count FROM members
JOIN inner_links USING (v, group_id)"""

ALTERNATE_PART_GROUPS = f"""
WITH RECURSIVE arcs AS (
    SELECT unnest([parent_part_id, child_part_id]) AS a, unnest([child_part_id, parent_part_id]) AS b
    FROM part_relationships
    WHERE relationship_type_code IN ('alternate_part', 'cross_reference') AND parent_part_id <> child_part_id
      AND parent_part_id IN (SELECT part_id FROM catalog_parts) AND child_part_id IN (SELECT part_id FROM catalog_parts)
), reached (part_id, other) AS (
    SELECT a, a FROM arcs UNION SELECT part_id, b FROM reached JOIN arcs ON a = other
), members AS (
    SELECT part_id, min(other) AS group_id, count(*) AS group_size,
           part_id IN (SELECT part_id FROM {CANDIDATES}) AS is_listed
    FROM reached GROUP BY part_id
)
SELECT part_id, part_number, group_id, group_size, is_listed,
       min(part_id) FILTER (is_listed) OVER (PARTITION BY group_id) AS listed_part_id
FROM members JOIN catalog_parts USING (part_id)"""

DISCONTINUED_PART_REPLACEMENTS = f"""
WITH RECURSIVE links (a, b, verified) AS (
    SELECT parent_part_id, child_part_id, is_verified FROM part_relationships
    WHERE relationship_type_code IN ('alternate_part', 'cross_reference')
    UNION SELECT part_id, alternate_part_id, is_verified FROM part_alternates
), arcs AS (
    SELECT unnest([a, b]) AS here, unnest([b, a]) AS there, coalesce(verified, false) AS sure FROM links
    WHERE a <> b AND a IN (SELECT part_id FROM catalog_parts) AND b IN (SELECT part_id FROM catalog_parts)
), offers AS (
    SELECT * FROM {CANDIDATES} WHERE trim(source_workbook, ' ') <> '' AND trim(source_sheet, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY part_id ORDER BY pricebook_item_id) = 1
), reached (node, source, depth, verified) USING KEY (node, source) AS (
    SELECT part_id, part_id, 0, true FROM offers
    UNION ALL
    SELECT there, source, depth + 1, bool_or(verified AND sure) FROM reached JOIN arcs ON here = node
    WHERE there NOT IN (SELECT node FROM recurring.reached) GROUP BY ALL
), nearest AS (
    SELECT * FROM reached QUALIFY row_number() OVER (PARTITION BY node ORDER BY depth, source) = 1
)
SELECT p.part_id, p.part_number, (SELECT count(*) FROM {PART_QUERIES} WHERE q = p.part_number_normalized) AS line_count,
       o.part_id AS replacement_part_id, o.part_number AS replacement_part_number, depth AS link_count,
       verified AS is_verified, pricebook_item_id AS replacement_item_id, source_workbook, source_sheet,
       source_row_number
FROM catalog_parts p LEFT JOIN nearest ON node = p.part_id LEFT JOIN offers o ON o.part_id = source
WHERE NOT is_placeholder AND p.part_id NOT IN (SELECT part_id FROM {CANDIDATES})"""
