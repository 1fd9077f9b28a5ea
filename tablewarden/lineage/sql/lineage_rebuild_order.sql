WITH RECURSIVE edges AS (
    SELECT DISTINCT source_table AS src, target_table AS dst
    FROM lineage_log
    WHERE source_table IS NOT NULL AND target_table IS NOT NULL
),
reach(origin, node) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT r.origin, e.dst FROM reach r JOIN edges e ON e.src = r.node
),
circles AS (
    SELECT there.origin AS table_name, min(there.node) AS circle_id
    FROM reach there JOIN reach back ON back.origin = there.node AND back.node = there.origin
    GROUP BY there.origin
),
units AS (
    SELECT table_name, coalesce(circle_id, table_name) AS unit
    FROM (SELECT DISTINCT unnest([source_table, target_table]) AS table_name FROM lineage_log)
    LEFT JOIN circles USING (table_name)
    WHERE table_name IS NOT NULL
),
links AS (
    SELECT DISTINCT a.unit AS src, b.unit AS dst
    FROM edges JOIN units a ON a.table_name = edges.src JOIN units b ON b.table_name = edges.dst
    WHERE a.unit <> b.unit
),
walks(unit, length) AS (
    SELECT unit, 0 FROM units
    UNION
    SELECT dst, length + 1 FROM walks JOIN links ON src = unit
)
SELECT table_name, max(length) AS wave FROM units JOIN walks USING (unit) GROUP BY table_name
