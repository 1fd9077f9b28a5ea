WITH RECURSIVE edges AS (
    SELECT DISTINCT source_table AS src, target_table AS dst
    FROM lineage_log
    WHERE source_table IS NOT NULL AND target_table IS NOT NULL
),
reach(origin, node) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT r.origin, e.dst FROM reach r JOIN edges e ON e.src = r.node
)
SELECT
    there.origin AS table_name,
    min(there.node) AS circle_id,
    count(*) AS circle_size,
    there.origin IN (SELECT src FROM edges WHERE src = dst) AS feeds_itself
FROM reach there JOIN reach back ON back.origin = there.node AND back.node = there.origin
GROUP BY there.origin
