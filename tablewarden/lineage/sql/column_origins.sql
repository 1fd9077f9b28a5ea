WITH RECURSIVE edges AS (
    SELECT DISTINCT [source_table, source_column] AS src, [target_table, target_column] AS dst
    FROM lineage_log
    WHERE source_table IS NOT NULL AND source_column IS NOT NULL
      AND target_table IS NOT NULL AND target_column IS NOT NULL
      AND src <> dst
),
paths(origin, node, depth) USING KEY (origin, node) AS (
    SELECT src, dst, 1 FROM edges e WHERE NOT EXISTS (SELECT 1 FROM edges i WHERE i.dst = e.src)
    UNION ALL
    SELECT DISTINCT p.origin, e.dst, p.depth + 1
    FROM paths p JOIN edges e ON e.src = p.node
    WHERE NOT EXISTS (SELECT 1 FROM recurring.paths k WHERE k.origin = p.origin AND k.node = e.dst)
)
SELECT node[1] AS table_name, node[2] AS column_name, origin[1] AS origin_table, origin[2] AS origin_column, depth
FROM paths
