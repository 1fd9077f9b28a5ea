WITH RECURSIVE edges AS (
    SELECT DISTINCT [source_table, source_column] AS src, [target_table, target_column] AS dst
    FROM lineage_log
    WHERE source_table IS NOT NULL AND source_column IS NOT NULL
      AND target_table IS NOT NULL AND target_column IS NOT NULL
      AND transform_kind IS DISTINCT FROM 'HASH'
),
tags AS (
    SELECT DISTINCT [securable, unnest(pii_columns)] AS tag FROM securables
),
paths(origin, node, depth) USING KEY (origin, node) AS (
    SELECT tag, tag, 0 FROM tags WHERE tag[2] IS NOT NULL
    UNION ALL
    SELECT DISTINCT p.origin, e.dst, p.depth + 1
    FROM paths p JOIN edges e ON e.src = p.node
    WHERE NOT EXISTS (SELECT 1 FROM recurring.paths k WHERE k.origin = p.origin AND k.node = e.dst)
),
untagged AS (
    SELECT node[1] AS table_name, min(depth) AS depth FROM paths GROUP BY node HAVING min(depth) > 0
),
requests AS (
    SELECT DISTINCT
        event_id,
        user_identity.email AS email,
        request_params['table_full_name'] AS table_name,
        response.status_code AS status_code
    FROM audit_events
    WHERE action_name = 'generateTemporaryTableCredential'
)
SELECT
    table_name,
    count(*) AS untagged_columns,
    min(depth) AS depth,
    (SELECT count(DISTINCT email) FROM requests r WHERE r.table_name = u.table_name AND status_code = 200) AS users
FROM untagged u
GROUP BY table_name
