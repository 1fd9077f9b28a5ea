WITH RECURSIVE edges AS (
    SELECT DISTINCT source_table AS src, target_table AS dst
    FROM lineage_log
    WHERE source_table IS NOT NULL AND target_table IS NOT NULL
),
paths(origin, node, depth) USING KEY (origin, node) AS (
    SELECT src, dst, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.origin, e.dst, p.depth + 1
    FROM paths p JOIN edges e ON e.src = p.node
    WHERE NOT EXISTS (SELECT 1 FROM recurring.paths k WHERE k.origin = p.origin AND k.node = e.dst)
),
requests AS (
    SELECT DISTINCT
        event_id,
        user_identity.email AS email,
        request_params['table_full_name'] AS table_name,
        response.status_code AS status_code
    FROM audit_events
    WHERE action_name = 'generateTemporaryTableCredential'
),
related AS (
    SELECT 'downstream' AS direction, node AS table_name, depth FROM paths WHERE origin = 'core.acl.customers'
    UNION ALL
    SELECT 'upstream', origin, depth FROM paths WHERE node = 'core.acl.customers'
)
SELECT direction, table_name, depth, count(DISTINCT email) FILTER (status_code = 200) AS users
FROM related LEFT JOIN requests USING (table_name)
WHERE table_name <> 'core.acl.customers'
GROUP BY ALL
