WITH RECURSIVE edges(src, dst) AS (
    SELECT DISTINCT member_name, group_name
    FROM group_members
    WHERE group_scope = 'account' AND member_name IS NOT NULL AND group_name IS NOT NULL
),
paths(origin, node, depth) USING KEY (origin, node) AS (
    SELECT src, dst, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.origin, e.dst, p.depth + 1
    FROM paths p JOIN edges e ON e.src = p.node
    WHERE NOT EXISTS (SELECT 1 FROM recurring.paths k WHERE k.origin = p.origin AND k.node = e.dst)
)
SELECT origin AS member_name, node AS group_name, depth FROM paths WHERE origin <> node
