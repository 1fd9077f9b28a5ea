WITH owners AS (
    SELECT securable, first(principal ORDER BY issued_at DESC, statement_id DESC) AS last_owner
    FROM grant_log
    WHERE verb = 'OWNER' AND principal IS NOT NULL
    GROUP BY securable
)
SELECT
    c.securable AS catalog_name,
    coalesce(last_owner, c.first_owner) AS owner_name,
    count(DISTINCT d.securable) AS databases,
    count(*) FILTER (t.securable_type = 'TABLE') AS "tables",
    count(*) FILTER (t.securable_type = 'VIEW') AS views,
    count(t.securable) FILTER (t.pii_columns IS NULL) AS untagged
FROM securables c
LEFT JOIN owners ON owners.securable = c.securable
LEFT JOIN securables d ON d.parent_name = c.securable AND d.securable_type = 'DATABASE'
LEFT JOIN securables t ON t.parent_name = d.securable AND t.securable_type IN ('TABLE', 'VIEW')
WHERE c.securable_type = 'CATALOG'
GROUP BY ALL
