WITH grants AS (
    SELECT * FROM (
        SELECT *, upper(trim(unnest(string_split(privilege_list, ',')), ' ')) AS privilege
        FROM grant_log
        WHERE verb = 'GRANT' AND principal IS NOT NULL
    )
    WHERE privilege <> ''
),
owners AS (
    SELECT securable, first(principal ORDER BY issued_at DESC, statement_id DESC) AS last_owner
    FROM grant_log
    WHERE verb = 'OWNER' AND principal IS NOT NULL
    GROUP BY securable
),
winners AS (
    SELECT min(securable) AS securable
    FROM securables
    WHERE storage_url <> '' AND securable_type = 'EXTERNAL LOCATION'
    GROUP BY storage_url || if(ends_with(storage_url, '/'), '', '/')
)
SELECT
    c.securable AS credential_name,
    coalesce(last_owner, c.first_owner) AS owner_name,
    count(DISTINCT l.securable) AS locations,
    count(DISTINCT principal) FILTER (privilege IN ('READ FILES', 'ALL PRIVILEGES')) AS reading_principals,
    count(DISTINCT principal) FILTER (privilege IN ('WRITE FILES', 'ALL PRIVILEGES')) AS writing_principals
FROM securables c
LEFT JOIN owners ON owners.securable = c.securable
LEFT JOIN securables l ON l.parent_name = c.securable AND l.securable_type = 'EXTERNAL LOCATION'
LEFT JOIN (grants JOIN winners USING (securable)) ON grants.securable = l.securable
WHERE c.securable_type = 'STORAGE CREDENTIAL'
GROUP BY ALL
