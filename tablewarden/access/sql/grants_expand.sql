WITH grants AS (
    SELECT * FROM (
        SELECT *, upper(trim(unnest(string_split(privilege_list, ',')), ' ')) AS privilege
        FROM grant_log
        WHERE verb = 'GRANT' AND principal IS NOT NULL
    )
    WHERE privilege <> ''
)
SELECT
    securable_type, securable, principal, privilege,
    min(issued_at) AS first_granted_at,
    count(DISTINCT statement_id) AS statements
FROM grants
GROUP BY ALL
