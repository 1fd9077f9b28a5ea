WITH changes AS (
    SELECT securable, principal, issued_at, count(*) OVER (PARTITION BY securable) AS changes
    FROM grant_log
    WHERE verb = 'OWNER' AND principal IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY securable ORDER BY issued_at DESC, statement_id DESC) = 1
)
SELECT
    securable,
    securable_type,
    coalesce(principal, first_owner) AS owner_name,
    coalesce(issued_at, created_at) AS owner_since,
    coalesce(changes.changes, 0) AS changes
FROM securables LEFT JOIN changes USING (securable)
