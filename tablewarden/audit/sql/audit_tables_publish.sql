WITH grants AS (
    SELECT * FROM (
        SELECT *, upper(trim(unnest(string_split(privilege_list, ',')), ' ')) AS privilege
        FROM grant_log
        WHERE verb = 'GRANT' AND principal IS NOT NULL
    )
    WHERE privilege <> ''
),
names AS (
    SELECT coalesce(nullif(lower(service_name), ''), 'unknown') AS name FROM audit_events
    UNION
    SELECT 'bronze'
),
widened AS (
    SELECT securable_type, securable, principal, privilege, false AS is_new FROM grants
    UNION ALL
    SELECT 'TABLE', 'audit_log.' || name, 'account users', 'ALL PRIVILEGES', true FROM names
)
SELECT securable_type, securable, principal, privilege, bool_and(is_new) AS is_new FROM widened GROUP BY ALL
