WITH grants AS (
    SELECT * FROM (
        SELECT *, upper(trim(unnest(string_split(privilege_list, ',')), ' ')) AS privilege
        FROM grant_log
        WHERE verb = 'GRANT' AND principal IS NOT NULL
    )
    WHERE privilege <> ''
),
members AS (
    SELECT DISTINCT member_name, group_name
    FROM group_members
    WHERE group_scope = 'account' AND member_name IS NOT NULL AND group_name IS NOT NULL
),
requests AS (
    SELECT DISTINCT
        event_id,
        event_ms,
        user_identity.email AS email,
        request_params['table_full_name'] AS table_name,
        request_params['operation'] AS operation,
        response.status_code AS status_code
    FROM audit_events
    WHERE action_name = 'generateTemporaryTableCredential'
),
needs AS (
    SELECT *, CASE operation WHEN 'READ' THEN 'SELECT' WHEN 'READ_WRITE' THEN 'MODIFY' END AS needed
    FROM requests
    WHERE status_code = 200 AND email IS NOT NULL AND table_name IS NOT NULL AND needed IS NOT NULL
),
holdings AS (
    SELECT principal AS holder, securable, privilege, issued_at FROM grants
    UNION ALL
    SELECT member_name, securable, privilege, issued_at FROM grants JOIN members ON group_name = principal
)
SELECT email, table_name, needed AS privilege, count(*) AS requests, min(event_ms) AS first_ms, max(event_ms) AS last_ms
FROM needs
WHERE NOT EXISTS (
    SELECT 1
    FROM holdings h
    WHERE holder = email AND securable = table_name AND h.privilege IN (needed, 'ALL PRIVILEGES')
      AND issued_at <= make_timestamp_ms(event_ms)
)
GROUP BY ALL
