WITH given AS (
    SELECT securable, principal, min(issued_at) AS first_granted_at
    FROM grant_log
    WHERE verb = 'GRANT' AND securable_type IN ('TABLE', 'VIEW') AND principal IS NOT NULL
    GROUP BY ALL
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
        response.status_code AS status_code
    FROM audit_events
    WHERE action_name = 'generateTemporaryTableCredential'
),
uses AS (
    SELECT email AS acting_as, table_name, event_ms FROM requests WHERE status_code = 200
    UNION ALL
    SELECT group_name, table_name, event_ms FROM requests JOIN members ON member_name = email WHERE status_code = 200
)
SELECT *, (SELECT count(*) FROM members WHERE group_name = principal) AS direct_members
FROM given
WHERE NOT EXISTS (
    SELECT 1
    FROM uses
    WHERE acting_as = principal AND table_name = securable AND make_timestamp_ms(event_ms) >= first_granted_at
)
