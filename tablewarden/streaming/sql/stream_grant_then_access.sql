WITH requests AS (
    SELECT DISTINCT
        event_id,
        event_ms,
        user_identity.email AS email,
        request_params['table_full_name'] AS table_name
    FROM audit_events
    WHERE action_name = 'generateTemporaryTableCredential'
)
SELECT
    statement_id,
    event_id,
    email,
    table_name,
    (event_ms * 1000 - epoch_us(issued_at)) // 1000 AS delay_ms,
    coalesce(issued_by = principal, false) AS self_granted
FROM grant_log JOIN requests ON principal = email AND securable = table_name
WHERE verb = 'GRANT' AND make_timestamp_ms(event_ms) BETWEEN issued_at AND issued_at + INTERVAL 1 HOUR
