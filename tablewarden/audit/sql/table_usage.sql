WITH requests AS (
    SELECT DISTINCT
        event_id,
        event_ms,
        user_identity.email AS email,
        request_params['table_full_name'] AS table_name,
        request_params['operation'] AS operation,
        response.status_code AS status_code
    FROM audit_events
    WHERE action_name = 'generateTemporaryTableCredential'
)
SELECT
    securable AS table_name,
    count(*) FILTER (status_code = 200 AND operation = 'READ') AS reads,
    count(*) FILTER (status_code = 200 AND operation = 'READ_WRITE') AS writes,
    count(*) FILTER (status_code = 403) AS denied,
    count(DISTINCT email) FILTER (status_code = 200) AS users,
    max(make_timestamp_ms(event_ms)::DATE) FILTER (status_code = 200) AS last_used_date
FROM securables LEFT JOIN requests ON requests.table_name = securable
WHERE securable_type IN ('TABLE', 'VIEW')
GROUP BY securable
