WITH counts AS (
    SELECT
        workspace_id,
        date_trunc('week', make_timestamp_ms(event_ms))::DATE AS week_start,
        request_params['table_full_name'] AS table_name,
        count(DISTINCT event_id) AS requests
    FROM audit_events
    WHERE action_name = 'generateTemporaryTableCredential' AND table_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    workspace_id,
    week_start,
    row_number() OVER (PARTITION BY workspace_id, week_start ORDER BY requests DESC, table_name)::INT AS place,
    table_name,
    requests,
    requests / sum(requests) OVER (PARTITION BY workspace_id, week_start) AS request_share
FROM counts
QUALIFY place <= 10
