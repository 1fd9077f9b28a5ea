SELECT
    make_timestamp_ms(event_ms)::DATE AS event_date,
    request_params['table_full_name'] AS table_name,
    count(*) AS queries,
    count(*) FILTER (response.status_code = 403) AS denied,
    max(event_ms) AS last_ms
FROM audit_events
WHERE action_name = 'generateTemporaryTableCredential'
GROUP BY ALL
