WITH denials AS (
    SELECT
        event_id,
        user_identity.email AS email,
        request_params['table_full_name'] AS table_name,
        time_bucket(INTERVAL 5 MINUTE, make_timestamp_ms(event_ms)) - to_minutes(unnest([0, 5])) AS window_start
    FROM audit_events
    WHERE response.status_code = 403 AND user_identity.email IS NOT NULL
)
SELECT email, window_start, count(DISTINCT event_id) AS denials, count(DISTINCT table_name) AS tables_tried
FROM denials
GROUP BY ALL
HAVING count(DISTINCT event_id) >= 5
