WITH events AS (
    SELECT *, make_timestamp_ms(event_ms) AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Paris' AS local_time FROM audit_events
)
SELECT
    service_name,
    local_time::DATE AS local_date,
    hour(local_time)::INT AS local_hour,
    count(DISTINCT event_id) AS events,
    count(DISTINCT user_identity.email) AS users
FROM events
GROUP BY ALL
