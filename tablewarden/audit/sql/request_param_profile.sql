WITH entries AS (
    SELECT event_id, service_name, action_name, unnest(map_entries(request_params), recursive := true)
    FROM audit_events
)
SELECT
    service_name,
    action_name,
    key AS param_key,
    count(DISTINCT event_id) AS with_key,
    count(DISTINCT event_id) FILTER (value IS NOT NULL) AS with_value,
    count(DISTINCT value) AS distinct_values,
    max(length(value))::INT AS longest_value,
    (
        SELECT count(DISTINCT a.event_id)
        FROM audit_events a
        WHERE a.service_name IS NOT DISTINCT FROM entries.service_name
          AND a.action_name IS NOT DISTINCT FROM entries.action_name
    ) AS action_events
FROM entries
GROUP BY service_name, action_name, key
