SELECT
    CASE grouping(service_name, action_name) WHEN 0 THEN 'action' WHEN 1 THEN 'service' ELSE 'all' END AS grain,
    service_name,
    action_name,
    count(DISTINCT event_id) AS events,
    count(DISTINCT event_id) FILTER (response.error_message <> '') AS errors,
    count(DISTINCT event_id) FILTER (response.status_code = 403) AS denied,
    count(DISTINCT user_identity.email) FILTER (response.status_code = 403) AS denied_users,
    errors / nullif(events, 0) AS error_share
FROM audit_events
GROUP BY ROLLUP (service_name, action_name)
