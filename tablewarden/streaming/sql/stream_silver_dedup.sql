SELECT DISTINCT
    event_id,
    workspace_id,
    action_name,
    user_identity.email AS email,
    make_timestamp_ms(event_ms) AS date_time,
    make_timestamp_ms(event_ms)::DATE AS event_date,
    request_params['table_full_name'] AS table_name,
    response.error_message AS error_message
FROM audit_events
WHERE lower(service_name) = 'datacatalog'
