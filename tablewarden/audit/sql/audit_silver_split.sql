SELECT
    coalesce(nullif(lower(service_name), ''), 'unknown') AS silver_table,
    event_id,
    workspace_id,
    action_name,
    user_identity.email AS email,
    make_timestamp_ms(event_ms) AS date_time,
    make_timestamp_ms(event_ms)::DATE AS event_date,
    list_count(map_values(request_params))::INT AS param_count,
    request_params['table_full_name'] AS table_name,
    response.error_message AS error_message
FROM audit_events
