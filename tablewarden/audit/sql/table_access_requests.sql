SELECT
    make_timestamp_ms(event_ms) AS date_time,
    user_identity.email AS email,
    action_name,
    request_params['operation'] AS operation,
    request_params['is_permissions_enforcing_client'] AS pe_client,
    request_params['table_full_name'] AS table_name,
    response.error_message AS error
FROM audit_events
WHERE lower(service_name) = 'datacatalog' AND action_name = 'generateTemporaryTableCredential'
ORDER BY date_time DESC
