SELECT
    user_identity.email AS email,
    make_timestamp_ms(event_ms)::DATE AS event_date,
    request_params['operation'] AS operation,
    request_params['table_full_name'] AS table_name,
    count(*) AS queries
FROM audit_events
WHERE lower(service_name) = 'datacatalog' AND action_name = 'generateTemporaryTableCredential'
GROUP BY ALL
ORDER BY event_date DESC
