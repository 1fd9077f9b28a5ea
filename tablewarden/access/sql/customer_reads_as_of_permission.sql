WITH requests AS (
    SELECT DISTINCT
        event_id,
        event_ms,
        user_identity.email AS email,
        request_params['table_full_name'] AS table_name,
        response.status_code AS status_code
    FROM audit_events
    WHERE action_name = 'generateTemporaryTableCredential'
)
SELECT event_id, event_ms, email, change_id, country_filter, gdpr_filter
FROM requests LEFT JOIN permission_feed ON analyst_email = email AND changed_at <= make_timestamp_ms(event_ms)
WHERE table_name = 'core.acl.customers' AND status_code = 200
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY changed_at DESC, change_id DESC) = 1
