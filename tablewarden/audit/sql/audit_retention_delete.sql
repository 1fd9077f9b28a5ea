SELECT event_id, workspace_id, event_ms, response.status_code AS status_code
FROM audit_events
WHERE (make_timestamp_ms(event_ms) < TIMESTAMP '2025-03-03' AND response.status_code = 200) IS NOT TRUE
