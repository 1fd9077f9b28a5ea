WITH requests AS (
    SELECT DISTINCT
        event_id,
        event_ms,
        session_id,
        request_params['table_full_name'] AS table_name,
        request_params['operation'] AS operation,
        response.status_code AS status_code
    FROM audit_events
    WHERE action_name = 'generateTemporaryTableCredential'
)
SELECT
    r.table_name AS source_table,
    w.table_name AS target_table,
    count(DISTINCT w.event_id) AS writes,
    count(DISTINCT session_id) AS sessions,
    EXISTS (SELECT 1 FROM lineage_log l WHERE l.source_table = r.table_name AND l.target_table = w.table_name)
        AS is_recorded
FROM requests r JOIN requests w USING (session_id)
WHERE r.status_code = 200 AND r.operation = 'READ' AND w.status_code = 200 AND w.operation = 'READ_WRITE'
  AND r.table_name <> w.table_name AND w.event_ms - r.event_ms BETWEEN 0 AND 600000
GROUP BY r.table_name, w.table_name
