WITH RECURSIVE needed(table_name) AS (
    SELECT request_params['table_full_name'] FROM audit_events
    WHERE action_name = 'generateTemporaryTableCredential' AND response.status_code = 200
      AND request_params['operation'] = 'READ' AND user_identity.subject_kind IS DISTINCT FROM 'service'
    UNION
    SELECT source_table FROM needed JOIN lineage_log ON target_table = table_name
)
SELECT target_table AS table_name, count(DISTINCT run_id) AS runs, max(run_at) AS written_at
FROM lineage_log
WHERE target_table IS NOT NULL AND NOT EXISTS (FROM needed WHERE needed.table_name = target_table)
GROUP BY target_table
