SELECT DISTINCT workspace_id FROM audit_events ORDER BY workspace_id NULLS FIRST
