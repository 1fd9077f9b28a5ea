SELECT DISTINCT service_name FROM audit_events ORDER BY service_name DESC NULLS LAST
