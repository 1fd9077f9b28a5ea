SELECT DISTINCT action_name
FROM audit_events
WHERE lower(service_name) = 'datacatalog'
ORDER BY action_name NULLS FIRST
