SELECT action_name, count(action_name) AS action_count
FROM audit_events
WHERE lower(service_name) = 'datacatalog'
GROUP BY action_name
ORDER BY action_count DESC
