SELECT user_identity.email AS email, count(action_name) AS num_actions
FROM audit_events
WHERE lower(service_name) = 'datacatalog'
GROUP BY ALL
ORDER BY num_actions DESC
