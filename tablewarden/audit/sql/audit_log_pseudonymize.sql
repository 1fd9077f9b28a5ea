SELECT
    event_id,
    user_identity IS NOT NULL AS has_identity,
    sha1(user_identity.email) AS email,
    sha1(request_params['target_user']) AS target_user,
    cardinality(request_params)::INT - map_contains(request_params, 'statement_text')::INT AS param_count
FROM audit_events
