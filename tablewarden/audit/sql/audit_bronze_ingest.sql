WITH objects AS (
    SELECT file_path, line_no, delivered_at, try_cast(line_text AS JSON) AS doc
    FROM landing_lines
    WHERE feed = 'audit' AND json_type(try_cast(line_text AS JSON)) = 'OBJECT'
)
SELECT
    CASE WHEN json_type(doc, '$.eventId') LIKE '%BIGINT' THEN try_cast(doc ->> '$.eventId' AS BIGINT) END AS event_id,
    CASE WHEN json_type(doc, '$.workspaceId') LIKE '%BIGINT' THEN try_cast(doc ->> '$.workspaceId' AS BIGINT) END
        AS workspace_id,
    CASE WHEN json_type(doc, '$.timestamp') LIKE '%BIGINT'
        THEN try_cast(doc ->> '$.timestamp' AS BIGINT) END AS event_ms,
    doc ->> '$.serviceName' AS service_name,
    doc ->> '$.actionName' AS action_name,
    doc ->> '$.userIdentity.email' AS email,
    CASE WHEN json_type(doc, '$.response.statusCode') LIKE '%BIGINT'
        THEN try_cast(doc ->> '$.response.statusCode' AS BIGINT) END AS status_code,
    doc ->> '$.response.errorMessage' AS error_message,
    doc ->> '$.auditLevel' AS audit_level,
    doc ->> '$.requestParams.is_permissions_enforcing_client' AS pe_client,
    CASE WHEN json_type(doc, '$.requestParams') = 'OBJECT' THEN len(json_keys(doc, '$.requestParams'))::INT END
        AS param_count
FROM objects
