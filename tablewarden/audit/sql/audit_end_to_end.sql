WITH objects AS (
    SELECT file_path, line_no, delivered_at, try_cast(line_text AS JSON) AS doc
    FROM landing_lines
    WHERE feed = 'audit' AND json_type(try_cast(line_text AS JSON)) = 'OBJECT'
)
SELECT
    doc ->> '$.userIdentity.email' AS email,
    make_timestamp_ms(
        CASE WHEN json_type(doc, '$.timestamp') LIKE '%BIGINT' THEN try_cast(doc ->> '$.timestamp' AS BIGINT) END
    )::DATE AS event_date,
    doc ->> '$.requestParams.operation' AS operation,
    doc ->> '$.requestParams.table_full_name' AS table_name,
    count(*) AS queries
FROM objects
WHERE lower(doc ->> '$.serviceName') = 'datacatalog' AND (doc ->> '$.actionName') = 'generateTemporaryTableCredential'
GROUP BY ALL
