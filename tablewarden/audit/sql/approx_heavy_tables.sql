WITH counts AS (
    SELECT request_params['table_full_name'] AS table_name, count(*) AS requests
    FROM audit_events
    WHERE action_name = 'generateTemporaryTableCredential' AND table_name IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(requests) OVER ()::BIGINT AS total_requests
FROM counts
QUALIFY requests * 1000 >= total_requests
